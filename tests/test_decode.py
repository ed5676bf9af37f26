"""Frame decoding: accepted packets and every skip reason."""

from __future__ import annotations

from flowscope.operators.decode import packet_decode
from tests.frames import (FRAME_COLUMNS, ethernet, frame_row, ipv4, linux_cooked, tcp, udp)


def _decode(spark, rows):
    df = spark.createDataFrame(rows, FRAME_COLUMNS)
    return {r.packet_no: r for r in packet_decode(df).collect()}


def test_accepted_frames_of_each_link_type(spark):
    rows = [
        frame_row("c", 1, 10, ethernet(ipv4("10.0.0.1", "10.0.0.2", 6, tcp(1234, 80, b"x" * 10)))),
        frame_row("c", 2, 20, linux_cooked(ipv4("10.0.0.3", "10.0.0.4", 17, udp(5353, 53, b"y" * 7))),
                  link_type=113),
        frame_row("c", 3, 30, ipv4("10.0.0.5", "10.0.0.6", 6,
                                   tcp(2000, 443, b"z" * 3, options=b"\x01" * 12),
                                   options=b"\x01" * 8), link_type=101),
    ]
    d = _decode(spark, rows)
    assert (d[1].src_ip, d[1].dst_ip, d[1].sport, d[1].dport, d[1].protocol, d[1].payload_len) == \
        ("10.0.0.1", "10.0.0.2", 1234, 80, "TCP", 10)
    assert (d[2].src_ip, d[2].sport, d[2].dport, d[2].protocol, d[2].payload_len) == \
        ("10.0.0.3", 5353, 53, "UDP", 7)
    assert (d[3].sport, d[3].dport, d[3].payload_len, d[3].skip_reason) == (2000, 443, 3, None)


def test_padding_counts_as_payload(spark):
    # A bare ACK padded to the 60-byte Ethernet minimum.
    frame = ethernet(ipv4("10.0.0.1", "10.0.0.2", 6, tcp(1234, 80))) + b"\x00" * 6
    d = _decode(spark, [frame_row("c", 1, 0, frame)])
    assert d[1].payload_len == 6


def test_skip_reasons_in_order(spark):
    good = ipv4("10.0.0.1", "10.0.0.2", 6, tcp(1234, 80, b"abc"))
    rows = [
        frame_row("c", 1, 0, ethernet(good), wire_len=70000),
        frame_row("c", 2, 0, ethernet(b"\x00" * 28, ether_type=0x0806)),
        frame_row("c", 3, 0, ethernet(b"\x60" + b"\x00" * 47, ether_type=0x86DD)),
        frame_row("c", 4, 0, ethernet(b"\x00\x01\x08\x00" + good, ether_type=0x8100)),
        frame_row("c", 5, 0, ethernet(good[:22])),
        frame_row("c", 6, 0, ethernet(ipv4("10.0.0.1", "10.0.0.2", 6, tcp(1, 2), frag_offset=100))),
        frame_row("c", 7, 0, ethernet(ipv4("10.0.0.1", "10.0.0.2", 1, b"\x08\x00" + b"\x00" * 30))),
        frame_row("c", 8, 0, ipv4("10.0.0.1", "10.0.0.2", 6, tcp(1, 2), version=6), link_type=101),
        frame_row("c", 9, 0, ethernet(good), snap=20),
    ]
    d = _decode(spark, rows)
    assert [d[i].skip_reason for i in range(1, 10)] == [
        "oversize", "not_ipv4", "not_ipv4", "not_ipv4", "malformed", "fragment", "not_tcp_udp",
        "not_ipv4", "malformed"]
    for i in range(1, 10):
        assert d[i].src_ip is None and d[i].payload_len is None and d[i].cap_len is not None
