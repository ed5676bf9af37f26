"""Capture files made up for the tests: every kind of packet block, and a file that is no capture."""

from __future__ import annotations

import struct

import pytest

from flowscope.sources.captures import capture_records, read_captures


def _block(order: str, kind: int, body: bytes) -> bytes:
    body += bytes(-len(body) % 4)
    size = struct.pack(order + "I", len(body) + 12)
    return struct.pack(order + "I", kind) + size + body + size


def _capture(order: str) -> bytes:
    section = _block(order, 0x0A0D0D0A, struct.pack(order + "IHHq", 0x1A2B3C4D, 1, 0, -1))
    interface = _block(order, 1, struct.pack(order + "HHI", 1, 0, 6))
    enhanced = _block(order, 6, struct.pack(order + "IIIII", 0, 0, 1000, 3, 9) + b"abc")
    simple = _block(order, 3, struct.pack(order + "I", 8) + b"limits")
    old = _block(order, 2, struct.pack(order + "HHIIII", 0, 77, 1, 5, 2, 2) + b"xy")
    statistics = _block(order, 5, struct.pack(order + "III", 0, 0, 0))
    return section + interface + enhanced + simple + statistics + old


@pytest.mark.parametrize("order", ["<", ">"])
def test_every_packet_block_is_read(tmp_path, order):
    path = tmp_path / "made.pcapng"
    path.write_bytes(_capture(order))
    assert list(capture_records(str(path))) == [
        (1000, 1, 3, 9, b"abc"), (None, 1, 6, 8, b"limits"), ((1 << 32) + 5, 1, 2, 2, b"xy")]


def test_scan_numbers_packets_of_all_blocks(spark, tmp_path):
    (tmp_path / "made.pcapng").write_bytes(_capture("<"))
    rows = read_captures(spark, str(tmp_path)).orderBy("packet_no").collect()
    assert [(r.packet_no, r.ts_us, bytes(r.frame)) for r in rows] == [
        (1, 1000, b"abc"), (2, None, b"limits"), (3, (1 << 32) + 5, b"xy")]


def test_an_unknown_header_is_an_error(tmp_path):
    path = tmp_path / "notes.pcap"
    path.write_bytes(b"not a capture file")
    with pytest.raises(ValueError, match="no pcap"):
        list(capture_records(str(path)))
