"""Capture files made up for the tests, imported in many splits and in one piece."""

from __future__ import annotations

import random
import struct

import pytest

from flowscope.sources.capture_import import import_captures
from flowscope.sources.captures import read_captures
from tests.test_capture_files import _block


def pcap(order: str, packets: list[bytes], nanoseconds: bool = False) -> bytes:
    head = struct.pack(order + "IHHiIII", 0xA1B23C4D if nanoseconds else 0xA1B2C3D4, 2, 4, 0, 0, 262144, 101)
    return head + b"".join(struct.pack(order + "IIII", 1_700_000_000 + k // 9, k % 9 * 1000, len(p), len(p) + k % 3) + p
                           for k, p in enumerate(packets))


def pcapng(order: str, packets: list[bytes]) -> bytes:
    """All kinds of packet blocks, statistics between them, and a second section with other interfaces."""
    section = _block(order, 0x0A0D0D0A, struct.pack(order + "IHHq", 0x1A2B3C4D, 1, 0, -1))
    nanoseconds = struct.pack(order + "HH", 9, 1) + b"\x09\0\0\0" + struct.pack(order + "HH", 0, 0)
    out = [section, _block(order, 1, struct.pack(order + "HHI", 1, 0, 0)), _block(order, 1, struct.pack(order + "HHI", 101, 0, 0) + nanoseconds)]
    for k, p in enumerate(packets):
        if k == len(packets) // 2:
            out += [section, _block(order, 1, struct.pack(order + "HHI", 113, 0, 0) + nanoseconds)]
        interface, ticks = (k % 2 if k < len(packets) // 2 else 0), 1_700_000_000_000_000 + k
        out.append([_block(order, 3, struct.pack(order + "I", len(p)) + p),
                    _block(order, 6, struct.pack(order + "IIIII", interface, ticks >> 32, ticks & 0xFFFFFFFF, len(p), len(p) + 4) + p),
                    _block(order, 2, struct.pack(order + "HHIIII", interface, 7, ticks >> 32, ticks & 0xFFFFFFFF, len(p), len(p)) + p),
                    _block(order, 5, struct.pack(order + "III", 0, 0, 0)) + _block(order, 3, struct.pack(order + "I", len(p)) + p)][(k + 1) % 4])
    return b"".join(out)


def packets(seed: int, n: int) -> list[bytes]:
    pick = random.Random(seed)
    return [pick.choice([pick.randbytes, bytes])(pick.randrange(300)) for _ in range(n)]


@pytest.fixture()
def small_splits(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1000b")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def rows(df):
    return sorted(map(tuple, df.selectExpr("capture_id", "regexp_replace(path, '^file:/+', '/') path", "packet_no", "capture_start_us",
                                           "ts_us", "link_type", "cap_len", "wire_len", "hex(frame)").collect()), key=str)


def test_split_files_give_all_packets(spark, tmp_path, small_splits):
    (tmp_path / "a b").mkdir()
    for name, data in {"a b/one.pcap": pcap("<", packets(1, 1500)), "two.pcap": pcap(">", packets(2, 1500), True),
                       "a b/three.pcapng": pcapng("<", packets(3, 1600)), "four+%.pcapng": pcapng(">", packets(4, 900)),
                       "cut.pcap": pcap("<", packets(5, 700))[:-3], "one.pcap": pcap("<", packets(6, 3)), "empty.pcap": b"",
                       "head.pcap": pcap("<", []), "notes.txt": b"no capture"}.items():
        (tmp_path / name).write_bytes(data)
    found = rows(import_captures(spark, str(tmp_path), window=8000))
    assert len(found) == 1500 * 2 + 1600 + 900 + 699 + 3
    assert found == rows(read_captures(spark, str(tmp_path)))


def test_a_capture_inside_a_capture(spark, tmp_path, small_splits):
    """Large frames that hold captures themselves lead a search for records astray."""
    inner = pcap("<", packets(7, 400))
    (tmp_path / "nested.pcap").write_bytes(pcap("<", [inner[:60000], b"between", inner[24:60000]] * 5))
    assert rows(import_captures(spark, str(tmp_path), window=4000)) == rows(read_captures(spark, str(tmp_path)))


def test_an_unknown_header_is_an_error(spark, tmp_path):
    (tmp_path / "notes.pcap").write_bytes(b"this is not a capture file at all")
    with pytest.raises(Exception, match="no pcap"):
        import_captures(spark, str(tmp_path)).collect()
