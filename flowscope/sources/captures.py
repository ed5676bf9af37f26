"""Scanning packet capture files (pcap and pcapng) as a table of frames.

Capture records have no sync marker, so a file cannot be split: each file
is one scan task, read front to back in fixed-size chunks and handed to
Spark as Arrow record batches.  Both byte orders, microsecond and
nanosecond pcap times, pcapng interfaces with their own link types and time
resolutions, all three kinds of pcapng packet blocks, and a truncated last
record (dropped) are handled.  Files whose names do not end in ``.pcap`` or
``.pcapng`` are skipped; a capture file with an unknown header is an error.

Output columns are those of ``flowscope.schemas.FRAME_SCHEMA``:
``capture_id`` is the file's base name without its extension, ``packet_no``
counts records from 1, and ``capture_start_us`` is the first record's time.
Simple pcapng packet blocks store no time, so their ``ts_us`` is null.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from flowscope.schemas import FRAME_SCHEMA
from flowscope.session import local_path

CAPTURE_SUFFIXES = (".pcap", ".pcapng")

# pcap magic numbers as read in little-endian order, and the time unit they imply.
PCAP_MAGIC = {0xA1B2C3D4: ("<", 1), 0xD4C3B2A1: (">", 1),
              0xA1B23C4D: ("<", 1000), 0x4D3CB2A1: (">", 1000)}
PCAPNG_SECTION = 0x0A0D0D0A
PCAPNG_BYTE_ORDER = 0x1A2B3C4D
PCAPNG_INTERFACE = 1
PCAPNG_OLD_PACKET = 2
PCAPNG_SIMPLE_PACKET = 3
PCAPNG_ENHANCED_PACKET = 6
OPTION_TS_RESOLUTION = 9

BATCH_RECORDS = 4096
READ_CHUNK = 1 << 20


class _Reader:
    """Buffered sequential reads over a binary file."""

    def __init__(self, handle):
        self.handle = handle
        self.buffer = b""
        self.pos = 0

    def read(self, n: int) -> bytes | None:
        """Exactly ``n`` bytes, or None when the file ends first."""
        while len(self.buffer) - self.pos < n:
            more = self.handle.read(max(READ_CHUNK, n))
            if not more:
                return None
            self.buffer = self.buffer[self.pos:] + more
            self.pos = 0
        out = self.buffer[self.pos:self.pos + n]
        self.pos += n
        return out


def _pcap_records(reader: _Reader, header: bytes) -> Iterator[tuple]:
    order, ns_factor = PCAP_MAGIC[struct.unpack("<I", header[:4])[0]]
    _, _, _, _, _, link_type = struct.unpack(order + "HHiIII", header[4:24])
    while True:
        rec = reader.read(16)
        if rec is None:
            return
        sec, frac, cap_len, wire_len = struct.unpack(order + "IIII", rec)
        data = reader.read(cap_len)
        if data is None:
            return
        ts_us = sec * 1_000_000 + (frac // 1000 if ns_factor == 1000 else frac)
        yield ts_us, link_type, cap_len, wire_len, data


def _ts_divisor(resolution: int) -> tuple[int, int]:
    """(numerator, denominator) turning raw pcapng ticks into microseconds."""
    if resolution & 0x80:
        return 1_000_000, 1 << (resolution & 0x7F)
    exponent = resolution
    if exponent >= 6:
        return 1, 10 ** (exponent - 6)
    return 10 ** (6 - exponent), 1


def _interface(body: bytes, order: str) -> tuple[int, tuple[int, int], int]:
    """Link type, time unit and capture length limit (0: none) of an interface."""
    link_type, _, limit = struct.unpack(order + "HHI", body[:8])
    resolution = 6
    pos = 8
    while pos + 4 <= len(body):
        code, length = struct.unpack(order + "HH", body[pos:pos + 4])
        if code == 0:
            break
        if code == OPTION_TS_RESOLUTION and length >= 1:
            resolution = body[pos + 4]
        pos += 4 + length + (-length % 4)
    return link_type, _ts_divisor(resolution), limit


def _packet(block_type: int, body: bytes, order: str, interfaces: list[tuple]) -> tuple | None:
    """The record of a packet block; None for other blocks and incomplete packets."""
    if block_type == PCAPNG_SIMPLE_PACKET and len(body) >= 4 and interfaces:
        wire_len, = struct.unpack(order + "I", body[:4])
        link_type, _, limit = interfaces[0]
        cap_len = min(wire_len, limit or wire_len)
        ts_us, data = None, body[4:4 + cap_len]
    elif block_type in (PCAPNG_ENHANCED_PACKET, PCAPNG_OLD_PACKET) and len(body) >= 20:
        # The old block counts dropped packets in the second half of the interface field.
        head = "IIIII" if block_type == PCAPNG_ENHANCED_PACKET else "HxxIIII"
        interface, high, low, cap_len, wire_len = struct.unpack(order + head, body[:20])
        if interface >= len(interfaces):
            return None
        link_type, (num, den), _ = interfaces[interface]
        ts_us, data = ((high << 32) | low) * num // den, body[20:20 + cap_len]
    else:
        return None
    return (ts_us, link_type, cap_len, wire_len, data) if len(data) == cap_len else None


def _pcapng_records(reader: _Reader, first: bytes) -> Iterator[tuple]:
    interfaces: list[tuple] = []
    order = "<"
    head = first
    while True:
        if head is None:
            return
        block_type = struct.unpack(order + "I", head[:4])[0]
        if block_type == PCAPNG_SECTION:
            magic = struct.unpack("<I", head[8:12])[0]
            order = "<" if magic == PCAPNG_BYTE_ORDER else ">"
            interfaces = []
        total = struct.unpack(order + "I", head[4:8])[0]
        if total < 12:
            return
        rest = reader.read(total - len(head))
        if rest is None:
            return
        block = head + rest
        body = block[8:total - 4]
        if block_type == PCAPNG_SECTION:
            pass
        elif block_type == PCAPNG_INTERFACE:
            interfaces.append(_interface(body, order))
        elif (record := _packet(block_type, body, order, interfaces)) is not None:
            yield record
        head = reader.read(12)


def capture_records(path: str) -> Iterator[tuple]:
    """``(ts_us, link_type, cap_len, wire_len, frame)`` for each complete record of a file."""
    with open(local_path(path), "rb") as handle:
        reader = _Reader(handle)
        head = reader.read(12)
        if head is None:
            return
        magic = struct.unpack("<I", head[:4])[0]
        if magic in PCAP_MAGIC:
            rest = reader.read(12)
            if rest is not None:
                yield from _pcap_records(reader, head + rest)
        elif magic == PCAPNG_SECTION:
            yield from _pcapng_records(reader, head)
        else:
            raise ValueError(f"{path} is no pcap or pcapng file: it starts with {head[:4].hex()}")


def capture_id_of(path: str) -> str:
    name = os.path.basename(path)
    for suffix in sorted(CAPTURE_SUFFIXES, key=len, reverse=True):
        if name.endswith(suffix):
            return name[:-len(suffix)]
    return name


def list_capture_files(root: str) -> list[str]:
    """Capture files under ``root`` (a file or a folder tree), sorted by path."""
    base = local_path(root)
    if os.path.isfile(base):
        found = [base]
    else:
        found = [os.path.join(d, f) for d, _, files in os.walk(base) for f in files]
    return sorted(p for p in found if p.endswith(CAPTURE_SUFFIXES))


class _FileSplit(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class CaptureReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self):
        roots = self.root.split("\n")
        files = sorted({f for r in roots if r for f in list_capture_files(r)})
        return [_FileSplit(p) for p in files]

    def read(self, partition):
        import pyarrow as pa

        path = partition.path
        capture_id = capture_id_of(path)
        schema = pa.schema([("capture_id", pa.string()), ("path", pa.string()),
                            ("packet_no", pa.int64()), ("capture_start_us", pa.int64()),
                            ("ts_us", pa.int64()), ("link_type", pa.int32()),
                            ("cap_len", pa.int32()), ("wire_len", pa.int32()),
                            ("frame", pa.binary())])
        start = None
        columns: list[list] = [[] for _ in range(5)]
        packet_no = 0

        def batch():
            n = len(columns[0])
            return pa.record_batch([
                pa.array([capture_id] * n, pa.string()), pa.array([path] * n, pa.string()),
                pa.array(range(packet_no - n + 1, packet_no + 1), pa.int64()),
                pa.array([start] * n, pa.int64()), pa.array(columns[0], pa.int64()),
                pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32()),
                pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.binary())],
                schema=schema)

        for record in capture_records(path):
            if start is None:
                start = record[0]
            packet_no += 1
            for i, value in enumerate(record):
                columns[i].append(value)
            if len(columns[0]) >= BATCH_RECORDS:
                yield batch()
                columns = [[] for _ in range(5)]
        if columns[0]:
            yield batch()


class CaptureDataSource(DataSource):
    """``spark.read.format("capture").load(root)``: frames of every capture file under ``root``."""

    @classmethod
    def name(cls) -> str:
        return "capture"

    def schema(self):
        return FRAME_SCHEMA

    def reader(self, schema):
        return CaptureReader(self.options.get("path") or self.options["paths"])


def read_captures(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Frames of all capture files under ``root`` (or of listed files): one scan task per file."""
    spark.dataSource.register(CaptureDataSource)
    if isinstance(root, str):
        return spark.read.format("capture").load(root)
    return spark.read.format("capture").option("paths", "\n".join(root)).load()
