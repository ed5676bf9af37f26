"""Importing capture files from any storage that Spark reads, large ones by several tasks.

Spark's text reader deals out the bytes of the files in splits.  Capture records have no
sync marker, so a task that starts inside a file follows the chain of records from every
offset of a window; nearly all chains soon run into the true one, and its last record in the window is where the
task begins.  It decodes the packets from there to the last complete record of its split.  The bytes left over
at both ends, half a megabyte for each split, are then read as one stream for each file.  This second step
also numbers the packets and knows the interfaces that earlier parts of a file declared.  If it finds that a task began at a wrong
place, that file is read again in one piece, so the result never rests on the guess.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.session import work_folder
from flowscope.sources.captures import (CAPTURE_SUFFIXES, PCAP_MAGIC, PCAPNG_BYTE_ORDER, PCAPNG_ENHANCED_PACKET,
                                        PCAPNG_INTERFACE, PCAPNG_OLD_PACKET, PCAPNG_SECTION, PCAPNG_SIMPLE_PACKET,
                                        _interface)

WINDOW = 1 << 19                # twice the longest record that is looked for
LONGEST = 1 << 28               # a record that claims to be longer is damaged
BATCH_PACKETS, BATCH_BYTES = 4096, 1 << 24
PCAP = 0                        # packet kind; those of pcapng are their block types
#: Rows of packets have ``n``; rows of bytes have ``data`` only; the row that ends a part has ``count`` and its first packet's fields.
PARTS = ("path string, start long, part long, n long, count long, kind long, interface long, high long, low long, "
         "cap_len long, wire_len long, data binary")
NAMES = [f.split()[0] for f in PARTS.split(", ")]
TYPES = [pa.string(), *[pa.int64()] * 10, pa.binary()]
STATE = ("path:string,start:long,part:long,first_no:long,start_us:long,misplaced:boolean,"
         "interfaces:array<struct<link_type:long,num:long,den:long,snaplen:long>>")


def _words(data: np.ndarray, order: str) -> np.ndarray:
    """The 32-bit number at every offset."""
    shifts = (0, 8, 16, 24) if order == "<" else (24, 16, 8, 0)
    n = max(len(data) - 3, 0)
    return sum((data[k:k + n].astype(np.int64) << s for k, s in enumerate(shifts)), np.zeros(n, dtype=np.int64))


def _next_records(data: np.ndarray, kind: int, order: str) -> np.ndarray:
    """Where the next record would begin if one began at each offset; -1 where none can."""
    words = _words(data, order)
    if kind == PCAP:
        n = max(len(words) - 12, 0)
        size, wire = words[8:8 + n], words[12:12 + n]
        return np.where((words[4:4 + n] < 1_000_000_000) & (size <= wire) & (size <= len(data) // 2), np.arange(n) + 16 + size, -1)
    n = max(len(words) - 4, 0)
    size = words[4:4 + n]
    last = np.arange(n) + size - 4
    inside = last < len(words)
    agrees = words[np.where(inside, last, 0)] == size
    return np.where((size >= 12) & (size % 4 == 0) & (size <= len(data) // 2) & (agrees | ~inside), last + 4, -1)


def find_record(window: bytes) -> tuple[int, str, int] | None:
    """Kind of file, byte order and the last record start in the window that most chains of records pass."""
    data, best = np.frombuffer(window, dtype=np.uint8), (0, None)
    for kind, order in ((PCAP, "<"), (PCAP, ">"), (PCAPNG_SECTION, "<"), (PCAPNG_SECTION, ">")):
        after = _next_records(data, kind, order)
        n = len(after)
        # A chain that leaves the window stays at its last record; one that breaks ends at n.
        to = np.append(np.where(after < 0, n, np.where(after < n, after, np.arange(n))), n)
        for _ in range(len(data).bit_length()):
            to = to[to]
        votes = np.bincount(to[:-1], minlength=n + 1)[:n]
        if n and votes.max() > max(best[0], 2):
            best = int(votes.max()), (kind, order, int(votes.argmax()))
    return best[1]


class Records:
    """Reads records from bytes that arrive piece by piece."""

    def __init__(self, kind: int | None = None, order: str = "<"):
        self.kind, self.order, self.buffer, self.at = kind, order, b"", 0
        self.broken = False     # the next record is damaged, so nothing behind it can be found

    def feed(self, data: bytes) -> None:
        self.buffer, self.at = self.buffer[self.at:] + data, 0

    def rest(self) -> bytes:
        return self.buffer[self.at:]

    def _head(self, path: str) -> bytes | None:
        """The beginning of a file, which tells its kind; None if it is not complete."""
        if len(self.buffer) < 24:
            return None
        magic = struct.unpack("<I", self.buffer[:4])[0]
        if magic == PCAPNG_SECTION:
            self.kind = PCAPNG_SECTION
            return b""
        if magic not in PCAP_MAGIC:
            raise ValueError(f"{path} is no pcap or pcapng file: it starts with {self.buffer[:4].hex()}")
        self.kind, self.order, self.at = PCAP, PCAP_MAGIC[magic][0], 24
        return self.buffer[:24]

    def read(self, path: str) -> Iterator[bytes | tuple]:
        """Packets (kind, interface, high, low, cap_len, wire_len, data), and the bytes of file heads, sections and interfaces."""
        if self.kind is None and (head := self._head(path)):
            yield head
        while self.kind is not None and len(self.buffer) - self.at >= (16 if self.kind == PCAP else 12):
            at = self.at
            if self.kind == PCAP:
                high, low, size, wire = struct.unpack_from(self.order + "IIII", self.buffer, at)
                self.broken = size > LONGEST
                if at + 16 + size > len(self.buffer):
                    return
                self.at += 16 + size
                yield PCAP, 0, high, low, size, wire, self.buffer[at + 16:self.at]
                continue
            if self.buffer[at:at + 4] == struct.pack("<I", PCAPNG_SECTION):
                self.order = "<" if struct.unpack_from("<I", self.buffer, at + 8)[0] == PCAPNG_BYTE_ORDER else ">"
            block, total = struct.unpack_from(self.order + "II", self.buffer, at)
            self.broken = not 12 <= total <= LONGEST
            if self.broken or at + total > len(self.buffer):
                return
            self.at += total
            if block in (PCAPNG_SECTION, PCAPNG_INTERFACE):
                yield self.buffer[at:self.at]
            elif block == PCAPNG_SIMPLE_PACKET and total >= 16:
                # Its captured length follows from the interface.
                wire, = struct.unpack_from(self.order + "I", self.buffer, at + 8)
                yield block, 0, None, None, None, wire, self.buffer[at + 12:self.at - 4]
            elif block in (PCAPNG_ENHANCED_PACKET, PCAPNG_OLD_PACKET) and total >= 32:
                # The old block counts dropped packets in the second half of the interface field.
                fields = "IIIII" if block == PCAPNG_ENHANCED_PACKET else "HxxIIII"
                interface, high, low, size, wire = struct.unpack_from(self.order + fields, self.buffer, at + 8)
                if 28 + size <= total - 4:
                    yield block, interface, high, low, size, wire, self.buffer[at + 28:at + 28 + size]


class Rows:
    """Collects rows of PARTS and hands them out as batches."""

    def __init__(self):
        self.rows, self.size = [], 0

    def add(self, *row) -> None:
        self.rows.append(row)
        self.size += len(row[-1] or b"")

    def batches(self, everything: bool = False) -> Iterator[pa.RecordBatch]:
        if self.rows and (everything or len(self.rows) >= BATCH_PACKETS or self.size >= BATCH_BYTES):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*self.rows), TYPES)], names=NAMES)
            self.rows, self.size = [], 0


class Split:
    """Decodes the packets of one split; what it cannot place it passes on as bytes."""

    def __init__(self, path: str, start: int, window: int, rows: Rows):
        """``window`` is 0 if the file must not be split."""
        self.path, self.start, self.rows, self.window = path, start, rows, window
        self.records = Records() if start == 0 and window else None
        self.waiting, self.part, self.n, self.first = b"", 0, 0, None

    def pass_on(self, data: bytes) -> None:
        """End the part and put these bytes behind it."""
        if self.n:
            self.rows.add(self.path, self.start, self.part, None, self.n, *self.first[:-1], None)
            self.part, self.n, self.first = self.part + 1, 0, None
        if data:
            self.rows.add(self.path, self.start, self.part, *[None] * 8, data)
            self.part += 1

    def feed(self, data: bytes) -> None:
        if self.records is None:
            self.waiting += data
            if len(self.waiting) < (self.window or BATCH_BYTES):
                return
            found = find_record(self.waiting) if self.window else None
            at = found[2] if found else len(self.waiting)
            self.pass_on(self.waiting[:at])
            data, self.waiting = self.waiting[at:], b""
            if not found:
                return
            self.records = Records(*found[:2])
        self.records.feed(data)
        for record in self.records.read(self.path):
            if isinstance(record, bytes):
                self.pass_on(record)
            else:
                self.n, self.first = self.n + 1, self.first or record
                self.rows.add(self.path, self.start, self.part, self.n, None, *record)
        if self.records.broken:     # look for the next sound record
            self.waiting, self.records = self.records.rest(), None

    def finish(self) -> None:
        self.pass_on(self.records.rest() if self.records else self.waiting)


def _decode(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, rows = None, Rows()
        for batch in batches:
            start, path = batch.column("start").to_numpy(), batch.column("path")
            cuts = np.flatnonzero(np.append(True, start[1:] != start[:-1]) | np.append(True, (
                path.slice(1).to_numpy(False) != path.slice(0, max(len(path) - 1, 0)).to_numpy(False)))) if len(start) else []
            for lo, hi in zip(cuts, [*cuts[1:], len(start)]):
                place = path[lo].as_py(), int(start[lo])
                if split is None or (split.path, split.start) != place:
                    if split:
                        split.finish()
                    split = Split(*place, window, rows)
                split.feed(b"\n".join([*batch.column("line").slice(lo, hi - lo).to_pylist(), b""]))
                yield from rows.batches()
        if split:
            split.finish()
        yield from rows.batches(everything=True)
    return run


class Stream:
    """Goes through what the splits of one file passed on, in the order of the file."""

    def __init__(self, path: str):
        self.path, self.records, self.interfaces = path, Records(), []
        self.seen, self.start_us, self.parts = 0, None, 0

    def declare(self, block: bytes) -> None:
        order = self.records.order
        if self.records.kind == PCAP:
            unit = PCAP_MAGIC[struct.unpack("<I", block[:4])[0]][1]
            self.interfaces = [(struct.unpack(order + "I", block[20:24])[0], 1, unit, 0)]
        elif block[:4] == struct.pack("<I", PCAPNG_SECTION):
            self.interfaces = []
        else:
            link_type, (num, den), limit = _interface(block[8:-4], order)
            self.interfaces = [*self.interfaces, (link_type, num, den, limit)]

    def time(self, kind: int, interface: int, high: int | None, low: int | None) -> int | None:
        if high is None or interface >= len(self.interfaces):
            return None
        _, num, den, _ = self.interfaces[interface]
        return high * 1_000_000 + low // den if kind == PCAP else (high << 32 | low) * num // den

    def state(self, start: int, part: int, first: tuple, misplaced: bool = False) -> tuple:
        """What the packets of a part need to know, the first of which has the given fields."""
        if not self.seen:
            self.start_us = self.time(*first[:4])
        return (self.path, start, part, self.seen, self.start_us, misplaced,
                [dict(zip(("link_type", "num", "den", "snaplen"), i)) for i in self.interfaces])


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode the bytes between the parts, and tell the state at the beginning of each part.

    Rows are packets (as in PARTS) or states; packets found here get parts with negative numbers.
    """
    stream, packets, states = None, Rows(), []

    def out(everything: bool = False) -> Iterator[pa.RecordBatch]:
        for batch in packets.batches(everything):
            yield pa.record_batch([pa.array([None] * len(batch), STATE_TYPE), *batch.columns], names=["state", *NAMES])
        if states:
            rows = [dict(zip(STATE_NAMES, s)) for s in states]
            yield pa.record_batch([pa.array(rows, STATE_TYPE), *(pa.nulls(len(rows), t) for t in TYPES)], names=["state", *NAMES])
            states.clear()

    for batch in batches:
        for row in batch.to_pylist():
            if stream is None or stream.path != row["path"]:
                stream = Stream(row["path"])
            if row["data"] is None:
                if stream.records.broken:
                    stream.records = Records(stream.records.kind, stream.records.order)
                first = tuple(row[c] for c in ("kind", "interface", "high", "low"))
                states.append(stream.state(row["start"], row["part"], first, misplaced=bool(stream.records.rest())))
                stream.seen += row["count"]
                continue
            if stream.records.broken:
                continue
            stream.records.feed(row["data"])
            for record in stream.records.read(stream.path):
                if isinstance(record, bytes):
                    stream.declare(record)
                else:
                    stream.parts += 1
                    states.append(stream.state(row["start"], -stream.parts, record))
                    stream.seen += 1
                    packets.add(stream.path, row["start"], -stream.parts, 1, None, *record)
            yield from out()
    yield from out(everything=True)


STATE_NAMES = ["path", "start", "part", "first_no", "start_us", "misplaced", "interfaces"]
STATE_TYPE = pa.struct([("path", pa.string()), ("start", pa.int64()), ("part", pa.int64()), ("first_no", pa.int64()),
                        ("start_us", pa.int64()), ("misplaced", pa.bool_()), ("interfaces", pa.list_(pa.struct(
                            [(c, pa.int64()) for c in ("link_type", "num", "den", "snaplen")])))])


def _stored(df: DataFrame, label: str) -> DataFrame:
    folder = work_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def import_captures(spark: SparkSession, root: str | list[str], window: int = WINDOW) -> DataFrame:
    """Frames of all ``.pcap`` and ``.pcapng`` files under ``root``: a folder tree, a file or a list of them.

    The columns are those of ``read_captures``; ``packet_no`` counts a file's packets from 1 whatever block they
    came in, and ``ts_us`` is null for blocks without a time.  A record that is cut off at the end of a
    file is left out; a file with an unknown header is an error.  Records are looked for in ``window`` bytes at
    the beginning of each split; with 0, every file is read in one piece.
    """
    place = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"*{{{','.join(CAPTURE_SUFFIXES)}}}").text(root)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                     F.col("value").cast("binary").alias("line")))
    parts = _stored(lines.mapInArrow(_decode(window), PARTS), "capture-parts")
    order = ["path", "start", "part"]
    joined = _stored(parts.where("n is null").repartition("path").sortWithinPartitions(*order)
                     .mapInArrow(_join_up, f"state struct<{STATE}>, {PARTS}"), "capture-joints")
    states = joined.where("state is not null").select("state.*")
    misplaced = [r.path for r in states.where("misplaced").select(place(F.col("path")).alias("path")).distinct().collect()]
    packets = parts.where("n is not null").unionByName(joined.where("n is not null").drop("state"))
    device = F.get("interfaces", F.col("interface").cast("int"))
    ticks = (F.col("high").cast("decimal(20,0)") * F.lit(1 << 32) + F.col("low")) * device["num"]
    time = (F.when(F.col("kind") == PCAP, F.col("high") * 1_000_000 + F.expr("low div interfaces[0].den"))
            .otherwise(F.floor(ticks / device["den"])))
    cap_len = F.coalesce("cap_len", F.when(device["snaplen"] > 0, F.least("wire_len", device["snaplen"])).otherwise(F.col("wire_len")))
    base = F.regexp_extract(place(F.col("path")), r"([^/]*?)(\.pcap|\.pcapng)$", 1)
    found = packets.join(states, order).select(
        base.alias("capture_id"), place(F.col("path")).alias("path"), (F.col("first_no") + F.col("n")).alias("packet_no"),
        F.col("start_us").alias("capture_start_us"), time.cast("long").alias("ts_us"), device["link_type"].cast("int").alias("link_type"),
        cap_len.cast("int").alias("cap_len"), F.col("wire_len").cast("int").alias("wire_len"),
        F.substring("data", F.lit(1), cap_len.cast("int")).alias("frame"))
    if misplaced:
        again = import_captures(spark, misplaced, window=0)
        found = found.where(~F.col("path").isin(misplaced)).unionByName(again)
    return found
