"""Removal of long lines that many documents share.

Line hashes are range-partitioned and sorted by hash, document (largest id first)
and position, so the first document of each hash is the one that keeps its lines.
Tasks read the sorted rows as a stream and hold at most the rows of a few
documents.  The range bounds may run through a line that very many documents have;
its parts are joined through one small summary for each end of a partition.
What comes out is a compressed bitmap of the lines to keep for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.storage import stored, stored_meanwhile
from flowscope.llm.word_hashes import slices

WHITE = " \t\n\x0b\x0c\r"
#: Rows without an id count as one document that stands before all others.
NO_ID = -(1 << 63)
ROWS = ("high", "low", "document", "text_key", "line")
LINES = "high long, low long, document long, text_key long, line long"


def line_key(line: str) -> bytes:
    """A line without white space at its ends, as bytes with A-Z in lower case."""
    return line.strip(WHITE).encode().lower()


def _hash_lines(min_chars: int):
    """A row for each long line, and one for each document with its number of lines and no hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                digests, owners, places, sizes = [], [], [], []
                for owner, text in enumerate(part.column("text")):
                    lines = (text.as_py() or "").split("\n")
                    sizes.append(len(lines))
                    for place, line in enumerate(lines):
                        if len(line) >= min_chars and len(line.strip(WHITE)) >= min_chars:
                            digests.append(blake2b(line_key(line), digest_size=16).digest())
                            owners.append(owner)
                            places.append(place)
                hashes = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
                at = np.array(owners, dtype=np.int64)
                ids, keys = (part.column(c).to_numpy() for c in ("document", "text_key"))
                yield pa.record_batch([hashes[:, 0].copy(), hashes[:, 1].copy(), ids[at], keys[at],
                                       np.array(places, dtype=np.int64)], names=ROWS)
                none = pa.nulls(len(sizes), pa.int64())
                yield pa.record_batch([none, none, ids, keys, pa.array(sizes, pa.int64())], names=ROWS)
    return run


def _rows(table: np.ndarray, documents: int | None, decided: bool = False) -> pa.RecordBatch:
    hashes = [pa.nulls(len(table), pa.int64())] * 2 if decided else [table[:, 0].copy(), table[:, 1].copy()]
    return pa.record_batch([*hashes, *(table[:, k].copy() for k in (2, 3, 4)),
                            pa.array([documents] * len(table), pa.int64())], names=[*ROWS, "documents"])


def _repeated(min_documents: int):
    """Read rows sorted by hash, document and position; return those that go.

    Rows without a hash are decided.  Rows of the first and the last hash of a partition may
    belong to neighbours too: they come with their hash, and once more as a summary that
    has the number of documents here and the largest of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge = key = None               # the partition's first hash, and the one that is open
        largest = last = count = 0      # of the open hash: its first and latest document, and how many so far
        held: list[np.ndarray] = []     # rows of the open hash while it has too few documents
        summary = lambda: _rows(np.array([[*key, largest, 0, 0]], dtype=np.int64), int(count))
        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.column_stack([batch.column(c).to_numpy() for c in ROWS])
            begins = np.append(True, (table[1:, :2] != table[:-1, :2]).any(axis=1))
            starts = np.flatnonzero(begins)
            documents = np.add.reduceat((begins | np.append(True, table[1:, 2] != table[:-1, 2])).astype(np.int64), starts)
            top = table[starts, 2]
            if key == tuple(table[0, :2]):
                documents[0] += count - (table[0, 2] == last)
                top[0] = largest
                if documents[0] >= min_documents and held:
                    rows = np.concatenate(held)
                    yield _rows(rows[rows[:, 2] != largest], None, decided=True)
                    held = []
            else:
                if key and key == edge:
                    yield summary()
                held = []
            edge = edge or tuple(table[0, :2])
            group = np.cumsum(begins) - 1
            gone = (documents >= min_documents)[group] & (table[:, 2] != top[group])
            if edge == tuple(table[0, :2]):
                yield _rows(table[group == 0], None)
                gone &= group > 0
                if len(starts) > 1:
                    key, largest, count = edge, top[0], documents[0]
                    yield summary()
            yield _rows(table[gone], None, decided=True)
            if len(starts) > 1:
                held = []
            key, largest, last, count = tuple(table[-1, :2]), top[-1], table[-1, 2], documents[-1]
            if count < min_documents and key != edge:
                held.append(table[starts[-1]:])
        if held:
            yield _rows(np.concatenate(held), None)
        if key:
            yield summary()
    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keeps = []
        for size, gone in zip(batch.column("n_lines").to_pylist(), batch.column("gone")):
            bits = np.ones(size, dtype=bool)
            if gone.is_valid:
                bits[gone.values.to_numpy()] = False
            keeps.append((int(size - bits.sum()), zlib.compress(np.packbits(bits).tobytes(), 1)))
        yield pa.record_batch([batch.column("document"), batch.column("text_key"), batch.column("n_lines"),
                               pa.array([n for n, _ in keeps], pa.int64()), pa.array([b for _, b in keeps], pa.binary())],
                              names=["document", "text_key", "n_lines", "n_dropped", "keep"])


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("document"),
                            F.xxhash64("text").alias("text_key"))


def keep_bitmaps(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Which lines of each document to keep.

    Lines are compared without white space at their ends and with A-Z in lower case.  A line
    of at least ``min_chars`` characters that at least ``min_documents`` documents have is kept
    only in the one with the largest ``doc_id``, there as often as it stands.  A null text is
    one empty line; rows without an id are one document, and so are rows that share an id.

    Returns ``document`` (the id), ``text_key`` (a hash of the text), ``n_lines``, ``n_dropped``
    and ``keep``, a zlib-compressed bitmap with a bit for each line.
    """
    rows = _keyed(documents).select("document", "text_key", "text").mapInArrow(_hash_lines(min_chars), LINES)
    order = ["high", "low", F.desc("document")]
    with stored_meanwhile(rows, "line-hashes") as lines:
        found = stored(lines.where("high is not null").repartitionByRange(*order)
                       .sortWithinPartitions(*order, "text_key", "line")
                       .mapInArrow(_repeated(min_documents), f"{LINES}, documents long"), "repeated-lines")
        sizes = stored(lines.where("high is null").groupBy("document", "text_key").agg(F.first("line").alias("n_lines")),
                       "line-counts")
    # At most two rows for each partition of the sorted hashes.
    ends = (found.where("documents is not null").groupBy("high", "low")
            .agg(F.sum("documents").alias("all_documents"), F.max("document").alias("largest"))
            .where(F.col("all_documents") >= min_documents))
    rest = (found.where("high is not null and documents is null").join(F.broadcast(ends), ["high", "low"])
            .where("document <> largest"))
    gone = (found.where("high is null").select("document", "text_key", "line")
            .union(rest.select("document", "text_key", "line"))
            .groupBy("document", "text_key").agg(F.collect_set("line").alias("gone")))
    return (sizes.join(gone, ["document", "text_key"], "left").select("document", "text_key", "n_lines", "gone")
            .mapInArrow(_bitmaps, "document long, text_key long, n_lines long, n_dropped long, keep binary"))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            texts = []
            for text, size, dropped, keep in zip(*(part.column(c).to_pylist() for c in ("text", "n_lines", "n_dropped", "keep"))):
                if dropped:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8), count=size)
                    lines = text.split("\n")
                    text = "\n".join([lines[k] for k in np.flatnonzero(bits)])
                texts.append(text or "")
            yield pa.record_batch([part.column("doc_id"), part.column("n_lines"), part.column("n_dropped"),
                                   pa.array(texts, pa.string())], names=["doc_id", "n_lines", "n_dropped", "kept"])


def keep_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the result of ``keep_bitmaps``: ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``, the text that stays.

    One row for each input row; lines keep their order and are joined by line feeds.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (_keyed(documents).join(bitmaps, ["document", "text_key"])
            .select("doc_id", "text", "n_lines", "n_dropped", "keep")
            .mapInArrow(_kept, f"doc_id {kind}, n_lines long, n_dropped long, kept string"))
