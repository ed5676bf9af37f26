"""Removal of long byte strings that occur more than once in a corpus.

Two equal strings of ``length`` bytes have the same smallest hash among their
inner strings of half that length.  Neighbouring strings that share this hash
form a stretch, so a text has a few stretches per hundred bytes.  A stretch
that occurs twice repeats with all its strings.  Single strings are compared
only where different stretches share a smallest hash, which is at the ends of
repeated passages.  Every count is a grouped sum, so a passage that a third of
all documents share is added up before it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.storage import stored, stored_meanwhile
from flowscope.llm.word_hashes import prefix_hashes, slices, span_hashes, text_buffer

TOGETHER = 1 << 16
TEXT_STEP = 0x1E3779B97F4A7C15     # tells equal hashes of neighbouring texts apart


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, from running minima of fixed blocks."""
    n = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(np.int64).max)).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def _among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the hashes ``values`` are in ``wanted``; a look at their low bits rules most others out."""
    mask = (1 << (8 * len(wanted) + 1).bit_length()) - 1
    table = np.zeros(mask + 1, dtype=bool)
    table[wanted & mask] = True
    found = table[values & mask]
    at = np.flatnonzero(found)
    found[at] = np.isin(values[at], wanted)
    return found


class Stretches:
    """The strings of neighbouring texts, in stretches of starts that share their smallest inner hash.

    Text k is ``data[bounds[k]:bounds[k + 1]]``; strings that cross a bound are
    left out.  ``least`` is the smallest hash; ``whole`` is the hash of all
    bytes that the strings of the stretch cover.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int):
        # Zeros at the end make room for a string; they lie behind the last bound.
        data = np.append(data, np.zeros(length, dtype=np.uint8))
        self.length, self.bounds, self.prefix = length, bounds, prefix_hashes(data)
        half = length // 2
        start = np.arange(len(data) - half + 1)
        self.inner = span_hashes(self.prefix, start, start + half).view(np.int64)
        least = _sliding_min(self.inner, length - half + 1)
        crossing = np.zeros(len(least) + 1, dtype=np.int64)
        too_late = np.maximum(bounds[1:] - length + 1, 0)
        np.add.at(crossing, too_late, 1)
        np.add.at(crossing, bounds[1:], -1)
        begins = np.append(True, least[1:] != least[:-1])
        begins[bounds] = begins[too_late] = True
        first = np.flatnonzero(begins)
        end = np.append(first[1:], len(least))
        inside = (np.cumsum(crossing)[first] == 0) & (first < bounds[-1])
        self.first, self.end = first[inside], end[inside]
        self.least = least[self.first]
        self.whole = span_hashes(self.prefix, self.first, self.end - 1 + length).view(np.int64)

    def places(self) -> np.ndarray:
        """How often the texts have each stretch's smallest hash."""
        values, counts = np.unique(self.inner[_among(self.inner, self.least)], return_counts=True)
        return counts[np.searchsorted(values, self.least)]

    def starts(self, chosen: np.ndarray) -> np.ndarray:
        """All starts of the chosen stretches."""
        edge = np.zeros(len(self.prefix), dtype=np.int64)
        edge[self.first[chosen]] += 1
        edge[self.end[chosen]] -= 1
        return np.flatnonzero(np.cumsum(edge))

    def strings(self, start: np.ndarray) -> np.ndarray:
        """Hashes of the full strings at these starts."""
        return span_hashes(self.prefix, start, start + self.length).view(np.int64)

    def text_of(self, start: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, start, "right") - 1


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows whose texts have about ``TOGETHER`` bytes (or one longer text), their bytes and bounds."""
    for part in slices(batch):
        data, bounds = text_buffer(part.column("text"))
        lo = 0
        while lo < part.num_rows:
            hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + TOGETHER, "right")) - 1)
            yield part.slice(lo, hi - lo), data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo]
            lo = hi


def _hashes(column: pa.Array) -> np.ndarray:
    """The hashes that any of the texts lists."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in _texts(batch):
                texts = Stretches(data, bounds, length)
                rows = part.column("row").to_numpy()[texts.text_of(texts.first)]
                yield pa.record_batch([rows, texts.least, texts.whole, texts.places()],
                                      names=["row", "least", "whole", "places"])
    return run


def _strings(length: int):
    """Count the strings of the stretches in ``once``; those in ``often`` are known to repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in _texts(batch):
                texts = Stretches(data, bounds, length)
                start, known = (texts.starts(_among(texts.whole, _hashes(part.column(c)))) for c in ("once", "often"))
                once, text = texts.strings(start), texts.text_of(start)
                # Equal strings of one text are one row.
                _, at, n = np.unique(once + text * TEXT_STEP, return_index=True, return_counts=True)
                yield pa.record_batch([part.column("row").to_numpy()[text[at]], once[at], n],
                                      names=["row", "hash", "n"])
                often = np.unique(texts.strings(known))
                yield pa.record_batch([pa.nulls(len(often), pa.int64()), often, np.full(len(often), 2)],
                                      names=["row", "hash", "n"])
    return run


def _covered(data: np.ndarray, bounds: np.ndarray, again: np.ndarray, length: int) -> np.ndarray:
    """Which bytes lie in a repeated string; ``again`` has hashes of stretches and of strings."""
    edge = np.zeros(len(data) + 1, dtype=np.int64)
    if len(again):
        texts = Stretches(data, bounds, length)
        whole = _among(texts.whole, again)
        start = texts.starts(~whole)
        start = np.append(texts.starts(whole), start[_among(texts.strings(start), again)])
        edge[start] += 1
        edge[start + length] -= 1
    return np.cumsum(edge)[:-1] > 0


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("hashes").is_valid()
            for some in (batch.filter(listed), batch.filter(pc.invert(listed))):
                for part, data, bounds in _texts(some):
                    covered = _covered(data, bounds, _hashes(part.column("hashes")), length)
                    gone = [covered[lo:hi] for lo, hi in zip(bounds, bounds[1:])]
                    left = [data[lo:hi][~g].tobytes() for lo, hi, g in zip(bounds, bounds[1:], gone)]
                    size = np.diff(bounds)
                    yield pa.record_batch(
                        [part.column("doc_id"), size, size - np.array([len(x) for x in left]),
                         pa.array([int(np.count_nonzero(g[1:] > g[:-1]) + g[:1].sum()) for g in gone], pa.int64()),
                         pa.array([hashlib.sha256(x).hexdigest() for x in left]), pa.array(left, pa.binary())],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return run


def remove_repeated(documents: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are taken as UTF-8 bytes (null: empty); a string may repeat in its own
    text and overlap itself, but never runs from one text into another.  All
    strings are judged on the input.  Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches),
    ``kept_sha256`` and ``kept``, the bytes that stay.
    """
    docs = documents.selectExpr("cast(doc_id as long) as doc_id", "text", "xxhash64(doc_id, text) as row")
    stretches = docs.select("row", "text").mapInArrow(
        _stretches(length), "row long, least long, whole long, places long")
    with stored_meanwhile(stretches, "stretches") as found:
        # Equal strings lie in stretches with the same smallest hash, at different places.
        meeting = (found.groupBy("least")
                   .agg(F.sum("places").alias("places"),
                        ((F.min("whole") != F.max("whole")) | (F.count(F.lit(1)) == 1)).alias("differ"))
                   .where("places > 1").select("least", "differ"))
        shared = stored(found.join(meeting, "least").select("row", "whole", "differ"), "shared-stretches")
    wholes = stored(shared.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row"),
                                                F.first("differ").alias("differ")), "distinct-stretches")
    # Where stretches differ, their strings are compared, each stretch in one text that has it.
    compared = (wholes.where("differ").groupBy("row")
                .agg(F.collect_list(F.when(F.col("n") == 1, F.col("whole"))).alias("once"),
                     F.collect_list(F.when(F.col("n") > 1, F.col("whole"))).alias("often")))
    strings = stored(docs.join(compared, "row").select("row", "text", "once", "often")
                     .mapInArrow(_strings(length), "row long, hash long, n long"), "compared-strings")
    again = (strings.groupBy("hash").agg(F.sum("n").alias("n"), F.count("row").alias("rows"))
             .where("n > 1 and rows > 0").select("hash"))
    repeated = (strings.where("row is not null").join(again, "hash", "left_semi").select("row", "hash")
                .union(shared.join(wholes.where("n > 1").select("whole"), "whole", "left_semi").select("row", "whole"))
                .groupBy("row").agg(F.collect_list("hash").alias("hashes")))
    return (docs.join(repeated, "row", "left").select("doc_id", "text", "hashes")
            .mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                      "kept binary"))
