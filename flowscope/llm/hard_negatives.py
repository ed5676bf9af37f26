"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Scores are exact integer inner products, found by table lookups.  The components of
an anchor are taken eight at a time, and the sums of all 256 subsets of each
eight are written down.  A vector is stored as bit planes: one byte holds one bit of
eight of its components.  Each byte then picks a subset sum, and the sums of a plane are
shifted by the weight of its bit and added up.

Anchors and vectors are packed into blocks.  Every block of anchors meets every block
of vectors, and from each meeting only the best few of every anchor are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.storage import stored

VECTORS_IN_BLOCK, ANCHORS_IN_BLOCK = 1 << 14, 256
# Scores computed at once; their tables and sums fit a processor's cache.
TILE, ANCHOR_TILE = 1024, 64
LARGEST = 1 << 23
VECTOR_BLOCK = "ids binary, labels binary, planes binary, n_planes int"
ANCHOR_BLOCK = "anchors binary, anchor_labels binary, anchor_values binary, positives array<binary>"


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes [bit, group of eight components, row] of the two's complement of ``values``; the last bit is the sign."""
    bits = max(int(np.abs(values).max(initial=0)).bit_length(), 1) + 1
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    planes = [np.packbits((values >> b) & 1, axis=1, bitorder="little").T for b in range(bits)]
    return np.ascontiguousarray(np.stack(planes).astype(np.uint8))


def subset_sums(anchors: np.ndarray, groups: int) -> np.ndarray:
    """Sums [group, subset, anchor] of every subset of each eight components; components beyond those given are 0."""
    size = min(anchors.shape[1], groups * 8)
    parts = np.zeros((len(anchors), groups * 8), dtype=np.int64)
    parts[:, :size] = anchors[:, :size]
    parts = parts.reshape(len(anchors), groups, 8)
    sums = np.zeros((groups, 256, len(anchors)), dtype=np.int64)
    for j in range(8):
        sums[:, 1 << j:2 << j] = sums[:, :1 << j] + parts[:, :, j].T[:, None]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products [row, anchor] of the anchors with the rows behind ``planes``."""
    bits, groups, rows = planes.shape
    out = np.zeros((rows, len(anchors)), dtype=np.int64)
    for a in range(0, len(anchors), ANCHOR_TILE):
        some = anchors[a:a + ANCHOR_TILE]
        largest = int(np.abs(some).sum(axis=1).max(initial=0)) << bits
        sums = subset_sums(some, groups).astype(np.int32 if largest < 1 << 31 else np.int64)
        for r in range(0, rows, TILE):
            total = np.zeros((len(planes[0, 0, r:r + TILE]), len(some)), dtype=sums.dtype)
            for b in range(bits):
                plane = np.zeros_like(total)
                for g in range(groups):
                    plane += sums[g][planes[b, g, r:r + TILE]]
                total += -(plane << b) if b == bits - 1 else plane << b
            out[r:r + TILE, a:a + ANCHOR_TILE] = total
    return out


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of a partition in blocks of up to ``size``, with their values as a matrix; short vectors end in zeros."""
    held, count = [], 0

    def block() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table.column("values").combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        values = np.zeros((len(lengths), lengths.max(initial=0)), dtype=np.int64)
        values[np.arange(values.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
        return table, values

    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            if count + part.num_rows > size:
                yield block()
                held, count = [], 0
            held.append(part)
            count += part.num_rows
    if count:
        yield block()


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, values in _packed(batches, VECTORS_IN_BLOCK):
        ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
        order = np.lexsort((ids, labels))
        planes = bit_planes(values[order])
        yield pa.record_batch([pa.array([x], kind) for x, kind in (
            (ids[order].tobytes(), pa.binary()), (labels[order].tobytes(), pa.binary()), (planes.tobytes(), pa.binary()),
            (len(planes), pa.int32()))], names=["ids", "labels", "planes", "n_planes"])


def _pack_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, values in _packed(batches, ANCHORS_IN_BLOCK):
        yield pa.record_batch([
            pa.array([table.column("vec_id").to_numpy().tobytes()], pa.binary()),
            pa.array([table.column("label").to_numpy().tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary()),
            pa.array([[np.array(p, dtype=np.int64).tobytes() for p in table.column("positives").to_pylist()]],
                     pa.list_(pa.binary()))], names=["anchors", "anchor_labels", "anchor_values", "positives"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, labels, anchors, own = (np.frombuffer(row[c], dtype=np.int64)
                                         for c in ("ids", "labels", "anchors", "anchor_labels"))
            planes = np.frombuffer(row["planes"], dtype=np.uint8).reshape(row["n_planes"], -1, len(ids))
            values = np.frombuffer(row["anchor_values"], dtype=np.int64).reshape(len(anchors), -1)
            yield ids, labels, planes, anchors, own, values, row["positives"]


def _best_positives(count: int):
    """The best ``count`` vectors of each anchor's own label in each meeting."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, planes, anchors, own, values, _ in _meetings(batches):
            found = []
            for label in np.unique(own):
                lo, hi = np.searchsorted(labels, (label, label + 1))
                asked = np.flatnonzero(own == label)
                for a, column in zip(asked, scores(values[asked], planes[:, :, lo:hi]).T):
                    order = np.argsort(-column, kind="stable")[:count + 1]
                    order = order[ids[lo:hi][order] != anchors[a]][:count]
                    found.append((np.full(len(order), anchors[a]), ids[lo:hi][order], column[order]))
            yield pa.record_batch([np.concatenate(c) for c in zip(*found)], names=["anchor_id", "positive_id", "score"])
    return run


def _best_negatives(count: int, low: int, high: int):
    """For each positive, the best ``count`` vectors of other labels in each meeting, within the allowed share of its score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, planes, anchors, own, values, positives in _meetings(batches):
            found = [(np.zeros(0, dtype=np.int64),) * 5]
            for anchor, label, packed, column in zip(anchors, own, positives, scores(values, planes).T):
                pairs = np.frombuffer(packed, dtype=np.int64).reshape(-1, 2)
                least, most = -(-low * pairs[:, 1] // 100), high * pairs[:, 1] // 100
                some = np.flatnonzero((column >= least.min()) & (column <= most.max()) & (labels != label))
                some = some[np.lexsort((ids[some], -column[some]))]
                falling = -column[some]
                for (positive, score), start, end in zip(pairs, np.searchsorted(falling, -most),
                                                         np.searchsorted(falling, -least, "right")):
                    best = some[start:min(end, start + count)]
                    found.append((np.full(len(best), anchor), np.full(len(best), positive), ids[best],
                                  np.full(len(best), score), column[best]))
            yield pa.record_batch([np.concatenate(c) for c in zip(*found)], names=[
                "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return run


def _ranked(rows: DataFrame, keys: list[str], score: str, vector: str, count: int) -> DataFrame:
    """The first ``count`` rows of each key; Spark drops later ones before it shuffles."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vector)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def usable(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and whole-number ``values``, the components times ``scale``, rounded down."""
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST)
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (vectors.where("vec_id is not null and label is not null and embedding is not null")
            .where(~F.exists("embedding", lambda x: ~component(x)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    quantised.alias("values"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "values")).alias("row"))
            .select("vec_id", "row.label", "row.values"))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100) -> DataFrame:
    """Mine hard negatives for the vectors that ``anchors`` (a condition on ``vec_id`` or ``label``) selects.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Components are multiplied by 256 and rounded
    down.  An anchor's positives are the ``positives`` vectors of its label with the highest
    inner product, itself left out; the smaller ``vec_id`` wins a tie.  For each positive the result has the
    ``negatives`` best vectors of other labels that score between ``low`` and ``high`` per cent of it:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null or a component that is null, not finite or 32,768 and more in size take no part.
    An id that repeats counts once, with its smallest label and vector.  Shorter vectors are filled up with zeros.
    """
    rows = stored(usable(vectors), "quantised-vectors")
    blocks = stored(rows.mapInArrow(_pack_vectors, VECTOR_BLOCK), "vector-blocks")
    chosen = rows.where(anchors)
    none = F.array().cast("array<array<long>>").alias("positives")

    def meetings(anchors_left: DataFrame) -> DataFrame:
        """A fixed set of queries against all vectors, block by block."""
        return blocks.crossJoin(stored(anchors_left.mapInArrow(_pack_anchors, ANCHOR_BLOCK), "anchor-blocks"))

    near = stored(_ranked(meetings(chosen.select("*", none)).mapInArrow(
        _best_positives(positives), "anchor_id long, positive_id long, score long"),
        ["anchor_id"], "score", "positive_id", positives), "positives")
    pairs = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.array("positive_id", "score")).alias("positives"))
    found = meetings(chosen.join(pairs, "vec_id").select("vec_id", "label", "values", "positives")).mapInArrow(
        _best_negatives(negatives, low, high),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (_ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
