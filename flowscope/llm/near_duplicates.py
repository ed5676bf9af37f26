"""Near-duplicate documents by MinHash, banding and connected components.

Each text becomes its set of distinct word shingles (A-Z read as a-z).  Many
universal hash functions keep their minimum over the set; documents that
agree on a band of minima meet in a bucket; the signatures of a pair and then
its full sets decide whether it is a link; links form components.

Large groups do not turn into all their pairs.  Exact copies are one
representative.  Each bucket first compares its members with its most central
one only: the one that meets most others over all buckets, which among edited
copies is the text they were made from.  What that leaves in different
components is searched once more: two sets at the threshold must share one of
their rarest shingles, and edited copies that differ from their original have
mostly rare ones of their own.  So a large group of loosely similar texts gives
few candidates, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.components import connected_components
from flowscope.llm.storage import stored
from flowscope.llm.word_hashes import hash_words, shingles, slices
from flowscope.llm.worker_memory import free

BANDS, BAND_ROWS = 32, 5
HASHES = BANDS * BAND_ROWS
# A pair at the link threshold agrees on 128 of 160 minima, give or take 5.
# Signatures more than five deviations below it are not compared in full.
SIGNATURE_SLACK = 0.16

_rng = np.random.Generator(np.random.PCG64(7))
FACTORS = _rng.integers(0, 1 << 32, size=(HASHES, 1), dtype=np.uint32) | np.uint32(1)
OFFSETS = _rng.integers(0, 1 << 32, size=(HASHES, 1), dtype=np.uint32)


def signature(items: np.ndarray) -> np.ndarray:
    """The minimum of a*x + b (mod 2**32) over the high halves x of ``items``, for each (a, b)."""
    low = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    items = (items >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(items), 512):
        values = FACTORS * items[at:at + 512]
        values += OFFSETS
        np.minimum(low, values.min(axis=1), out=low)
    return low


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free()
        for batch in batches:
            for part in slices(batch):
                words, first = hash_words(part.column("text"))
                counts, keys, signs = [], [], []
                for lo, hi in zip(first[:-1], first[1:]):
                    items = shingles(words[lo:hi], size)
                    counts.append(len(items))
                    keys.append(xxhash.xxh3_128_digest(items.tobytes()))
                    signs.append(signature(items).tobytes() if len(items) else None)
                yield pa.record_batch([part.column("doc_id"), pa.array(counts, pa.int64()),
                                       pa.array(keys, pa.binary()), pa.array(signs, pa.binary())],
                                      names=["doc_id", "n_shingles", "set_key", "signature"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free()
        for batch in batches:
            for part in slices(batch):
                words, first = hash_words(part.column("text"))
                sets = [shingles(words[lo:hi], size).tobytes() for lo, hi in zip(first[:-1], first[1:])]
                yield pa.record_batch([part.column("doc_id"),
                                       pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                                       pa.array(sets, pa.binary())], names=["doc_id", "set_key", "items"])
    return run


def _similar(percent: int):
    """Keep pairs whose signatures may belong to sets at the threshold."""
    least = int((percent / 100 - SIGNATURE_SLACK) * HASHES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint32)
                        .reshape(-1, HASHES) for c in ("sign_u", "sign_v"))
                yield batch.select(["u", "v"]).filter(pa.array((a == b).sum(axis=1) >= least))
    return run


def _linked(percent: int):
    """Keep pairs with 100 * |A and B| >= percent * |A or B|."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("items_u"), batch.column("items_v")):
                a, b = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))
    return run


def _full_sets(wanted: DataFrame, sets: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, items): all shingles of the representatives in ``wanted`` (column ``rep``)."""
    keys = sets.select("rep", "set_key").join(wanted, "rep")
    full = (docs.join(wanted, docs.doc_id == wanted.rep, "left_semi")
            .mapInArrow(_sets(size), "doc_id long, set_key binary, items binary"))
    return (full.join(keys, (full.doc_id == keys.rep) & (full.set_key == keys.set_key), "left_semi")
            .select("doc_id", "items").dropDuplicates(["doc_id"]))


def _single_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and shingle, with the number of shingles of the document."""
    for batch in batches:
        for doc_id, items in zip(batch.column("doc_id").to_pylist(), batch.column("items")):
            values = np.frombuffer(items.as_buffer(), dtype=np.int64)
            for at in range(0, len(values), 1 << 16):
                part = values[at:at + (1 << 16)]
                yield pa.record_batch([pa.array(np.full(len(part), doc_id)), pa.array(np.full(len(part), len(values))),
                                       pa.array(part)], names=["rep", "n", "item"])


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Of candidate pairs (u, v) of representatives, those that are links."""
    a = sets.select(F.col("rep").alias("u"), F.col("signature").alias("sign_u"))
    b = sets.select(F.col("rep").alias("v"), F.col("signature").alias("sign_v"))
    pairs = stored(pairs.distinct().join(a, "u").join(b, "v").select("u", "v", "sign_u", "sign_v")
                   .mapInArrow(_similar(percent), "u long, v long"), "similar-pairs")
    wanted = stored(pairs.select("u").union(pairs.select("v")).distinct().withColumnRenamed("u", "rep"),
                    "compared-documents")
    full = _full_sets(wanted, sets, docs, size)
    return stored(pairs.join(full.select(F.col("doc_id").alias("u"), F.col("items").alias("items_u")), "u")
                  .join(full.select(F.col("doc_id").alias("v"), F.col("items").alias("items_v")), "v")
                  .select("u", "v", "items_u", "items_v")
                  .mapInArrow(_linked(percent), "u long, v long"), "links")


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """Members of the buckets that hold several representatives: (bucket, rep, n, centre)."""
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("signature", i * (4 * BAND_ROWS) + 1, F.lit(4 * BAND_ROWS))))
    buckets = sets.select("rep", F.explode(band).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(buckets.join(stored(shared, "shared-buckets"), "bucket"), "bucket-members")
    met = members.groupBy("rep").agg(F.sum("n").alias("met"))
    centres = (members.join(met, "rep").groupBy("bucket")
               .agg(F.max(F.struct("met", -F.col("rep"))).getField("col2").alias("centre"))
               .select("bucket", (-F.col("centre")).alias("centre")))
    return stored(members.join(centres, "bucket"), "bucket-centres")


def _open_documents(members: DataFrame, components: DataFrame) -> DataFrame:
    """Documents with a bucket that still spans components: (rep, label, outside).

    Every pair left to compare has an end outside the largest component of
    their bucket; ``outside`` marks these ends.
    """
    # The central member has been compared with all others.
    labelled = (members.where("n > 2 and rep <> centre")
                .join(components, F.col("rep") == F.col("vertex"), "left")
                .select("bucket", "rep", F.coalesce("component", "rep").alias("label")))
    main = (labelled.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("main"),
                                   F.count(F.lit(1)).alias("labels"))
            .where("labels > 1").select("bucket", "main"))
    return stored(labelled.join(main, "bucket").groupBy("rep", "label")
                  .agg(F.max(F.col("label") != F.col("main")).alias("outside")), "open-documents")


def _open_pairs(open_documents: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs of open documents in different components that may be links.

    Shingles are ordered from rare to frequent.  From the first one that two
    sets share, both must still have as many left as a link needs in common;
    so only the rarest shingles of a set are joined.
    """
    items = stored(full.mapInArrow(_single_items, "rep long, n long, item long"), "open-shingles")
    shared = items.groupBy("item").agg(F.count(F.lit(1)).alias("found")).where("found > 1")
    # Shingles of one document only come first in the order and join nothing.
    known = items.join(shared, "item")
    order = Window.partitionBy("rep").orderBy(F.desc("found"), F.desc("item"))
    heads = stored(known.withColumn("left", F.row_number().over(order))
                   .where(F.col("left") * 100 >= F.col("n") * percent)
                   .join(open_documents, "rep").select("item", "rep", "n", "left", "label", "outside"), "rare-shingles")
    a, b = heads.alias("a"), heads.where("outside").alias("b")
    return (a.join(b, F.expr(f"""a.item = b.item and a.label <> b.label and (not a.outside or a.rep > b.rep)
                                 and least(a.left, b.left) * {100 + percent} >= (a.n + b.n) * {percent}"""))
            .select(F.greatest("a.rep", "b.rep").alias("u"), F.least("a.rep", "b.rep").alias("v")))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest doc_id reachable over links) and ``kept``.

    A text shorter than a shingle is one shingle.  Texts without words (or
    null) have no shingle and link with nothing.  Rows that share a doc_id
    are one document.  A row without doc_id joins the component of its exact
    copies; without such copies its component is null and it is kept.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(_sign(shingle_words), "doc_id long, n_shingles long, set_key binary, "
                                                          "signature binary"), "signatures")
    # Exact copies share one set; the rest of the search sees each set once.
    sets = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
                  .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")), "sets")
    members = _shared_buckets(sets)

    copies = (signed.where("n_shingles > 0 and doc_id is not null").join(sets.select("set_key", "rep"), "set_key")
              .where("doc_id <> rep").select(F.col("doc_id").alias("u"), F.col("rep").alias("v")))
    links = _confirmed(members.where("rep <> centre").select(F.greatest("rep", "centre").alias("u"),
                                                             F.least("rep", "centre").alias("v")),
                       sets, docs, shingle_words, percent)
    still_open = _open_documents(members, connected_components(links))
    full = _full_sets(still_open.select("rep"), sets, docs, shingle_words)
    more = _confirmed(_open_pairs(still_open, full, percent), sets, docs, shingle_words, percent)
    components = connected_components(links.union(more).union(copies))

    rows = (signed.drop("signature").join(sets.select("set_key", "rep"), "set_key", "left")
            .withColumn("own", F.coalesce("doc_id", "rep")))
    return (rows.join(components, rows.own == components.vertex, "left")
            .withColumn("component_id", F.coalesce("component", "own"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
                    .alias("kept")))
