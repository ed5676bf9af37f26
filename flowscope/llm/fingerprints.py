"""Compact document fingerprints by one-permutation MinHash.

Every word shingle is hashed once.  The top bits of a hash choose its bin and
each bin keeps its minimum.  An empty bin takes the value of a random non-empty
bin, chosen by a hash of both bin numbers, so that equal sets fill alike and
each bin is an independent choice.  Of each value the low bits are stored; the
share of equal codes is corrected for those that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.storage import stored

BIN_BITS, CODE_BITS, SHINGLE_WORDS = 7, 4, 5
BINS = 1 << BIN_BITS
# Texts of one bucket of neighbouring ids are sorted together.
BUCKET_ROWS = 2000
#: Most bounds that are taken from the ids themselves.
BOUNDS = 500


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _code(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << CODE_BITS) - 1))


def _with_codes(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the codes of all bins; null for a text without words."""
    trimmed = F.btrim(F.lower(F.col(text)), F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed != "", F.transform(F.split(trimmed, r"[ \t-\r]+"), lambda w: F.xxhash64(w)))
    after = lambda i: [F.get("_words", i + k) for k in range(1, SHINGLE_WORDS)]
    hashes = F.slice(F.transform("_words", lambda w, i: F.xxhash64(w, *after(i))), F.lit(1),
                     F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.lit(1)))
    least = F.filter("_sorted", lambda v, i: (i == 0) | (_bin(v) != _bin(F.get("_sorted", i - 1))))
    # A bin's number above its code, so that sorting puts the codes in the order of the bins.
    own = F.transform("_least", lambda v: F.shiftleft(_bin(v), CODE_BITS).bitwiseOR(_code(v)))
    empty = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), F.transform("_least", _bin))
    lent = lambda b: _code(F.array_min(F.transform("_least", lambda v: F.xxhash64(b, _bin(v)).bitwiseAND(
        F.lit(-1 << CODE_BITS)).bitwiseOR(_code(v)))))
    filled = F.transform(empty, lambda b: F.shiftleft(b, CODE_BITS).bitwiseOR(lent(b)))
    return (df.withColumn("_words", words).withColumn("_sorted", F.sort_array(hashes)).withColumn("_least", least)
            .withColumn(name, F.transform(F.sort_array(F.concat(own, filled)), _code))
            .drop("_words", "_sorted", "_least"))


def packed(codes: Column) -> Column:
    """Codes as a hexadecimal string, one digit per bin; empty for a text without words."""
    return F.coalesce(F.array_join(F.transform(codes, F.hex), ""), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their codes, 0 to 1."""
    chance = 1 / (1 << CODE_BITS)
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x) / BINS
    return F.coalesce(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)),
                      (a.isNull() & b.isNull()).cast("double"))


def fingerprint(documents: DataFrame) -> DataFrame:
    """Add ``codes`` and ``fingerprint`` of the column ``text``; null texts count as empty.

    A text shorter than a shingle is one shingle.
    """
    return _with_codes(documents, "text", "codes").withColumn("fingerprint", packed(F.col("codes")))


def _bucketed(rows: DataFrame) -> DataFrame:
    """Add ``bucket``, a range of ids with about BUCKET_ROWS rows.

    Bounds that part the rows evenly come first, and the ids between two bounds are then cut into equal
    widths; so ids far from all others widen few buckets.  Rows without doc_id are dealt out by their first character.
    """
    low, high, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    buckets = n // BUCKET_ROWS + 1
    parts = min(buckets, BOUNDS)
    inner = rows.stat.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts) if parts > 1 else []
    bounds = sorted({low or 0, *(int(b) for b in inner if low < b <= high)}) + [(high or 0) + 1]
    each = -(-buckets // parts)
    known = F.array(*[F.lit(b).cast("long") for b in bounds])
    part = F.size(F.filter(known, lambda b: b <= F.col("doc_id")))
    width = F.greatest(F.ceil((F.get(known, part) - F.get(known, part - 1)) / each), F.lit(1))
    return rows.withColumn("bucket", F.coalesce(part * each + F.floor((F.col("doc_id") - F.get(known, part - 1)) / width),
                                                -1 - F.coalesce(F.ascii("text"), F.lit(0))).cast("long"))


def with_next(rows: DataFrame, prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``prepare(rows)`` and ``next``: ``text`` and ``codes`` of the row with the next smaller ``doc_id``.

    The row of the smallest doc_id is followed by that of the largest; rows
    without doc_id come last and equal ids follow the order of ``text``.
    Buckets of neighbouring ids are sorted apart, and one row of each bucket
    links it to the bucket before, so texts are shuffled once.
    """
    value = F.struct("text", "codes")
    order = Window.partitionBy("bucket").orderBy(F.desc_nulls_last("doc_id"), "text")
    rows = _bucketed(rows)
    firsts = (rows.groupBy("bucket").agg(F.max("doc_id").alias("doc_id")))
    by_bucket = Window.orderBy(F.desc("bucket"))
    # Written, so that its measured size decides how it meets the texts.
    follows = stored(firsts.select("doc_id", F.col("bucket").alias("first_bucket"), F.lag("bucket").over(by_bucket).alias("into"),
                            F.max("bucket").over(Window.partitionBy()).alias("top"), F.min("bucket").over(
                                Window.partitionBy()).alias("bottom")), "bucket-order")
    heads = (rows.join(follows.withColumnRenamed("doc_id", "first_id"),
                       (F.col("bucket") == F.col("first_bucket")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
             .groupBy(F.coalesce("into", "bottom").alias("into"))
             .agg(F.min("text").alias("text")))
    heads = prepare(heads).select("into", value.alias("head"))
    return (prepare(rows).withColumn("next", F.lead(value).over(order))
            .join(heads, F.col("bucket") == F.col("into"), "left")
            .withColumn("next", F.coalesce("next", "head")).drop("bucket", "into", "head"))


def edited_text_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, and that text with its second half taken from the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and
    the likeness of the text's fingerprint to that of its edited version
    (``near_edited``) and of the next document (``near_next``).
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(rows, lambda df: _with_codes(df, "text", "codes"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - half),
                      F.substring(F.col("next.text"), F.lit(1), half))
    return (_with_codes(paired.withColumn("edited", edited), "edited", "edited_codes")
            .select("doc_id", F.char_length("text").cast("long").alias("n_chars"),
                    F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    packed(F.col("codes")).alias("fingerprint"), packed(F.col("edited_codes")).alias("edited_fingerprint"),
                    likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
                    likeness(F.col("codes"), F.col("next.codes")).alias("near_next")))
