"""Cleans a corpus step by step: each stage works on what the one before it kept.

Toxic documents go, one document of each group of near duplicates stays,
documents with benchmark items go, secrets are masked, and what is left is
encoded as token ids.  All stages but the last return the columns of
``documents``; the last adds ``ids`` and the decoded text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm import byte_bpe, decontamination, near_duplicates, secret_scan, toxicity
from flowscope.llm.storage import stored
from flowscope.sources.tables import load

ROW = "_row_number"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the classifier chain, trained on the labelled ones, finds toxic.

    Without labels nothing is known to be toxic, and all documents stay.
    """
    chain = toxicity.train_on_labels(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels"))
    return toxicity.score(docs, chain).where(
        F.col("p_toxic").isNull() | (F.col("p_toxic") < toxicity.THRESHOLD)).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row with a number of its own, as ids may be null or repeated; stored, so that it stays the same."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; rows without words are one group if they share an id."""
    rows = _numbered(docs)
    found = stored(near_duplicates.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
                   .withColumnRenamed("doc_id", ROW), "duplicate-groups")
    copies = found.where("not kept").select(ROW, F.col("component_id").alias("component"))
    members = copies.unionByName(copies.select(F.col("component").alias(ROW), "component").distinct())
    wordless = found.where("n_shingles = 0").select(ROW, F.lit(None).cast("long").alias("component"))
    grouped = stored(members.unionByName(wordless).join(rows.select(ROW, "doc_id"), ROW)
                     .where("component is not null or doc_id is not null"), "duplicate-members")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    first = (grouped.groupBy("component", F.when(F.col("component").isNull(), F.col("doc_id")).alias("shared_id"))
             .agg(best.alias("best")).select(F.col(f"best.{ROW}").alias(ROW)))
    # As a table its size is known, so that a short list of rows does not make Spark shuffle the texts.
    gone = stored(grouped.select(ROW).join(first, ROW, "left_anti"), "removed-copies")
    return rows.join(gone, ROW, "left_anti").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain an item of the benchmark."""
    rows = _numbered(docs)
    leaks = stored(decontamination.contained_items(rows.select(F.col(ROW).alias("doc_id"), "text"),
                                                   load(spark, sf_dir, "benchmark"))
                   .select(F.col("doc_id").alias(ROW)).distinct(), "leaked-documents")
    return rows.join(leaks, ROW, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by their kind; ``n_chars`` follows the new text."""
    return (secret_scan.redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    ranks = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # As a table between them, so that each core has one Python worker at a time instead of two.
    encoded = stored(byte_bpe.encode(docs, ranks), "token-ids")
    decoded = byte_bpe.decode(encoded, ranks)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
