"""Corpus jobs: each takes a session and a folder of tables and runs one operator on a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm import (byte_bpe, decontamination, fingerprints, language_model, licenses, line_duplicates,
                           near_duplicates, repeated_passages, secret_scan, toxicity)
from flowscope.sources.tables import load


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their two-word shingles."""
    return near_duplicates.near_duplicates(load(spark, data_dir, "documents"), shingle_words=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, so that test items stay out of training data."""
    return decontamination.contained_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document under a model of four fifths of them; a fifth is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = load(spark, data_dir, "documents")
    scored = language_model.score(docs, language_model.train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary and decode it again.

    ``vocabulary`` is a rank file; it defaults to ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR.
    """
    ranks = byte_bpe.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"],
                                                                "byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(load(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passwords, keys and tokens in every document."""
    base = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.find_secrets(load(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secret_scan.span_list(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"))


def edited_text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them."""
    return fingerprints.edited_text_fingerprints(load(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which documents carry a licence notice, and of which licence."""
    return licenses.find_licenses(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for low quality and toxicity, with models trained on the labelled ones."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.train_on_labels(docs, load(spark, data_dir, "labels")))
    return scored.select("doc_id", (F.col("p_toxic") >= toxicity.THRESHOLD).alias("toxic"), "p_toxic", "p_low_quality")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 200 bytes or more that occur more than once in the documents."""
    return repeated_passages.remove_repeated(load(spark, data_dir, "documents")).drop("kept")


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines that five or more documents share from all of them but the one with the largest id."""
    docs = load(spark, data_dir, "documents")
    kept = line_duplicates.keep_lines(docs, line_duplicates.keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
