"""What writing an intermediate table leaves on disk, and how its rows reach Python."""

from __future__ import annotations

import os
import time

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from flowscope.llm import byte_bpe
from flowscope.llm.storage import stored


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(k).getName() for k in range(files.size())]
    return {name for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def test_a_stored_table_leaves_no_shuffle_behind(spark):
    before = shuffle_files(spark)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    assert stored(counts, "counts").count() == 100
    for _ in range(50):
        left = shuffle_files(spark) - before
        if len(left) <= 1:      # that of the count above
            break
        time.sleep(0.2)
    assert len({name.split("_")[1] for name in left}) <= 1


def test_long_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    rows = spark.range(0, 9_000, 1, 1).select(F.repeat(F.lit("long text "), 400).alias("text"))
    found = [r.size for r in stored(rows.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 9_000 * 4_000 and max(found) < 10_000_000
    assert spark.conf.get(key) == before


def test_tokenizing_runs_one_python_worker_per_core(spark):
    docs = spark.createDataFrame([(1, "Two words"), (2, None)], "doc_id long, text string")
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    assert tokens._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert [(r.doc_id, r.n_tokens, r.text) for r in tokens.orderBy("doc_id").collect()] == [(1, 2, "Two words"), (2, 0, "")]


def test_the_tokenizer_gets_small_batches_unless_the_user_set_a_size(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    ranks = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    before = spark.conf.get(key)
    try:
        spark.conf.unset(key)
        byte_bpe.encode(docs, ranks)
        assert int(spark.conf.get(key)) == 8 << 20
        spark.conf.set(key, str(20 << 20))
        byte_bpe.encode(docs, ranks)
        assert int(spark.conf.get(key)) == 20 << 20
    finally:
        spark.conf.set(key, before)
