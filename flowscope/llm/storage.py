"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowscope.session import work_folder

# Python workers get long rows in small batches, which the executor and the worker each hold several times.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SPARK_DEFAULT_BATCH_BYTES = "67108864b"
SMALL_BATCH_BYTES = str(8 << 20)
# While a table is written, the shuffles before it are also deleted at its end, as later steps read the table.
WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", BATCH_BYTES: SMALL_BATCH_BYTES}


def tune_batches(spark: SparkSession) -> None:
    """Small batches also for results that the caller writes, unless the user has set a size."""
    if spark.conf.get(BATCH_BYTES) == SPARK_DEFAULT_BATCH_BYTES:
        spark.conf.set(BATCH_BYTES, SMALL_BATCH_BYTES)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    This cuts lineage so that a lost executor costs no recomputation, and it
    gives the optimiser the measured size for its choice of joins.
    """
    return _written(df, f"{work_folder(df.sparkSession, label)}/table")


@contextmanager
def stored_meanwhile(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """As ``stored``, for a table that only the ``with`` block reads; it is deleted at its end."""
    folder = work_folder(df.sparkSession, label)
    yield _written(df, f"{folder}/table")
    made = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    made.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(made, True)


@contextmanager
def _write_settings(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in WRITE_SETTINGS}
    try:
        for key, value in WRITE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _written(df: DataFrame, path: str) -> DataFrame:
    with _write_settings(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
