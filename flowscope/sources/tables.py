"""Loading the input tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.  Reads
are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured frames; decoding them benefits from the session's code-generation limit."""
    from flowscope.session import tune_session
    tune_session(spark)
    return load(spark, data_dir, "capture_frames")


def prediction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "prediction_messages")


def flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flow_messages")


def flow_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flow_csv_rows")
