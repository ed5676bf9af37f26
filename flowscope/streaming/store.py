"""Result tables that streaming jobs write once per micro-batch.

Every micro-batch writes its rows to ``<root>/<table>/batch_id=<n>`` with an
overwrite of exactly that folder.  A batch that runs again after a failure
(same id, same input, restored state) rewrites the same folder, so each
table is exactly-once without a transactional sink.  Readers see the union
of all committed batches.

A reset does not delete anything: it moves the store to a new generation
(a new folder under ``root``, named in ``<root>/CURRENT``), so tables read
empty and streams start from a new checkpoint.
"""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a completed write under ``path`` (folder names, not data)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
                status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


class Store:
    """The current generation of result tables and checkpoints under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.generation = self._current() or self._start()

    def _current(self) -> str | None:
        pointer = f"{self.root}/{POINTER}"
        if not exists(self.spark, pointer):
            return None
        rows = self.spark.read.text(pointer).collect()
        return rows[0][0] if rows else None

    def _start(self) -> str:
        generation = f"gen-{uuid.uuid4().hex[:12]}"
        self._point_to(generation)
        return generation

    def _point_to(self, generation: str) -> None:
        (self.spark.createDataFrame([(generation,)], "value string").coalesce(1)
         .write.mode("overwrite").text(f"{self.root}/{POINTER}"))

    def reset(self) -> "Store":
        """Empty every table and checkpoint by starting a new generation."""
        self.generation = self._start()
        return self

    def successor(self) -> "Store":
        """A new, empty generation beside this one.  Readers see it once it is put in place with :meth:`replace`."""
        new = copy.copy(self)
        new.generation = f"gen-{uuid.uuid4().hex[:12]}"
        return new

    def replace(self) -> "Store":
        """Make this generation the one that stores opened from now on read."""
        self._point_to(self.generation)
        return self

    def path(self, name: str) -> str:
        return f"{self.root}/{self.generation}/{name}"

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")

    def write_batch(self, df: DataFrame, name: str, batch_id: int, partition_by: str | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.path(name)}/batch_id={int(batch_id)}")

    def batches(self, name: str) -> list[int]:
        return committed_batches(self.spark, self.path(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """All committed batches of table ``name`` (with their ``batch_id``).

        With a ``schema`` a table without batches, or with empty ones only, is empty.
        """
        ids = self.batches(name)
        if not ids:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed batch")
            return self.spark.createDataFrame([], schema + ", batch_id int")
        paths = [f"{self.path(name)}/batch_id={i}" for i in ids]
        reader = self.spark.read.option("basePath", self.path(name))
        return (reader.schema(schema + ", batch_id int") if schema else reader).parquet(*paths)

    def snapshot(self, name: str, before: int, schema: str) -> DataFrame:
        """Table ``name`` as written by the latest batch before ``before``; empty if there is none."""
        earlier = [b for b in self.batches(name) if b < before]
        if not earlier:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/batch_id={earlier[-1]}")

    def latest_per_key(self, name: str, key: list[str], schema: str | None = None) -> DataFrame:
        """Rows of table ``name`` as of the latest batch that wrote each key."""
        df = self.read(name, schema)
        cols = [c for c in df.columns if c not in key and c != "batch_id"]
        latest = df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
        return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])
