"""Session construction and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or write intermediate
tables put them under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own (tests, notebooks on a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


# Frame decoding is one wide projection; a generated method above the JVM's
# JIT limit (8000 bytes of bytecode) would run interpreted, so such stages
# fall back to per-operator code generation instead.
HUGE_METHOD_LIMIT = "8000"
SPARK_DEFAULT_HUGE_METHOD_LIMIT = "65535"


def tune_session(spark: SparkSession) -> None:
    """Apply the code-generation limit unless the user has set one."""
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, SPARK_DEFAULT_HUGE_METHOD_LIMIT) == SPARK_DEFAULT_HUGE_METHOD_LIMIT:
        spark.conf.set(key, HUGE_METHOD_LIMIT)


def build_session(app_name: str = "flowscope", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Times are UTC throughout, adaptive execution re-plans joins and
    coalesces partitions at run time, and skewed joins are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.hugeMethodLimit": HUGE_METHOD_LIMIT,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  A local-mode session without one gets a new private folder;
    a cluster session without one is an error, because a machine-local
    folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="flowscope-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/flowscope/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on executors can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path
