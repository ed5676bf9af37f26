"""Publishing result tables on topics, each message once.

A topic is a folder of messages, or one of a message broker that Spark can write to.
Tables grow by batches, and each batch is published as a whole.  For a folder it is first
written beside the topic, with an offset for every message, and then moved into it in one
step, so readers see all of a batch or nothing.  A batch that is in the topic already is left alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.operators.ordinal import with_ordinal
from flowscope.streaming.store import Store, _fs, committed_batches

PARTITIONS = 3
#: Offsets of a batch begin at its number times this.
BATCH_OFFSETS = 1 << 40


def _numbered(messages: DataFrame, batch_id: int, partitions: int) -> DataFrame:
    """Messages with a partition, by key where there is one, and an offset that no other message has."""
    order = ["topic_partition", "msg_key", "msg_value"]
    dealt = messages.withColumn("topic_partition", F.pmod(F.hash(F.coalesce("msg_key", "msg_value")), F.lit(partitions)))
    return with_ordinal(dealt, order, "number").select(
        "topic_partition", (F.lit(batch_id * BATCH_OFFSETS) + F.col("number") - 1).alias("msg_offset"), "msg_key", "msg_value",
        F.current_timestamp().alias("broker_ts"))


def publish(store: Store, table: str, encode: Callable[[DataFrame], DataFrame], topic: str, fmt: str = "parquet",
            partitions: int = PARTITIONS, **options: str) -> list[int]:
    """Publish the batches of ``table`` that ``topic`` lacks; returns their numbers.

    ``encode`` turns rows into ``msg_key`` and ``msg_value``.  ``topic`` is a folder, or with ``fmt="kafka"`` a topic
    name, with the broker's settings in ``options``.  A broker gets a batch again if the job is stopped between
    sending it and noting that; the header ``batch`` then lets readers tell the copies.
    """
    spark, done = store.spark, topic if fmt != "kafka" else store.path(f"_published/{topic}")
    new = sorted(set(store.batches(table)) - set(committed_batches(spark, done)))
    for batch_id in new:
        rows = spark.read.parquet(f"{store.path(table)}/batch_id={batch_id}")
        target, staged = f"{done}/batch_id={batch_id}", store.path(f"_staged/{uuid.uuid4().hex}")
        messages = encode(rows)
        if fmt == "kafka":
            header = F.array(F.struct(F.lit("batch").alias("key"), F.lit(str(batch_id)).cast("binary").alias("value")))
            (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), header.alias("headers"))
             .write.format("kafka").option("topic", topic).option("includeHeaders", "true").options(**options).save())
            messages = messages.limit(0)
        _numbered(messages, batch_id, partitions).write.format("parquet" if fmt == "kafka" else fmt).save(staged)
        files, source = _fs(spark, staged)
        _, place = _fs(spark, target)
        files.mkdirs(place.getParent())
        if not files.rename(source, place):
            raise OSError(f"cannot move {staged} to {target}")
    return new
