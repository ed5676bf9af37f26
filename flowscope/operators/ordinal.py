"""Global row numbers without funnelling the table through one task.

The table is range-partitioned and sorted on the order columns, tagged with
its partition and position, and materialised with a reliable checkpoint (so
the range bounds cannot change between the two passes).  Per-partition row
counts, one row per partition, give each partition its starting offset; that
small table is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.session import checkpoint_root


def with_ordinal(df: DataFrame, order_by: Sequence[Column | str], name: str = "ordinal",
                 partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... following ``order_by`` over the whole table.

    ``order_by`` must be a total order (end it with a unique key) for the
    numbering to be repeatable.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per partition: a proven size bound for the broadcast.
    out = tagged.join(F.broadcast(offsets), "_pid")
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (out.withColumn(name, F.col("_offset") + position + 1)
            .drop("_pid", "_mid", "_offset"))
