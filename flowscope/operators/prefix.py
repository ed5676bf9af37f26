"""Exact running aggregates that stay parallel for hot partitions.

A running total over one huge partition (one host, one capture, one set)
would otherwise put the whole partition into a single window task.  Here
rows are first cut into ordered buckets (a time or position range that is
monotone in the sort order): each (partition, bucket) pair is its own window
partition, and a small second window over per-bucket totals supplies the
offset of everything in earlier buckets.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.session import checkpoint_root


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, "inner")
    return joined.drop(*[right[c] for c in cols])


def running_aggregates(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str],
                       bucket: Column, sums: dict[str, Column] | None = None,
                       maxes: dict[str, Column] | None = None,
                       materialize: bool = False) -> DataFrame:
    """Add cumulative columns over ``order_by`` within ``partition_by``.

    ``sums`` maps an output name to the value whose running sum it holds
    (the current row included); ``maxes`` likewise for running maxima.
    ``bucket`` must never decrease along ``order_by`` inside a partition.
    With ``materialize`` the input is read once through a checkpoint; leave
    it off when re-reading the input is cheap (plain Parquet columns).
    """
    sums = sums or {}
    maxes = maxes or {}
    partition_by = list(partition_by)
    d = df.withColumn("_bucket", bucket)
    for name, value in {**sums, **maxes}.items():
        d = d.withColumn(f"_v_{name}", value)
    if materialize:
        # The per-bucket windows and the bucket totals both read these rows;
        # one reliable checkpoint of the exchange keeps an expensive input
        # (parsed messages, say) from being rebuilt once per branch.
        checkpoint_root(df.sparkSession)
        d = d.repartition(*partition_by, "_bucket").checkpoint(eager=True)
    inner = (Window.partitionBy(*partition_by, "_bucket").orderBy(*order_by)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in sums:
        d = d.withColumn(f"_in_{name}", F.sum(f"_v_{name}").over(inner))
    for name in maxes:
        d = d.withColumn(f"_in_{name}", F.max(f"_v_{name}").over(inner))

    totals = d.groupBy(*partition_by, "_bucket").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums],
        *[F.max(f"_v_{n}").alias(f"_t_{n}") for n in maxes])
    before = (Window.partitionBy(*partition_by).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *partition_by, "_bucket",
        *[F.sum(f"_t_{n}").over(before).alias(f"_o_{n}") for n in sums],
        *[F.max(f"_t_{n}").over(before).alias(f"_o_{n}") for n in maxes])

    out = _join_on(d, offsets, partition_by + ["_bucket"])
    for name in sums:
        out = out.withColumn(name, F.coalesce(F.col(f"_o_{name}"), F.lit(0)) + F.col(f"_in_{name}"))
    for name in maxes:
        out = out.withColumn(name, F.greatest(F.col(f"_o_{name}"), F.col(f"_in_{name}")))
    helper = [c for c in out.columns if c.startswith(("_v_", "_in_", "_o_"))] + ["_bucket"]
    return out.drop(*helper)
