"""First-crossing alerts from small counters per host and hour.

Every micro-batch of predictions adds its counts per host and hour to ``alert_counts``.
Counts add up in any order, so a late prediction changes one hour and the totals after it.
From them alone it shows in which hours a host may have crossed the threshold: those with a
botnet prediction that reach it even if all of them came first.  Only predictions of such
hours are read again, and only from the earliest hour on that got new ones since the last
look.  The work follows what is new, not how long a host has been watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.operators import hosts
from flowscope.operators.prefix import running_aggregates
from flowscope.session import checkpoint_root
from flowscope.streaming.store import Store

PREDICTION_FIELDS = ["timestamp", "src_ip", "flow_id", "topic_partition", "msg_offset", "prediction"]
PREDICTION_SCHEMA = ("timestamp timestamp, src_ip string, flow_id string, topic_partition int, msg_offset long, "
                     "prediction string, hour long, day long")
COUNT_SCHEMA = "src_ip string, hour long, flows long, botnet long"
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def store_predictions(store: Store, predictions: DataFrame, batch_id: int) -> None:
    """Keep one micro-batch: its predictions by day, and its counts per host and hour."""
    hour = hosts.time_bucket(F.col("timestamp"), HOUR_US)
    store.write_batch(predictions.select(*PREDICTION_FIELDS, hour.alias("hour"), F.floor(hour / 24).alias("day")),
                      "alert_predictions", batch_id, partition_by="day")
    kept = store.snapshot("alert_predictions", batch_id + 1, PREDICTION_SCHEMA)
    store.write_batch(kept.groupBy("src_ip", "hour").agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col("prediction") == hosts.BOTNET).alias("botnet")),
        "alert_counts", batch_id)


def hours_to_read(counts: DataFrame, alerted: DataFrame, done: int, threshold_percent: float) -> DataFrame:
    """Hours in which hosts without an alert may have crossed since batch ``done``, with the totals before them."""
    changed = (counts.where(F.col("batch_id") > done).groupBy("src_ip").agg(F.min("hour").alias("first_changed"))
               .join(alerted.select("src_ip"), "src_ip", "left_anti"))
    hours = counts.join(changed, "src_ip").groupBy("src_ip", "hour", "first_changed").agg(
        F.sum("flows").alias("flows"), F.sum("botnet").alias("botnet"))
    before = Window.partitionBy("src_ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    totals = hours.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("flows", "botnet")])
    # The share is greatest if the hour's botnet predictions all come first.
    best = (F.col("botnet_before") + F.col("botnet")) * 100.0 / (F.col("flows_before") + F.col("botnet"))
    return totals.where((F.col("hour") >= F.col("first_changed")) & (F.col("botnet") > 0)).where(
        best >= threshold_percent).select("src_ip", "hour", "flows_before", "botnet_before")


def new_alerts(store: Store, alerted: DataFrame, done: int, threshold_percent: float) -> DataFrame:
    """Alerts of hosts that crossed the threshold by predictions stored after batch ``done``."""
    checkpoint_root(store.spark)
    hours = hours_to_read(store.read("alert_counts", COUNT_SCHEMA), alerted, done, threshold_percent).checkpoint(eager=True)
    # One number a day, so that only these days' files are opened.
    days = [r.day for r in hours.select(F.floor(F.col("hour") / 24).alias("day")).distinct().collect()]
    rows = store.read("alert_predictions", PREDICTION_SCHEMA).where(F.col("day").isin(days)).join(hours, ["src_ip", "hour"])
    within = running_aggregates(
        rows, ["src_ip", "hour"], [F.col(c).asc_nulls_first() for c in hosts.PREDICTION_ORDER],
        hosts.time_bucket(F.col("timestamp"), MINUTE_US), materialize=True,
        sums={"nth": F.lit(1).cast("long"), "botnet": (F.col("prediction") == hosts.BOTNET).cast("long")})
    share = (F.col("botnet_before") + F.col("botnet")) * 100.0 / (F.col("flows_before") + F.col("nth"))
    return hosts.first_crossings(within.withColumn("botnet_percentage", share), threshold_percent)
