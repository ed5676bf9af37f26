"""Dashboard and report queries over predictions, hosts, alerts and samples.

Each is a small aggregate or a top-k.  Top-k queries sort with a unique
final key so ties resolve the same way every run; Spark plans
``orderBy(...).limit(k)`` as a per-partition top-k followed by a merge of
k rows per partition, so no full sort happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.numeric import percent
from flowscope.operators.hosts import BOTNET

FIVE_TUPLE = ["src_ip", "dst_ip", "sport", "dport", "protocol"]


def _ranked(df: DataFrame, order: list[Column], limit: int, name: str = "rank") -> DataFrame:
    """Top ``limit`` rows by ``order`` with a 1-based rank (numbered after the limit)."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def flow_summary(predictions: DataFrame) -> DataFrame:
    """One row: flows, benign and botnet flows and their percentages; zeros when empty."""
    agg = predictions.agg(F.count(F.lit(1)).alias("total_flows"),
                          F.count_if(F.col("prediction") == BOTNET).alias("botnet_flows"))
    total = F.col("total_flows")
    benign = total - F.col("botnet_flows")
    return agg.select("total_flows", benign.alias("benign_flows"), "botnet_flows",
                      percent(benign, total).alias("benign_percentage"),
                      percent(F.col("botnet_flows"), total).alias("botnet_percentage"))


def host_summary(hosts: DataFrame) -> DataFrame:
    """One row: number of hosts and of ``Botnet`` hosts."""
    return hosts.agg(F.count(F.lit(1)).alias("total_hosts"),
                     F.count_if(F.col("status") == BOTNET).alias("botnet_hosts"))


def alert_count(alerts: DataFrame) -> DataFrame:
    """Stored alerts never expire: every row counts."""
    return alerts.agg(F.count(F.lit(1)).alias("active_alerts"))


def dashboard_summary(predictions: DataFrame, hosts: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row of flow counts, host counts and alert count.

    The three inputs are each reduced to a single row first, so combining
    them joins three one-row tables.
    """
    f = predictions.agg(F.count(F.lit(1)).alias("total_flows"),
                        F.count_if(F.col("prediction") == BOTNET).alias("botnet_flows"))
    h = host_summary(hosts)
    a = alert_count(alerts)
    one = f.join(h, how="cross").join(a, how="cross")
    return one.select("total_flows", (F.col("total_flows") - F.col("botnet_flows"))
                      .alias("benign_flows"), "botnet_flows", "total_hosts", "botnet_hosts",
                      "active_alerts")


def protocol_distribution(predictions: DataFrame) -> DataFrame:
    """Flows per protocol text, largest first."""
    counts = predictions.groupBy("protocol").agg(F.count(F.lit(1)).alias("count"))
    w = Window.orderBy(F.col("count").desc(), F.col("protocol").asc_nulls_last())
    # One row per distinct protocol: a handful of rows, ranked in one window.
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "protocol", "count")


def protocol_botnet_rate(predictions: DataFrame) -> DataFrame:
    """Per protocol: flows, botnet flows and botnet percentage."""
    agg = predictions.groupBy("protocol").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("prediction") == BOTNET).alias("botnet_flows"))
    return agg.withColumn("botnet_percentage", percent(F.col("botnet_flows"), F.col("flows")))


def flow_timeseries(predictions: DataFrame, n: int = 60) -> DataFrame:
    """Counts per second for the latest ``n`` seconds that have predictions, oldest first."""
    per_second = (predictions.where(F.col("timestamp").isNotNull())
                  .groupBy(F.date_trunc("second", F.col("timestamp")).alias("second"))
                  .agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(F.col("prediction") == BOTNET).alias("botnet")))
    latest = per_second.orderBy(F.col("second").desc()).limit(n)
    return (latest.select("second", "total", "botnet",
                          (F.col("total") - F.col("botnet")).alias("benign"))
            .orderBy("second"))


def ranked_hosts(hosts: DataFrame, limit: int = 100) -> DataFrame:
    """Hosts for display: ``Botnet`` first, then share and last seen, newest first."""
    order = [F.col("status").desc(), F.col("botnet_percentage").desc(),
             F.col("last_seen").desc_nulls_last(), F.col("src_ip").asc()]
    return _ranked(hosts, order, limit).select(
        "rank", "src_ip", "total_flows", "botnet_flows", "botnet_percentage", "status",
        "last_seen")


def top_suspicious_hosts(hosts: DataFrame, limit: int = 10) -> DataFrame:
    """Hosts with the highest botnet share, then most botnet flows, whatever their status."""
    order = [F.col("botnet_percentage").desc(), F.col("botnet_flows").desc(),
             F.col("src_ip").asc()]
    return _ranked(hosts, order, limit).select(
        "rank", "src_ip", "total_flows", "botnet_flows", "botnet_percentage", "status",
        "last_seen")


def recent_flows(predictions: DataFrame, limit: int = 100) -> DataFrame:
    """The latest predictions, by time and then log position."""
    order = [F.col("timestamp").desc_nulls_last(), F.col("flow_id").desc(),
             F.col("topic_partition").desc(), F.col("msg_offset").desc()]
    return _ranked(predictions, order, limit).select(
        "rank", "flow_id", "timestamp", *FIVE_TUPLE, "prediction")


def recent_alerts(alerts: DataFrame, limit: int = 50) -> DataFrame:
    order = [F.col("timestamp").desc_nulls_last(), F.col("src_ip").asc()]
    return _ranked(alerts, order, limit).select(
        "rank", "timestamp", "src_ip", "status", "botnet_percentage", "reason")


def latest_alert_report(alerts: DataFrame, limit: int = 5) -> DataFrame:
    """Latest alerts with their UTC time of day and a one-decimal share."""
    order = [F.col("timestamp").desc_nulls_last(), F.col("src_ip").asc()]
    return _ranked(alerts, order, limit).select(
        "rank", utc_time_of_day(F.col("timestamp")).alias("time_of_day"), "src_ip",
        F.round("botnet_percentage", 1).alias("botnet_percentage"))


def utc_time_of_day(ts: Column) -> Column:
    """``HH:MM:SS`` of a timestamp in UTC, whatever the session's time zone."""
    seconds = F.pmod(F.unix_seconds(ts), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600).cast("int"),
                           F.floor(F.pmod(seconds, F.lit(3600)) / 60).cast("int"),
                           F.pmod(seconds, F.lit(60)).cast("int"))


def sample_botnet_flows(predictions: DataFrame, limit: int = 5) -> DataFrame:
    """A few example 5-tuples of botnet predictions (which ones is not fixed)."""
    return predictions.where(F.col("prediction") == BOTNET).select(*FIVE_TUPLE).limit(limit)


def recent_packets(samples: DataFrame, limit: int = 100) -> DataFrame:
    order = [F.col("timestamp").desc(), F.col("capture_id").desc(), F.col("packet_no").desc()]
    return _ranked(samples, order, limit).select(
        "rank", "capture_id", "packet_no", "timestamp", "src_ip", "dst_ip", "protocol",
        "length", "info")


def class_balance(labelled: DataFrame) -> DataFrame:
    """Rows per label and their share of all rows."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))
