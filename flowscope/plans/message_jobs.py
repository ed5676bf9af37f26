"""Jobs over the prediction and flow-event message logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import hosts, infections, reports
from flowscope.sources import messages, tables

THRESHOLD = hosts.THRESHOLD_PERCENT


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_predictions(tables.prediction_messages(spark, data_dir))


def prediction_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed prediction events; flow ids rebuilt where missing."""
    return predictions(spark, data_dir)


def flow_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flow events with nested features (failures go to the quarantine)."""
    return messages.decode_flow_events(tables.flow_messages(spark, data_dir))


def flow_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow messages that do not decode, with partition, offset, raw value and reason."""
    return messages.quarantine_flow_events(tables.flow_messages(spark, data_dir))


def prediction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction messages that do not decode, with partition, offset, raw value and reason."""
    return messages.quarantine_predictions(tables.prediction_messages(spark, data_dir))


def host_stats(spark: SparkSession, data_dir: str, threshold_percent: float = THRESHOLD) -> DataFrame:
    return hosts.host_stats(predictions(spark, data_dir), threshold_percent)


def running_host_state(spark: SparkSession, data_dir: str,
                       threshold_percent: float = THRESHOLD) -> DataFrame:
    return hosts.running_host_state(predictions(spark, data_dir), threshold_percent).drop("flow_id")


def first_alerts(spark: SparkSession, data_dir: str, threshold_percent: float = THRESHOLD) -> DataFrame:
    return hosts.first_alerts(predictions(spark, data_dir), threshold_percent)


def control_servers(spark: SparkSession, data_dir: str, threshold_percent: float = THRESHOLD) -> DataFrame:
    """Destinations of infected hosts, with how many other hosts use them too."""
    return infections.control_servers(predictions(spark, data_dir), threshold_percent)


def infection_periods(spark: SparkSession, data_dir: str, threshold_percent: float = THRESHOLD) -> DataFrame:
    """Per host, the periods in which it behaved like a bot."""
    return infections.infection_periods(predictions(spark, data_dir), threshold_percent)


def flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flow_summary(predictions(spark, data_dir))


def host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.host_summary(host_stats(spark, data_dir))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = predictions(spark, data_dir)
    return reports.dashboard_summary(p, hosts.host_stats(p), hosts.first_alerts(p))


def protocol_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.protocol_distribution(predictions(spark, data_dir))


def protocol_botnet_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.protocol_botnet_rate(predictions(spark, data_dir))


def flow_timeseries(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    return reports.flow_timeseries(predictions(spark, data_dir), n)


def ranked_hosts(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    return reports.ranked_hosts(host_stats(spark, data_dir), limit)


def top_suspicious_hosts(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    return reports.top_suspicious_hosts(host_stats(spark, data_dir), limit)


def recent_flows(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    return reports.recent_flows(predictions(spark, data_dir), limit)


def recent_alerts(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    return reports.recent_alerts(first_alerts(spark, data_dir), limit)


def latest_alert_report(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    return reports.latest_alert_report(first_alerts(spark, data_dir), limit)


def sample_botnet_flows(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    return reports.sample_botnet_flows(predictions(spark, data_dir), limit)


def analysis_report(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six parts of a run summary, as named DataFrames."""
    p = predictions(spark, data_dir)
    h = hosts.host_stats(p)
    a = hosts.first_alerts(p)
    return {
        "class_counts": reports.flow_summary(p),
        "host_counts": reports.host_summary(h),
        "top_suspicious_hosts": reports.top_suspicious_hosts(h),
        "protocol_botnet_rate": reports.protocol_botnet_rate(p),
        "latest_alerts": reports.latest_alert_report(a),
        "sample_botnet_flows": reports.sample_botnet_flows(p),
    }


def analysis_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run summary as one long table: ``(section, item, value)`` text rows."""
    from pyspark.sql import functions as F
    parts = analysis_report(spark, data_dir)
    out = None
    for section, df in parts.items():
        cols = df.columns
        rows = df.select(
            F.lit(section).alias("section"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("item"),
                                         F.col(c).cast("string").alias("value"))
                                for c in cols])).alias("kv"),
            F.to_json(F.struct(*cols)).alias("row"))
        rows = rows.select("section", F.col("kv.item").alias("item"),
                           F.col("kv.value").alias("value"), "row")
        out = rows if out is None else out.unionByName(rows)
    return out
