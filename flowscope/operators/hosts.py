"""Host roll-ups: per-host counters, verdicts, running state and alerts.

A host is a source address.  Its botnet share is
``botnet_flows * 100 / total_flows`` and it is ``Botnet`` when that share
reaches the threshold (5% by default).  Aggregations are partial (map-side),
and order-dependent state uses bucketed running totals, so a scanner that
sends a large share of all traffic does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions.numeric import percent, safe_div
from flowscope.operators.decode import accepted_packets
from flowscope.operators.ordinal import with_ordinal
from flowscope.operators.prefix import running_aggregates
from flowscope.schemas import FLOW_KEY, HOST_COLUMNS

THRESHOLD_PERCENT = 5.0
BOTNET = "Botnet"
BENIGN = "Benign"

# Arrival order of predictions: event time, then flow id, then log position.
PREDICTION_ORDER = ["timestamp", "flow_id", "topic_partition", "msg_offset"]

# Width of the time buckets that split one host's history across tasks.
HOST_BUCKET_US = 3_600_000_000


def status_of(share, threshold_percent: float = THRESHOLD_PERCENT):
    return F.when(share >= F.lit(threshold_percent), F.lit(BOTNET)).otherwise(F.lit(BENIGN))


def threshold_text(threshold_percent: float) -> str:
    """The threshold as written in alert reasons: no trailing zeros (5.0 -> '5')."""
    text = repr(float(threshold_percent))
    return text[:-2] if text.endswith(".0") else text


def alert_reason(threshold_percent: float = THRESHOLD_PERCENT) -> str:
    return f"Botnet flow percentage exceeded {threshold_text(threshold_percent)}%"


def host_stats(predictions: DataFrame, threshold_percent: float = THRESHOLD_PERCENT) -> DataFrame:
    """One row per source host over all predictions.

    Anything not predicted ``Botnet`` counts as benign; ``last_seen`` is the
    latest prediction time.
    """
    agg = predictions.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("total_flows"),
        F.count_if(F.col("prediction") == BOTNET).alias("botnet_flows"),
        F.max("timestamp").alias("last_seen"))
    share = percent(F.col("botnet_flows"), F.col("total_flows"))
    return agg.select(
        "src_ip", "total_flows",
        (F.col("total_flows") - F.col("botnet_flows")).alias("benign_flows"),
        "botnet_flows", share.alias("botnet_percentage"),
        status_of(share, threshold_percent).alias("status"), "last_seen")


def time_bucket(ts, width_us: int):
    """Number of the time bucket; rows without a time come before all others."""
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(width_us)), F.lit(-(2 ** 62)))


def running_host_state(predictions: DataFrame, threshold_percent: float = THRESHOLD_PERCENT,
                       bucket_us: int = HOST_BUCKET_US) -> DataFrame:
    """Host counters and status after each prediction, in arrival order."""
    order = [F.col(c).asc_nulls_first() for c in PREDICTION_ORDER]
    running = running_aggregates(
        predictions, ["src_ip"], order, time_bucket(F.col("timestamp"), bucket_us),
        sums={"seq": F.lit(1).cast("long"),
              "botnet_flows": (F.col("prediction") == BOTNET).cast("long")},
        materialize=True)
    share = percent(F.col("botnet_flows"), F.col("seq"))
    return running.select(
        "src_ip", "seq", "topic_partition", "msg_offset",
        F.col("seq").alias("total_flows"),
        (F.col("seq") - F.col("botnet_flows")).alias("benign_flows"),
        "botnet_flows", share.alias("botnet_percentage"),
        status_of(share, threshold_percent).alias("status"),
        F.col("timestamp").alias("last_seen"),
        "flow_id")


def first_alerts(predictions: DataFrame, threshold_percent: float = THRESHOLD_PERCENT,
                 bucket_us: int = HOST_BUCKET_US) -> DataFrame:
    """At most one alert per host: the first prediction at or over the threshold."""
    state = running_host_state(predictions, threshold_percent, bucket_us)
    return first_crossings(state.withColumn("timestamp", F.col("last_seen")), threshold_percent)


def first_crossings(state: DataFrame, threshold_percent: float = THRESHOLD_PERCENT) -> DataFrame:
    """The alert of each host's first prediction whose running ``botnet_percentage`` reaches the threshold."""
    over = state.where(F.col("botnet_percentage") >= F.lit(threshold_percent))
    first = over.groupBy("src_ip").agg(F.min_by(
        F.struct("timestamp", "botnet_percentage"), F.struct(*PREDICTION_ORDER)).alias("_a"))
    return first.select(
        F.col("_a.timestamp").alias("timestamp"), "src_ip", F.lit(BOTNET).alias("status"),
        F.col("_a.botnet_percentage").alias("botnet_percentage"),
        F.lit(alert_reason(threshold_percent)).alias("reason"))


def rule_flow_labels(flows: DataFrame, min_payload: float = 224.0) -> DataFrame:
    """The fixed stand-in rule: a UDP flow with ``average_payload >= 224`` is botnet."""
    return flows.withColumn(
        "is_botnet", (F.col("protocol") == "UDP") & (F.col("average_payload") >= min_payload))


def rule_host_verdicts(frames: DataFrame, threshold_percent: float = THRESHOLD_PERCENT,
                       min_sport: int = 1000, min_packets: int = 2) -> DataFrame:
    """Per source host of the captures: ``Botnet`` or ``Benign`` by the stand-in rule.

    Every source of an accepted packet appears, even with no scored flow
    (then ``Benign``).  Only the counts the rule needs are aggregated:
    packets -> flows -> hosts, each step partial and map-side combined.
    """
    packets = accepted_packets(frames).select("capture_id", *FLOW_KEY, "payload_len")
    flows = packets.groupBy("capture_id", *FLOW_KEY).agg(
        F.count(F.lit(1)).alias("total_pkts"), F.sum("payload_len").alias("_payload"))
    flows = rule_flow_labels(flows.withColumn(
        "average_payload", safe_div(F.col("_payload"), F.col("total_pkts"))))
    scored = (F.col("sport") > min_sport) & (F.col("total_pkts") > min_packets)
    hosts = flows.groupBy("src_ip").agg(
        F.count_if(scored).alias("scored_flows"),
        F.count_if(scored & F.col("is_botnet")).alias("botnet_flows"))
    share = percent(F.col("botnet_flows"), F.col("scored_flows"))
    return hosts.select(
        "src_ip", "scored_flows", "botnet_flows", share.alias("botnet_percentage"),
        F.when(F.col("scored_flows") > 0, status_of(share, threshold_percent))
        .otherwise(F.lit(BENIGN)).alias("status"))


def host_verdicts(scored_flows: DataFrame, sources: DataFrame,
                  threshold_percent: float = THRESHOLD_PERCENT) -> DataFrame:
    """Verdicts from model-scored flows; sources with no scored flow are ``Benign``."""
    per_host = scored_flows.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("scored_flows"),
        F.count_if(F.col("prediction_code") == 1).alias("botnet_flows"))
    hosts = sources.select("src_ip").distinct().join(per_host, "src_ip", "left")
    scored = F.coalesce(F.col("scored_flows"), F.lit(0))
    botnet = F.coalesce(F.col("botnet_flows"), F.lit(0))
    share = percent(botnet, scored)
    return hosts.select(
        "src_ip", scored.alias("scored_flows"), botnet.alias("botnet_flows"),
        share.alias("botnet_percentage"),
        F.when(scored > 0, status_of(share, threshold_percent)).otherwise(F.lit(BENIGN))
        .alias("status"))


def host_report_lines(verdicts: DataFrame) -> DataFrame:
    """``<ip> , <status>`` lines, scored hosts first, then by address."""
    lines = verdicts.select(
        F.concat_ws(" , ", "src_ip", "status").alias("line"),
        (F.col("scored_flows") > 0).alias("scored"), "src_ip")
    numbered = with_ordinal(lines, [F.col("scored").desc(), F.col("src_ip").asc()])
    return numbered.select("ordinal", "line", "scored")


def merge_host_stats(hosts: DataFrame, predictions: DataFrame,
                     threshold_percent: float = THRESHOLD_PERCENT) -> DataFrame:
    """Upsert a batch of predictions into a host table.

    Counts add up, ``last_seen`` takes the later time, share and status are
    recomputed; hosts new in the batch are inserted.
    """
    return add_host_stats(hosts, host_stats(predictions, threshold_percent), threshold_percent)


def add_host_stats(hosts: DataFrame, batch: DataFrame, threshold_percent: float = THRESHOLD_PERCENT) -> DataFrame:
    """One host table from two that count different predictions."""
    b = batch.select([F.col(c).alias(f"b_{c}") for c in HOST_COLUMNS])
    merged = hosts.join(b, hosts["src_ip"] == b["b_src_ip"], "full_outer")

    def add(c):
        return F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"b_{c}"), F.lit(0))

    total, botnet = add("total_flows"), add("botnet_flows")
    share = percent(botnet, total)
    return merged.select(
        F.coalesce(F.col("src_ip"), F.col("b_src_ip")).alias("src_ip"),
        total.alias("total_flows"), (total - botnet).alias("benign_flows"),
        botnet.alias("botnet_flows"), share.alias("botnet_percentage"),
        status_of(share, threshold_percent).alias("status"),
        F.greatest(F.col("last_seen"), F.col("b_last_seen")).alias("last_seen"))
