"""What captures show of single hosts: their probes, their traffic, and how well they are detected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions.numeric import percent, safe_div
from flowscope.operators.decode import accepted_packets
from flowscope.operators.hosts import THRESHOLD_PERCENT
from flowscope.operators.joins import under_root
from flowscope.schemas import FLOW_KEY


def capture_sets_of(frames: DataFrame, sets: DataFrame) -> DataFrame:
    """(capture_id, path, set_id) of each capture under a set's root, one row per file."""
    return under_root(frames.select("capture_id", "path").distinct(),
                      sets.select("set_id", "root")).select("capture_id", "path", "set_id")


def scan_sources(frames: DataFrame) -> DataFrame:
    """Per capture and source, the (address, port) pairs it sent to and the share without payload."""
    probes = (accepted_packets(frames).groupBy("capture_id", "src_ip", "dst_ip", "dport")
              .agg(F.max("payload_len").alias("payload")))
    return (probes.groupBy("capture_id", "src_ip")
            .agg(F.count(F.lit(1)).alias("destinations"),
                 F.count_if(F.col("payload") == 0).alias("payload_free_destinations"))
            .withColumn("payload_free_share",
                        safe_div(F.col("payload_free_destinations"), F.col("destinations"))))


def monitored_flow_counts(frames: DataFrame, sets: DataFrame, listed: DataFrame) -> DataFrame:
    """Per set and listed address, the packets and distinct flows it sent in the set's captures.

    Addresses without traffic stay, with zeros.  Only packets of listed
    hosts are grouped.
    """
    hosts = (listed.join(sets.select("set_id", F.col("name").alias("set_name")), "set_name")
             .select("set_id", "set_name", "ip"))
    sent = (accepted_packets(frames, keep=("path",))
            .join(capture_sets_of(frames, sets).drop("capture_id").distinct(), "path")
            .join(hosts.withColumnRenamed("ip", "src_ip"), ["set_id", "src_ip"], "left_semi")
            .groupBy("set_id", *FLOW_KEY).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("set_id", F.col("src_ip").alias("ip"))
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("n").alias("packets")))
    counts = hosts.join(sent, ["set_id", "ip"], "left").fillna(0, ["flows", "packets"])
    totals = counts.groupBy("set_id").agg(
        F.count_if(F.col("packets") > 0).alias("hosts_with_traffic"),
        F.count_if(F.col("packets") == 0).alias("hosts_without_traffic"))
    return counts.join(totals, "set_id").select("set_id", "set_name", "ip", "flows", "packets",
                                                "hosts_with_traffic", "hosts_without_traffic")


def host_detection_accuracy(frames: DataFrame, sets: DataFrame, listed: DataFrame, scored: DataFrame,
                            threshold_percent: float = THRESHOLD_PERCENT) -> DataFrame:
    """Compare each set's host verdicts with its listed infected hosts.

    ``scored`` has ``capture_id``, ``src_ip`` and ``prediction_code`` per
    flow.  A host is detected when at least ``threshold_percent`` of its
    scored flows in the set are botnet flows.  Rates without a base are null.
    """
    captures = capture_sets_of(frames, sets)
    hosts = (accepted_packets(frames, keep=("path",)).select("path", "src_ip").distinct()
             .join(captures.select("path", "set_id").distinct(), "path").select("set_id", "src_ip").distinct())
    flagged = (scored.join(captures.select("capture_id", "set_id").distinct(), "capture_id")
               .groupBy("set_id", "src_ip")
               .agg(percent(F.count_if(F.col("prediction_code") == 1), F.count(F.lit(1))).alias("share"))
               .select("set_id", "src_ip", (F.col("share") >= threshold_percent).alias("flagged")))
    infected = (listed.join(sets.select("set_id", F.col("name").alias("set_name")), "set_name")
                .select("set_id", F.col("ip").alias("src_ip"), F.lit(True).alias("infected")).distinct())
    judged = (hosts.join(flagged, ["set_id", "src_ip"], "left").join(infected, ["set_id", "src_ip"], "left")
              .fillna(False, ["flagged", "infected"]))
    yes, hit = F.col("infected"), F.col("flagged")
    outcomes = ["true_positives", "false_negatives", "false_positives", "true_negatives"]
    counts = judged.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("hosts"), F.count_if(yes).alias("infected_hosts"),
        *[F.count_if(c).alias(name) for name, c in zip(outcomes, (yes & hit, yes & ~hit, ~yes & hit, ~yes & ~hit))])
    names = ["hosts", "infected_hosts", *outcomes]
    return (sets.select("set_id", F.col("name").alias("set_name")).join(counts, "set_id", "left").fillna(0, names)
            .select("set_id", "set_name", *names,
                    F.expr("try_divide(true_positives, infected_hosts)").alias("detection_rate"),
                    F.expr("try_divide(false_positives, hosts - infected_hosts)").alias("false_positive_rate"),
                    F.expr("try_divide(true_positives + true_negatives, hosts)").alias("accuracy")))
