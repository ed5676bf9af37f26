"""Following up infections: regular contacts, the servers behind them, and when hosts were infected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.numeric import percent
from flowscope.operators.decode import accepted_packets
from flowscope.operators.flows import exact_median, inter_arrival_gaps
from flowscope.operators.hosts import BOTNET, THRESHOLD_PERCENT, status_of
from flowscope.schemas import FLOW_KEY
from flowscope.session import checkpoint_root

CHANNEL = ["src_ip", "server_ip"]
# Width of the time buckets that split one busy channel across tasks.
CONTACT_BUCKET_US = 3_600_000_000
DAY_US = 86_400_000_000


def flow_starts(frames: DataFrame) -> DataFrame:
    """Every flow of every capture, of any packet count, with the time of its earliest packet."""
    packets = accepted_packets(frames).select("capture_id", *FLOW_KEY, "ts_us")
    return packets.groupBy("capture_id", *FLOW_KEY).agg(F.min("ts_us").alias("ts_us"))


def beacon_channels(contacts: DataFrame, min_contacts: int = 3) -> DataFrame:
    """How regularly each host returns to each server.

    ``contacts`` has ``src_ip``, ``server_ip`` and ``ts_us``; repeated contacts count once.
    ``gap_variation`` is the standard deviation of the gaps over their mean: 0 for a
    timer, about 1 for chance.  Channels with fewer than ``min_contacts`` contacts are
    left out; two gaps are the least that can be regular.
    """
    checkpoint_root(contacts.sparkSession)
    times = contacts.select(*CHANNEL, "ts_us").distinct().checkpoint(eager=True)
    summary = times.groupBy(*CHANNEL).agg(
        F.count(F.lit(1)).alias("contacts"), F.timestamp_micros(F.min("ts_us")).alias("first_contact"),
        F.timestamp_micros(F.max("ts_us")).alias("last_contact")).where(F.col("contacts") >= max(min_contacts, 3))
    gaps = inter_arrival_gaps(times, CHANNEL, F.floor(F.col("ts_us") / CONTACT_BUCKET_US))
    spread = gaps.groupBy(*CHANNEL).agg((F.stddev_pop("gap") / F.avg("gap")).alias("gap_variation"))
    return (summary.join(exact_median(gaps, CHANNEL, "gap", "median_gap_us"), CHANNEL).join(spread, CHANNEL)
            .select(*CHANNEL, "contacts", "first_contact", "last_contact", "median_gap_us", "gap_variation"))


def control_servers(predictions: DataFrame, threshold_percent: float = THRESHOLD_PERCENT) -> DataFrame:
    """Every destination of infected hosts, with how many infected and other hosts use it.

    A host is infected by its share over all its predictions, also those without a
    destination.  ``first_seen`` and ``last_seen`` span the infected hosts' predictions.
    Predictions are reduced to one row per pair of addresses before anything is joined.
    """
    checkpoint_root(predictions.sparkSession)
    pairs = predictions.groupBy("src_ip", "dst_ip").agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col("prediction") == BOTNET).alias("botnet"),
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).checkpoint(eager=True)
    share = percent(F.sum("botnet"), F.sum("flows"))
    hosts = pairs.groupBy("src_ip").agg((status_of(share, threshold_percent) == BOTNET).alias("infected"))
    infected = F.col("infected")
    servers = pairs.where(F.col("dst_ip") != "").join(hosts, "src_ip").groupBy("dst_ip").agg(
        F.count_if(infected).alias("infected_hosts"), F.count_if(~infected).alias("other_hosts"),
        F.sum("botnet").alias("botnet_flows"), F.min(F.when(infected, F.col("first"))).alias("first_seen"),
        F.max(F.when(infected, F.col("last"))).alias("last_seen"))
    return servers.where(F.col("infected_hosts") > 0).select(
        "dst_ip", "infected_hosts", "other_hosts",
        (F.col("infected_hosts") / (F.col("infected_hosts") + F.col("other_hosts"))).alias("infected_share"),
        "botnet_flows", "first_seen", "last_seen")


def infection_periods(predictions: DataFrame, threshold_percent: float = THRESHOLD_PERCENT) -> DataFrame:
    """Each host's runs of successive active days on which it behaved like a bot.

    Days are UTC days.  A day without predictions does not end a period, a day under the
    threshold does.  Predictions without a time are left out.  The windows hold one row
    per host and active day, however many predictions there are.
    """
    days = (predictions.where(F.col("timestamp").isNotNull())
            .groupBy("src_ip", F.floor(F.unix_micros("timestamp") / DAY_US).cast("int").alias("day"))
            .agg(F.count(F.lit(1)).alias("flows"), F.count_if(F.col("prediction") == BOTNET).alias("botnet")))
    by_day = Window.partitionBy("src_ip").orderBy("day")
    bot = status_of(percent(F.col("botnet"), F.col("flows")), threshold_percent) == BOTNET
    marked = (days.withColumn("bot", bot)
              .withColumn("clean_days", F.count_if(~F.col("bot")).over(by_day))
              .withColumn("last_active", F.max("day").over(Window.partitionBy("src_ip"))))
    periods = marked.where("bot").groupBy("src_ip", "clean_days").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.count(F.lit(1)).alias("active_days"),
        F.sum("flows").alias("total_flows"), F.sum("botnet").alias("botnet_flows"),
        F.max("last_active").alias("last_active"))
    return periods.select("src_ip", F.date_from_unix_date("first").alias("first_day"),
                          F.date_from_unix_date("last").alias("last_day"), "active_days", "total_flows",
                          "botnet_flows", (F.col("last_active") > F.col("last")).alias("ended"))
