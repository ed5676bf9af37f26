"""Directional 5-tuple flows and their 25 statistics.

Plan shape (one full shuffle of the packets):

* packets are hash-partitioned on (flow key, time bucket) and each bucket is
  sorted once to find the gap to the previous packet, so a long-lived,
  heavy flow is spread over many tasks;
* the gap that crosses a bucket boundary comes from a small window over
  per-bucket first/last times;
* counts, sums, extremes, moments and the first packet use partial
  (map-side) aggregation, so a hot flow is pre-aggregated before the shuffle;
* the exact median gap is picked by rank from (flow, gap) counts, which are
  themselves pre-aggregated, and never needs a flow's gaps in one buffer;
* the modal packet length comes from (flow, length) counts.

Empty inputs and zero denominators give 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.numeric import safe_div
from flowscope.operators.decode import accepted_packets
from flowscope.session import checkpoint_root
from flowscope.schemas import (DIRECTIONAL_STATISTICS, FLOW_KEY, FLOW_STATISTICS,
                               INFORMATIVE_MODEL_STATISTICS)

# A packet counts as "small" when it has payload and fewer captured bytes
# than this (5 MiB).
SMALL_PACKET_LIMIT = 5 * 1024 * 1024

# Width of the time buckets that split one flow across tasks when finding
# inter-arrival gaps.
GAP_BUCKET_US = 10_000_000

WINDOW_US = 5_000_000


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    return left.join(right, list(keys), how)


def inter_arrival_gaps(packets: DataFrame, keys: Sequence[str],
                       bucket: Column | None = None, within_bucket_only: bool = False) -> DataFrame:
    """Rows ``(keys..., gap)``: the n - 1 gaps between successive packet times.

    Packets are sorted by ``ts_us``; equal times give gaps of 0, so ties need
    no further order.  Each flow is cut into time buckets (default 10 s of
    ``ts_us``; any column that grows with ``ts_us`` will do), every bucket
    is sorted on its own, and the one gap across each bucket boundary comes
    from the per-bucket first and last times.  With ``within_bucket_only``
    flows restart at each bucket and no boundary gaps are added.
    """
    keys = list(keys)
    if bucket is None:
        bucket = F.floor(F.col("ts_us") / GAP_BUCKET_US)
    # Both the per-bucket sort and the bucket edges read these packets; one
    # reliable checkpoint of the exchange keeps them from being decoded twice.
    checkpoint_root(packets.sparkSession)
    p = (packets.select(*keys, "ts_us").withColumn("_tb", bucket).repartition(*keys, "_tb")
         .checkpoint(eager=True))
    return _gaps(p, keys, within_bucket_only)


def _gaps(p: DataFrame, keys: list[str], within_bucket_only: bool) -> DataFrame:
    within = Window.partitionBy(*keys, "_tb").orderBy("ts_us")
    inner = (p.withColumn("gap", F.col("ts_us") - F.lag("ts_us").over(within))
             .where(F.col("gap").isNotNull())
             .select(*keys, "gap"))
    if within_bucket_only:
        return inner
    edges = p.groupBy(*keys, "_tb").agg(F.min("ts_us").alias("_first"),
                                        F.max("ts_us").alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_tb")
    boundary = (edges.withColumn("gap", F.col("_first") - F.lag("_last").over(across))
                .where(F.col("gap").isNotNull())
                .select(*keys, "gap"))
    return inner.unionByName(boundary)


# Sub-buckets per power of two when locating the middle rank (about 4% of
# the value range per bucket).
MEDIAN_BUCKETS_PER_OCTAVE = 16


def _value_bucket(v: Column) -> Column:
    """A coarse, order-preserving bucket of ``v`` on a signed log scale."""
    magnitude = F.floor(F.log2(F.abs(v).cast("double") + 1.0) * MEDIAN_BUCKETS_PER_OCTAVE)
    return (F.signum(v.cast("double")) * magnitude).cast("long")


def exact_median(values: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Interpolated median of ``value`` per ``keys`` by two-level rank selection.

    Equal values are counted first (map-side combined).  A coarse
    histogram per group (a few hundred log-scale buckets at most) locates
    the bucket(s) holding the middle rank(s); only the distinct values of
    those buckets are then sorted.  A group holding a third of all rows
    therefore never sorts all of its values in one task.
    """
    keys = list(keys)
    counts = (values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_b", _value_bucket(F.col(value))))
    per_bucket = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_bucket = (per_bucket.withColumn("_bcum", F.sum("_bc").over(running))
                  .withColumn("_m", F.sum("_bc").over(Window.partitionBy(*keys))))
    lo = F.floor((F.col("_m") + 1) / 2)
    hi = F.floor(F.col("_m") / 2) + 1
    before = F.col("_bcum") - F.col("_bc")
    chosen = per_bucket.where(((before < lo) & (lo <= F.col("_bcum")))
                              | ((before < hi) & (hi <= F.col("_bcum")))).select(
        *keys, "_b", before.alias("_off"), "_m")
    inside = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.join(chosen, [*keys, "_b"])
              .withColumn("_cum", F.col("_off") + F.sum("_c").over(inside)))
    start = F.col("_cum") - F.col("_c")
    v = F.col(value).cast("double")
    return ranked.groupBy(*keys).agg(
        ((F.max(F.when((start < lo) & (lo <= F.col("_cum")), v))
          + F.max(F.when((start < hi) & (hi <= F.col("_cum")), v))) / 2.0).alias(name))


def modal_share_counts(packets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per flow, the number of packets that share the most common ``wire_len``."""
    keys = list(keys)
    return (packets.groupBy(*keys, "wire_len").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*keys).agg(F.max("_n").alias("_modal")))


def flow_statistics(packets: DataFrame, keys: Sequence[str],
                    order: Sequence[str] = ("ts_us", "packet_no"),
                    gap_bucket: Column | None = None,
                    flows_restart_at_bucket: bool = False,
                    small_limit: int = SMALL_PACKET_LIMIT) -> DataFrame:
    """One row per ``keys`` group with the 25 statistics after the keys.

    ``packets`` needs ``keys``, the ``order`` columns, ``ts_us``,
    ``cap_len``, ``wire_len`` and ``payload_len``.  ``order`` decides which
    packet is first when times tie.  ``gap_bucket`` cuts flows into time
    buckets (see :func:`inter_arrival_gaps`); with ``flows_restart_at_bucket``
    the bucket is a window that is also part of ``keys``.
    """
    keys = list(keys)
    if gap_bucket is None:
        gap_bucket = F.floor(F.col("ts_us") / GAP_BUCKET_US)
    needed = list(dict.fromkeys([*keys, *order, "ts_us", "cap_len", "wire_len", "payload_len"]))
    # The only full shuffle: decoded packets by (flow, bucket).  The branches
    # below prune different columns, which would give each its own scan,
    # decode and exchange; a reliable checkpoint materialises the exchange
    # once (hash partitioning kept, lineage cut, safe against executor loss).
    checkpoint_root(packets.sparkSession)
    p = (packets.select(*needed).withColumn("_tb", gap_bucket).repartition(*keys, "_tb")
         .checkpoint(eager=True))
    main = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_pkts"),
        F.count_if(F.col("payload_len") == 0).alias("null_pkts"),
        F.count_if((F.col("payload_len") > 0) & (F.col("cap_len") < small_limit)).alias("small_pkts"),
        F.min("ts_us").alias("_first_ts"),
        F.max("ts_us").alias("_last_ts"),
        F.sum("payload_len").alias("_payload"),
        F.stddev_pop("wire_len").alias("stddev_packet_length"),
        F.var_pop("cap_len").alias("var_packet_size"),
        F.max("cap_len").alias("max_packet_size"),
        F.avg("wire_len").alias("average_packet_length"),
        F.min_by("wire_len", F.struct(*order)).alias("first_packet_length"),
    )
    gaps = _gaps(p, keys, flows_restart_at_bucket)
    median = exact_median(gaps, keys, "gap", "_median_gap")
    modal = modal_share_counts(p, keys)

    n = F.col("total_pkts")
    duration = (F.col("_last_ts") - F.col("_first_ts")).cast("double")
    stats = {
        "total_pkts": n,
        "null_pkts": F.col("null_pkts"),
        "small_pkts": F.col("small_pkts"),
        "percent_of_sml_pkts": safe_div(F.col("small_pkts") * 100.0, n),
        "total_duration": duration,
        "average_payload": safe_div(F.col("_payload"), n),
        "stddev_packet_length": F.coalesce(F.col("stddev_packet_length"), F.lit(0.0)),
        "freq_packet_length": safe_div(F.col("_modal"), n),
        "payload_per_sec": safe_div(F.col("_payload"), duration),
        "avg_inter_times": safe_div(duration, n - 1),
        "med_inter_times": F.coalesce(F.col("_median_gap"), F.lit(0.0)),
        "var_packet_size": F.coalesce(F.col("var_packet_size"), F.lit(0.0)),
        "max_packet_size": F.col("max_packet_size").cast("int"),
        "average_packet_length": F.coalesce(F.col("average_packet_length"), F.lit(0.0)),
        "first_packet_length": F.col("first_packet_length").cast("int"),
        "average_packet_ps": safe_div(n * 1e6, duration),
    }
    for c in DIRECTIONAL_STATISTICS:
        stats[c] = F.lit(0.0)
    joined = _join(_join(main, modal, keys, "inner"), median, keys, "left")
    return joined.select(*keys, *[stats[c].alias(c) for c in FLOW_STATISTICS])


def two_way_statistics(packets: DataFrame, scope: Sequence[str] = ("capture_id",)) -> DataFrame:
    """The nine sent and received statistics of each directional 5-tuple.

    ``packets`` are accepted packets of both directions.  A flow's received
    packets are those of its reverse flow (same ``scope`` and protocol, ends
    exchanged), so packets are grouped once and only flows are joined.  A
    flow with equal ends is its own reverse.  Without packets or gaps to use,
    a value is 0.
    """
    keys = [*scope, *FLOW_KEY]
    checkpoint_root(packets.sparkSession)
    p = (packets.select(*keys, "ts_us", "cap_len", "payload_len")
         .withColumn("_tb", F.floor(F.col("ts_us") / GAP_BUCKET_US)).repartition(*keys, "_tb").checkpoint(eager=True))
    totals = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("packets"), F.avg("payload_len").alias("payload"),
        (F.max("ts_us") - F.min("ts_us")).alias("span"), F.var_pop("cap_len").alias("variance"))
    median = exact_median(_gaps(p, keys, False), keys, "gap", "median")
    one_way = (_join(totals, median, keys, "left")
               .withColumn("gap", safe_div(F.col("span"), F.col("packets") - 1)).drop("span")
               .checkpoint(eager=True))
    values = ("packets", "payload", "gap", "median", "variance")
    exchanged = {"src_ip": "dst_ip", "dst_ip": "src_ip", "sport": "dport", "dport": "sport"}
    reverse = one_way.select(*[F.col(exchanged.get(k, k)).alias(k) for k in keys],
                             *[F.col(v).alias(f"{v}_back") for v in values])
    stats = {
        "ratio_incoming_outgoing": safe_div(F.col("packets"), F.col("packets_back")),
        "average_payload_sent": F.col("payload"), "average_payload_receive": F.col("payload_back"),
        "avg_sent_inter_times": F.col("gap"), "avg_rec_inter_times": F.col("gap_back"),
        "med_sent_inter_times": F.col("median"), "med_rec_inter_times": F.col("median_back"),
        "var_packet_size_rec": F.col("variance_back"), "var_packet_size_sent": F.col("variance"),
    }
    return _join(one_way, reverse, keys, "left").select(
        *keys, *[F.coalesce(value.cast("double"), F.lit(0.0)).alias(name) for name, value in stats.items()])


def flow_features(frames: DataFrame, small_limit: int = SMALL_PACKET_LIMIT) -> DataFrame:
    """Whole-capture flows: one row per capture and directional 5-tuple."""
    packets = accepted_packets(frames)
    return flow_statistics(packets, ["capture_id", *FLOW_KEY], small_limit=small_limit)


def eligible_flows(frames: DataFrame, min_sport: int = 1000, min_packets: int = 2) -> DataFrame:
    """The :func:`eligible` flows of whole captures; other ports' packets are dropped before grouping."""
    packets = accepted_packets(frames).where(F.col("sport") > min_sport)
    return eligible(flow_statistics(packets, ["capture_id", *FLOW_KEY]), min_sport, min_packets)


def window_index(ts_us: Column, start_us: Column, width_us: int = WINDOW_US) -> Column:
    """0-based index of the half-open window of ``width_us`` anchored at ``start_us``."""
    return F.floor((ts_us - start_us) / F.lit(width_us)).cast("long")


def windowed_flow_features(frames: DataFrame, width_us: int = WINDOW_US,
                           min_packets: int = 2) -> DataFrame:
    """Flows per fixed window of each capture, anchored at its first frame.

    A packet exactly on a boundary opens the next window; flows restart at
    each boundary; a late packet joins the window of its own time; flows
    with fewer than ``min_packets`` packets are dropped.
    """
    packets = accepted_packets(frames).withColumn(
        "w", window_index(F.col("ts_us"), F.col("capture_start_us"), width_us))
    keys = ["capture_id", "capture_start_us", "w", *FLOW_KEY]
    stats = flow_statistics(packets, keys, gap_bucket=F.col("w"), flows_restart_at_bucket=True)
    start = F.col("capture_start_us") + F.col("w") * width_us
    return (stats.where(F.col("total_pkts") >= min_packets)
            .select("capture_id",
                    F.timestamp_micros(start).alias("window_start"),
                    F.timestamp_micros(start + width_us).alias("window_end"),
                    *FLOW_KEY, *FLOW_STATISTICS))


def eligible(flows: DataFrame, min_sport: int = 1000, min_packets: int = 2) -> DataFrame:
    """Flows the detector scores: ``sport > 1000 AND total_pkts > 2`` (both strict)."""
    return flows.where((F.col("sport") > min_sport) & (F.col("total_pkts") > min_packets))


def protocol_code_fixed(protocol: Column) -> Column:
    """Code of the two known protocols in sorted label order: TCP 0, UDP 1, else 0."""
    return F.when(protocol == "UDP", 1.0).otherwise(0.0)


def eligible_flow_features(flows: DataFrame, key: Sequence[str] = ("capture_id",)) -> DataFrame:
    """Model input rows: eligible flows with the informative features as doubles."""
    e = eligible(flows)
    return e.select(*key, *FLOW_KEY,
                    protocol_code_fixed(F.col("protocol")).alias("protocol_code"),
                    *[F.col(c).cast("double").alias(c) for c in INFORMATIVE_MODEL_STATISTICS])


def approx_flow_medians(frames: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate median gap per flow (flows of 2+ packets) and the exact gap count.

    Uses a mergeable quantile sketch (``percentile_approx``), so the gaps of
    one flow are summarised by each task and merged, never gathered.  Flows
    with at most 2 gaps get the exact (interpolated) median.
    """
    keys = ["capture_id", *FLOW_KEY]
    gaps = inter_arrival_gaps(accepted_packets(frames), keys)
    accuracy = max(1, int(round(1.0 / relative_error)))
    agg = gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("gap_count"),
        F.percentile_approx("gap", 0.5, accuracy * 10).cast("double").alias("_approx"),
        F.min("gap").alias("_lo"), F.max("gap").alias("_hi"))
    exact_small = F.when(F.col("gap_count") == 1, F.col("_lo").cast("double")) \
        .when(F.col("gap_count") == 2, (F.col("_lo") + F.col("_hi")) / 2.0)
    return agg.select(*keys, "gap_count",
                      F.coalesce(exact_small, F.col("_approx")).alias("med_inter_times_approx"))
