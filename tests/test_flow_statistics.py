"""The 25 flow statistics on hand-worked flows."""

from __future__ import annotations

import random
import statistics

import pytest

from flowscope.operators.flows import flow_statistics, two_way_statistics, windowed_flow_features
from flowscope.schemas import DIRECTIONAL_STATISTICS, FLOW_KEY
from tests.frames import FRAME_COLUMNS, ethernet, frame_row, ipv4, tcp

PACKETS = ("capture_id string, packet_no bigint, ts_us bigint, src_ip string, dst_ip string, "
           "sport int, dport int, protocol string, cap_len int, wire_len int, payload_len int")


def _packets(spark, rows):
    return spark.createDataFrame(rows, PACKETS)


def _flow(spark, times_lengths):
    rows = [("c", i + 1, ts, "10.0.0.1", "10.0.0.2", 2000, 80, "TCP", cap, wire, payload)
            for i, (ts, wire, cap, payload) in enumerate(times_lengths)]
    return flow_statistics(_packets(spark, rows), ["capture_id", *FLOW_KEY]).collect()


def test_worked_tcp_flow(spark):
    (f,) = _flow(spark, [(0, 54, 54, 0), (1_000_000, 154, 154, 100), (3_000_000, 154, 154, 100),
                         (7_000_000, 654, 512, 458)])
    assert (f.total_pkts, f.null_pkts, f.small_pkts) == (4, 1, 3)
    assert f.percent_of_sml_pkts == 75.0
    assert f.total_duration == 7_000_000
    assert f.average_payload == 164.5
    assert f.stddev_packet_length == pytest.approx(234.520788, abs=1e-6)
    assert f.freq_packet_length == 0.5
    assert f.payload_per_sec == pytest.approx(0.000094, abs=1e-6)
    assert f.avg_inter_times == pytest.approx(2333333.333333, abs=1e-5)
    assert f.med_inter_times == 2_000_000
    assert f.var_packet_size == pytest.approx(30380.75)
    assert f.max_packet_size == 512
    assert f.average_packet_length == 254
    assert f.first_packet_length == 54
    assert f.average_packet_ps == pytest.approx(0.571429, abs=1e-6)
    for c in DIRECTIONAL_STATISTICS:
        assert f[c] == 0.0


def test_single_packet_and_equal_times_give_zero_rates(spark):
    (one,) = _flow(spark, [(5, 60, 60, 6)])
    assert (one.total_duration, one.avg_inter_times, one.med_inter_times, one.average_packet_ps,
            one.payload_per_sec) == (0, 0, 0, 0, 0)
    (tied,) = _flow(spark, [(5, 60, 60, 6), (5, 70, 70, 16), (5, 70, 70, 16)])
    assert tied.average_packet_ps == 0 and tied.payload_per_sec == 0
    assert tied.freq_packet_length == pytest.approx(2 / 3)
    assert tied.first_packet_length == 60


def test_even_gap_count_interpolates_and_order_breaks_time_ties(spark):
    (f,) = _flow(spark, [(0, 60, 60, 0), (10, 61, 61, 1), (40, 62, 62, 2)])
    assert f.med_inter_times == 20.0
    rows = [("c", 2, 0, "10.0.0.1", "10.0.0.2", 2000, 80, "TCP", 70, 70, 16),
            ("c", 1, 0, "10.0.0.1", "10.0.0.2", 2000, 80, "TCP", 60, 60, 6)]
    (g,) = flow_statistics(_packets(spark, rows), ["capture_id", *FLOW_KEY]).collect()
    assert g.first_packet_length == 60


def test_directions_and_protocols_are_separate_flows(spark):
    rows = [("c", 1, 0, "a", "b", 2000, 80, "TCP", 60, 60, 6),
            ("c", 2, 1, "b", "a", 80, 2000, "TCP", 60, 60, 6),
            ("c", 3, 2, "a", "b", 2000, 80, "UDP", 60, 60, 6)]
    assert flow_statistics(_packets(spark, rows), ["capture_id", *FLOW_KEY]).count() == 3


def test_long_flow_spanning_many_gap_buckets(spark):
    # Gaps of 7 s cross the 10 s buckets used to spread a flow over tasks.
    times = [i * 7_000_000 for i in range(50)]
    (f,) = _flow(spark, [(t, 100, 100, 46) for t in times])
    assert f.med_inter_times == 7_000_000
    assert f.avg_inter_times == pytest.approx(7_000_000)


def test_windows_restart_flows_and_drop_single_packets(spark):
    pkt = ethernet(ipv4("10.0.0.1", "10.0.0.2", 6, tcp(2000, 80, b"x" * 100)))
    arp = ethernet(b"\x00" * 28, ether_type=0x0806)
    rows = [frame_row("c", 1, 1_000, arp, start_us=1_000),
            frame_row("c", 2, 1_000, pkt, start_us=1_000),
            frame_row("c", 3, 2_001_000, pkt, start_us=1_000),
            frame_row("c", 4, 5_001_000, pkt, start_us=1_000),  # on the boundary: next window
            frame_row("c", 5, 7_001_000, pkt, start_us=1_000),
            frame_row("c", 6, 12_000_000, pkt, start_us=1_000),
            frame_row("c", 7, 4_000_000, pkt, start_us=1_000)]  # late: joins its own window
    df = spark.createDataFrame(rows, FRAME_COLUMNS)
    out = sorted(windowed_flow_features(df).collect(), key=lambda r: r.window_start)
    assert [r.total_pkts for r in out] == [3, 2]
    assert out[0].total_duration == 3_999_000 and out[1].total_duration == 2_000_000
    assert (out[1].window_end - out[1].window_start).total_seconds() == 5


def test_approximate_median_rank_error(spark, sf001):
    from flowscope.plans import capture_jobs
    from flowscope.plans.capture_sql import _with
    from tests.oracle import duckdb_rows

    _, gap_rows = duckdb_rows(_with("""
        SELECT capture_id, src_ip, dst_ip, sport, dport, protocol, list(gap ORDER BY gap) AS gaps
        FROM (SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY capture_id, src_ip, dst_ip, sport,
                                                 dport, protocol ORDER BY ts_us, packet_no) AS gap
              FROM accepted)
        WHERE gap IS NOT NULL GROUP BY ALL"""), sf001)
    gaps = {tuple(r[:6]): r[6] for r in gap_rows}
    approx = capture_jobs.approx_flow_medians(spark, sf001).collect()
    assert len(approx) == len(gaps)
    for row in approx:
        values = gaps[tuple(row[:6])]
        n = len(values)
        assert row.gap_count == n
        v = row.med_inter_times_approx
        if n <= 2:
            assert v == sum(values[:2]) / len(values[:2]) if n == 2 else v == values[0]
            continue
        below = sum(1 for g in values if g < v)
        at_most = sum(1 for g in values if g <= v)
        middle = (n + 1) / 2
        nearest = min(max(middle, below + 1), max(at_most, below + 1))
        assert abs(nearest - middle) <= 0.01 * n + 0.5


@pytest.mark.parametrize("n", [2, 3, 4, 501, 1000])
def test_median_gap_matches_numpy_on_spread_gaps(spark, n):
    import numpy as np
    rng = np.random.default_rng(n)
    # Gaps from 0 to about 1e9 us, many repeated, so they fall in many log buckets.
    gaps = np.concatenate([rng.integers(0, 10, n // 3), rng.lognormal(10, 4, n - n // 3)
                           .astype(np.int64)])[: n - 1]
    times = np.concatenate([[0], np.cumsum(gaps)])
    (f,) = _flow(spark, [(int(t), 100, 100, 46) for t in times])
    assert f.med_inter_times == pytest.approx(float(np.median(gaps)))


def test_flow_events_decode_back_to_the_windowed_flows(spark, sf001):
    from pyspark.sql import functions as F

    from flowscope.operators.flows import windowed_flow_features
    from flowscope.schemas import FLOW_COLUMNS
    from flowscope.sources import messages, tables

    flows = windowed_flow_features(tables.frames(spark, sf001)).checkpoint(eager=True)
    encoded = messages.encode_flow_events(flows)
    log = encoded.select(F.lit(0).alias("topic_partition"),
                         F.monotonically_increasing_id().alias("msg_offset"), "msg_key",
                         "msg_value", F.current_timestamp().alias("broker_ts"))
    decoded = messages.decode_flow_events(log)
    assert messages.quarantine_flow_events(log).count() == 0
    back = decoded.select(F.col("pcap_window_start").alias("window_start"),
                          F.col("pcap_window_end").alias("window_end"),
                          *[F.col(f"features.{c}").alias(c) for c in FLOW_COLUMNS])
    original = flows.select("window_start", "window_end", *FLOW_COLUMNS)
    assert sorted(back.collect()) == sorted(original.collect())
    ids = decoded.select((F.col("flow_id") == F.concat_ws(
        "_", "src_ip", "dst_ip", F.col("sport").cast("string"), F.col("dport").cast("string"),
        "protocol")).alias("ok")).where(~F.col("ok")).count()
    assert ids == 0


def test_two_way_statistics_match_a_plain_count(spark):
    """Made-up packets of two talking hosts, one silent peer and a flow with equal ends."""
    pick = random.Random(5)
    ends = [("a", "b", 1, 2), ("b", "a", 2, 1), ("a", "c", 5, 6), ("d", "d", 7, 7)]
    rows = [("c1", *pick.choice(ends), "TCP", pick.randrange(60_000_000), pick.randrange(60, 90), pick.randrange(9))
            for _ in range(300)] + [("c1", "e", "f", 1, 1, "UDP", 5, 60, 0)]
    packets = spark.createDataFrame(rows, "capture_id string, src_ip string, dst_ip string, sport int, dport int, "
                                          "protocol string, ts_us long, cap_len int, payload_len int")

    def one_way(key):
        own = sorted(r[6:] for r in rows if r[1:5] == key)
        gaps = [b[0] - a[0] for a, b in zip(own, own[1:])]
        mean, median, variance = statistics.fmean, statistics.median, statistics.pvariance
        return (len(own), mean(r[2] for r in own) if own else 0, mean(gaps) if gaps else 0,
                median(gaps) if gaps else 0, variance([r[1] for r in own]) if own else 0)

    found = two_way_statistics(packets).collect()
    assert len(found) == 5
    for r in found:
        sent = one_way((r.src_ip, r.dst_ip, r.sport, r.dport))
        back = one_way((r.dst_ip, r.src_ip, r.dport, r.sport))
        assert list(r)[6:] == pytest.approx([sent[0] / back[0] if back[0] else 0, sent[1], back[1], sent[2], back[2],
                                             sent[3], back[3], back[4], sent[4]])
