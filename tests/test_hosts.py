"""Host counters, verdicts, running state and first-crossing alerts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowscope.operators import hosts

PREDICTIONS = ("topic_partition int, msg_offset bigint, flow_id string, timestamp timestamp, "
               "src_ip string, dst_ip string, sport int, dport int, protocol string, "
               "prediction string, prediction_code int")

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _predictions(spark, sequences):
    """``sequences`` maps a host to its labels in order (1 = Botnet)."""
    rows = []
    offset = 0
    for host, labels in sequences.items():
        for i, label in enumerate(labels):
            offset += 1
            rows.append((0, offset, f"{host}_f{i:03d}", T0 + dt.timedelta(seconds=i), host, "10.9.9.9",
                         2000, 80, "UDP", "Botnet" if label else "Benign", label))
    return spark.createDataFrame(rows, PREDICTIONS)


CASES = {
    "10.0.0.1": [0] * 19 + [1],
    "10.0.0.2": [0] * 20 + [1],
    "10.0.0.3": [1] + [0] * 20,
    "10.0.0.4": [0] * 19 + [1, 0, 1],
}


def test_final_status_and_alerts(spark):
    p = _predictions(spark, CASES)
    stats = {r.src_ip: r for r in hosts.host_stats(p).collect()}
    assert stats["10.0.0.1"].status == "Botnet" and stats["10.0.0.1"].botnet_percentage == 5.0
    assert stats["10.0.0.2"].status == "Benign"
    assert stats["10.0.0.2"].botnet_percentage == pytest.approx(100 / 21)
    assert stats["10.0.0.3"].status == "Benign"
    assert stats["10.0.0.4"].status == "Botnet"
    assert stats["10.0.0.4"].botnet_percentage == pytest.approx(200 / 22)
    assert stats["10.0.0.4"].benign_flows == 20 and stats["10.0.0.4"].total_flows == 22
    alerts = {r.src_ip: r for r in hosts.first_alerts(p).collect()}
    assert set(alerts) == {"10.0.0.1", "10.0.0.3", "10.0.0.4"}
    assert alerts["10.0.0.1"].botnet_percentage == 5.0
    assert alerts["10.0.0.3"].botnet_percentage == 100.0
    assert alerts["10.0.0.3"].timestamp == T0
    assert alerts["10.0.0.4"].botnet_percentage == 5.0
    assert alerts["10.0.0.4"].reason == "Botnet flow percentage exceeded 5%"


def test_running_state_can_return_to_benign(spark):
    p = _predictions(spark, {"10.0.0.3": [1] + [0] * 20})
    state = sorted(hosts.running_host_state(p).collect(), key=lambda r: r.seq)
    assert [r.seq for r in state] == list(range(1, 22))
    assert state[0].status == "Botnet" and state[-1].status == "Benign"
    assert state[19].botnet_percentage == 5.0 and state[19].status == "Botnet"


def test_running_state_spans_time_buckets(spark):
    # Two predictions per hour over a day: many buckets of the running sum.
    rows = [(0, i, f"f{i:04d}", T0 + dt.timedelta(minutes=30 * i), "10.0.0.9", "x", 2000, 80,
             "TCP", "Botnet" if i % 7 == 0 else "Benign", int(i % 7 == 0)) for i in range(48)]
    p = spark.createDataFrame(rows, PREDICTIONS)
    state = sorted(hosts.running_host_state(p, bucket_us=3_600_000_000).collect(),
                   key=lambda r: r.seq)
    expected = 0
    for i, r in enumerate(state):
        expected += int(i % 7 == 0)
        assert (r.seq, r.botnet_flows) == (i + 1, expected)


def test_threshold_is_a_parameter_and_appears_in_the_reason(spark):
    p = _predictions(spark, CASES)
    alerts = hosts.first_alerts(p, threshold_percent=7.5).collect()
    assert {r.reason for r in alerts} == {"Botnet flow percentage exceeded 7.5%"}


def test_merge_host_stats_equals_one_pass(spark):
    p = _predictions(spark, CASES)
    empty = hosts.host_stats(p.limit(0))
    first, second = p.where("msg_offset % 2 = 0"), p.where("msg_offset % 2 = 1")
    merged = hosts.merge_host_stats(hosts.merge_host_stats(empty, first), second)
    assert sorted(merged.collect()) == sorted(hosts.host_stats(p).collect())


def test_unscored_hosts_are_benign(spark):
    scored = spark.createDataFrame([("a", 1), ("a", 0)], "src_ip string, prediction_code int")
    sources = spark.createDataFrame([("a",), ("b",)], "src_ip string")
    out = {r.src_ip: r for r in hosts.host_verdicts(scored, sources).collect()}
    assert out["a"].status == "Botnet" and out["b"].status == "Benign"
    assert out["b"].scored_flows == 0 and out["b"].botnet_percentage == 0.0


def test_time_of_day_is_utc_whatever_the_session_zone(spark):
    from flowscope.operators.reports import utc_time_of_day
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 5, 9),)], "timestamp timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = df.select(utc_time_of_day(F.col("timestamp"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert df.select(utc_time_of_day(F.col("timestamp"))).first()[0] == "23:05:09" == shifted
