"""Plan shapes that matter at scale: frames scanned once, filters and pruning at the scan."""

from __future__ import annotations

from flowscope.plans import capture_jobs, message_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flow_statistics_read_one_materialised_exchange(spark, sf0001):
    plan = _plan(capture_jobs.flow_features(spark, sf0001))
    # Every branch reads the checkpointed packet exchange, none rescans the frames.
    assert "FileScan" not in plan


def test_single_pass_queries_scan_frames_once(spark, sf0001):
    for job in (capture_jobs.rule_host_verdicts, capture_jobs.source_hosts,
                capture_jobs.ingest_stats, capture_jobs.packet_samples):
        assert _plan(job(spark, sf0001)).count("FileScan parquet") == 1, job.__name__


def test_filters_and_pruning_reach_the_scan(spark, sf0001):
    plan = _plan(capture_jobs.limit_packets(spark, sf0001))
    assert "LessThanOrEqual(packet_no,1000)" in plan
    assert "frame" not in plan.split("ReadSchema:")[1].split("\n")[0]
    hosts = _plan(message_jobs.host_stats(spark, sf0001))
    assert "ReadSchema: struct<msg_value:string>" in hosts
