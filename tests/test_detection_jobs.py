"""Reports and model jobs against the tables that they summarise."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from flowscope.models import detector
from flowscope.plans import capture_jobs, message_jobs, model_jobs
from flowscope.session import work_folder


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_host_report_has_a_line_for_every_source(spark, sf0001):
    lines = capture_jobs.host_report_lines(spark, sf0001).orderBy("ordinal").collect()
    verdicts = {r.src_ip: r.status for r in capture_jobs.rule_host_verdicts(spark, sf0001).collect()}
    assert [r.ordinal for r in lines] == list(range(1, len(lines) + 1))
    assert {tuple(r.line.split(" , ")) for r in lines if r.scored} <= set(verdicts.items())
    assert {r.line.split(" , ")[0] for r in lines} == {r.src_ip for r in capture_jobs.source_hosts(spark, sf0001).collect()}
    assert [r.scored for r in lines] == sorted((r.scored for r in lines), reverse=True)
    assert {r.line.split(" , ")[1] for r in lines if not r.scored} <= {"Benign"}


def test_sample_flows_are_botnet_flows(spark, sf0001):
    key = ["src_ip", "dst_ip", "sport", "dport", "protocol"]
    botnet = message_jobs.predictions(spark, sf0001).where("prediction = 'Botnet'").select(*key).distinct()
    samples = message_jobs.sample_botnet_flows(spark, sf0001)
    assert samples.count() == min(5, botnet.count()) and samples.exceptAll(botnet).count() == 0


def test_analysis_report_repeats_its_parts(spark, sf0001):
    report = message_jobs.analysis_report_table(spark, sf0001).collect()
    summary = message_jobs.flow_summary(spark, sf0001).first()
    assert {r.item: r.value for r in report if r.section == "class_counts"}["total_flows"] == str(summary.total_flows)
    assert all(isinstance(json.loads(r.row), dict) for r in report)
    assert len({r.section for r in report}) == 6


def test_scoring_without_a_classifier_must_be_asked_for(spark, sf0001):
    with pytest.raises(detector.MissingClassifierError):
        model_jobs.benign_fallback_scoring(spark, sf0001).count()
    with pytest.warns(RuntimeWarning, match="no classifier"):
        found = model_jobs.benign_fallback_scoring(spark, sf0001, enabled=True)
    assert {(r.prediction, r.prediction_code) for r in found.collect()} == {("Benign", 0)}


def test_exports_hold_what_the_saved_detector_says(spark, sf0001):
    folder = work_folder(spark, "exports")
    stages = model_jobs.detector_training(spark, sf0001).collect()
    assert detector.has_classifier(detector.load(stages[0].model_path))
    scored = model_jobs.scored_csv_export(spark, sf0001, f"{folder}/scored")
    assert scored.columns == sorted(scored.columns) and len(scored.columns) == 25
    written = spark.read.option("header", "true").csv(f"{folder}/scored")
    assert rows(written, "src_ip", "dst_ip", "label") == rows(scored, "src_ip", "dst_ip", "label")
    hosts = model_jobs.offline_detection(spark, sf0001)
    per_host = {r.src_ip: (r.n, r.bad) for r in scored.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == "Botnet").alias("bad")).collect()}
    assert {r.src_ip: (r.scored_flows, r.botnet_flows) for r in hosts.collect() if r.scored_flows} == per_host
    assert hosts.where("(status = 'Botnet') <> (botnet_percentage >= 5)").count() == 0


def test_offline_detection_scores_each_flow_once(spark, sf0001, monkeypatch):
    scored, seen = model_jobs.score_capture_flows(spark, sf0001), spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        seen.add(1)
        return True

    monkeypatch.setattr(model_jobs, "score_capture_flows", lambda *_: scored.where(counted("src_ip")))
    hosts = model_jobs.offline_detection(spark, sf0001).collect()
    assert seen.value == sum(r.scored_flows for r in hosts) == scored.count() > 0
