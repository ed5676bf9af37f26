"""Reports on the detector's quality hold their totals on the test tables."""

from __future__ import annotations

import pytest

from flowscope.plans import capture_jobs, model_jobs


def test_confusion_counts_every_row_once(spark, sf0001):
    found = model_jobs.train_test_confusion(spark, sf0001, trees=5).collect()
    assert len({(r.side, r.actual, r.predicted) for r in found}) == len(found) == 8
    assert sum(r.rows for r in found) == model_jobs.training_rows(spark, sf0001).count()
    for side in ("train", "test"):
        rows = [r for r in found if r.side == side]
        agreed = sum(r.rows for r in rows if r.actual == r.predicted)
        assert {r.accuracy for r in rows} == {agreed / sum(r.rows for r in rows)}


def test_range_check_matches_a_count_over_all_flows(spark, sf0001):
    train = model_jobs.training_rows(spark, sf0001).toPandas()
    flows = capture_jobs.eligible_flow_features(spark, sf0001).toPandas()
    found = {r.feature: r for r in model_jobs.training_range_check(spark, sf0001).collect()}
    assert len(found) == 22 and {r.flows for r in found.values()} == {len(flows)}
    for c in ("sport", "total_pkts", "average_payload", "med_inter_times"):
        low, high = train[c].min(), train[c].max()
        assert (found[c].train_min, found[c].train_max) == (low, high)
        assert (found[c].below, found[c].above) == ((flows[c] < low).sum(), (flows[c] > high).sum())


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_host_outcomes_add_up(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = model_jobs.host_detection_accuracy(spark, data_dir).collect()
    sets = spark.read.parquet(f"{data_dir}/capture_sets.parquet")
    assert len(found) == sets.count() and any(r.hosts for r in found)
    for r in found:
        assert r.hosts == r.true_positives + r.false_negatives + r.false_positives + r.true_negatives
        assert r.infected_hosts == r.true_positives + r.false_negatives
        assert (r.accuracy is None) == (r.hosts == 0)
