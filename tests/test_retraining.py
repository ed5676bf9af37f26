"""Retraining with new flows, and replacing stored results by those of a new detector."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowscope.models import detector
from flowscope.operators import hosts
from flowscope.plans import retraining
from flowscope.schemas import FLOW_COLUMNS
from flowscope.sources import flow_csv, tables
from flowscope.streaming.host_table import HOST_SCHEMA


def test_new_flows_are_added_and_the_better_detector_is_deployed(spark, sf001, scratch_dir):
    # Made-up labels that the average payload decides, so that a detector can learn them.
    flows = flow_csv.training_set(tables.flow_csv_rows(spark, sf001)).withColumn(
        "label", F.coalesce(F.col("average_payload") >= 224, F.lit(False)).cast("int"))
    part = F.pmod(F.col("line_no"), F.lit(3))
    saved, model = f"{scratch_dir}/set", f"{scratch_dir}/detector"
    # Saved by hand with its columns in another order.
    flows.where(part == 0).select("label", *reversed(FLOW_COLUMNS)).write.option("header", "true").csv(saved)
    found = {r.model: r for r in retraining.retrain_detector(
        spark, saved, flows.where(part == 1), flows.where(part == 2), model, trees=20).collect()}
    sizes = {r.part: r.n for r in flow_csv.eligible_rows(flows).groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    assert found["present"].train_rows == sizes[0] and found["retrained"].train_rows == sizes[0] + sizes[1]
    assert {r.test_rows for r in found.values()} == {sizes[2]}
    assert all(r.accuracy > 0.95 for r in found.values())
    assert found["retrained"].deployed == (found["retrained"].accuracy >= found["present"].accuracy)
    assert [r.deployed for r in found.values()].count(True) == 1
    assert detector.has_classifier(detector.load(model))
    back = flow_csv.read_training_set(spark, saved)
    want = flows.where(part < 2)
    assert back.groupBy("label", "protocol").count().exceptAll(want.groupBy("label", "protocol").count()).count() == 0


@pytest.mark.parametrize("old, new, changed", [("Benign", "Benign", False), ("Benign", "Botnet", True)])
def test_a_verdict_changes_with_the_status_alone(spark, old, new, changed):
    tables_ = [spark.createDataFrame([("10.0.0.1", n, n, 0, 0.0, status, None)], HOST_SCHEMA)
               for n, status in ((1, old), (2, new))]
    assert retraining.changed_verdicts(*tables_).first().changed is changed
