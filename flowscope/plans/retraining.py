"""Keeping a detector current: retraining with new flows, and scoring the history again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.models import detector
from flowscope.operators import hosts
from flowscope.plans.model_jobs import detector_path
from flowscope.session import work_folder
from flowscope.sources import flow_csv, messages, sinks, tables
from flowscope.streaming import jobs
from flowscope.streaming.host_table import host_table, merge_into_host_table
from flowscope.streaming.store import Store, exists

PRESENT, RETRAINED = "present", "retrained"


def retrain_detector(spark: SparkSession, saved_set: str, arrived: DataFrame, held_out: DataFrame, model_path: str,
                     trees: int = 300, seed: int = 42) -> DataFrame:
    """Add new flows to the saved training set, fit a detector on all of it, and deploy it if it is no worse.

    ``arrived`` holds typed, labelled flows and ``held_out`` labelled flows that neither
    detector was fitted on.  The present detector is the one at ``model_path``; without
    one it is fitted on the set as it was.  The better one on ``held_out`` is then at
    ``model_path``, where scoring loads it; equal accuracy is in favour of the new flows.
    Returns a row per detector, with ``train_rows`` counting what the set held for it.
    """
    known = flow_csv.training_set_features(flow_csv.read_training_set(spark, saved_set))
    known_rows = known.count()
    deployed = exists(spark, model_path)
    present = detector.load(model_path) if deployed else detector.fit_detector(known, trees=trees, seed=seed)
    sinks.append_training_set(spark, arrived, saved_set)
    # Read again: the set's files have changed since they were listed.
    every = flow_csv.training_set_features(flow_csv.read_training_set(spark, saved_set))
    retrained = detector.fit_detector(every, trees=trees, seed=seed)
    tests = flow_csv.training_set_features(held_out)
    found = []
    for name, model, train_rows in ((PRESENT, present, known_rows), (RETRAINED, retrained, every.count())):
        n, right = detector.score(tests, model).agg(
            F.count(F.lit(1)), F.count_if(F.col("prediction_code") == F.col("label"))).first()
        found.append((name, train_rows, n, right / n if n else 0.0))
    better = found[1][3] >= found[0][3]
    if better or not deployed:
        detector.save(retrained if better else present, model_path)
    return spark.createDataFrame([(*row, (row[0] == RETRAINED) == better) for row in found],
                                 "model string, train_rows long, test_rows long, accuracy double, deployed boolean")


def rescore_history(events: DataFrame, store: Store, model_path: str,
                    threshold_percent: float = hosts.THRESHOLD_PERCENT) -> Store:
    """Score all flow events again and put the results in place of the stored ones.

    Predictions, hosts and alerts are written as a new generation of the store, which readers
    see only when all three are complete.  A run that stops before leaves the old results.
    """
    new = store.successor()
    new.write_batch(jobs.scored_events(events, detector.load(model_path)), "predictions", 0)
    predictions = new.read("predictions").drop("batch_id")
    merge_into_host_table(new, predictions, 0, threshold_percent)
    new.write_batch(hosts.first_alerts(predictions, threshold_percent), "alerts", 0)
    return new.replace()


def changed_verdicts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Hosts of two host tables side by side; ``changed`` where the status differs, also by being absent."""
    before = old.select("src_ip", F.col("total_flows").alias("old_flows"), F.col("status").alias("old_status"))
    after = new.select("src_ip", F.col("total_flows").alias("new_flows"), F.col("botnet_flows").alias("new_botnet_flows"),
                       F.col("status").alias("new_status"))
    counts = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("old_flows", "new_flows", "new_botnet_flows")}
    return before.join(after, "src_ip", "full_outer").select(
        "src_ip", counts["old_flows"], "old_status", counts["new_flows"], counts["new_botnet_flows"], "new_status",
        (~F.col("old_status").eqNullSafe(F.col("new_status"))).alias("changed"))


def history_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hosts' verdicts change when the detector scores the whole flow history again."""
    store = Store(spark, work_folder(spark, "history"))
    topic = tables.table_path(data_dir, "prediction_messages")
    jobs.sync_predictions(spark, topic, store)
    jobs.run_host_table(spark, topic, store)
    old = host_table(store)
    events = messages.decode_flow_events(tables.flow_messages(spark, data_dir))
    return changed_verdicts(old, host_table(rescore_history(events, store, detector_path(spark, data_dir))))
