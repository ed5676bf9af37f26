"""Laws of the model and exploration jobs (fitted models have no exact oracle)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowscope.models import detector
from flowscope.plans import model_jobs
from flowscope.sources import tables


def test_split_is_repeatable_and_near_the_asked_share(spark, sf001):
    split = model_jobs.dataset_split(spark, sf001)
    rows = split.collect()
    assert len(rows) >= 1000
    share = sum(r.is_test for r in rows) / len(rows)
    assert abs(share - 0.2) <= 0.05
    again = model_jobs.dataset_split(spark, sf001).repartition(7)
    assert sorted(rows) == sorted(again.collect())


def test_pca_components_are_centred_uncorrelated_and_ordered(spark, sf0001):
    pcs = np.array([(r.pc1, r.pc2) for r in model_jobs.pca_projection(spark, sf0001).collect()])
    assert np.allclose(pcs.mean(axis=0), 0.0, atol=1e-9)
    cov = np.cov(pcs.T, bias=True)
    assert abs(cov[0, 1]) <= 1e-6 * max(1.0, cov[0, 0])
    assert cov[0, 0] >= cov[1, 1]


def test_clusters_are_nearest_centres(spark, sf0001):
    clustered = model_jobs._clustered(spark, sf0001)
    cols = [c for c in clustered.columns if c.startswith("scaled_")]
    pdf = clustered.select("cluster", *cols).toPandas()
    assert pdf["cluster"].nunique() <= 10
    x = pdf[cols].to_numpy()
    centres = {c: x[pdf["cluster"] == c].mean(axis=0) for c in pdf["cluster"].unique()}
    ids = sorted(centres)
    d = np.stack([((x - centres[c]) ** 2).sum(axis=1) for c in ids], axis=1)
    own = np.array([ids.index(c) for c in pdf["cluster"]])
    assert np.all(d[np.arange(len(x)), own] <= d.min(axis=1) + 1e-9)


def test_pca_clusters_and_nearest_centroid_laws(spark, sf0001):
    pc = model_jobs.pca_clusters(spark, sf0001).toPandas()
    centres = pc.groupby("cluster")[["centroid_pc1", "centroid_pc2"]].first()
    means = pc.groupby("cluster")[["pc1", "pc2"]].mean()
    assert np.allclose(centres.to_numpy(), means.to_numpy(), atol=1e-6)
    near = model_jobs.nearest_centroid(spark, sf0001).toPandas()
    assert (near["distance"] >= 0).all() and len(near) == len(pc)


def test_holdout_accuracy_reaches_the_majority_label(spark, sf001):
    (row,) = model_jobs.holdout_training(spark, sf001).collect()
    rows = model_jobs.training_rows(spark, sf001)
    assert row.train_rows + row.test_rows == rows.count()
    from flowscope.models.features import with_split
    test = with_split(rows).where("is_test").groupBy("label").count().collect()
    majority = max(r["count"] for r in test) / sum(r["count"] for r in test)
    assert row.test_accuracy >= majority


def test_evaluation_report_is_consistent(spark, sf0001):
    report = {r.class_name: r for r in model_jobs.detector_evaluation(spark, sf0001, trees=20)
              .collect()}
    assert set(report) == {"Benign", "Botnet", "macro avg", "weighted avg", "accuracy"}
    assert report["Benign"].support + report["Botnet"].support == report["accuracy"].support
    for r in report.values():
        for metric in (r.precision, r.recall, r.f1):
            assert 0.0 <= metric <= 1.0


def test_rescoring_saved_output_agrees(spark, sf0001):
    pairs = model_jobs.rescore_agreement(spark, sf0001).collect()
    assert pairs and all(p.stored_label == p.new_label for p in pairs)


def test_scoring_without_classifier_fails(spark):
    from pyspark.ml import PipelineModel

    from flowscope.models import detector
    flows = spark.createDataFrame([("TCP", 1.0)], "protocol string, sport double")
    with pytest.raises(detector.MissingClassifierError):
        detector.score(flows, PipelineModel(stages=[]))


def test_clustering_cost_is_near_the_best_of_ten_seeds(spark, sf0001):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    clustered = model_jobs._clustered(spark, sf0001)
    cols = [c for c in clustered.columns if c.startswith("scaled_")]
    pdf = clustered.select("cluster", *cols).toPandas()
    x = pdf[cols].to_numpy()
    ours = sum(((x[pdf["cluster"] == c] - x[pdf["cluster"] == c].mean(axis=0)) ** 2).sum()
               for c in pdf["cluster"].unique())
    vec = VectorAssembler(inputCols=cols, outputCol="v").transform(clustered.select(*cols))
    best = min(KMeans(k=10, seed=s, featuresCol="v", maxIter=100, tol=1e-9).fit(vec)
               .summary.trainingCost for s in range(10))
    assert ours <= 1.05 * best + 1e-9


def test_memory_for_splits_does_not_change_the_forest(spark, sf0001, monkeypatch):
    rows = model_jobs.training_rows(spark, sf0001)
    forests = []
    for megabytes in (detector.SPLIT_MEMORY_MB, 1, 256):
        monkeypatch.setattr(detector, "SPLIT_MEMORY_MB", megabytes)
        forests.append(detector.fit_detector(rows, trees=20, with_clusters=False).stages[-1])
        assert forests[-1].getMaxMemoryInMB() == megabytes
    assert len({f.toDebugString.split("\n", 1)[1] for f in forests}) == 1


def test_routing_keeps_each_row_once(spark, sf0001, scratch_dir):
    """Lines that are there twice stay two rows each."""
    rows = tables.flow_csv_rows(spark, sf0001)
    rows.union(rows).write.parquet(f"{scratch_dir}/flow_csv_rows.parquet")
    routed = model_jobs.cluster_routing(spark, scratch_dir)
    assert routed.count() == 2 * model_jobs.training_rows(spark, sf0001).count() > 0


def test_training_rows_of_one_file_are_spread_over_tasks(spark):
    rows = spark.range(0, 4 * detector.ROWS_PER_TASK, numPartitions=1).persist()
    even = detector.spread(rows)
    sizes = [r["count"] for r in even.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.1 * detector.ROWS_PER_TASK
    assert even.distinct().count() == sum(sizes) == 4 * detector.ROWS_PER_TASK
    few = spark.range(0, 100, numPartitions=1).persist()
    assert detector.spread(few) is few
