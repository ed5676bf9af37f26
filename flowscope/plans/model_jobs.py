"""Jobs that fit, apply and inspect the detector and its feature space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.models import detector, evaluation, exploration, features
from flowscope.operators import captures, flows, hosts, monitoring
from flowscope.operators.decode import accepted_packets
from flowscope.schemas import FLOW_KEY, FLOW_STATISTICS, MODEL_COLUMNS, MODEL_STATISTICS
from flowscope.session import checkpoint_root, work_folder
from flowscope.sources import catalog, flow_csv, sinks, tables

CORRELATION_COLUMNS = ["sport", "dport", *FLOW_STATISTICS]
FLOW_KEYS = ["capture_id", *FLOW_KEY]


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible, labelled CSV rows with the 22 model features as doubles."""
    return flow_csv.coerce_training_features(tables.flow_csv_rows(spark, data_dir))


def detector_for(spark: SparkSession, data_dir: str, trees: int = 300, seed: int = 42):
    """The detector fitted on the data folder's flow CSV rows (fitted once, then loaded)."""
    source = tables.table_path(data_dir, "flow_csv_rows")
    return detector.load_or_fit(spark, source, training_rows(spark, data_dir),
                                trees=trees, seed=seed)


def score_capture_flows(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Eligible capture flows with their 22 unscaled features and the forest's label.

    Key ports are kept as ``key_sport``/``key_dport`` (integers) beside the
    double-valued feature columns of the same names.
    """
    frames = tables.frames(spark, data_dir)
    model = model or detector_for(spark, data_dir)
    e = flows.eligible_flows(frames).where(~F.isnan("var_packet_size"))
    model_in = e.select(
        "capture_id", "src_ip", "dst_ip", F.col("sport").alias("key_sport"),
        F.col("dport").alias("key_dport"), "protocol",
        *[F.col(c).cast("double").alias(c) for c in ["sport", "dport", *MODEL_STATISTICS]])
    # The model derives its own protocol code; the exported one is the fixed
    # TCP 0 / UDP 1 code of the eligible features, whatever the encoder saw.
    scored = detector.score(model_in, model).withColumn(
        "protocol_code", flows.protocol_code_fixed(F.col("protocol")))
    return scored.select("capture_id", "src_ip", "dst_ip", "key_sport", "key_dport", "protocol",
                         *MODEL_COLUMNS, "prediction", "prediction_code")


def flow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible capture flow labelled by the forest of the fitted detector."""
    scored = score_capture_flows(spark, data_dir)
    return scored.select("capture_id", "src_ip", "dst_ip", F.col("key_sport").alias("sport"),
                         F.col("key_dport").alias("dport"), "protocol", "prediction",
                         "prediction_code")


def benign_fallback_scoring(spark: SparkSession, data_dir: str, enabled: bool = False) -> DataFrame:
    """Opt-in: with no classifier every eligible capture flow is ``Benign``."""
    if not enabled:
        raise detector.MissingClassifierError("no classifier and the benign fallback is off")
    packets = accepted_packets(tables.frames(spark, data_dir))
    e = flows.eligible(packets.groupBy(*FLOW_KEYS).agg(F.count(F.lit(1)).alias("total_pkts")))
    return detector.score_benign_fallback(e, FLOW_KEYS)


def detector_training(spark: SparkSession, data_dir: str, out_path: str | None = None,
                      trees: int = 300, seed: int = 42) -> DataFrame:
    """Fit encoder, scaler, 10-cluster k-means and forest; save; summarise the stages."""
    training = training_rows(spark, data_dir)
    model = detector.fit_detector(training, trees=trees, seed=seed)
    path = out_path or work_folder(spark, "detector")
    detector.save(model, path)
    rows = [(i, type(s).__name__, path) for i, s in enumerate(model.stages)]
    return spark.createDataFrame(rows, "stage int, kind string, model_path string")


def protocol_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol codes fitted on eligible CSV rows (sorted labels), unseen values 0."""
    rows = flow_csv.eligible_rows(tables.flow_csv_rows(spark, data_dir)).select(
        "path", "line_no", "protocol")
    model = features.fit_protocol_encoder(rows)
    return features.encode_protocol(rows, model).select("path", "line_no", "protocol",
                                                        "protocol_code")


def minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_rows(spark, data_dir)
    scaled = features.minmax_scaled(rows, features.fit_ranges(rows))
    return scaled.select("path", "line_no", *[f"scaled_{c}" for c in MODEL_COLUMNS])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_rows(spark, data_dir)
    z = features.standardized(rows, features.fit_moments(rows))
    return z.select("path", "line_no", *[f"z_{c}" for c in MODEL_COLUMNS])


def _standardized_rows(spark, data_dir):
    rows = training_rows(spark, data_dir)
    return features.standardized(rows, features.fit_moments(rows))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of the standardized model features."""
    z = _standardized_rows(spark, data_dir)
    zc = [f"z_{c}" for c in MODEL_COLUMNS]
    model = exploration.pca_components(z, zc)
    return exploration.project(z, zc, model).select("path", "line_no", "pc1", "pc2")


def informative_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.flow_csv_rows(spark, data_dir)
    kept = exploration.informative_columns(rows, CORRELATION_COLUMNS)
    return spark.createDataFrame([(c,) for c in kept], "column_name string")


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.flow_csv_rows(spark, data_dir)
    kept = exploration.informative_columns(rows, CORRELATION_COLUMNS)
    return exploration.correlation_pairs(exploration.zero_filled(rows, kept), kept)


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.correlation_ranking(feature_correlation(spark, data_dir))


def dataset_split(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    rows = tables.flow_csv_rows(spark, data_dir)
    return features.with_split(rows, test, seed).select("path", "line_no", "is_test")


def _clustered(spark, data_dir, k=10, seed=42):
    rows = training_rows(spark, data_dir)
    scaled = features.minmax_scaled(rows, features.fit_ranges(rows))
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=[f"scaled_{c}" for c in MODEL_COLUMNS],
                          outputCol="scaled").transform(scaled)
    model = exploration.best_kmeans(vec, "scaled", k, seed)
    return model.transform(vec).drop("scaled")


def flow_clustering(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """K-means (k = 10) on min-max scaled model features; a cluster id per row."""
    return _clustered(spark, data_dir, k, seed).select(
        "path", "line_no", F.col("cluster").cast("int").alias("cluster"))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.cluster_profile(_clustered(spark, data_dir))


def cluster_routing(spark: SparkSession, data_dir: str, pure: float = 0.95) -> DataFrame:
    """Forest labels overridden by cluster rules derived from the cluster profile.

    A cluster whose training rows are at least ``pure`` botnet (or benign)
    routes its rows to that label; other clusters keep the forest's label.
    """
    # The model has a cluster column of its own, so the rows carry theirs as ``km`` through scoring.
    clustered = (_clustered(spark, data_dir).drop(*[f"scaled_{c}" for c in MODEL_COLUMNS])
                 .withColumnRenamed("cluster", "km").cache())
    profile = exploration.cluster_profile(clustered.withColumnRenamed("km", "cluster"))
    rules = profile.select(F.col("cluster").alias("rule_cluster"), F.when(F.col("botnet_ratio") >= pure, F.lit("Botnet"))
                           .when(F.col("botnet_ratio") <= 1 - pure, F.lit("Benign"))
                           .alias("rule"))
    scored = detector.score(clustered, detector_for(spark, data_dir)).withColumnRenamed("prediction", "forest_prediction")
    # One rule row per cluster (k rows): a bounded broadcast.
    joined = scored.join(F.broadcast(rules), F.col("km") == F.col("rule_cluster"), "left")
    return joined.select("path", "line_no", F.col("km").cast("int").alias("cluster"),
                         "forest_prediction", "rule",
                         F.coalesce(F.col("rule"), F.col("forest_prediction")).alias("prediction"))


def pca_clusters(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """K-means (k = 5) on the two-component projection, with each point's centroid."""
    from pyspark.ml.feature import VectorAssembler
    points = pca_projection(spark, data_dir)
    vec = VectorAssembler(inputCols=["pc1", "pc2"], outputCol="pc").transform(points)
    model = exploration.best_kmeans(vec, "pc", k, seed)
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    cdf = spark.createDataFrame(centres, "cluster int, centroid_pc1 double, centroid_pc2 double")
    out = model.transform(vec).withColumn("cluster", F.col("cluster").cast("int"))
    # k centroid rows: a fixed, tiny broadcast.
    return out.join(F.broadcast(cdf), "cluster").select(
        "path", "line_no", "pc1", "pc2", "cluster", "centroid_pc1", "centroid_pc2")


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's nearest k = 10 centre after projecting centres into the PCA plane."""
    z = _standardized_rows(spark, data_dir)
    zc = [f"z_{c}" for c in MODEL_COLUMNS]
    pca = exploration.pca_components(z, zc)
    clusters = _clustered(spark, data_dir).select("path", "line_no", "cluster")
    # A centre is the mean of its rows, so in standardized space it is the
    # mean of the rows' standardized values.
    centres_z = z.join(clusters, ["path", "line_no"]).groupBy("cluster").agg(
        *[F.avg(c).alias(c) for c in zc])
    centres = exploration.project(centres_z, zc, pca).select("cluster", "pc1", "pc2").collect()
    points = exploration.project(z, zc, pca).select("path", "line_no", "pc1", "pc2")
    near = exploration.nearest_of(points, [(int(r.cluster), r.pc1, r.pc2) for r in centres])
    return near.select("path", "line_no", "nearest", "distance")


def holdout_training(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = 42,
                     test: float = 0.2, out_path: str | None = None) -> DataFrame:
    """Fit a 200-tree forest on the training side and report its test accuracy."""
    rows = features.with_split(training_rows(spark, data_dir), test, seed).cache()
    train, held = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    model = detector.fit_detector(train, trees=trees, seed=seed, feature_subset="sqrt",
                                  with_clusters=False)
    detector.save(model, out_path or work_folder(spark, "holdout-detector"))
    scored = detector.score(held, model)
    acc = scored.agg(F.count(F.lit(1)).alias("test_rows"),
                     F.count_if(F.col("prediction_code") == F.col("label")).alias("_ok"))
    n_train = train.agg(F.count(F.lit(1)).alias("train_rows"))
    return n_train.join(acc, how="cross").select(
        "train_rows", "test_rows",
        F.coalesce(F.try_divide(F.col("_ok"), F.col("test_rows")), F.lit(0.0))
        .cast("double").alias("test_accuracy"))


def detector_evaluation(spark: SparkSession, data_dir: str, trees: int = 300,
                        seed: int = 42, test: float = 0.2) -> DataFrame:
    """Per-class metrics of the detector fitted on the training side, on the test side."""
    rows = features.with_split(training_rows(spark, data_dir), test, seed).cache()
    model = detector.fit_detector(rows.where(~F.col("is_test")), trees=trees, seed=seed)
    scored = detector.score(rows.where(F.col("is_test")), model)
    return evaluation.classification_report(scored)


def train_test_confusion(spark: SparkSession, data_dir: str, trees: int = 300,
                         seed: int = 42, test: float = 0.2) -> DataFrame:
    """Confusion counts and accuracy on the training and the test side, to see overfitting."""
    rows = features.with_split(training_rows(spark, data_dir), test, seed)
    model = detector.fit_detector(rows.where(~F.col("is_test")), trees=trees, seed=seed)
    return evaluation.confusion_by_side(detector.score(rows, model))


def training_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature, how many eligible capture flows lie outside the training range."""
    return evaluation.range_check(training_rows(spark, data_dir),
                                  flows.eligible_flows(tables.frames(spark, data_dir)))


def host_detection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture set, the detector's host verdicts against the listed infected hosts."""
    sets = tables.load(spark, data_dir, "capture_sets")
    return monitoring.host_detection_accuracy(
        tables.frames(spark, data_dir), sets,
        catalog.monitored_hosts(tables.load(spark, data_dir, "address_lists"), sets),
        score_capture_flows(spark, data_dir))


def scored_csv_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Scored capture flows as exported CSV rows (written with a header)."""
    scored = score_capture_flows(spark, data_dir)
    frame = sinks.scored_csv_frame(scored, MODEL_COLUMNS)
    sinks.write_scored_csv(frame, out_path or work_folder(spark, "scored-csv"))
    return frame


def rescore_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the exported scored CSV again and count agreement with its stored labels."""
    path = work_folder(spark, "scored-csv")
    model = detector_for(spark, data_dir)
    sinks.write_scored_csv(sinks.scored_csv_frame(score_capture_flows(spark, data_dir, model),
                                                  MODEL_COLUMNS), path)
    back = spark.read.option("header", "true").csv(path)
    numeric = [c for c in MODEL_COLUMNS if c != "protocol_code"]
    # Columns are bound by name; the stored protocol is the fixed code
    # (TCP 0, UDP 1), turned back into text for the model's own encoder.
    codes = F.coalesce(flow_csv.coerce_numeric(F.col("protocol")), F.lit(0.0))
    model_in = back.select(
        F.col("label").alias("stored_label"),
        F.when(codes == 1.0, F.lit("UDP")).otherwise(F.lit("TCP")).alias("protocol"),
        *[flow_csv.coerce_numeric(F.col(c)).alias(c) for c in numeric])
    rescored = detector.score(model_in, model)
    return rescored.groupBy("stored_label", F.col("prediction").alias("new_label")).agg(
        F.count(F.lit(1)).alias("count"))


def offline_detection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every capture flow, write the scored CSV and host verdict lines; return verdicts."""
    out_dir = out_dir or work_folder(spark, "offline-detection")
    frames = tables.frames(spark, data_dir)
    checkpoint_root(spark)
    # The CSV and the verdicts read the same scored flows, and the report and the caller the same verdicts.
    scored = score_capture_flows(spark, data_dir).checkpoint(eager=True)
    sinks.write_scored_csv(sinks.scored_csv_frame(scored, MODEL_COLUMNS), f"{out_dir}/scored")
    sources = captures.source_hosts(frames).select("src_ip")
    verdicts = hosts.host_verdicts(scored.select("src_ip", "prediction_code"), sources).checkpoint(eager=True)
    lines = hosts.host_report_lines(verdicts)
    sinks.write_host_report(lines, f"{out_dir}/hosts")
    return verdicts


def detector_path(spark: SparkSession, data_dir: str, trees: int = 300, seed: int = 42) -> str:
    """Folder of the detector fitted on the data folder's flow CSV rows (fitted once)."""
    detector_for(spark, data_dir, trees=trees, seed=seed)
    source = tables.table_path(data_dir, "flow_csv_rows")
    return detector.model_folder(spark, source, trees=trees, seed=seed)
