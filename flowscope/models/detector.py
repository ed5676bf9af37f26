"""The botnet detector: protocol encoder, min-max scaler, k-means and a random forest.

Fitted as one MLlib ``PipelineModel`` and saved with its own writer.  The
forest alone decides the label; the cluster id is computed beside it for
profiling and routing.  Scoring without a classifier is an error unless
the benign fallback is asked for explicitly.
"""

from __future__ import annotations

import hashlib
import warnings

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import MinMaxScaler, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.models.features import fit_protocol_encoder
from flowscope.schemas import MODEL_COLUMNS
from flowscope.session import checkpoint_root
from flowscope.streaming.store import exists

NUMERIC_FEATURES = [c for c in MODEL_COLUMNS if c != "protocol_code"]

BOTNET, BENIGN = "Botnet", "Benign"

# Forest regularisation: shallow trees whose nodes keep at least 20
# training rows, so that trees do not fit label noise in weakly informative
# flow features (fully grown trees did worse than the majority label).
MAX_DEPTH = 6
MIN_INSTANCES = 20

# Counts that a task holds while it looks for splits.  The forest is the same with any value; with
# Spark's default of 256 the counts of all trees are updated at random places far beyond the CPU's cache.
SPLIT_MEMORY_MB = 24

# Training rows that are worth a task of their own.
ROWS_PER_TASK = 5_000


class MissingClassifierError(RuntimeError):
    """The model folder has no fitted forest."""


def _assemble() -> VectorAssembler:
    return VectorAssembler(inputCols=MODEL_COLUMNS, outputCol="features", handleInvalid="keep")


def _protocol_codes(n_labels: int) -> SQLTransformer:
    # Unseen or null protocols land in the extra index n_labels; they get 0.
    return SQLTransformer(statement=(
        "SELECT *, CASE WHEN protocol_index >= {n} THEN 0.0 ELSE protocol_index END "
        "AS protocol_code FROM __THIS__").format(n=n_labels))


def spread(rows: DataFrame) -> DataFrame:
    """Persisted ``rows``, dealt out anew if one task has far more than its share of them.

    Fitting reads them many times, and a file that cannot be split would leave all of that to one core.
    """
    total, most = (rows.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first())
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, total // ROWS_PER_TASK)
    if most * tasks <= 1.5 * total:
        return rows
    even = rows.repartition(tasks).persist()
    even.count()
    rows.unpersist()
    return even


def fit_detector(training: DataFrame, trees: int = 300, seed: int = 42, k: int = 10,
                 max_depth: int = MAX_DEPTH, feature_subset: str = "all",
                 with_clusters: bool = True, min_instances: int = MIN_INSTANCES) -> PipelineModel:
    """Fit encoder, scaler, k-means and forest on labelled, coerced rows.

    ``training`` has ``protocol`` text, the 21 numeric features as doubles and
    ``label``.  The scaler is fitted here, so only these rows set its range.
    """
    base = training.select("protocol", *NUMERIC_FEATURES,
                           F.col("label").cast("double").alias("label"))
    encoder = fit_protocol_encoder(base).setInputCol("protocol").setOutputCol("protocol_index")
    codes = _protocol_codes(len(encoder.labels))
    assembler = _assemble()
    prepared = assembler.transform(codes.transform(encoder.transform(base)))
    prepared = spread(prepared.select("features", "label").persist())
    try:
        scaler = MinMaxScaler(inputCol="features", outputCol="scaled").fit(prepared)
        scaled = scaler.transform(prepared)
        stages = [encoder, codes, assembler, scaler]
        if with_clusters:
            km = KMeans(k=k, seed=seed, featuresCol="scaled", predictionCol="cluster",
                        maxIter=100, tol=1e-9).fit(scaled)
            stages.append(km)
        forest = RandomForestClassifier(
            featuresCol="scaled", labelCol="label", numTrees=trees, seed=seed,
            featureSubsetStrategy=feature_subset, maxDepth=max_depth,
            minInstancesPerNode=min_instances, maxMemoryInMB=SPLIT_MEMORY_MB,
            predictionCol="prediction_value", probabilityCol="probability",
            rawPredictionCol="raw_prediction").fit(scaled)
        stages.append(forest)
    finally:
        prepared.unpersist()
    return PipelineModel(stages=stages)


def has_classifier(model: PipelineModel) -> bool:
    from pyspark.ml.classification import RandomForestClassificationModel
    return any(isinstance(s, RandomForestClassificationModel) for s in model.stages)


def score(flows: DataFrame, model: PipelineModel, keep: list[str] | None = None) -> DataFrame:
    """Label flows with the forest.  ``flows`` carries ``protocol`` text and the
    21 numeric features as doubles; the output adds ``prediction``
    (``Botnet``/``Benign``), ``prediction_code`` and ``cluster`` when present.
    """
    if not has_classifier(model):
        raise MissingClassifierError("the detector has no fitted classifier")
    # The model derives its own protocol code and cluster id.
    out = model.transform(flows.drop(*[c for c in ("protocol_code", "cluster") if c in flows.columns]))
    out = out.withColumn("prediction_code", F.col("prediction_value").cast("int"))
    out = out.withColumn("prediction", F.when(F.col("prediction_code") == 1, F.lit(BOTNET))
                         .otherwise(F.lit(BENIGN)))
    drop = [c for c in ("features", "scaled", "raw_prediction", "probability", "protocol_index",
                        "prediction_value") if c in out.columns]
    out = out.drop(*drop)
    return out.select(*keep, "prediction", "prediction_code") if keep else out


def score_benign_fallback(flows: DataFrame, keep: list[str]) -> DataFrame:
    """Opt-in scoring with no classifier: every flow is ``Benign``."""
    warnings.warn("no classifier found: every flow is labelled Benign", RuntimeWarning,
                  stacklevel=2)
    return flows.select(*keep, F.lit(BENIGN).alias("prediction"),
                        F.lit(0).alias("prediction_code"))


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_folder(spark: SparkSession, source_path: str, **params) -> str:
    """Where a detector fitted on ``source_path`` with ``params`` is kept.

    The name changes with the path, size and modification time of any input
    file, on every storage that Spark lists, and with the forest's settings, so
    a changed input trains a new model.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_path)
             .agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")))
             .first())
    ident = f"{source_path}|{list(files)}|{MAX_DEPTH}|{MIN_INSTANCES}|{sorted(params.items())}"
    digest = hashlib.sha1(ident.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/flowscope/models/detector-{digest}"


def load_or_fit(spark: SparkSession, source_path: str, training: DataFrame, **params) -> PipelineModel:
    """Load the detector saved for this input and parameters, fitting it once if absent."""
    folder = model_folder(spark, source_path, **params)
    done = f"{folder}-saved"   # written last, so half a model is never loaded
    if exists(spark, done):
        return load(folder)
    model = fit_detector(training, **params)
    save(model, folder)
    spark.createDataFrame([("saved",)], "value string").write.mode("overwrite").text(done)
    return load(folder)
