"""Exploring flow features: informative columns, correlation, PCA and clustering.

Matrices here are feature-by-feature (a few dozen columns), so they are
model-sized; every pass over the rows is a distributed MLlib or DataFrame
job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.numeric import parse_double


def finite_or_null(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def informative_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns (parsed as doubles) that are not all null and not constant once nulls are 0."""
    parsed = rows.select(*[finite_or_null(parse_double(F.col(c))).alias(c) for c in columns])
    agg = parsed.agg(*[F.count(c).alias(f"n_{c}") for c in columns],
                     *[F.min(F.coalesce(F.col(c), F.lit(0.0))).alias(f"lo_{c}") for c in columns],
                     *[F.max(F.coalesce(F.col(c), F.lit(0.0))).alias(f"hi_{c}") for c in columns]
                     ).first()
    return [c for c in columns if agg[f"n_{c}"] > 0 and agg[f"lo_{c}"] != agg[f"hi_{c}"]]


def zero_filled(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns parsed as doubles with nulls, NaN and infinities as 0."""
    return rows.select(*[F.coalesce(finite_or_null(parse_double(F.col(c))), F.lit(0.0)).alias(c)
                         for c in columns])


def correlation_pairs(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` as ``(a, b, r)`` rows."""
    spark = values.sparkSession
    columns = list(columns)
    if not columns:
        return spark.createDataFrame([], "a string, b string, r double")
    vec = VectorAssembler(inputCols=columns, outputCol="v").transform(values).select("v")
    matrix = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            r = 1.0 if i == j else float((matrix[i][j] + matrix[j][i]) / 2.0)
            rows.append((a, b, r))
    return spark.createDataFrame(rows, "a string, b string, r double")


def correlation_ranking(pairs: DataFrame) -> DataFrame:
    """Columns by total absolute correlation, largest first."""
    totals = pairs.groupBy("a").agg(F.sum(F.abs("r")).alias("total"))
    # One row per column: a few dozen rows.
    w = Window.orderBy(F.col("total").desc(), F.col("a").asc())
    return totals.select(F.row_number().over(w).cast("int").alias("rank"), "a", "total")


def pca_components(z_rows: DataFrame, columns: Sequence[str], k: int = 2):
    """Fitted PCA on already-centred, standardized columns."""
    vec = VectorAssembler(inputCols=list(columns), outputCol="z").transform(z_rows)
    return PCA(k=k, inputCol="z", outputCol="pcs").fit(vec)


def project(z_rows: DataFrame, columns: Sequence[str], pca_model, names=("pc1", "pc2")) -> DataFrame:
    vec = VectorAssembler(inputCols=list(columns), outputCol="z").transform(z_rows)
    out = pca_model.transform(vec).withColumn("_pcs", vector_to_array("pcs"))
    for i, n in enumerate(names):
        out = out.withColumn(n, F.col("_pcs")[i])
    return out.drop("z", "pcs", "_pcs")


def best_kmeans(rows: DataFrame, features_col: str, k: int, seed: int = 42,
                runs: int = 5, max_iter: int = 100) -> KMeansModel:
    """K-means fitted from several seeded starts; the lowest within-cluster cost wins."""
    best, best_cost = None, None
    vectors = rows.select(features_col).persist()   # computed once for all starts
    try:
        for r in range(runs):
            model = KMeans(k=k, seed=seed + r, featuresCol=features_col, predictionCol="cluster",
                           maxIter=max_iter, tol=1e-9).fit(vectors.select(features_col))
            cost = model.summary.trainingCost
            if best is None or cost < best_cost:
                best, best_cost = model, cost
    finally:
        vectors.unpersist()
    return best


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Per cluster: size, botnet and benign rows, botnet ratio."""
    agg = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_if(F.col("label") == 1).alias("botnet"))
    return agg.select(F.col("cluster").cast("int").alias("cluster"), "size", "botnet",
                      (F.col("size") - F.col("botnet")).alias("benign"),
                      (F.col("botnet") / F.col("size")).alias("botnet_ratio"))


def nearest_of(points: DataFrame, centres: list[tuple[int, float, float]],
               x: str = "pc1", y: str = "pc2") -> DataFrame:
    """Nearest of a few fixed 2-D centres (ties to the smaller id) and its distance.

    The centres are literals in the plan (k of them), so no join is needed.
    """
    dists = [F.struct(F.sqrt((F.col(x) - F.lit(cx)) ** 2 + (F.col(y) - F.lit(cy)) ** 2)
                      .alias("d"), F.lit(cid).alias("id")) for cid, cx, cy in sorted(centres)]
    best = F.array_min(F.array(*dists))
    return points.withColumn("_best", best).withColumn("nearest", F.col("_best.id").cast("int")) \
        .withColumn("distance", F.col("_best.d")).drop("_best")
