"""Feature preparation: protocol codes, min-max scaling, standardisation, splitting.

Fitted parameters are a few numbers per feature, computed by one distributed
aggregation and applied back as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.schemas import MODEL_COLUMNS


def fit_protocol_encoder(rows: DataFrame, column: str = "protocol") -> StringIndexerModel:
    """Codes for protocol texts in sorted order (``TCP`` 0, ``UDP`` 1 when those two occur)."""
    return StringIndexer(inputCol=column, outputCol=f"{column}_index", handleInvalid="keep",
                         stringOrderType="alphabetAsc").fit(rows)


def encode_protocol(rows: DataFrame, model: StringIndexerModel, column: str = "protocol",
                    output: str = "protocol_code") -> DataFrame:
    """Apply fitted codes; an unseen or null protocol gets 0 for that row only."""
    n = len(model.labels)
    coded = model.setInputCol(column).setOutputCol("_proto_index").transform(rows)
    return coded.withColumn(output, F.when(F.col("_proto_index") >= n, 0.0)
                            .otherwise(F.col("_proto_index"))).drop("_proto_index")


def fit_ranges(rows: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> dict[str, tuple]:
    """Training minimum and maximum of each column (one aggregation, 2 values per column)."""
    agg = rows.agg(*[F.min(c).alias(f"min_{c}") for c in columns],
                   *[F.max(c).alias(f"max_{c}") for c in columns]).first()
    return {c: (agg[f"min_{c}"], agg[f"max_{c}"]) for c in columns}


def minmax_scaled(rows: DataFrame, ranges: dict[str, tuple], prefix: str = "scaled_") -> DataFrame:
    """``(x - min) / (max - min)`` per column, 0 where the range is empty.

    Values outside the fitted range are not clipped.
    """
    cols = []
    for c, (lo, hi) in ranges.items():
        if lo is None or hi is None or hi == lo:
            cols.append(F.lit(0.0).alias(f"{prefix}{c}"))
        else:
            cols.append(((F.col(c) - F.lit(lo)) / F.lit(hi - lo)).alias(f"{prefix}{c}"))
    return rows.select("*", *cols)


def fit_moments(rows: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> dict[str, tuple]:
    """Mean and population standard deviation of each column."""
    agg = rows.agg(*[F.avg(c).alias(f"mean_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"sd_{c}") for c in columns]).first()
    return {c: (agg[f"mean_{c}"], agg[f"sd_{c}"]) for c in columns}


def standardized(rows: DataFrame, moments: dict[str, tuple], prefix: str = "z_") -> DataFrame:
    """``(x - mean) / sd`` per column (population sd), 0 where sd is 0."""
    cols = []
    for c, (mean, sd) in moments.items():
        if mean is None or not sd:
            cols.append(F.lit(0.0).alias(f"{prefix}{c}"))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(f"{prefix}{c}"))
    return rows.select("*", *cols)


def split_key(seed: int, *key: str | Column) -> Column:
    """A value in [0, 1) that depends only on the row's key and the seed."""
    h = F.xxhash64(F.lit(seed), *key)
    return F.pmod(h, F.lit(1_000_000)).cast("double") / 1_000_000.0


def with_split(rows: DataFrame, test: float = 0.2, seed: int = 42,
               key: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """Add ``is_test``: an unstratified split repeatable under any partitioning."""
    return rows.withColumn("is_test", split_key(seed, *key) < F.lit(test))
