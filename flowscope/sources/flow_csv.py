"""Flow-feature CSV rows: typing, labelling and eligibility.

Earlier extraction runs wrote headerless 30-column CSV files, every field as
text, with ``nan``, ``inf``, ``-``, ``None`` and empty values.  Rows are
kept as ``(path, line_no, <30 text fields>)``; these functions type them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions.numeric import finite_or_zero, parse_double, parse_long
from flowscope.schemas import FLOW_COLUMNS, MODEL_FEATURES, flow_type


def label_from_path(path: Column) -> Column:
    """0 when the lower-cased path contains ``benign``, otherwise 1."""
    return F.when(F.lower(path).contains("benign"), 0).otherwise(1)


def typed_value(column: str) -> Column:
    """A flow field parsed to its type; non-numbers are null, ``nan``/``inf`` kept for doubles."""
    t = flow_type(column)
    if t == "string":
        return F.col(column)
    if t in ("int", "bigint"):
        return parse_long(F.col(column)).cast(t)
    return parse_double(F.col(column))


def training_set(rows: DataFrame) -> DataFrame:
    """All flow CSV rows typed and labelled; repeated lines stay."""
    return rows.select("path", "line_no", *[typed_value(c).alias(c) for c in FLOW_COLUMNS],
                       label_from_path(F.col("path")).alias("label"))


def eligible_rows(rows: DataFrame, min_sport: int = 1000, min_packets: int = 2) -> DataFrame:
    """Rows whose ``sport`` and ``total_pkts`` are integers with ``sport > 1000 AND total_pkts > 2``."""
    sport = parse_long(F.col("sport"))
    total = parse_long(F.col("total_pkts"))
    return rows.where((sport > min_sport) & (total > min_packets))


def clean_scoring_flows(rows: DataFrame) -> DataFrame:
    """Eligible rows with a numeric, non-NaN ``var_packet_size`` (infinite values pass)."""
    var = parse_double(F.col("var_packet_size"))
    e = eligible_rows(rows).where(var.isNotNull() & ~F.isnan(var))
    return e.select("path", "line_no", "src_ip", parse_long(F.col("sport")).cast("int").alias("sport"),
                    parse_long(F.col("total_pkts")).alias("total_pkts"),
                    parse_double(F.col("var_packet_size")).alias("var_packet_size"))


def coerce_numeric(value: Column) -> Column:
    """Lenient double with every bad, missing, NaN or infinite value as 0.0."""
    return finite_or_zero(parse_double(value))


def model_features() -> list[Column]:
    """The 22 model features as doubles (bad values 0), from text or typed flow columns."""
    return [F.when(F.col(c) == "UDP", 1.0).otherwise(0.0).alias("protocol_code") if c == "protocol"
            else coerce_numeric(F.col(c).cast("string")).alias(c) for c in MODEL_FEATURES]


def coerce_training_features(rows: DataFrame) -> DataFrame:
    """Eligible, labelled rows with the 22 model features as doubles (bad values 0).

    ``protocol_code`` uses the fixed codes TCP 0, UDP 1, anything else 0;
    the raw ``protocol`` text is kept for encoders fitted on the data.
    """
    return eligible_rows(rows).select("path", "line_no", "src_ip", "dst_ip", "protocol", *model_features(),
                                      label_from_path(F.col("path")).alias("label"))


def training_set_features(training: DataFrame) -> DataFrame:
    """The same features and label from a training set that is typed and labelled already."""
    return eligible_rows(training).select("protocol", *model_features(), "label")


def read_flow_csv(spark, path: str) -> DataFrame:
    """Scan a folder tree of headerless 30-column flow CSV files as text rows.

    Every field stays text (``typed`` later); the source file of each row is
    kept in ``path``.  Line numbers are not recoverable from a parallel
    scan, so ``line_no`` is a per-file row id that is unique, not positional.
    """
    schema = ", ".join(f"`{c}` string" for c in FLOW_COLUMNS)
    df = (spark.read.schema(schema).option("header", "false").option("recursiveFileLookup", "true")
          .option("nullValue", "\u0000").csv(path))
    return df.select(F.col("_metadata.file_path").alias("path"),
                     F.monotonically_increasing_id().alias("line_no"), *FLOW_COLUMNS)


def read_extracted_flows(spark, path: str) -> DataFrame:
    """Read back flow CSV folders written per set (``set_name=<name>/``), typed and labelled."""
    schema = ", ".join(f"`{c}` {flow_type(c)}" for c in FLOW_COLUMNS)
    df = spark.read.schema(schema).option("header", "false").csv(path)
    from flowscope.operators.training import set_label
    return df.select("set_name", *FLOW_COLUMNS, set_label(F.col("set_name")).alias("label"))


def read_training_set(spark, path: str) -> DataFrame:
    """Read back what ``write_training_set`` wrote: typed flow columns and ``label``, found by name in any order."""
    raw = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)
    return raw.select(*[typed_value(c).alias(c) for c in FLOW_COLUMNS], F.col("label").cast("int").alias("label"))
