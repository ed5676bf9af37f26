"""Reference SQL (DuckDB dialect) for the flow-CSV queries.

Each constant states, over the raw ``flow_csv_rows`` table (every field
text), what the query of the same name in ``csv_jobs`` or ``model_jobs``
returns.  Tests run them on DuckDB and compare.
"""

from flowscope.schemas import FLOW_COLUMNS, MODEL_FEATURES, flow_type


def _double(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


def _long(c: str) -> str:
    d = _double(c)
    return (f"CASE WHEN {d} IS NOT NULL AND NOT isnan({d}) AND {d} = floor({d}) "
            f"AND abs({d}) < 9.0e18 THEN CAST({d} AS BIGINT) END")


def _zero(c: str) -> str:
    d = _double(c)
    return f"CASE WHEN {d} IS NULL OR NOT isfinite({d}) THEN 0.0 ELSE {d} END"


LABEL = "CASE WHEN contains(lower(path), 'benign') THEN 0 ELSE 1 END"
ELIGIBLE = f"({_long('sport')}) > 1000 AND ({_long('total_pkts')}) > 2"


def _typed(c: str) -> str:
    t = flow_type(c)
    if t == "string":
        return c
    if t in ("int", "bigint"):
        return f"CAST({_long(c)} AS {'INTEGER' if t == 'int' else 'BIGINT'}) AS {c}"
    return f"{_double(c)} AS {c}"


NUMERIC_FEATURES = [c for c in MODEL_FEATURES if c != "protocol"]

COERCED = f"""
SELECT path, line_no, CASE WHEN protocol = 'UDP' THEN 1.0 ELSE 0.0 END::DOUBLE AS protocol_code,
       {", ".join(f"({_zero(c)})::DOUBLE AS {c}" for c in NUMERIC_FEATURES)},
       {LABEL} AS label
FROM flow_csv_rows WHERE {ELIGIBLE}
"""

MODEL_COLUMNS = ["protocol_code" if c == "protocol" else c for c in MODEL_FEATURES]

CLASS_BALANCE_SQL = f"""
SELECT {LABEL} AS label, count(*) AS rows, count(*) * 1.0 / sum(count(*)) OVER () AS share
FROM flow_csv_rows GROUP BY 1
"""

CLEAN_SCORING_FLOWS_SQL = f"""
SELECT path, line_no, src_ip, CAST({_long('sport')} AS INTEGER) AS sport,
       {_long('total_pkts')} AS total_pkts, {_double('var_packet_size')} AS var_packet_size
FROM flow_csv_rows
WHERE {ELIGIBLE} AND {_double('var_packet_size')} IS NOT NULL
  AND NOT isnan({_double('var_packet_size')})
"""

COERCE_TRAINING_FEATURES_SQL = f"SELECT * FROM ({COERCED})"

TRAINING_SET_BUILD_SQL = f"""
SELECT path, line_no, {", ".join(_typed(c) for c in FLOW_COLUMNS)}, {LABEL} AS label
FROM flow_csv_rows
"""

PROTOCOL_ENCODING_SQL = f"""
WITH e AS (SELECT path, line_no, protocol FROM flow_csv_rows WHERE {ELIGIBLE}),
     codes AS (SELECT protocol, CAST(row_number() OVER (ORDER BY protocol) - 1 AS DOUBLE) AS code
               FROM (SELECT DISTINCT protocol FROM e WHERE protocol IS NOT NULL))
SELECT e.path, e.line_no, e.protocol, coalesce(codes.code, 0.0) AS protocol_code
FROM e LEFT JOIN codes USING (protocol)
"""

MINMAX_SCALING_SQL = f"""
SELECT path, line_no,
       {", ".join(f"coalesce(({c} - min({c}) OVER ()) / nullif(max({c}) OVER () - min({c}) OVER (), 0), 0.0) AS scaled_{c}" for c in MODEL_COLUMNS)}
FROM ({COERCED})
"""

STANDARDIZE_FEATURES_SQL = f"""
SELECT path, line_no,
       {", ".join(f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0.0) AS z_{c}" for c in MODEL_COLUMNS)}
FROM ({COERCED})
"""

CORRELATION_COLUMNS = ["sport", "dport", *[c for c in FLOW_COLUMNS[5:]]]


def _finite_or_null(c: str) -> str:
    d = _double(c)
    return f"CASE WHEN isfinite({d}) THEN {d} END"


# One row per (row id, column, parsed value); unparseable, NaN and infinite values are null.
_LONG = f"""
SELECT rid, column_name, x FROM (
  SELECT row_number() OVER () AS rid,
         {", ".join(f"{_finite_or_null(c)} AS {c}" for c in CORRELATION_COLUMNS)}
  FROM flow_csv_rows)
UNPIVOT INCLUDE NULLS (x FOR column_name IN ({", ".join(CORRELATION_COLUMNS)}))
"""

_KEPT = f"""
SELECT column_name FROM ({_LONG}) GROUP BY column_name
HAVING count(x) > 0 AND min(coalesce(x, 0.0)) <> max(coalesce(x, 0.0))
"""

INFORMATIVE_COLUMNS_SQL = _KEPT

_PAIRS = f"""
WITH long AS ({_LONG}), kept AS ({_KEPT}),
     v AS (SELECT rid, column_name, coalesce(x, 0.0) AS x FROM long
           WHERE column_name IN (SELECT column_name FROM kept))
SELECT a.column_name AS a, b.column_name AS b,
       CASE WHEN a.column_name = b.column_name THEN 1.0 ELSE corr(a.x, b.x) END AS r
FROM v a JOIN v b USING (rid)
GROUP BY a.column_name, b.column_name
"""

FEATURE_CORRELATION_SQL = _PAIRS

CORRELATION_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(abs(r)) DESC, a ASC) AS INTEGER) AS rank,
       a, sum(abs(r)) AS total
FROM ({_PAIRS}) GROUP BY a
"""

QUERIES = {
    "informative_columns": INFORMATIVE_COLUMNS_SQL,
    "feature_correlation": FEATURE_CORRELATION_SQL,
    "correlation_ranking": CORRELATION_RANKING_SQL,
    "protocol_encoding": PROTOCOL_ENCODING_SQL,
    "minmax_scaling": MINMAX_SCALING_SQL,
    "standardize_features": STANDARDIZE_FEATURES_SQL,
}
