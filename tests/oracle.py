"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _sort_key(row: tuple):
    """Exact values first, then floats to 6 significant digits (for ordering only)."""
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    approx = tuple("nan" if math.isnan(v) else f"{v:.6g}" for v in row if isinstance(v, float))
    return exact + approx


def _equal(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_matches(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> None:
    """Same rows in any order; doubles equal within a relative ``rel``."""
    cols, expected = duckdb_rows(sql, data_dir)
    actual = spark_df.select(*cols).collect()
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row counts differ: spark {len(a)}, sql {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e)
             if len(x) != len(y) or not all(_equal(p, q, rel) for p, q in zip(x, y))]
    if diffs:
        x, y = diffs[0]
        fields = [(c, p, q) for c, p, q in zip(cols, x, y) if not _equal(p, q, rel)]
        raise AssertionError(f"{len(diffs)} rows differ; first at {x[:6]}: {fields}")
