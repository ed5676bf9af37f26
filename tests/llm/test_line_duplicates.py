"""Shared lines against a direct count, with range bounds that cut through a common line."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from flowscope.llm import line_duplicates

COMMON = "Made up for this test: a notice that very many documents carry"


def direct(rows, min_documents=5):
    """Count the documents of each line, then drop it everywhere but in the largest id."""
    key = lambda line: re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", line).translate({c: c + 32 for c in range(65, 91)})
    owners = defaultdict(set)
    rank = lambda i: float("-inf") if i is None else i
    for i, text in rows:
        for line in (text or "").split("\n"):
            owners[key(line)].add(rank(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 40 and len(owners[key(x)]) >= min_documents
                                         and rank(i) != max(owners[key(x)]))]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def made_up(n):
    pick = random.Random(5)
    some = [f"line {k} " + "x" * pick.randrange(28, 50) for k in range(40)]
    rows = []
    for i in range(n):
        lines = pick.choices(some, k=pick.randrange(6)) + [f"only here {i} " + "é" * 40]
        if i % 3 == 0:
            lines += [f"  {COMMON.upper()}\r", COMMON]
        pick.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    return rows


def found(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, keep string, line int")
    kept = line_duplicates.keep_lines(docs, line_duplicates.keep_bitmaps(docs, **options))
    return sorted(map(tuple, kept.collect()), key=str)


def test_lines_equal_a_direct_count(spark):
    rows = made_up(400)
    assert found(spark, rows) == direct(rows)
    assert found(spark, rows, min_documents=200) == direct(rows, 200) == sorted(
        [(i, t.count("\n") + 1, 0, t) for i, t in rows], key=str)


def test_odd_rows(spark):
    long = "\n".join(["another line that is made up and long enough"] * 30000)
    rows = [(1, None), (2, ""), (3, "\n"), (None, COMMON), (None, COMMON), (None, f"{COMMON}\nmore"), (7, long), (8, long),
            (8, long), (8, COMMON), (9, COMMON), (10, COMMON), (11, f"\n{COMMON} \n{COMMON}"), (12, long), (13, long), (14, long)]
    assert found(spark, rows) == direct(rows)
    assert found(spark, []) == []


def test_small_partitions(spark):
    """With very many partitions, each hash lies at an edge, and the common line in several of them."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    held = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "60")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        rows = made_up(120)
        assert found(spark, rows) == direct(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", held)
