"""Hard negatives against a direct search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flowscope.llm import hard_negatives
from flowscope.llm.hard_negatives import bit_planes, scores


def direct(rows, every, low=80, high=100):
    usable = {}
    for i, label, x in rows:
        if i is not None and label is not None and x is not None and all(v is not None and np.isfinite(v) for v in x):
            values = [int(np.floor(256 * float(np.float32(v)))) for v in x]
            usable[i] = min(usable.get(i, (label, values)), (label, values))
    width = max((len(v) for _, v in usable.values()), default=0)
    vector = {i: np.array(v + [0] * (width - len(v)), dtype=object) for i, (_, v) in usable.items()}
    out = []
    for a in usable:
        if a % every:
            continue
        ranked = sorted((-int(vector[a] @ vector[i]) if width else 0, i) for i in usable if i != a)
        for p, positive in [(-s, i) for s, i in ranked if usable[i][0] == usable[a][0]][:5]:
            close = [(i, -s) for s, i in ranked if usable[i][0] != usable[a][0] and low * p <= -100 * s <= high * p][:5]
            out += [(a, positive, k, i, p, s) for k, (i, s) in enumerate(close, 1)]
    return sorted(out)


def found(spark, rows, every):
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, rank string")
    return sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % every == 0).collect()))


def test_lookups_give_inner_products():
    pick = np.random.default_rng(3)
    for size, top in ((1, 2), (8, 200), (13, 1 << 22)):
        a, x = pick.integers(-top, top, (70, size)), pick.integers(-top, top, (1500, size))
        assert (scores(a, bit_planes(x)) == x @ a.T).all()


def test_negatives_equal_a_direct_search(spark):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(4, 20))
    rows = [(i, int(pick.integers(5)), (centres[i % 4] + pick.normal(size=20) * 0.3).tolist()) for i in range(600)]
    rows += [(1000 + i, i % 5, rows[7][2]) for i in range(60)]          # equal vectors, so all their scores tie
    want = direct(rows, 10)
    assert want and found(spark, rows, 10) == want


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0]), (2, 1, []), (3, 2, [1.0, 0.5, 0.25]), (4, 2, [0.9, 0.5]), (5, None, [1.0]),
            (6, 2, None), (None, 2, [1.0]), (7, 2, [nan, 1.0]), (8, 2, [inf]), (9, 2, [None, 1.0]), (4, 2, [0.9, 0.5]),
            (10, 3, [-1.0, -1.0]), (20, 3, [1.0, -1.0]), (30, -4, [0.5])]
    assert found(spark, rows, 10) == direct(rows, 10) != []
    assert found(spark, [], 10) == []
    assert found(spark, rows[5:10], 10) == []
