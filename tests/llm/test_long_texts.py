"""Texts of several megabytes."""

from __future__ import annotations

import random

from flowscope.llm import licenses


def test_many_notices_in_one_long_text(spark):
    """Made-up prose of 5 MB with a thousand licence notices in it."""
    pick = random.Random(2)
    words = ["ka" + str(k) for k in range(3000)]
    mit = next(t for name, t in licenses.TEMPLATES if name == "MIT" and len(t) > 100)
    text = "\n".join(f"{' '.join(pick.choices(words, k=750))}\n{mit}" for _ in range(1000))
    assert len(text) > 5_000_000
    found = licenses.find_licenses(spark.createDataFrame([(1, text), (2, mit)], "doc_id long, text string"))
    assert sorted((r.doc_id, r.license, r.n_places) for r in found.collect()) == [(1, "MIT", 1000), (2, "MIT", 1)]
