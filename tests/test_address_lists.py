"""Address lists name their sets somewhere inside a file name or a line."""

from __future__ import annotations

from flowscope.sources.catalog import monitored_hosts


def _hosts(spark, lines, names):
    listed = spark.createDataFrame([(f"/lists/{f}", i, line) for i, (f, line) in enumerate(lines)],
                                   "path string, line_no long, line string")
    return monitored_hosts(listed, spark.createDataFrame([(n,) for n in names], "name string"))


def test_names_are_found_anywhere_and_short_ones_too(spark):
    # Made-up lists.
    lines = [("ip-of-net_seven.txt", "10.0.0.1\t10.0.0.2 "), ("ip-netseven.txt", "10.0.0.3"),
             ("all_ips.txt", "Net_Eight: 10.0.0.4 eight"), ("all_ips.txt", "xq 10.0.0.5"), ("all_ips.txt", None),
             ("notes.txt", "Net_Eight 10.0.0.6")]
    found = _hosts(spark, lines, ["Net_Seven", "net_eight", "Q", None, "Net_Nine"]).collect()
    assert sorted(map(tuple, found)) == [("Net_Seven", "10.0.0.3"), ("Q", "10.0.0.5"), ("net_eight", "10.0.0.4")]


def test_many_sets_need_no_nested_loop(spark):
    names = [f"capture-{n}" for n in range(3000)]
    found = _hosts(spark, [("ips.txt", f"capture-{n} 10.0.{n // 250}.{n % 250}") for n in range(1000, 3000)], names)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert found.where("set_name = 'capture-2999'").collect()[0].ip == "10.0.11.249"
