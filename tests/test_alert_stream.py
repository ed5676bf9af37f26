"""Alerts of a drained topic equal the batch form, however late messages come."""

from __future__ import annotations

import json

from flowscope.operators import hosts
from flowscope.sources import messages
from flowscope.streaming import crossings

SCHEMA = "topic_partition int, msg_offset long, msg_key string, msg_value string, broker_ts timestamp"


def _log(spark, events, first_offset):
    """Made-up prediction messages (source, time or None, label)."""
    rows = [(0, first_offset + i, None,
             json.dumps({"src_ip": ip, "timestamp": at, "flow_id": f"f{i}", "prediction": label}), None)
            for i, (ip, at, label) in enumerate(events)]
    return spark.createDataFrame(rows, SCHEMA)


def test_only_hours_that_may_hold_a_crossing_are_read(spark):
    # Made-up counts: (host, hour, predictions, of them Botnet, batch).
    counts = spark.createDataFrame([
        ("quiet", 1, 50, 0, 0), ("quiet", 2, 50, 1, 1),       # 1 of 51 at best
        ("late", 1, 10, 0, 0), ("late", 3, 10, 1, 0), ("late", 2, 5, 1, 1),
        ("old", 1, 1, 1, 0), ("alerted", 1, 1, 1, 1)], "src_ip string, hour long, flows long, botnet long, batch_id int")
    alerted = spark.createDataFrame([("alerted",)], "src_ip string")
    found = crossings.hours_to_read(counts, alerted, 0, 5.0).collect()
    assert sorted(map(tuple, found)) == [("late", 2, 10, 0), ("late", 3, 15, 1)]
