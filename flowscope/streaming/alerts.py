"""First-crossing alerts over a prediction stream, one per host, kept across restarts.

Per host, predictions are folded in event order (timestamp, flow id,
partition, offset).  Messages may arrive late (stamped earlier than ones
already read), so each host keeps the predictions that are still newer than
the watermark in its state and folds them only once the watermark has
passed them.  Predictions without a timestamp come first in that order and
are folded at once.  The state also holds the running counts and whether the host has
alerted, so a host never alerts twice, also after a restart.

Keyed state is partitioned by ``src_ip``; a host's pending rows are bounded
by the watermark delay, and its counters are three numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from flowscope.operators.hosts import BOTNET, THRESHOLD_PERCENT, alert_reason

ALERT_SCHEMA = ("timestamp timestamp, src_ip string, status string, "
                "botnet_percentage double, reason string")
STATE_SCHEMA = ("total long, botnet long, alerted boolean, p_ts array<long>, "
                "p_flow array<string>, p_part array<int>, p_off array<long>, "
                "p_bot array<boolean>")


def alert_input(predictions: DataFrame) -> DataFrame:
    """Predictions in the alert fold's input shape."""
    return predictions.select(
        "src_ip", "timestamp", F.unix_micros("timestamp").alias("ts_us"), "flow_id",
        "topic_partition", "msg_offset", (F.col("prediction") == BOTNET).alias("is_botnet"))


def _fold(threshold_percent: float):
    reason = alert_reason(threshold_percent)

    def fold(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        (src_ip,) = key
        if state.exists:
            total, botnet, alerted, p_ts, p_flow, p_part, p_off, p_bot = state.get
            pending = pd.DataFrame({"ts_us": list(p_ts or []), "flow_id": list(p_flow or []),
                                    "topic_partition": list(p_part or []),
                                    "msg_offset": list(p_off or []), "is_botnet": list(p_bot or [])})
        else:
            total, botnet, alerted = 0, 0, False
            pending = pd.DataFrame({"ts_us": [], "flow_id": [], "topic_partition": [],
                                    "msg_offset": [], "is_botnet": []})
        parts = [pending]
        for pdf in batches:
            parts.append(pdf[["ts_us", "flow_id", "topic_partition", "msg_offset", "is_botnet"]])
        rows = pd.concat(parts, ignore_index=True)
        rows = rows.sort_values(["ts_us", "flow_id", "topic_partition", "msg_offset"],
                                kind="mergesort", na_position="first")
        watermark_ms = state.getCurrentWatermarkMs()
        final = rows["ts_us"].isna() | (rows["ts_us"] < watermark_ms * 1000)
        ready, later = rows[final], rows[~final]
        alerts = []
        for ts_us, is_bot in zip(ready["ts_us"], ready["is_botnet"]):
            total += 1
            botnet += int(bool(is_bot))
            share = botnet * 100.0 / total
            if not alerted and share >= threshold_percent:
                alerted = True
                at = pd.NaT if pd.isna(ts_us) else pd.Timestamp(int(ts_us), unit="us", tz="UTC")
                alerts.append((at, src_ip, BOTNET, share, reason))
        state.update((int(total), int(botnet), bool(alerted),
                      [int(v) for v in later["ts_us"]], [str(v) for v in later["flow_id"]],
                      [int(v) for v in later["topic_partition"]],
                      [int(v) for v in later["msg_offset"]],
                      [bool(v) for v in later["is_botnet"]]))
        yield pd.DataFrame(alerts, columns=["timestamp", "src_ip", "status", "botnet_percentage",
                                            "reason"])

    return fold


def alert_stream(alert_rows: DataFrame, threshold_percent: float = THRESHOLD_PERCENT,
                 delay: str = "60 seconds") -> DataFrame:
    """Append-only alerts from :func:`alert_input` rows of a streaming prediction source.

    ``delay`` bounds how late a prediction may arrive (event time behind the
    latest one read) and still be folded in order.
    """
    return (alert_rows.withWatermark("timestamp", delay)
            .groupBy("src_ip")
            .applyInPandasWithState(_fold(threshold_percent), ALERT_SCHEMA, STATE_SCHEMA,
                                    "append", GroupStateTimeout.NoTimeout))
