"""Published messages: each once, with its own offset, also where a job is stopped and started again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from flowscope.session import work_folder
from flowscope.sources import messages
from flowscope.streaming import topics
from flowscope.streaming.store import Store


def test_batches_are_published_once(spark, monkeypatch):
    store = Store(spark, work_folder(spark, "publishing"))
    topic = store.path("topics/raw_packets")
    row = (dt.datetime(2026, 3, 2, 1, 2, 3, 45), "10.0.0.1", "10.0.0.2", "TCP", 60, "made up")
    batch = spark.createDataFrame([row] * 50, "timestamp timestamp, src_ip string, dst_ip string, protocol string, length int, info string")
    send = lambda: topics.publish(store, "packet_samples", messages.packet_messages, topic)
    store.write_batch(batch, "packet_samples", 0)
    assert send() == [0] and send() == []
    store.write_batch(batch.limit(7), "packet_samples", 1)
    store.write_batch(batch.limit(0), "packet_samples", 2)
    with monkeypatch.context() as stopped:
        stopped.setattr(topics, "_fs", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))   # stopped before the move
        with pytest.raises(KeyboardInterrupt):
            send()
    assert spark.read.parquet(topic).count() == 50
    assert send() == [1, 2]
    found = spark.read.parquet(topic)
    assert found.count() == 57 == found.select("topic_partition", "msg_offset").distinct().count()
    assert messages.read_monitoring(found.select("msg_key", "msg_value")).select(*batch.columns).distinct().collect() == batch.limit(1).collect()


def test_times_do_not_depend_on_the_session(spark):
    texts = ["2026-03-02T12:30:00Z", "2026-03-02T12:30:00", "2026-03-02 13:30:00+01:00", "2026-03-02", "12:30:00", "T12:30", "", None]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        table = spark.createDataFrame([(t,) for t in texts], "t string")
        micros = [r[0] for r in table.select(F.unix_micros(messages._timestamp(F.col("t")))).collect()]
        back = [r[0] for r in table.limit(1).select(messages._utc_text(messages._timestamp(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    noon = 1_772_454_600_000_000
    assert micros == [noon, noon, noon, noon - 45_000_000_000, None, None, None, None]
    assert back == ["2026-03-02T12:30:00Z"]
