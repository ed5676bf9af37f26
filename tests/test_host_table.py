"""The host table after batches, repeated ones included, equals one pass over all predictions."""

from __future__ import annotations

from flowscope.operators import hosts
from flowscope.plans.message_jobs import predictions
from flowscope.streaming.host_table import host_table, merge_into_host_table
from flowscope.streaming.store import Store, committed_batches, exists


def test_batches_add_up_and_only_touched_buckets_are_written(spark, sf0001, scratch_dir):
    store = Store(spark, scratch_dir)
    every = predictions(spark, sf0001)
    one = every.where("src_ip = '10.250.0.9'")
    parts = [every.where("msg_offset % 2 = 0"), every.where("msg_offset % 2 = 1"), one, every.limit(0)]
    for batch_id, part in [(0, parts[0]), (1, parts[1]), (1, parts[1]), (2, one), (2, one), (3, parts[3])]:
        merge_into_host_table(store, part, batch_id, buckets=8)
    want = sorted(hosts.host_stats(every.unionByName(one)).collect())
    assert sorted(host_table(store).collect()) == want != []
    assert sorted(host_table(store, 1).collect()) == sorted(hosts.host_stats(every).collect())
    written = [b for b in range(8) if exists(spark, f"{store.path('hosts')}/batch_id=2/bucket={b}")]
    assert len(written) == 1 and committed_batches(spark, store.path("hosts")) == [0, 1, 2, 3]


def test_a_new_table_is_empty(spark, scratch_dir):
    assert host_table(Store(spark, scratch_dir)).count() == 0
