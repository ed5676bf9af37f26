"""The table of hosts, kept current by rewriting only the parts that a batch touches.

Hosts are dealt into buckets by a hash of their address.  A batch merges its counts into the
buckets of its own hosts and writes these anew; ``host_buckets`` then lists, for this batch,
where the latest rows of every bucket are.  It is written last, so a reader sees a whole
batch or none of it, every batch stays readable as a snapshot, and one that runs again after
a failure gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.operators import hosts
from flowscope.session import checkpoint_root
from flowscope.streaming.store import Store

HOST_SCHEMA = ("src_ip string, total_flows bigint, benign_flows bigint, botnet_flows bigint, "
               "botnet_percentage double, status string, last_seen timestamp")
PLACE_SCHEMA = "bucket int, in_batch long, buckets int"
BUCKETS = 64


def _places(store: Store, before: int) -> tuple[dict[int, int], int | None]:
    """The batch that holds each bucket's latest rows, and the table's number of buckets."""
    rows = store.snapshot("host_buckets", before, PLACE_SCHEMA).collect()
    return {r.bucket: r.in_batch for r in rows}, rows[0].buckets if rows else None


def _read(store: Store, places: dict[int, int]) -> DataFrame:
    if not places:
        return store.spark.createDataFrame([], HOST_SCHEMA)
    return store.spark.read.schema(HOST_SCHEMA).parquet(
        *[f"{store.path('hosts')}/batch_id={batch}/bucket={bucket}" for bucket, batch in sorted(places.items())])


def merge_into_host_table(store: Store, predictions: DataFrame, batch_id: int,
                          threshold_percent: float = hosts.THRESHOLD_PERCENT, buckets: int = BUCKETS) -> None:
    """Add one batch of predictions.  ``buckets`` counts for a new table; it then keeps its number."""
    checkpoint_root(store.spark)
    places, known = _places(store, batch_id)
    buckets = known or buckets
    bucket = F.pmod(F.xxhash64("src_ip"), F.lit(buckets)).cast("int")
    new = hosts.host_stats(predictions, threshold_percent).checkpoint(eager=True)
    touched = {r.bucket for r in new.select(bucket.alias("bucket")).distinct().collect()}   # at most ``buckets`` numbers
    current = _read(store, {b: n for b, n in places.items() if b in touched})
    merged = hosts.add_host_stats(current, new, threshold_percent)
    store.write_batch(merged.withColumn("bucket", bucket).repartition("bucket"), "hosts", batch_id, partition_by="bucket")
    places.update({b: batch_id for b in touched})
    store.write_batch(store.spark.createDataFrame([(b, n, buckets) for b, n in places.items()], PLACE_SCHEMA).coalesce(1),
                      "host_buckets", batch_id)


def host_table(store: Store, batch_id: int | None = None) -> DataFrame:
    """The table of hosts after batch ``batch_id``, or after the latest one."""
    return _read(store, _places(store, 2 ** 62 if batch_id is None else batch_id + 1)[0])
