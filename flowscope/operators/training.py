"""Training flows from labelled capture sets.

Each capture set is a directory of capture files.  Its files are stitched
into one stream (ordered by time, then file, then position), packets are
grouped into directional 5-tuple flows per set, and only flows sent by the
set's listed (monitored) hosts with more than one packet are kept.  A set
whose name mentions ``benign`` yields benign rows (label 0); all others
yield botnet rows (label 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.operators.captures import set_of_path
from flowscope.operators.decode import accepted_packets
from flowscope.operators.flows import flow_statistics
from flowscope.schemas import FLOW_KEY, FLOW_STATISTICS

STITCH_ORDER = ("ts_us", "path", "packet_no")


def set_label(set_name) -> F.Column:
    return F.when(F.lower(set_name).contains("benign"), 0).otherwise(1)


def extract_training_flows(frames: DataFrame, sets: DataFrame, listed_hosts: DataFrame,
                           min_packets: int = 2) -> DataFrame:
    """Flows of listed hosts per set with the 25 statistics and the set's label.

    The host filter is a semi join on (set, address) before packets are grouped; the listed hosts come
    from the address lists, so Spark picks a broadcast only when the
    measured size allows it.
    """
    hosts = listed_hosts.select("set_name", F.col("ip").alias("src_ip"))
    packets = (set_of_path(accepted_packets(frames, keep=("path",)), sets)
               .join(hosts, ["set_name", "src_ip"], "left_semi"))
    keys = ["set_name", *FLOW_KEY]
    stats = flow_statistics(packets, keys, order=STITCH_ORDER)
    kept = stats.where(F.col("total_pkts") >= min_packets)
    return kept.select(*keys, *FLOW_STATISTICS, set_label(F.col("set_name")).alias("label"))
