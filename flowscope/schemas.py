"""Column lists and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

FLOW_KEY = ["src_ip", "dst_ip", "sport", "dport", "protocol"]

# The 25 per-flow statistics, in the order of the headerless flow CSV files
# (after the five key columns).
FLOW_STATISTICS = [
    "total_pkts", "null_pkts", "small_pkts", "percent_of_sml_pkts",
    "ratio_incoming_outgoing", "total_duration", "average_payload",
    "average_payload_sent", "average_payload_receive", "stddev_packet_length",
    "freq_packet_length", "payload_per_sec", "avg_inter_times",
    "avg_sent_inter_times", "avg_rec_inter_times", "med_inter_times",
    "med_sent_inter_times", "med_rec_inter_times", "var_packet_size",
    "var_packet_size_rec", "var_packet_size_sent", "max_packet_size",
    "average_packet_length", "first_packet_length", "average_packet_ps",
]

FLOW_COLUMNS = FLOW_KEY + FLOW_STATISTICS

# Directional statistics: their inputs are never split by direction, so they
# are always 0.0 in extracted flows.
DIRECTIONAL_STATISTICS = [
    "ratio_incoming_outgoing", "average_payload_sent", "average_payload_receive",
    "avg_sent_inter_times", "avg_rec_inter_times", "med_sent_inter_times",
    "med_rec_inter_times", "var_packet_size_rec", "var_packet_size_sent",
]

INTEGER_FLOW_COLUMNS = {"sport": "int", "dport": "int", "total_pkts": "bigint",
                        "null_pkts": "bigint", "small_pkts": "bigint",
                        "max_packet_size": "int", "first_packet_length": "int"}


def flow_type(column: str) -> str:
    """Spark SQL type of one of the 30 flow columns."""
    if column in ("src_ip", "dst_ip", "protocol"):
        return "string"
    return INTEGER_FLOW_COLUMNS.get(column, "double")


# The 22 model features, in model order.  ``protocol`` enters as its code.
MODEL_FEATURES = [
    "sport", "dport", "protocol", "total_pkts", "null_pkts", "small_pkts",
    "percent_of_sml_pkts", "ratio_incoming_outgoing", "total_duration",
    "average_payload", "average_payload_sent", "average_payload_receive",
    "stddev_packet_length", "freq_packet_length", "payload_per_sec",
    "avg_inter_times", "med_inter_times", "var_packet_size", "max_packet_size",
    "average_packet_length", "first_packet_length", "average_packet_ps",
]

# The 19 statistics that enter the model (all but the six directional gap
# and size statistics).
MODEL_STATISTICS = [c for c in MODEL_FEATURES if c not in ("sport", "dport", "protocol")]

# Feature columns as doubles, with the protocol replaced by its numeric code.
MODEL_COLUMNS = ["protocol_code" if c == "protocol" else c for c in MODEL_FEATURES]

# Model statistics that are not directional (the three directional ones in the
# model are always 0.0).
INFORMATIVE_MODEL_STATISTICS = [c for c in MODEL_STATISTICS if c not in DIRECTIONAL_STATISTICS]

FRAME_SCHEMA = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("packet_no", T.LongType()),
    T.StructField("capture_start_us", T.LongType()),
    T.StructField("ts_us", T.LongType()),
    T.StructField("link_type", T.IntegerType()),
    T.StructField("cap_len", T.IntegerType()),
    T.StructField("wire_len", T.IntegerType()),
    T.StructField("frame", T.BinaryType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(),
                "bigint": T.LongType(), "double": T.DoubleType()}

FEATURES_STRUCT = T.StructType([
    T.StructField(c, _SPARK_TYPES[flow_type(c)]) for c in FLOW_COLUMNS
])

HOST_COLUMNS = ["src_ip", "total_flows", "benign_flows", "botnet_flows",
                "botnet_percentage", "status", "last_seen"]
ALERT_COLUMNS = ["timestamp", "src_ip", "status", "botnet_percentage", "reason"]
PREDICTION_COLUMNS = ["topic_partition", "msg_offset", "flow_id", "timestamp", "src_ip",
                      "dst_ip", "sport", "dport", "protocol", "prediction", "prediction_code"]
