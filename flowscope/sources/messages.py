"""Message logs: decoding flow and prediction events, encoding flow events.

Messages are rows of ``(topic_partition, msg_offset, msg_key, msg_value,
broker_ts)``, as a Kafka source yields them or as a log table stores them.
Event schemas are declared explicitly and parsed with ``from_json``; the
same functions serve batch tables and streaming DataFrames.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.schemas import FEATURES_STRUCT, FLOW_COLUMNS, FLOW_KEY, FLOW_STATISTICS

JSON_OPTIONS = {"allowNonNumericNumbers": "true"}

PREDICTION_STRUCT = T.StructType([
    T.StructField("flow_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("sport", T.StringType()),
    T.StructField("dport", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("prediction", T.StringType()),
])

FLOW_EVENT_STRUCT = T.StructType([T.StructField(c, T.StringType()) for c in (
    "flow_id", "timestamp", "pcap_window_start", "pcap_window_end", *FLOW_KEY, "features")])
FEATURES_AS_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in FLOW_COLUMNS])
# A NaN that stands for a value; JSON proper has no such token.
BARE_NAN = r"(:\s*)NaN(?=\s*[,}])"


def flow_id(src_ip: Column, dst_ip: Column, sport: Column, dport: Column,
            protocol: Column) -> Column:
    """``src_dst_sport_dport_protocol``."""
    return F.concat_ws("_", src_ip, dst_ip, sport.cast("string"), dport.cast("string"), protocol)


def _event_id(ev: str) -> Column:
    rebuilt = flow_id(*[F.col(f"{ev}.{c}") for c in FLOW_KEY])
    return F.coalesce(F.nullif(F.col(f"{ev}.flow_id"), F.lit("")), rebuilt)


def _timestamp(text: Column) -> Column:
    """ISO-8601 text as a time.  Without a zone it is in UTC, whatever the session's zone; without a date it is no time."""
    # Each step uses the text once, so that Spark does not parse its message again.
    dated = F.regexp_replace(F.trim(text), r"^(?!\d{4}-).*", "")
    timed = F.regexp_replace(dated, r"^([\d-]{10})$", "$1T00:00:00")
    return F.regexp_replace(timed, r"([T ]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d*)?)?)$", "$1Z").try_cast("timestamp")


def _parsed_once(messages: DataFrame, schema: T.StructType, **more: Column) -> DataFrame:
    """Messages with their ``objects`` and ``more`` parsed columns.

    They come out of a generator, as Spark moves no filter on them below it.  In a projection, a
    filter would parse the message again for each condition.
    """
    # Inside brackets, text after an object makes the array malformed or longer.
    objects = F.from_json(F.concat(F.lit("["), F.col("msg_value"), F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)
    parsed = F.struct(objects.alias("objects"), *[column.alias(name) for name, column in more.items()])
    return messages.select("topic_partition", "msg_offset", "msg_value", F.inline(F.array(parsed)))


def _single_object() -> Column:
    """The message's fields; null unless it is one JSON object."""
    return F.when(F.ltrim(F.col("msg_value")).startswith("{") & (F.size("objects") == 1), F.get("objects", F.lit(0)))


def _parse_predictions(messages: DataFrame) -> DataFrame:
    """Messages as events ``e`` with ports as integers."""
    event = _single_object()
    for port in ("sport", "dport"):
        event = event.withField(port, event[port].try_cast("double").try_cast("int"))
    return _parsed_once(messages, PREDICTION_STRUCT).select("topic_partition", "msg_offset", "msg_value", event.alias("e"))


def _has_label(any_label: bool) -> Column:
    label = F.col("e.prediction")
    return F.coalesce(label != "" if any_label else label.isin("Benign", "Botnet"), F.lit(False))


def decode_predictions(messages: DataFrame, any_label: bool = False) -> DataFrame:
    """Typed prediction events; messages without a source or a valid label are dropped.

    Valid labels are ``Benign`` and ``Botnet``, or all that are not empty with
    ``any_label``.  The label name decides the code (``Botnet`` 1, others 0),
    whatever code the message carries.  Replayed messages stay as separate rows.
    """
    ok = F.col("e.src_ip").isNotNull() & (F.col("e.src_ip") != "") & _has_label(any_label)
    return _parse_predictions(messages).where(ok).select(
        "topic_partition", "msg_offset", _event_id("e").alias("flow_id"),
        _timestamp(F.col("e.timestamp")).alias("timestamp"),
        *[F.col(f"e.{c}").alias(c) for c in FLOW_KEY],
        F.col("e.prediction").alias("prediction"),
        F.when(F.col("e.prediction") == "Botnet", 1).otherwise(0).alias("prediction_code"))


def quarantine_predictions(messages: DataFrame, any_label: bool = False) -> DataFrame:
    """Prediction messages that do not decode, with the reason."""
    p = _parse_predictions(messages)
    reason = (F.when(F.col("msg_value").isNull() | (F.trim(F.col("msg_value")) == ""), "empty")
              .when(F.col("e").isNull(), "not_json")
              .when(F.col("e.src_ip").isNull() | (F.col("e.src_ip") == ""), "missing_src_ip")
              .when(~_has_label(any_label), "bad_prediction"))
    return (p.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("topic_partition", "msg_offset", "msg_value", "reason"))


def _feature(name: str, kind: T.DataType) -> Column:
    """A feature in its type, null if it has no such value; 5.0 is a whole number too."""
    text = F.col(f"f.{name}")
    if kind in (T.IntegerType(), T.LongType()):
        number = text.try_cast("double")
        return F.coalesce(text.try_cast(kind), F.when(number == F.floor(number), number.try_cast(kind)))
    return text.try_cast(kind)


def _parse_flow_events(messages: DataFrame) -> DataFrame:
    """Events ``e`` with typed ``features``, and the reason why a message is none."""
    parsed = (_parsed_once(messages, FLOW_EVENT_STRUCT, v=F.try_parse_json(F.regexp_replace("msg_value", BARE_NAN, "$1null")))
              .select("topic_partition", "msg_offset", "msg_value", _single_object().alias("e"), "v")
              # From a generator as well, for filters on features.
              .select("*", F.inline(F.array(F.struct(F.from_json("e.features", FEATURES_AS_TEXT, JSON_OPTIONS).alias("f"))))))

    def all_of(kind: str, *names: str) -> Column:
        return F.coalesce(reduce(and_, [F.schema_of_variant(F.try_variant_get("v", f"$.{c}", "variant")) == kind
                                        for c in names]), F.lit(False))

    ports = {c: F.col(f"e.{c}").try_cast("int") for c in ("sport", "dport")}
    reason = (F.when(F.col("msg_value").isNull() | (F.trim(F.col("msg_value")) == ""), "empty")
              .when(F.col("e").isNull() | F.col("v").isNull(), "not_json")
              .when(~all_of("STRING", "src_ip", "dst_ip", "protocol"), "missing_address_or_protocol")
              .when(~all_of("BIGINT", *ports) | ports["sport"].isNull() | ports["dport"].isNull(), "bad_port")
              .when(~F.coalesce(F.col("e.features").startswith("{"), F.lit(False)), "missing_features"))
    features = F.struct(*[_feature(x.name, x.dataType).alias(x.name) for x in FEATURES_STRUCT])
    event = F.col("e").withField("features", features)
    for name, port in ports.items():
        event = event.withField(name, port)
    return parsed.select("topic_partition", "msg_offset", "msg_value", event.alias("e"), reason.alias("reason"))


def decode_flow_events(messages: DataFrame) -> DataFrame:
    """Typed flow events with the nested 30-field ``features`` record.

    The statistics are also lifted to top-level columns.  A bare ``NaN``
    token stays NaN; a missing field is null.
    """
    p = _parse_flow_events(messages).where(F.col("reason").isNull())
    return p.select(
        "topic_partition", "msg_offset", _event_id("e").alias("flow_id"),
        _timestamp(F.col("e.timestamp")).alias("timestamp"),
        _timestamp(F.col("e.pcap_window_start")).alias("pcap_window_start"),
        _timestamp(F.col("e.pcap_window_end")).alias("pcap_window_end"),
        *[F.col(f"e.{c}").alias(c) for c in FLOW_KEY],
        *[F.col(f"e.features.{c}").alias(c) for c in FLOW_STATISTICS],
        F.col("e.features").alias("features"))


def quarantine_flow_events(messages: DataFrame) -> DataFrame:
    """Flow messages that fail to decode, with partition, offset, raw value and reason."""
    return (_parse_flow_events(messages).where(F.col("reason").isNotNull())
            .select("topic_partition", "msg_offset", "msg_value", "reason"))


def _iso(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def encode_flow_events(window_flows: DataFrame) -> DataFrame:
    """JSON flow events keyed by flow id, one per windowed flow.

    ``timestamp`` is the window end, so re-encoding the same flows gives the
    same messages.  ``capture_id`` stays beside the message.
    """
    fid = flow_id(*[F.col(c) for c in FLOW_KEY])
    value = F.to_json(F.struct(
        fid.alias("flow_id"),
        _iso(F.col("window_end")).alias("timestamp"),
        _iso(F.col("window_start")).alias("pcap_window_start"),
        _iso(F.col("window_end")).alias("pcap_window_end"),
        *[F.col(c) for c in FLOW_KEY],
        F.struct(*[F.col(c) for c in FLOW_COLUMNS]).alias("features")),
        {"ignoreNullFields": "false"})
    return window_flows.select("capture_id", fid.alias("msg_key"), value.alias("msg_value"))


def prediction_messages_of(predictions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Prediction events as JSON messages keyed by flow id (``keep`` columns ride along)."""
    value = F.to_json(F.struct(
        "flow_id", _iso(F.col("timestamp")).alias("timestamp"), *FLOW_KEY,
        "prediction", "prediction_code"))
    return predictions.select(*(keep or []), F.col("flow_id").alias("msg_key"),
                              value.alias("msg_value"))


def _utc_text(ts: Column) -> Column:
    """A time as ISO-8601 text in UTC with its microseconds, whatever the session's zone."""
    clock = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.concat(F.replace(clock.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Host alerts as JSON messages keyed by the host's address."""
    value = F.to_json(F.struct(_utc_text(F.col("timestamp")).alias("timestamp"), "src_ip", "status", "botnet_percentage", "reason"))
    return alerts.select(F.col("src_ip").alias("msg_key"), value.alias("msg_value"))


def packet_messages(samples: DataFrame) -> DataFrame:
    """Packet samples as JSON messages without a key."""
    value = F.to_json(F.struct(_utc_text(F.col("timestamp")).alias("timestamp"), "src_ip", "dst_ip", "protocol", "length", "info"))
    return samples.select(F.lit(None).cast("string").alias("msg_key"), value.alias("msg_value"))


MONITORING_FIELDS = ("timestamp string, src_ip string, status string, botnet_percentage double, reason string, dst_ip string, "
                     "protocol string, length int, info string")


def read_monitoring(messages: DataFrame) -> DataFrame:
    """``msg_key`` and the fields of alert and packet messages; fields that a message lacks are null."""
    fields = messages.withColumn("e", F.from_json("msg_value", MONITORING_FIELDS)).select("*", "e.*").drop("e", "msg_value")
    return fields.withColumn("timestamp", _timestamp(F.col("timestamp")))
