"""Prediction messages decode by their meaning, not by the types a producer chose."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from flowscope.sources import messages, tables

# Made-up messages: (value, source port if it decodes, label).
CASES = [
    ('{"src_ip": "10.0.0.1", "sport": "2000", "dport": 53.0, "prediction": "Botnet", "prediction_code": "0"}', 2000),
    ('{"src_ip": "10.0.0.1", "sport": 7, "prediction": "Benign", "prediction_code": 1.5}', 7),
    ('{"src_ip": "10.0.0.1", "sport": [1], "prediction": "Benign"}', None),
    ('{"src_ip": "10.0.0.1", "prediction": "Benign"} tail', "dropped"),
    ('{"src_ip": "10.0.0.1", "prediction": "Benign"}, {"src_ip": "10.0.0.2", "prediction": "Benign"}', "dropped"),
    ('{"src_ip": "10.0.0.1", "prediction": "Ben', "dropped"),
    ('{"src_ip": "", "prediction": "Benign"}', "dropped"),
    ('{"src_ip": "10.0.0.1", "prediction": "Unsure"}', "dropped"),
    (None, "dropped"),
]


def _log(spark):
    rows = [(0, i, None, value, dt.datetime(2026, 3, 2)) for i, (value, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_key string, msg_value string, "
                                       "broker_ts timestamp")


def test_predictions_decode_leniently_and_exactly(spark):
    found = {r.msg_offset: (r.sport, r.prediction_code) for r in messages.decode_predictions(_log(spark)).collect()}
    assert found == {0: (2000, 1), 1: (7, 0), 2: (None, 0)}
    bad = {r.msg_offset: r.reason for r in messages.quarantine_predictions(_log(spark)).collect()}
    assert sorted([*found, *bad]) == list(range(len(CASES)))
    assert bad[3] == bad[4] == bad[5] == "not_json" and bad[7] == "bad_prediction"


def test_the_prediction_table_keeps_other_labels(spark):
    kept = {r.msg_offset for r in messages.decode_predictions(_log(spark), any_label=True).collect()}
    assert kept == {0, 1, 2, 7}


def test_flow_events_keep_bad_features_as_null_and_check_types(spark):
    """Made-up flow events with features and keys of unexpected types."""
    event = ('{"src_ip": "10.0.0.1", "dst_ip": "10.0.0.2", "sport": 5, "dport": 6, "protocol": "TCP", '
             '"features": {"total_pkts": 5.0, "average_payload": "-", "var_packet_size": NaN}}')
    cases = [(event, None), (event.replace('"10.0.0.1"', "10"), "missing_address_or_protocol"),
             (event.replace('"sport": 5', '"sport": "5"'), "bad_port"), (event + " tail", "not_json"),
             (event.replace('"dport": 6', '"dport": null'), "bad_port"), ("[]", "not_json"), (" ", "empty"),
             (event[:event.index("{", 1)] + '"none"}', "missing_features"), (event.replace("5.0", "5.5"), None)]
    log = spark.createDataFrame([(0, i, value) for i, (value, _) in enumerate(cases)],
                                "topic_partition int, msg_offset long, msg_value string")
    bad = {r.msg_offset: r.reason for r in messages.quarantine_flow_events(log).collect()}
    assert bad == {i: reason for i, (_, reason) in enumerate(cases) if reason}
    first, last = messages.decode_flow_events(log).orderBy("msg_offset").collect()
    assert (first.total_pkts, first.average_payload, last.total_pkts) == (5, None, None)
    assert math.isnan(first.var_packet_size) and first.sport == 5


@pytest.mark.parametrize("decode", [messages.decode_flow_events, messages.quarantine_flow_events,
                                    messages.decode_predictions, messages.quarantine_predictions])
def test_filters_do_not_parse_messages_again(spark, sf0001, decode):
    found = decode(tables.flow_messages(spark, sf0001))
    if "total_pkts" in found.columns:
        found = found.where("total_pkts > 2 and var_packet_size is not null")
    plan = found._jdf.queryExecution().optimizedPlan().toString().split("\n")
    filters = [line for line in plan if "Filter" in line.split("(")[0]]
    assert filters and not any("json" in line.lower() for line in filters)
