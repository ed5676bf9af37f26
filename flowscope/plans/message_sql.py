"""Reference SQL (DuckDB dialect) for the prediction-topic queries.

Each constant states, over the raw ``prediction_messages`` table, what the
query of the same name in ``message_jobs`` returns.  Tests run them on
DuckDB and compare; they are not used by the Spark jobs themselves.
"""

# Decoded prediction events: valid JSON objects with a non-empty source and
# a Benign/Botnet label; flow id rebuilt from the 5-tuple when missing.
PREDICTIONS = """
SELECT topic_partition, msg_offset,
       coalesce(nullif(json_extract_string(v, '$.flow_id'), ''),
                concat_ws('_', json_extract_string(v, '$.src_ip'),
                          json_extract_string(v, '$.dst_ip'),
                          CAST(CAST(json_extract(v, '$.sport') AS INTEGER) AS VARCHAR),
                          CAST(CAST(json_extract(v, '$.dport') AS INTEGER) AS VARCHAR),
                          json_extract_string(v, '$.protocol'))) AS flow_id,
       timezone('UTC', TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ))
           AS timestamp,
       json_extract_string(v, '$.src_ip') AS src_ip,
       json_extract_string(v, '$.dst_ip') AS dst_ip,
       CAST(json_extract(v, '$.sport') AS INTEGER) AS sport,
       CAST(json_extract(v, '$.dport') AS INTEGER) AS dport,
       json_extract_string(v, '$.protocol') AS protocol,
       json_extract_string(v, '$.prediction') AS prediction,
       CASE WHEN json_extract_string(v, '$.prediction') = 'Botnet' THEN 1 ELSE 0 END
           AS prediction_code
FROM (SELECT topic_partition, msg_offset,
             CASE WHEN json_valid(msg_value) THEN msg_value END AS v
      FROM prediction_messages)
WHERE json_type(v) = 'OBJECT'
  AND coalesce(json_extract_string(v, '$.src_ip'), '') <> ''
  AND json_extract_string(v, '$.prediction') IN ('Benign', 'Botnet')
"""

HOSTS = """
SELECT src_ip, count(*) AS total_flows,
       count(*) - count(*) FILTER (WHERE prediction = 'Botnet') AS benign_flows,
       count(*) FILTER (WHERE prediction = 'Botnet') AS botnet_flows,
       count(*) FILTER (WHERE prediction = 'Botnet') * 100.0 / count(*) AS botnet_percentage,
       CASE WHEN count(*) FILTER (WHERE prediction = 'Botnet') * 100.0 / count(*) >= 5.0
            THEN 'Botnet' ELSE 'Benign' END AS status,
       max(timestamp) AS last_seen
FROM predictions GROUP BY src_ip
"""

RUNNING = """
SELECT src_ip, seq, topic_partition, msg_offset, flow_id, timestamp,
       seq AS total_flows, seq - botnet_flows AS benign_flows, botnet_flows,
       botnet_flows * 100.0 / seq AS botnet_percentage,
       CASE WHEN botnet_flows * 100.0 / seq >= 5.0 THEN 'Botnet' ELSE 'Benign' END AS status,
       timestamp AS last_seen
FROM (SELECT *, row_number() OVER w AS seq,
             sum(CASE WHEN prediction = 'Botnet' THEN 1 ELSE 0 END) OVER w AS botnet_flows
      FROM predictions
      WINDOW w AS (PARTITION BY src_ip ORDER BY timestamp, flow_id, topic_partition, msg_offset
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

ALERTS = """
SELECT timestamp, src_ip, 'Botnet' AS status, botnet_percentage,
       'Botnet flow percentage exceeded 5%' AS reason
FROM running WHERE botnet_percentage >= 5.0
QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY seq) = 1
"""


def _with(body: str, *names: str) -> str:
    parts = {"predictions": PREDICTIONS, "hosts": HOSTS, "running": RUNNING, "alerts": ALERTS}
    ctes = ",\n".join(f"{n} AS ({parts[n]})" for n in names)
    return f"WITH {ctes}\n{body}"


PREDICTION_EVENT_DECODE_SQL = _with("SELECT * FROM predictions", "predictions")

HOST_STATS_SQL = _with("SELECT * FROM hosts", "predictions", "hosts")

FLOW_SUMMARY_SQL = _with("""
SELECT count(*) AS total_flows,
       count(*) FILTER (WHERE prediction <> 'Botnet') AS benign_flows,
       count(*) FILTER (WHERE prediction = 'Botnet') AS botnet_flows,
       coalesce(count(*) FILTER (WHERE prediction <> 'Botnet') * 100.0 / nullif(count(*), 0), 0.0)
           AS benign_percentage,
       coalesce(count(*) FILTER (WHERE prediction = 'Botnet') * 100.0 / nullif(count(*), 0), 0.0)
           AS botnet_percentage
FROM predictions
""", "predictions")

HOST_SUMMARY_SQL = _with("""
SELECT count(*) AS total_hosts, count(*) FILTER (WHERE status = 'Botnet') AS botnet_hosts
FROM hosts
""", "predictions", "hosts")

DASHBOARD_SUMMARY_SQL = _with("""
SELECT (SELECT count(*) FROM predictions) AS total_flows,
       (SELECT count(*) FILTER (WHERE prediction <> 'Botnet') FROM predictions) AS benign_flows,
       (SELECT count(*) FILTER (WHERE prediction = 'Botnet') FROM predictions) AS botnet_flows,
       (SELECT count(*) FROM hosts) AS total_hosts,
       (SELECT count(*) FILTER (WHERE status = 'Botnet') FROM hosts) AS botnet_hosts,
       (SELECT count(*) FROM alerts) AS active_alerts
""", "predictions", "hosts", "running", "alerts")

PROTOCOL_DISTRIBUTION_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, protocol ASC NULLS LAST) AS INTEGER) AS rank,
       protocol, count(*) AS count
FROM predictions GROUP BY protocol
""", "predictions")

PROTOCOL_BOTNET_RATE_SQL = _with("""
SELECT protocol, count(*) AS flows,
       count(*) FILTER (WHERE prediction = 'Botnet') AS botnet_flows,
       count(*) FILTER (WHERE prediction = 'Botnet') * 100.0 / count(*) AS botnet_percentage
FROM predictions GROUP BY protocol
""", "predictions")

FLOW_TIMESERIES_SQL = _with("""
SELECT second, total, botnet, total - botnet AS benign FROM (
  SELECT date_trunc('second', timestamp) AS second, count(*) AS total,
         count(*) FILTER (WHERE prediction = 'Botnet') AS botnet
  FROM predictions WHERE timestamp IS NOT NULL GROUP BY 1
  ORDER BY second DESC LIMIT 60)
""", "predictions")

RUNNING_HOST_STATE_SQL = _with("""
SELECT src_ip, seq, topic_partition, msg_offset, total_flows, benign_flows, botnet_flows,
       botnet_percentage, status, last_seen
FROM running
""", "predictions", "running")

FIRST_ALERTS_SQL = _with("SELECT * FROM alerts", "predictions", "running", "alerts")

RANKED_HOSTS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY status DESC, botnet_percentage DESC, last_seen DESC,
                                src_ip ASC) AS INTEGER) AS rank,
       src_ip, total_flows, botnet_flows, botnet_percentage, status, last_seen
FROM hosts
QUALIFY rank <= 100
""", "predictions", "hosts")

TOP_SUSPICIOUS_HOSTS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY botnet_percentage DESC, botnet_flows DESC, src_ip ASC)
            AS INTEGER) AS rank,
       src_ip, total_flows, botnet_flows, botnet_percentage, status, last_seen
FROM hosts
QUALIFY rank <= 10
""", "predictions", "hosts")

RECENT_FLOWS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC NULLS LAST, flow_id DESC,
                                topic_partition DESC, msg_offset DESC) AS INTEGER) AS rank,
       flow_id, timestamp, src_ip, dst_ip, sport, dport, protocol, prediction
FROM predictions
QUALIFY rank <= 100
""", "predictions")

RECENT_ALERTS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, src_ip ASC) AS INTEGER) AS rank,
       timestamp, src_ip, status, botnet_percentage, reason
FROM alerts
QUALIFY rank <= 50
""", "predictions", "running", "alerts")

LATEST_ALERT_REPORT_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, src_ip ASC) AS INTEGER) AS rank,
       strftime(timestamp, '%H:%M:%S') AS time_of_day, src_ip,
       round(botnet_percentage, 1) AS botnet_percentage
FROM alerts
QUALIFY rank <= 5
""", "predictions", "running", "alerts")

PREDICTION_QUARANTINE_SQL = """
SELECT topic_partition, msg_offset, msg_value,
       CASE WHEN trim(msg_value) = '' THEN 'empty'
            WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 'not_json'
            WHEN coalesce(json_extract_string(v, '$.src_ip'), '') = '' THEN 'missing_src_ip'
            ELSE 'bad_prediction' END AS reason
FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS v
      FROM prediction_messages)
WHERE NOT coalesce(json_type(v) = 'OBJECT'
                   AND coalesce(json_extract_string(v, '$.src_ip'), '') <> ''
                   AND coalesce(json_extract_string(v, '$.prediction'), '') IN ('Benign', 'Botnet'),
                   false)
"""

# Flow events: bare NaN tokens are quoted so the JSON parser accepts them and
# the value still reads back as NaN; numbers of the features keep their types.
FLOW_EVENT_DECODE_SQL = """
SELECT topic_partition, msg_offset,
       coalesce(nullif(json_extract_string(v, '$.flow_id'), ''),
                concat_ws('_', json_extract_string(v, '$.src_ip'),
                          json_extract_string(v, '$.dst_ip'),
                          CAST(CAST(json_extract(v, '$.sport') AS INTEGER) AS VARCHAR),
                          CAST(CAST(json_extract(v, '$.dport') AS INTEGER) AS VARCHAR),
                          json_extract_string(v, '$.protocol'))) AS flow_id,
       timezone('UTC', TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ))
           AS timestamp,
       timezone('UTC', TRY_CAST(json_extract_string(v, '$.pcap_window_start') AS TIMESTAMPTZ))
           AS pcap_window_start,
       timezone('UTC', TRY_CAST(json_extract_string(v, '$.pcap_window_end') AS TIMESTAMPTZ))
           AS pcap_window_end,
       json_extract_string(v, '$.src_ip') AS src_ip,
       json_extract_string(v, '$.dst_ip') AS dst_ip,
       CAST(json_extract(v, '$.sport') AS INTEGER) AS sport,
       CAST(json_extract(v, '$.dport') AS INTEGER) AS dport,
       json_extract_string(v, '$.protocol') AS protocol,
       CAST(json_extract(v, '$.features.total_pkts') AS BIGINT) AS total_pkts,
       TRY_CAST(json_extract_string(v, '$.features.average_payload') AS DOUBLE)
           AS average_payload,
       TRY_CAST(json_extract_string(v, '$.features.var_packet_size') AS DOUBLE)
           AS var_packet_size
FROM (SELECT topic_partition, msg_offset,
             CASE WHEN json_valid(regexp_replace(msg_value, ':\\s*NaN', ': "NaN"', 'g'))
                  THEN regexp_replace(msg_value, ':\\s*NaN', ': "NaN"', 'g') END AS v
      FROM flow_messages)
WHERE json_type(v) = 'OBJECT'
  AND json_extract_string(v, '$.src_ip') IS NOT NULL
  AND json_extract_string(v, '$.dst_ip') IS NOT NULL
  AND json_extract_string(v, '$.protocol') IS NOT NULL
  AND json_extract(v, '$.sport') IS NOT NULL AND json_extract_string(v, '$.sport') IS NOT NULL
  AND json_extract(v, '$.dport') IS NOT NULL AND json_extract_string(v, '$.dport') IS NOT NULL
  AND json_type(v, '$.features') = 'OBJECT'
"""

CONTROL_SERVERS_SQL = _with("""
SELECT dst_ip, count(DISTINCT src_ip) FILTER (WHERE status = 'Botnet') AS infected_hosts,
       count(DISTINCT src_ip) FILTER (WHERE status = 'Benign') AS other_hosts,
       count(DISTINCT src_ip) FILTER (WHERE status = 'Botnet') / count(DISTINCT src_ip) AS infected_share,
       count(*) FILTER (WHERE prediction = 'Botnet') AS botnet_flows,
       min(timestamp) FILTER (WHERE status = 'Botnet') AS first_seen,
       max(timestamp) FILTER (WHERE status = 'Botnet') AS last_seen
FROM predictions JOIN (SELECT src_ip, status FROM hosts) USING (src_ip)
WHERE dst_ip <> '' GROUP BY dst_ip
HAVING count(*) FILTER (WHERE status = 'Botnet') > 0
""", "predictions", "hosts")

INFECTION_PERIODS_SQL = _with("""
, days AS (
  SELECT src_ip, CAST(timestamp AS DATE) AS day, count(*) AS flows,
         count(*) FILTER (WHERE prediction = 'Botnet') AS botnet
  FROM predictions WHERE timestamp IS NOT NULL GROUP BY ALL),
numbered AS (
  SELECT *, botnet * 100.0 / flows >= 5.0 AS bot,
         row_number() OVER (PARTITION BY src_ip ORDER BY day) AS n,
         row_number() OVER (PARTITION BY src_ip, botnet * 100.0 / flows >= 5.0 ORDER BY day) AS n_alike,
         lead(day) OVER (PARTITION BY src_ip ORDER BY day) AS next_day
  FROM days)
SELECT src_ip, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days,
       CAST(sum(flows) AS BIGINT) AS total_flows, CAST(sum(botnet) AS BIGINT) AS botnet_flows,
       bool_and(next_day IS NOT NULL) AS ended
FROM numbered WHERE bot GROUP BY src_ip, n - n_alike
""", "predictions")

QUERIES = {
    "control_servers": CONTROL_SERVERS_SQL,
    "infection_periods": INFECTION_PERIODS_SQL,
    "flow_event_decode": FLOW_EVENT_DECODE_SQL,
    "prediction_quarantine": PREDICTION_QUARANTINE_SQL,
    "prediction_event_decode": PREDICTION_EVENT_DECODE_SQL,
    "host_stats": HOST_STATS_SQL,
    "flow_summary": FLOW_SUMMARY_SQL,
    "host_summary": HOST_SUMMARY_SQL,
    "dashboard_summary": DASHBOARD_SUMMARY_SQL,
    "protocol_distribution": PROTOCOL_DISTRIBUTION_SQL,
    "protocol_botnet_rate": PROTOCOL_BOTNET_RATE_SQL,
    "flow_timeseries": FLOW_TIMESERIES_SQL,
    "running_host_state": RUNNING_HOST_STATE_SQL,
    "first_alerts": FIRST_ALERTS_SQL,
    "ranked_hosts": RANKED_HOSTS_SQL,
    "top_suspicious_hosts": TOP_SUSPICIOUS_HOSTS_SQL,
    "recent_flows": RECENT_FLOWS_SQL,
    "recent_alerts": RECENT_ALERTS_SQL,
    "latest_alert_report": LATEST_ALERT_REPORT_SQL,
}
