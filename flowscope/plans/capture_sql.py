"""Reference SQL (DuckDB dialect) for the capture queries.

Each constant states, over the raw ``capture_frames`` (and catalogue)
tables, what the query of the same name in ``capture_jobs`` returns.  Tests
run them on DuckDB and compare; the Spark jobs do not use them.
"""


def _uint(offset: str, n_bytes: int) -> str:
    """Big-endian unsigned integer of ``n_bytes`` at a 0-based byte ``offset`` of hex text ``h``."""
    return (f"CASE WHEN length(h) >= 2 * ({offset}) + {2 * n_bytes} "
            f"THEN ('0x' || substring(h, 2 * ({offset}) + 1, {2 * n_bytes}))::BIGINT END")


def _ip(offset: str) -> str:
    return " || '.' || ".join(f"CAST({_uint(f'{offset} + {i}', 1)} AS VARCHAR)" for i in range(4))


# Every frame with its link header length, IPv4 fields and skip reason.
DECODED = f"""
SELECT *,
       CASE WHEN skip_reason IS NULL THEN {_ip('l + 12')} END AS src_ip,
       CASE WHEN skip_reason IS NULL THEN {_ip('l + 16')} END AS dst_ip,
       CASE WHEN skip_reason IS NULL THEN CAST({_uint('t', 2)} AS INTEGER) END AS sport,
       CASE WHEN skip_reason IS NULL THEN CAST({_uint('t + 2', 2)} AS INTEGER) END AS dport,
       CASE WHEN skip_reason IS NULL THEN CASE WHEN proto = 6 THEN 'TCP' ELSE 'UDP' END END
           AS protocol,
       CASE WHEN skip_reason IS NULL THEN CAST(greatest(cap_len - t - CASE WHEN proto = 6 THEN
           coalesce(({_uint('t + 12', 1)} >> 4) * 4, 20) ELSE 8 END, 0) AS INTEGER) END
           AS payload_len
FROM (
  SELECT *,
         CASE WHEN wire_len > 65535 THEN 'oversize'
              WHEN NOT coalesce(CASE WHEN link_type = 101 THEN (b0 >> 4) = 4
                                     ELSE etype = 2048 END, false) THEN 'not_ipv4'
              WHEN ihl IS NULL OR ihl < 5 OR cap_len < t + 4 THEN 'malformed'
              WHEN (fw & 8191) <> 0 THEN 'fragment'
              WHEN NOT coalesce(proto IN (6, 17), false) THEN 'not_tcp_udp' END AS skip_reason
  FROM (
    SELECT *, CASE WHEN cap_len > l THEN b0 & 15 END AS ihl, l + (b0 & 15) * 4 AS t
    FROM (
      SELECT *,
             CASE WHEN link_type = 1 THEN {_uint('12', 2)}
                  WHEN link_type = 113 THEN {_uint('14', 2)} END AS etype,
             {_uint('l', 1)} AS b0, {_uint('l + 6', 2)} AS fw, {_uint('l + 9', 1)} AS proto
      FROM (SELECT *, hex(frame) AS h,
                   CASE link_type WHEN 1 THEN 14 WHEN 113 THEN 16 WHEN 101 THEN 0 END AS l
            FROM capture_frames))))
"""

ACCEPTED = "SELECT * FROM decoded WHERE skip_reason IS NULL"

# The 25 statistics of the packets of each group of ``keys``.
def _flow_stats(keys: str, packets: str = "accepted", order: str = "ts_us, packet_no") -> str:
    return f"""
SELECT {keys}, count(*) AS total_pkts,
       count(*) FILTER (WHERE payload_len = 0) AS null_pkts,
       count(*) FILTER (WHERE payload_len > 0 AND cap_len < 5242880) AS small_pkts,
       count(*) FILTER (WHERE payload_len > 0 AND cap_len < 5242880) * 100.0 / count(*)
           AS percent_of_sml_pkts,
       0.0::DOUBLE AS ratio_incoming_outgoing,
       CAST(max(ts_us) - min(ts_us) AS DOUBLE) AS total_duration,
       sum(payload_len) * 1.0 / count(*) AS average_payload,
       0.0::DOUBLE AS average_payload_sent, 0.0::DOUBLE AS average_payload_receive,
       coalesce(stddev_pop(wire_len), 0.0) AS stddev_packet_length,
       max(modal) * 1.0 / count(*) AS freq_packet_length,
       coalesce(sum(payload_len) * 1.0 / nullif(max(ts_us) - min(ts_us), 0), 0.0) AS payload_per_sec,
       coalesce((max(ts_us) - min(ts_us)) * 1.0 / nullif(count(*) - 1, 0), 0.0) AS avg_inter_times,
       0.0::DOUBLE AS avg_sent_inter_times, 0.0::DOUBLE AS avg_rec_inter_times,
       coalesce(quantile_cont(gap, 0.5), 0.0) AS med_inter_times,
       0.0::DOUBLE AS med_sent_inter_times, 0.0::DOUBLE AS med_rec_inter_times,
       coalesce(var_pop(cap_len), 0.0) AS var_packet_size,
       0.0::DOUBLE AS var_packet_size_rec, 0.0::DOUBLE AS var_packet_size_sent,
       CAST(max(cap_len) AS INTEGER) AS max_packet_size,
       avg(wire_len) AS average_packet_length,
       CAST(first(wire_len ORDER BY {order}) AS INTEGER) AS first_packet_length,
       coalesce(count(*) * 1e6 / nullif(max(ts_us) - min(ts_us), 0), 0.0) AS average_packet_ps
FROM (SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY {keys} ORDER BY {order}) AS gap,
             count(*) OVER (PARTITION BY {keys}, wire_len) AS modal
      FROM {packets})
GROUP BY {keys}
"""


FLOW_KEY = "src_ip, dst_ip, sport, dport, protocol"


def _with(body: str, **extra: str) -> str:
    ctes = {"decoded": DECODED, "accepted": ACCEPTED, **extra}
    return "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in ctes.items()) + "\n" + body


PACKET_DECODE_SQL = _with("""
SELECT capture_id, packet_no, capture_start_us, ts_us, src_ip, dst_ip, sport, dport, protocol,
       cap_len, wire_len, payload_len, skip_reason
FROM decoded
""")

FLOW_FEATURES_SQL = _with("SELECT * FROM flows", flows=_flow_stats(f"capture_id, {FLOW_KEY}"))

WINDOWED_FLOW_FEATURES_SQL = _with(f"""
SELECT capture_id, make_timestamp(capture_start_us + w * 5000000) AS window_start,
       make_timestamp(capture_start_us + (w + 1) * 5000000) AS window_end,
       * EXCLUDE (capture_id, capture_start_us, w)
FROM flows WHERE total_pkts >= 2
""", windowed="SELECT *, (ts_us - capture_start_us) // 5000000 AS w FROM accepted",
    flows=_flow_stats(f"capture_id, capture_start_us, w, {FLOW_KEY}", "windowed"))

ELIGIBLE_FLOW_FEATURES_SQL = _with(f"""
SELECT capture_id, {FLOW_KEY}, CASE WHEN protocol = 'UDP' THEN 1.0 ELSE 0.0 END::DOUBLE AS protocol_code,
       CAST(total_pkts AS DOUBLE) AS total_pkts, CAST(null_pkts AS DOUBLE) AS null_pkts,
       CAST(small_pkts AS DOUBLE) AS small_pkts, percent_of_sml_pkts, total_duration,
       average_payload, stddev_packet_length, freq_packet_length, payload_per_sec,
       avg_inter_times, med_inter_times, var_packet_size,
       CAST(max_packet_size AS DOUBLE) AS max_packet_size, average_packet_length,
       CAST(first_packet_length AS DOUBLE) AS first_packet_length, average_packet_ps
FROM flows WHERE sport > 1000 AND total_pkts > 2
""", flows=_flow_stats(f"capture_id, {FLOW_KEY}"))

SOURCE_HOSTS_SQL = _with(f"""
SELECT src_ip, count(*) AS packets,
       count(DISTINCT (capture_id, {FLOW_KEY})) AS flows
FROM accepted GROUP BY src_ip
""")

INGEST_STATS_SQL = _with(f"""
SELECT d.capture_id, count(*) AS frames, sum(cap_len) AS captured_bytes,
       count(*) FILTER (WHERE skip_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE skip_reason IS NOT NULL) AS skipped,
       count(*) FILTER (WHERE protocol = 'TCP') AS tcp,
       count(*) FILTER (WHERE protocol = 'UDP') AS udp,
       count(*) FILTER (WHERE skip_reason IS NOT NULL) AS other,
       count(DISTINCT CASE WHEN skip_reason IS NULL THEN ({FLOW_KEY}) END) AS flows,
       min(ts_us) AS first_ts_us, max(ts_us) AS last_ts_us
FROM decoded d GROUP BY d.capture_id
""")

RULE_HOST_VERDICTS_SQL = _with(f"""
SELECT src_ip, count(*) FILTER (WHERE scored) AS scored_flows,
       count(*) FILTER (WHERE scored AND botnet) AS botnet_flows,
       coalesce(count(*) FILTER (WHERE scored AND botnet) * 100.0
                / nullif(count(*) FILTER (WHERE scored), 0), 0.0) AS botnet_percentage,
       CASE WHEN count(*) FILTER (WHERE scored) > 0
                 AND count(*) FILTER (WHERE scored AND botnet) * 100.0
                     / count(*) FILTER (WHERE scored) >= 5.0 THEN 'Botnet' ELSE 'Benign' END
           AS status
FROM (SELECT src_ip, sport > 1000 AND count(*) > 2 AS scored,
             protocol = 'UDP' AND sum(payload_len) * 1.0 / count(*) >= 224 AS botnet
      FROM accepted GROUP BY capture_id, {FLOW_KEY})
GROUP BY src_ip
""")

LIMIT_PACKETS_SQL = """
SELECT capture_id, path, packet_no, ts_us, cap_len, wire_len
FROM capture_frames WHERE packet_no <= 1000
"""

LATE_FRAMES_SQL = """
SELECT capture_id, packet_no, ts_us, prior_max_us, prior_max_us - ts_us AS lateness_us
FROM (SELECT capture_id, packet_no, ts_us,
             max(ts_us) OVER (PARTITION BY capture_id ORDER BY packet_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_us
      FROM capture_frames)
WHERE ts_us < prior_max_us
"""

PACKET_SAMPLES_SQL = _with("""
SELECT capture_id, packet_no, make_timestamp(ts_us) AS timestamp, src_ip, dst_ip, protocol,
       wire_len AS length, protocol || ' ' || src_ip || ' -> ' || dst_ip AS info
FROM accepted
QUALIFY row_number() OVER (PARTITION BY capture_id, (ts_us - capture_start_us) // 5000000
                           ORDER BY packet_no) <= 5
""")

RECENT_PACKETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, capture_id DESC, packet_no DESC)
            AS INTEGER) AS rank, *
FROM ({PACKET_SAMPLES_SQL})
QUALIFY rank <= 100
"""

CAPTURE_CATALOG_SQL = """
SELECT f.file_id, s.name AS set_name, f.path, regexp_extract(f.path, '([^/]*)$', 1) AS file_name,
       f.size_bytes
FROM capture_files f LEFT JOIN capture_sets s ON starts_with(f.path, s.root)
WHERE (suffix(f.path, '.pcap') OR suffix(f.path, '.pcapng'))
  AND regexp_extract(f.path, '([^/]*)$', 1) <> '.DS_Store'
  AND NOT contains(lower(regexp_extract(f.path, '([^/]*)$', 1)), 'ds_store')
  AND NOT suffix(f.path, '.csv')
"""

CAPTURE_STITCHING_SQL = """
SELECT s.name AS set_name,
       row_number() OVER (PARTITION BY s.name ORDER BY f.ts_us, f.path, f.packet_no) AS seq,
       f.path, f.packet_no, f.ts_us, min(f.ts_us) OVER (PARTITION BY s.name) AS set_start_us
FROM capture_frames f JOIN capture_sets s ON starts_with(f.path, s.root)
"""

MONITORED_HOSTS_SQL = """
WITH sets AS (SELECT name AS set_name, replace(lower(name), '_', '') AS tag FROM capture_sets),
     files AS (SELECT line, lower(regexp_extract(path, '([^/]*)$', 1)) AS fname
               FROM address_lists
               WHERE contains(lower(regexp_extract(path, '([^/]*)$', 1)), 'ip')),
     pairs AS (SELECT s.set_name, s.tag, f.line, contains(f.fname, s.tag) AS by_file
               FROM files f JOIN sets s
                 ON contains(f.fname, s.tag) OR contains(replace(lower(f.line), '_', ''), s.tag)),
     tokens AS (SELECT set_name, tag, by_file,
                       unnest(regexp_split_to_array(trim(line, ' ' || chr(9) || chr(13)),
                                                    '[ \\t\\r]+')) AS ip
                FROM pairs)
SELECT DISTINCT set_name, ip FROM tokens
WHERE ip <> '' AND NOT regexp_matches(ip, '[A-Za-z]')
  AND (by_file OR NOT contains(lower(ip), tag))
"""

TRAINING_FLOW_EXTRACTION_SQL = _with(f"""
SELECT set_name, {FLOW_KEY}, total_pkts, null_pkts, small_pkts, total_duration, average_payload,
       stddev_packet_length, freq_packet_length, payload_per_sec, avg_inter_times,
       med_inter_times, var_packet_size, max_packet_size, average_packet_length,
       first_packet_length, average_packet_ps,
       CASE WHEN contains(lower(set_name), 'benign') THEN 0 ELSE 1 END AS label
FROM flows
WHERE total_pkts > 1 AND (set_name, src_ip) IN (SELECT set_name, ip FROM listed)
""", listed=f"SELECT * FROM ({MONITORED_HOSTS_SQL})",
    stitched=("SELECT a.*, s.name AS set_name FROM accepted a "
              "JOIN capture_sets s ON starts_with(a.path, s.root)"),
    flows=_flow_stats(f"set_name, {FLOW_KEY}", "stitched", "ts_us, path, packet_no"))

PACKET_SKIP_COUNTS_SQL = _with("SELECT skip_reason, count(*) AS frames FROM decoded GROUP BY 1")

SCAN_SOURCES_SQL = _with("""
SELECT capture_id, src_ip, count(*) AS destinations,
       count(*) FILTER (WHERE payload = 0) AS payload_free_destinations,
       count(*) FILTER (WHERE payload = 0) / count(*) AS payload_free_share
FROM (SELECT capture_id, src_ip, dst_ip, dport, max(payload_len) AS payload
      FROM accepted GROUP BY ALL)
GROUP BY ALL
""")

MONITORED_FLOW_COUNTS_SQL = _with(f"""
SELECT set_id, set_name, ip, flows, packets,
       count(*) FILTER (WHERE packets > 0) OVER (PARTITION BY set_id) AS hosts_with_traffic,
       count(*) FILTER (WHERE packets = 0) OVER (PARTITION BY set_id) AS hosts_without_traffic
FROM (SELECT s.set_id, l.set_name, l.ip, count(a.src_ip) AS packets,
             count(DISTINCT CASE WHEN a.src_ip IS NOT NULL
                                 THEN concat_ws('|', dst_ip, sport, dport, protocol) END) AS flows
      FROM listed l JOIN capture_sets s ON s.name = l.set_name
      LEFT JOIN accepted a ON a.src_ip = l.ip AND starts_with(a.path, s.root)
      GROUP BY ALL)
""", listed=f"SELECT * FROM ({MONITORED_HOSTS_SQL})")

# What a live stream refuses: packets whose window an earlier frame of the capture has closed.
REFUSED_PACKETS_SQL = _with("""
SELECT capture_id, packet_no, ts_us, make_timestamp(window_end - 5000000) AS window_start, src_ip, dst_ip,
       prior_us - ts_us AS lateness_us
FROM timed WHERE skip_reason IS NULL AND prior_us >= window_end
""", timed="""SELECT *, capture_start_us + ((ts_us - capture_start_us) // 5000000 + 1) * 5000000 AS window_end,
                      max(ts_us) OVER (PARTITION BY capture_id ORDER BY packet_no
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
               FROM decoded""")

QUERIES = {
    "scan_sources": SCAN_SOURCES_SQL,
    "monitored_flow_counts": MONITORED_FLOW_COUNTS_SQL,
    "packet_skip_counts": PACKET_SKIP_COUNTS_SQL,
    "training_flow_extraction": TRAINING_FLOW_EXTRACTION_SQL,
    "monitored_hosts": MONITORED_HOSTS_SQL,
    "packet_decode": PACKET_DECODE_SQL,
    "flow_features": FLOW_FEATURES_SQL,
    "windowed_flow_features": WINDOWED_FLOW_FEATURES_SQL,
    "eligible_flow_features": ELIGIBLE_FLOW_FEATURES_SQL,
    "source_hosts": SOURCE_HOSTS_SQL,
    "ingest_stats": INGEST_STATS_SQL,
    "rule_host_verdicts": RULE_HOST_VERDICTS_SQL,
    "limit_packets": LIMIT_PACKETS_SQL,
    "late_frames": LATE_FRAMES_SQL,
    "packet_samples": PACKET_SAMPLES_SQL,
    "recent_packets": RECENT_PACKETS_SQL,
    "capture_catalog": CAPTURE_CATALOG_SQL,
    "capture_stitching": CAPTURE_STITCHING_SQL,
}
