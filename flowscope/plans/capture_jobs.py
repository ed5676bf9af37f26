"""Jobs over captured frames: decoding, flows, windows, samples, host verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import captures, decode, flows, hosts, monitoring
from flowscope.sources import catalog, tables


def packet_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frame decoded into addresses, ports, protocol and lengths, or a skip reason."""
    return decode.packet_decode(tables.frames(spark, data_dir))


def packet_skip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames per skip reason (null for accepted frames)."""
    return decode.skip_counts(decode.packet_decode(tables.frames(spark, data_dir)))


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-capture directional 5-tuple flows with the 25 statistics."""
    return flows.flow_features(tables.frames(spark, data_dir))


def windowed_flow_features(spark: SparkSession, data_dir: str, width_us: int = flows.WINDOW_US,
                           min_packets: int = 2) -> DataFrame:
    """Flows per 5 s window of each capture, anchored at its first frame."""
    return flows.windowed_flow_features(tables.frames(spark, data_dir), width_us, min_packets)


def eligible_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows of capture flows (sport > 1000, more than two packets)."""
    return flows.eligible_flow_features(flows.eligible_flows(tables.frames(spark, data_dir)))


def approx_flow_medians(spark: SparkSession, data_dir: str,
                        relative_error: float = 0.01) -> DataFrame:
    """Approximate per-flow median gap, mergeable across tasks."""
    return flows.approx_flow_medians(tables.frames(spark, data_dir), relative_error)


def source_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sources of accepted packets with their packet and flow counts."""
    return captures.source_hosts(tables.frames(spark, data_dir))


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-capture counts of frames, bytes, accepted/skipped, protocols and flows."""
    return captures.ingest_stats(tables.frames(spark, data_dir))


def limit_packets(spark: SparkSession, data_dir: str, max_packets: int | None = 1000) -> DataFrame:
    """The first N frames of each capture file (0 or None: all)."""
    return captures.limit_packets(tables.frames(spark, data_dir), max_packets)


def late_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames stamped earlier than a frame before them in their file, with the lateness."""
    return captures.late_frames(tables.frames(spark, data_dir))


def capture_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames of each capture set in one order across its files."""
    return captures.stitch_captures(tables.frames(spark, data_dir),
                                    tables.load(spark, data_dir, "capture_sets"))


def packet_samples(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First n accepted packets of each 5 s capture window as short summaries."""
    return captures.packet_samples(tables.frames(spark, data_dir), n)


def recent_packets(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    from flowscope.operators.reports import recent_packets as top
    return top(captures.packet_samples(tables.frames(spark, data_dir)), limit)


def capture_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture files per set, without finder files, exports and notes."""
    return catalog.capture_catalog(tables.load(spark, data_dir, "capture_files"),
                                   tables.load(spark, data_dir, "capture_sets"))


def monitored_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed (infected) host addresses of each capture set."""
    return catalog.monitored_hosts(tables.load(spark, data_dir, "address_lists"),
                                   tables.load(spark, data_dir, "capture_sets"))


def scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture and source, how many destinations it probed and the share without payload."""
    return monitoring.scan_sources(tables.frames(spark, data_dir))


def monitored_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each set's listed hosts with the flows they sent, to check the address lists."""
    return monitoring.monitored_flow_counts(tables.frames(spark, data_dir),
                                            tables.load(spark, data_dir, "capture_sets"),
                                            monitored_hosts(spark, data_dir))


def rule_host_verdicts(spark: SparkSession, data_dir: str,
                       threshold_percent: float = hosts.THRESHOLD_PERCENT) -> DataFrame:
    """Per source host, Botnet or Benign under the fixed stand-in rule."""
    return hosts.rule_host_verdicts(tables.frames(spark, data_dir), threshold_percent)


def host_report_lines(spark: SparkSession, data_dir: str, out_path: str | None = None,
                      threshold_percent: float = hosts.THRESHOLD_PERCENT) -> DataFrame:
    """``<ip> , <status>`` lines, scored hosts first, written as one text file.

    The file goes to ``out_path`` or a new folder under the checkpoint root.
    The numbered lines are checkpointed, so writing and returning them does
    not compute the verdicts twice.
    """
    from flowscope.session import work_folder
    from flowscope.sources.sinks import write_host_report
    lines = hosts.host_report_lines(
        hosts.rule_host_verdicts(tables.frames(spark, data_dir), threshold_percent))
    write_host_report(lines, out_path or work_folder(spark, "host-report"))
    return lines


def flow_event_encode(spark: SparkSession, data_dir: str, out_path: str | None = None,
                      width_us: int = flows.WINDOW_US) -> DataFrame:
    """Windowed capture flows published as JSON flow events keyed by flow id.

    The messages are written to a folder sink (``out_path``, or a new folder
    under the checkpoint root) and the returned frame reads them back, so
    the events are computed once.
    """
    from flowscope.session import work_folder
    from flowscope.sources.messages import encode_flow_events
    from flowscope.sources.sinks import write_messages
    path = out_path or work_folder(spark, "flow-events")
    events = encode_flow_events(flows.windowed_flow_features(tables.frames(spark, data_dir),
                                                             width_us))
    write_messages(events, path)
    return spark.read.schema("capture_id string, msg_key string, msg_value string").json(path)


def training_flow_extraction(spark: SparkSession, data_dir: str,
                             out_path: str | None = None) -> DataFrame:
    """Per-set training flows of the listed hosts, written as headerless CSV per set.

    Frames of every capture file under a set's root form one stitched stream;
    flows are keyed by set and directional 5-tuple.  The returned frame reads
    back the written rows (plus the label), so extraction runs once.
    """
    from flowscope.operators.training import extract_training_flows
    from flowscope.session import work_folder
    from flowscope.sources.sinks import write_flow_csv
    sets = tables.load(spark, data_dir, "capture_sets")
    listed = catalog.monitored_hosts(tables.load(spark, data_dir, "address_lists"), sets)
    extracted = extract_training_flows(tables.frames(spark, data_dir), sets, listed)
    path = out_path or work_folder(spark, "training-flows")
    write_flow_csv(extracted, path, partition_by="set_name")
    from flowscope.sources.flow_csv import read_extracted_flows
    return read_extracted_flows(spark, path)
