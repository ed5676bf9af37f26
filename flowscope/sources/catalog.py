"""The capture corpus: which files are captures and which hosts are monitored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.operators.joins import pieces, under_root, with_rarest_piece

CAPTURE_SUFFIXES = (".pcap", ".pcapng")


def base_name(path) -> F.Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_capture_path(path) -> F.Column:
    """``.pcap``/``.pcapng`` files that are not finder metadata or CSV exports."""
    name = base_name(path)
    return ((path.endswith(".pcap") | path.endswith(".pcapng"))
            & (name != ".DS_Store") & ~F.lower(name).contains("ds_store")
            & ~path.endswith(".csv"))


def capture_catalog(files: DataFrame, sets: DataFrame) -> DataFrame:
    """One row per capture file with the name of its set; empty captures included.

    The set is the one whose root is a prefix of the path, found by a hash
    join on the path's ancestor folders; files under no set keep a null name.
    """
    caps = files.where(is_capture_path(F.col("path"))).select("file_id", "path", "size_bytes")
    s = sets.select(F.col("name").alias("set_name"), F.col("root").alias("_root"))
    joined = under_root(caps, s, root="_root", how="left")
    return joined.select("file_id", "set_name", "path", base_name(F.col("path")).alias("file_name"),
                         "size_bytes")


def monitored_hosts(address_lines: DataFrame, sets: DataFrame) -> DataFrame:
    """Listed host addresses of each set, from address-list text lines.

    A list file whose name contains a set's tag (name lower-cased, no
    underscores) lists that set's hosts: every token without a letter.
    Otherwise a line that mentions the tag gives its tokens that contain
    neither the tag nor a letter.  Files are those whose base name contains
    ``ip``.
    """
    tags = with_rarest_piece(sets.select(F.col("name").alias("set_name"), F.replace(
        F.lower(F.col("name")), F.lit("_"), F.lit("")).alias("tag")), "tag")
    lines = (address_lines.withColumn("_file", F.lower(base_name(F.col("path"))))
             .where(F.col("_file").contains("ip")))
    file_names_set = F.col("_file").contains(F.col("tag"))
    line_key = F.replace(F.lower(F.col("line")), F.lit("_"), F.lit(""))
    line_names_set = line_key.contains(F.col("tag"))
    # Every tag has one piece, so a line meets it once, whether its file or the line itself names the set.
    met = F.explode(F.array_distinct(F.concat(pieces(F.col("_file")), F.coalesce(pieces(line_key), F.array()))))
    relevant = lines.withColumn("piece", met).join(tags, "piece").where(file_names_set | line_names_set)
    tokens = relevant.select(
        "set_name", "tag", file_names_set.alias("_by_file"),
        F.explode(F.split(F.trim(F.col("line"), F.lit(" \t\r")), r"[ \t\r]+")).alias("ip"))
    no_letter = ~F.col("ip").rlike("[A-Za-z]")
    keep = (F.col("ip") != "") & no_letter & (
        F.col("_by_file") | ~F.lower(F.col("ip")).contains(F.col("tag")))
    return tokens.where(keep).select("set_name", "ip").distinct()
