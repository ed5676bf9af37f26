"""Decoding captured frames into packets.

Link header by link type (Ethernet 14 bytes, Linux cooked 16 bytes, raw IPv4
none), then the IPv4 header and the first bytes of the TCP or UDP header.
Every frame gets either decoded fields or a ``skip_reason``.  All parsing is
column expressions over the frame bytes, so the scan, decode and the first
aggregation of a flow job run in one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions.binary import head_hex

# Link types named in capture headers.
LINK_ETHERNET = 1
LINK_RAW_IPV4 = 101
LINK_LINUX_COOKED = 113

MAX_WIRE_LEN = 65535
ETHERTYPE_IPV4 = 0x0800
IP_PROTO_TCP = 6
IP_PROTO_UDP = 17

SKIP_REASONS = ["oversize", "not_ipv4", "malformed", "fragment", "not_tcp_udp"]

PACKET_COLUMNS = ["capture_id", "packet_no", "capture_start_us", "ts_us", "src_ip", "dst_ip",
                  "sport", "dport", "protocol", "cap_len", "wire_len", "payload_len",
                  "skip_reason"]


def _field(hex_text: Column, offset: int, n_bytes: int) -> Column:
    """Unsigned big-endian field at a fixed byte offset of a hex slice (null past its end)."""
    return F.conv(F.substring(hex_text, 2 * offset + 1, 2 * n_bytes), 16, 10).cast("long")


def decode_frames(frames: DataFrame, keep=("path",)) -> DataFrame:
    """One row per frame with decoded fields or a skip reason.

    ``keep`` names extra input columns carried through (for example the file
    path, which stitching across files needs).  The header bytes are turned
    into hex text once; the IPv4 and transport headers are then slices of it
    at their own offsets, and every field is read at a fixed position of its
    slice, which keeps the generated code small.
    """
    link = F.col("link_type")
    cap = F.col("cap_len")
    link_header = (F.when(link == LINK_ETHERNET, F.lit(14))
                   .when(link == LINK_LINUX_COOKED, F.lit(16))
                   .when(link == LINK_RAW_IPV4, F.lit(0)))
    h = F.col("_h")
    ether_type = (F.when((link == LINK_ETHERNET) & (cap >= 14), _field(h, 12, 2))
                  .when((link == LINK_LINUX_COOKED) & (cap >= 16), _field(h, 14, 2)))
    staged = frames.select(
        "*", head_hex(F.col("frame")).alias("_h"), link_header.alias("_l"),
        ether_type.alias("_etype"))
    iph = F.col("_iph")
    staged = staged.select(
        "*", F.expr("substring(_h, 2 * _l + 1)").alias("_iph"))
    staged = staged.select(
        "*", F.when(cap > F.col("_l"), _field(iph, 0, 1)).alias("_b0"),
        _field(iph, 6, 2).alias("_frag"), _field(iph, 9, 1).alias("_proto"))
    ihl = F.col("_b0").bitwiseAND(15)
    staged = staged.select(
        "*", ihl.alias("_ihl"), (F.col("_l") + ihl * 4).alias("_t"),
        F.expr("substring(_iph, (_b0 & 15) * 8 + 1)").alias("_th"))

    proto = F.col("_proto")
    is_ipv4 = F.coalesce(F.when(link == LINK_RAW_IPV4, F.shiftright(F.col("_b0"), 4) == 4)
                         .otherwise(F.col("_etype") == ETHERTYPE_IPV4), F.lit(False))
    reason = (F.when(F.col("wire_len") > MAX_WIRE_LEN, "oversize")
              .when(~is_ipv4, "not_ipv4")
              .when(F.col("_ihl").isNull() | (F.col("_ihl") < 5) | (cap < F.col("_t") + 4),
                    "malformed")
              .when(F.col("_frag").bitwiseAND(0x1FFF) != 0, "fragment")
              .when(~F.coalesce(proto.isin(IP_PROTO_TCP, IP_PROTO_UDP), F.lit(False)),
                    "not_tcp_udp"))
    staged = staged.withColumn("skip_reason", reason)

    th = F.col("_th")
    ok = F.col("skip_reason").isNull()
    # TCP header length from its data offset; a header cut short by the snap
    # length counts as the 20-byte minimum (the payload is then 0 anyway).
    tcp_header = F.coalesce(F.shiftright(_field(th, 12, 1), 4) * 4, F.lit(20))
    transport_header = F.when(proto == IP_PROTO_TCP, tcp_header).otherwise(F.lit(8))

    def address(offset: int) -> Column:
        return F.concat_ws(".", *[_field(iph, offset + i, 1).cast("string") for i in range(4)])

    return staged.select(
        "capture_id", "packet_no", "capture_start_us", "ts_us",
        F.when(ok, address(12)).alias("src_ip"),
        F.when(ok, address(16)).alias("dst_ip"),
        F.when(ok, _field(th, 0, 2).cast("int")).alias("sport"),
        F.when(ok, _field(th, 2, 2).cast("int")).alias("dport"),
        F.when(ok, F.when(proto == IP_PROTO_TCP, "TCP").otherwise("UDP")).alias("protocol"),
        "cap_len", "wire_len",
        F.when(ok, F.greatest(cap - F.col("_t") - transport_header, F.lit(0)).cast("int"))
        .alias("payload_len"),
        "skip_reason",
        *keep,
    )


def packet_decode(frames: DataFrame) -> DataFrame:
    """Decoded view of every frame, accepted or skipped (no extra columns)."""
    return decode_frames(frames, keep=()).select(*PACKET_COLUMNS)


def accepted_packets(frames: DataFrame, keep=()) -> DataFrame:
    """Only frames that decode to an IPv4 TCP or UDP packet."""
    return decode_frames(frames, keep=keep).where(F.col("skip_reason").isNull())


def skip_counts(decoded: DataFrame) -> DataFrame:
    """Number of frames per skip reason (accepted frames under a null reason)."""
    return decoded.groupBy("skip_reason").agg(F.count(F.lit(1)).alias("frames"))
