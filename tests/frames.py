"""Builders of small captured frames for tests (made-up traffic, not real captures)."""

from __future__ import annotations

import struct

FRAME_COLUMNS = ("capture_id string, path string, packet_no bigint, capture_start_us bigint, "
                 "ts_us bigint, link_type int, cap_len int, wire_len int, frame binary")


def ipv4(src: str, dst: str, proto: int, payload: bytes, options: bytes = b"",
         frag_offset: int = 0, version: int = 4) -> bytes:
    ihl = 5 + len(options) // 4
    total = ihl * 4 + len(payload)
    header = struct.pack("!BBHHHBBH4s4s", (version << 4) | ihl, 0, total, 1, frag_offset & 0x1FFF,
                         64, proto, 0, bytes(map(int, src.split("."))),
                         bytes(map(int, dst.split("."))))
    return header + options + payload


def tcp(sport: int, dport: int, data: bytes = b"", options: bytes = b"") -> bytes:
    offset = 5 + len(options) // 4
    return struct.pack("!HHIIBBHHH", sport, dport, 0, 0, offset << 4, 0x18, 1024, 0, 0) \
        + options + data


def udp(sport: int, dport: int, data: bytes = b"") -> bytes:
    return struct.pack("!HHHH", sport, dport, 8 + len(data), 0) + data


def ethernet(payload: bytes, ether_type: int = 0x0800) -> bytes:
    return b"\x02" * 6 + b"\x04" * 6 + struct.pack("!H", ether_type) + payload


def linux_cooked(payload: bytes, protocol: int = 0x0800) -> bytes:
    return struct.pack("!HHH8sH", 0, 1, 6, b"\x02" * 8, protocol) + payload


def frame_row(capture_id: str, packet_no: int, ts_us: int, frame: bytes, link_type: int = 1,
              start_us: int = 0, wire_len: int | None = None, snap: int | None = None):
    data = frame[:snap] if snap else frame
    return (capture_id, f"/captures/{capture_id}.pcap", packet_no, start_us, ts_us, link_type,
            len(data), wire_len if wire_len is not None else len(frame), bytearray(data))
