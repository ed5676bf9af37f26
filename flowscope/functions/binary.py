"""Reading a binary frame's header bytes as column expressions.

The frame head is turned into hex text once per row; fields are then
substrings of that text converted from base 16.  All of it stays inside the
JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough bytes for the largest header stack the decoder reads: 16 bytes of
# Linux cooked header, a 60-byte IPv4 header with options and the first 13
# bytes of a TCP header (through its data offset).
HEAD_BYTES = 96


def head_hex(frame: Column, n_bytes: int = HEAD_BYTES) -> Column:
    """Upper-case hex text of the first ``n_bytes`` bytes of ``frame``."""
    return F.hex(F.substring(frame, 1, n_bytes))
