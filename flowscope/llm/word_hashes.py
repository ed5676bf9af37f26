"""64-bit hashes of the words of Arrow text columns, computed without a Python loop.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z read as a-z.  A column is hashed
from its UTF-8 buffer in blocks of about a megabyte, so memory stays bounded
however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C13          # odd, so every power has an inverse modulo 2**64
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Separators where punctuation and digits do not belong to words either.
NOT_A_LETTER = np.ones(256, dtype=bool)
NOT_A_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False

_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(
    0, 1 << 64, size=256, dtype=np.uint64) | np.uint64(1)
_WORD_CODES = _CODES.copy()
_WORD_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for i < n; grown on demand, never shrunk."""
    if len(_powers["up"]) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(n + n // 4, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Running polynomial hash; ``span_hashes`` reads any span's hash from it."""
    up, _ = _power_tables(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, down = _power_tables(len(prefix))
    return mix((prefix[end] - prefix[begin]) * down[begin])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 text boundaries; nulls are empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def _block_end(data: np.ndarray, bounds: np.ndarray, start: int, space: np.ndarray) -> int:
    """A position at least a block further on (or the end) that cuts no word."""
    at = start + BLOCK_BYTES
    if at >= len(data):
        return len(data)
    stop = int(bounds[np.searchsorted(bounds, at)])
    while at < stop:
        spaces = np.flatnonzero(space[data[at:min(at + 4096, stop)]])
        if len(spaces):
            return at + int(spaces[0])
        at += 4096
    return stop


def hash_words(column: pa.Array, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """All word hashes of the column in order, and each text's first word (n + 1 bounds).

    ``space`` tells for each byte whether it separates words.
    """
    data, bounds = text_buffer(column)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = _block_end(data, bounds, at, space)
        block = data[at:end]
        word = ~space[block]
        before = np.zeros(len(block) + 1, dtype=bool)
        before[1:] = word
        cuts = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end, "right")] - at
        first = word & ~before[:-1]
        inner = cuts[cuts < len(block)]
        first[inner] |= word[inner]
        last = word.copy()
        last[:-1] &= ~word[1:]
        ends = cuts[cuts > 0] - 1
        last[ends] |= word[ends]
        begin = np.flatnonzero(first)
        hashes.append(span_hashes(prefix_hashes(block, _WORD_CODES), begin, np.flatnonzero(last) + 1))
        starts.append(begin + at)
        at = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; none if there are fewer words."""
    n = len(words) - size + 1
    out = np.full(max(n, 0), size, dtype=np.uint64)
    for k in range(size if n > 0 else 0):
        out = mix(out * np.uint64(BASE) + words[k:k + n])
    return out


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct, sorted hashes of all runs of ``size`` words; a shorter text is one shingle."""
    return np.unique(runs(words, min(size, len(words)))) if len(words) else words


def slices(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that what is computed for it at once stays small."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)
