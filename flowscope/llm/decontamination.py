"""Benchmark items hidden in documents: MinHash containment search by size class.

A short item inside a long document has a tiny Jaccard similarity with it, so
items and document windows are compared at like sizes.  Items fall into
classes of up to 1, 2, 4, 8, ... shingles.  For a class of size u the documents
are read as overlapping windows of 2u shingles, u apart, so that one window
holds any passage of the class whole.  An item is a candidate where it shares
one of many minima with a window; the exact share of its shingles that the
document contains then decides.

An item with fewer words than a shingle is looked up as one run of all its words.

Documents are scanned in place, without a shuffle.  The items are the query
set: they are sent to the scan in blocks of bounded size, one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.storage import stored
from flowscope.llm.word_hashes import hash_words, runs, shingles, slices

# An item of over half its class shares at least 0.19 of the union with its window, at 80 %
# containment; 64 minima then all differ with a probability of about one in a million.
HASHES = 64
ITEM_BLOCK_BYTES = 16 << 20

_rng = np.random.Generator(np.random.PCG64(11))
FACTORS = _rng.integers(0, 1 << 32, size=HASHES, dtype=np.uint32) | np.uint32(1)
OFFSETS = _rng.integers(0, 1 << 32, size=HASHES, dtype=np.uint32)


def _short(items: np.ndarray) -> np.ndarray:
    return (items >> np.uint64(32)).astype(np.uint32)


class ItemIndex:
    """Minima of a block of items, by size class and hash function."""

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        sizes = np.array([len(x) for x in items])
        classes = 1 << np.ceil(np.log2(sizes)).astype(int)
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for size in np.unique(classes):
            members = np.flatnonzero(classes == size)
            minima = np.array([[(_short(items[m]) * a + b).min() for m in members]
                               for a, b in zip(FACTORS, OFFSETS)])
            order = np.argsort(minima, axis=1)
            self.classes[int(size)] = [(row[o], members[o]) for row, o in zip(minima, order)]

    def candidates(self, sequence: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(window start, window end, item) wherever a window shares a minimum with an item."""
        base = min(self.classes)
        blocks = -(-len(sequence) // base)
        if not blocks:
            return
        padded = np.resize(_short(sequence), blocks * base)
        padded[len(sequence):] = padded[len(sequence) - 1]
        columns = np.ascontiguousarray(padded.reshape(blocks, base).T)
        found = set()
        for k in range(HASHES):
            low, size = (columns * FACTORS[k] + OFFSETS[k]).min(axis=0), base
            while True:
                if size in self.classes:
                    values, members = self.classes[size][k]
                    window = np.minimum(low, np.append(low[1:], low[-1]))
                    first = np.searchsorted(values, window)
                    hits = np.flatnonzero(values[np.minimum(first, len(values) - 1)] == window)
                    for at, lo, hi in zip(hits, first[hits], np.searchsorted(values, window[hits], "right")):
                        found.update((int(at) * size, (int(at) + 2) * size, int(m)) for m in members[lo:hi])
                if size >= max(self.classes):
                    break
                if len(low) % 2:
                    low = np.append(low, low[-1])
                low, size = np.minimum(low[::2], low[1::2]), 2 * size
        yield from found


class ShortItems:
    """Items of fewer words than a shingle: hashes of all their words, by number of words."""

    def __init__(self, hashes: np.ndarray, words: np.ndarray):
        self.by_words = {}
        for n in np.unique(words):
            members = np.flatnonzero(words == n)
            order = members[np.argsort(hashes[members])]
            self.by_words[int(n)] = hashes[order], order

    def find(self, words: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) for every item that stands in one of the texts."""
        found = set()
        for n, (hashes, members) in self.by_words.items():
            here = runs(words, n)
            low, high = np.searchsorted(hashes, here), np.searchsorted(hashes, here, "right")
            at = np.flatnonzero(high > low)
            text = np.searchsorted(first, at, "right") - 1
            inside = at + n <= first[text + 1]
            for t, lo, hi in set(zip(text[inside].tolist(), low[at[inside]].tolist(), high[at[inside]].tolist())):
                found.update((t, int(m)) for m in members[lo:hi])
        return found


def _scan(ids: list[int], items: list[bytes], n_words: list[int], size: int, percent: int):
    """``n_words`` is the number of words of a short item, and the size of a shingle for others."""
    long = [k for k, n in enumerate(n_words) if n == size]
    short = [k for k, n in enumerate(n_words) if n < size]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex([np.frombuffer(items[k], dtype=np.uint64) for k in long]) if long else None
        few = ShortItems(np.frombuffer(b"".join(items[k] for k in short), dtype=np.uint64), np.array([n_words[k] for k in short]))
        for batch in batches:
            for part in slices(batch):
                words, first = hash_words(part.column("text"))
                pairs = set()
                for lo, hi, item in index.candidates(runs(words, size)) if index else ():
                    docs = range(int(np.searchsorted(first, lo, "right")) - 1, int(np.searchsorted(first, hi + size)))
                    pairs.update((doc, item) for doc in docs if doc < part.num_rows)
                rows, sets = [(doc, ids[short[item]], 1, 1) for doc, item in few.find(words, first)], {}
                for doc, item in sorted(pairs):
                    if doc not in sets:
                        sets = {doc: shingles(words[first[doc]:first[doc + 1]], size)}
                    shared = int(np.isin(index.items[item], sets[doc], assume_unique=True).sum())
                    if 100 * shared >= percent * len(index.items[item]):
                        rows.append((doc, ids[long[item]], len(index.items[item]), shared))
                doc, item, total, shared = zip(*rows) if rows else ((),) * 4
                yield pa.record_batch([part.column("doc_id").take(pa.array(doc, pa.int64())),
                                       pa.array(item, pa.int64()), pa.array(total, pa.int64()),
                                       pa.array(shared, pa.int64())],
                                      names=["doc_id", "item_id", "n_shingles", "n_shared"])
    return run


def _item_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = hash_words(batch.column("text"))
            sets = [shingles(words[lo:hi], size).tobytes() for lo, hi in zip(first[:-1], first[1:])]
            yield pa.record_batch([batch.column("item_id"), pa.array(sets, pa.binary()), pa.array(np.minimum(np.diff(first), size))],
                                  names=["item_id", "items", "n_words"])
    return run


def contained_items(documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``n_shingles`` (distinct word shingles of the item) and ``n_shared`` (those
    that the document has, at least ``percent`` of them), one row for each row
    of ``documents`` and each distinct item.

    An item with fewer words than a shingle is one shingle of all its words.  Null and empty
    texts have no shingle, so they are never found and contain nothing.  A null id is returned as null.
    """
    sets = stored(benchmark.selectExpr("cast(item_id as long) as item_id", "text").distinct()
                  .mapInArrow(_item_sets(shingle_words), "item_id long, items binary, n_words long")
                  .where("length(items) > 0"), "benchmark-items")
    total = sets.agg(F.sum(F.length("items"))).first()[0] or 0
    blocks = total // ITEM_BLOCK_BYTES + 1
    docs = documents.selectExpr("cast(doc_id as long) as doc_id", "text")
    schema = "doc_id long, item_id long, n_shingles long, n_shared long"
    found = []
    for block in range(blocks if total else 0):
        rows = sets.where(F.pmod(F.xxhash64("items"), F.lit(blocks)) == block).collect()
        if rows:
            scan = _scan([r.item_id for r in rows], [bytes(r["items"]) for r in rows], [r.n_words for r in rows],
                         shingle_words, percent)
            part = docs.mapInArrow(scan, schema)
            # Scanned at once, so that no two blocks are held together.
            found.append(stored(part, "found-items") if blocks > 1 else part)
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)
