"""Word n-gram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and runs of ``order`` words; the counts are written to the
shared checkpoint folder as sorted arrays of 64-bit keys with values beside them.
Scoring tasks memory-map these files, so a model larger than a worker's memory
still works and workers of one machine share its pages.

A word's id is the position of its hash in the sorted word table.  A longer run's
key is a hash of its ids.  The longest runs are counted in the texts; each
shorter length is then derived from the next longer one.  Runs are dealt out by all words
but the last; those that begin with very frequent words only are spread by the last word too.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm import worker_memory
from flowscope.llm.storage import stored, stored_meanwhile
from flowscope.llm.word_hashes import BASE, hash_words, mix, slices
from flowscope.session import work_folder

#: Stands after the last word of a text and before the first.
END = np.uint64(0x2545F4914F6CDD1D)
# Tokens counted at once in a task, and training tokens whose pairs share a file (fewer for longer runs).
COUNTED_TOKENS, FILE_TOKENS = 1 << 21, 1 << 21
# Facts of longer runs are shuffled in up to so many shares, one after the other, each of this many files or more.
SHARES, SHARE_FILES = 4, 16
#: Of a run: its own count, then the sum of the counts of its extensions by a word and how many have count 1, 2 and more.
FACTS = ("continuations", "total", "once", "twice", "more")
WORD_COLUMNS = ("count", *FACTS)
PACKED = "file long, size long, words array<binary>, facts array<binary>, path string, sizes array<long>"


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the totals of the training texts."""
    word_files: tuple[str, ...]
    run_files: tuple[tuple[str, ...], ...]                # of runs of 2, 3, ... words
    tokens: int
    types: int
    run_discounts: tuple[tuple[float, float, float], ...]
    word_discounts: tuple[float, float, float]
    pairs: int
    freed: float        # of the continuation counts, what discounting leaves to unseen words


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each text, and the n + 1 text boundaries."""
    words, first = hash_words(column)
    bounds = first + np.arange(len(first))
    out = np.full(bounds[-1], END)
    keep = np.ones(len(out), dtype=bool)
    keep[bounds[1:] - 1] = False
    out[keep] = words
    return out, bounds


def _previous(values: np.ndarray, bounds: np.ndarray, first: float) -> np.ndarray:
    """The value before each one, and ``first`` at the start of each text."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[bounds[:-1]] = first
    return before


def _runs(ids: np.ndarray, bounds: np.ndarray, end: int, order: int) -> list[np.ndarray]:
    """The words of the run that ends at each token, first words first; END fills up before a text."""
    columns = [ids]
    while len(columns) < order:
        columns.insert(0, _previous(columns[0], bounds, end))
    return columns


def _in_order(columns: list[np.ndarray]) -> np.ndarray:
    """The order that sorts runs by their words, first words first.  Two ids of 32 bits are compared as one number."""
    columns, keys = list(columns), []
    while columns:
        key = columns.pop()
        if columns and key.dtype == columns[-1].dtype == np.int32:
            key = columns.pop().astype(np.int64) << 32 | key
        keys.append(key)
    order = np.argsort(keys[0])
    for key in keys[1:]:
        order = order[np.argsort(key[order], kind="stable")]
    return order


def _summed(columns: list[np.ndarray], facts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct sorted runs and the sums of their facts.  The list ``columns`` is emptied on the way, to free its arrays."""
    if not len(columns[0]):
        return columns, facts
    order = _in_order(columns)
    columns = [columns.pop(0)[order] for _ in range(len(columns))]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(new)
    return [c[first] for c in columns], [np.add.reduceat(f[order], first) for f in facts]


def _pack(values: np.ndarray) -> bytes:
    """Compressed, with bytes of equal weight side by side."""
    values = np.ascontiguousarray(values, dtype=np.int64)
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(data, size * 8, codec="zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view(np.int64).ravel()


def _small(ids: np.ndarray) -> np.ndarray:
    """Ids in half the memory where they fit."""
    return ids.astype(np.int32) if ids.max(initial=0) < (1 << 31) - 2 else ids


def _mapped(path: str, kind: type) -> np.ndarray:
    store, name = fs.FileSystem.from_uri(path)
    if store.get_file_info(name).size == 0:
        return np.zeros(0, dtype=kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, dtype=kind, mode="r")
    with tempfile.NamedTemporaryFile() as copy:  # unlinked at once, the mapping keeps its content
        with store.open_input_stream(name) as source:
            while chunk := source.read(1 << 24):
                copy.write(chunk)
        copy.flush()
        return np.memmap(copy.name, dtype=kind, mode="r")


def _write(path: str, values: np.ndarray) -> None:
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name) as out:
        out.write(np.ascontiguousarray(values))


class WordTable:
    """The sorted word hashes of all files as one table."""

    def __init__(self, files: tuple[str, ...]):
        self.keys = [_mapped(f"{f}.keys", np.int64) for f in files]
        self.first = np.array([k[0] for k in self.keys], dtype=np.int64)
        self.offsets = np.cumsum([0, *map(len, self.keys)])
        self.files = files

    def find(self, words: np.ndarray) -> np.ndarray:
        """Ids of word hashes, -1 for unknown ones."""
        words = words.view(np.int64)
        order = np.argsort(words)
        asked = words[order]
        ids = np.full(len(words), -1, dtype=np.int64)
        cuts = [*np.searchsorted(asked, self.first), len(asked)]
        for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
            if lo < hi:
                at = np.minimum(np.searchsorted(self.keys[k], asked[lo:hi]), len(self.keys[k]) - 1)
                known = self.keys[k][at] == asked[lo:hi]
                ids[order[lo:hi][known]] = at[known] + self.offsets[k]
        return ids

    def column(self, name: str, kind: type) -> "Column":
        return Column([_mapped(f"{f}.{name}", kind) for f in self.files], self.offsets)


class Column:
    """Values beside the words, read by id."""

    def __init__(self, parts: list[np.ndarray], offsets: np.ndarray):
        self.parts, self.offsets = parts, offsets

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        out = np.zeros(len(ids), dtype=self.parts[0].dtype)
        part = np.searchsorted(self.offsets, ids, "right") - 1
        for k in np.unique(part[ids >= 0]):
            here = part == k
            out[here] = self.parts[k][ids[here] - self.offsets[k]]
        return out


def _word_table(files: tuple[str, ...]) -> WordTable:
    return worker_memory.held(("words", files), lambda: WordTable(files))


def _keys(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of runs, and of the same runs without their last word."""
    key = columns[0].astype(np.uint64)
    for column in columns[1:]:
        before, key = key, mix(key * np.uint64(BASE) + column.astype(np.uint64) + np.uint64(1))
    return key, before


def _file_of(before: np.ndarray, last: np.ndarray, counts: np.ndarray, files: int) -> np.ndarray:
    """The file of each run: by the words before the last, and by all if even the rarest of those is frequent.

    In the smallest type that holds it, as numpy sorts short numbers much faster.
    """
    spread = np.where(counts > FILE_TOKENS // 8, last + 1, 0).astype(np.uint64)
    return (mix(before + (spread << np.uint64(32))) % np.uint64(files)).astype(np.min_scalar_type(files))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Tokens of several texts at a time, up to a bounded number of tokens (or one slice).

    The reader may empty the list, so that its arrays are freed while it works on.
    """
    held, size = [], 0
    for batch in batches:
        for part in slices(batch):
            held.append(tokens_of(part.column("text")))
            size += len(held[-1][0])
            if size >= COUNTED_TOKENS:
                yield held
                held, size = [], 0
    if held:
        yield held


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held in _chunks(batches):
        words, counts = np.unique(np.concatenate([t for t, _ in held]), return_counts=True)
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _write_words(folder: str, columns: tuple[str, ...]):
    """Write each partition's rows, sorted by word, as arrays; return the file's name and range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table, path = pa.Table.from_batches(held), f"{folder}/{uuid.uuid4().hex}"
            words = table.column("word").to_numpy()
            _write(f"{path}.keys", words)
            for name in columns:
                _write(f"{path}.{name}", table.column(name).to_numpy())
            yield pa.record_batch([[path], [int(words[0])], [len(words)]], names=["path", "first", "n"])
    return run


def _word_files(words: DataFrame, folder: str, columns: tuple[str, ...], parts: int) -> tuple[str, ...]:
    made = stored(words.repartitionByRange(parts, "word").sortWithinPartitions("word")
                  .mapInArrow(_write_words(folder, columns), "path string, first long, n long"), "word-files").collect()
    return tuple(r.path for r in sorted(made, key=lambda r: r.first))


def _dealt(columns: list[np.ndarray], facts: list[np.ndarray], counts: "Column", files: int) -> pa.RecordBatch:
    """Runs and their facts, packed by the file they go to."""
    rarest = np.minimum.reduce([counts[c] for c in columns[:-1]])
    file = _file_of(_keys(columns)[1], columns[-1], rarest, files)
    order = np.argsort(file, kind="stable")
    cuts = np.searchsorted(file[order], np.arange(files + 1))
    some = [(f, order[lo:hi]) for f, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if lo < hi]
    return _packed([(f, [c[at] for c in columns], [x[at] for x in facts]) for f, at in some])


def _packed(parts: list[tuple[int, list[np.ndarray], list[np.ndarray]]], path: str | None = None,
            sizes: list[int] | None = None) -> pa.RecordBatch:
    return pa.record_batch([
        pa.array([f for f, _, _ in parts], pa.int64()), pa.array([len(c[0]) if c else 0 for _, c, _ in parts], pa.int64()),
        pa.array([[_pack(x) for x in c] for _, c, _ in parts], pa.list_(pa.binary())),
        pa.array([[_pack(x) for x in v] for _, _, v in parts], pa.list_(pa.binary())),
        pa.array([path] * len(parts), pa.string()), pa.array([sizes] * len(parts), pa.list_(pa.int64()))],
        names=["file", "size", "words", "facts", "path", "sizes"])


def _unpacked(rows: pa.Table | pa.RecordBatch, name: str) -> list[np.ndarray]:
    parts = [[_unpack(x, size) for x in packed]
             for packed, size in zip(rows.column(name).to_pylist(), rows.column("size").to_pylist())]
    return [np.concatenate(column) for column in zip(*parts)]


def _count_runs(word_files: tuple[str, ...], order: int, files: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_table(word_files)
        end = int(table.find(np.array([END]))[0])
        for held in _chunks(batches):
            columns = [np.concatenate(column) for column in zip(*(
                _runs(_small(table.find(tokens)), bounds, end, order) for tokens, bounds in held))]
            held.clear()
            yield _dealt(*_summed(columns, [np.ones(len(columns[0]), np.int64)]), table.column("n", np.int64), files)
            pa.default_memory_pool().release_unused()
    return run


def _write_runs(folder: str, word_files: tuple[str, ...], files: int, longer: tuple[float, float, float] | None):
    """Merge the facts of one file's runs, write it, and return what runs without the first or last word need of it.

    ``longer`` are the discounts of the runs with one word more, if the model has any.
    Runs that occur once, and go on once, are most of all; they are written without values.
    """
    def run(group: pa.Table) -> pa.Table:
        columns, facts = _summed([_small(c) for c in _unpacked(group, "words")], _unpacked(group, "facts"))
        n, path = facts[0], f"{folder}/{uuid.uuid4().hex}"
        key, _ = _keys(columns)
        order, plain, values = np.argsort(key), n == 1, {"n": n}
        if longer:
            total, kinds = facts[1], facts[2:]
            plain = plain & (total == 1) & (kinds[0] == 1)
            values |= {"total": total, "left": np.where(total > 0, sum(d * k for d, k in zip(longer, kinds))
                                                        / np.maximum(total, 1), 1.0)}
        _write(f"{path}.plain", key[order[plain[order]]])
        rest = order[~plain[order]]
        _write(f"{path}.keys", key[rest])
        for name, value in values.items():
            _write(f"{path}.{name}", value[rest].astype(np.float32))

        table = _word_table(word_files)
        end = int(table.find(np.array([END]))[0])
        none = np.zeros(len(n), np.int64)
        shorter, sums = _summed(columns[:-1], [n, *[k.astype(np.int64) for k in (n == 1, n == 2, n > 2)]])
        # A run counts once for each word before it; at the start of a text nothing can differ, so there it keeps its count.
        starts = (columns[0] == end) & (columns[1] == end) & (len(columns) > 2)
        after, own = _summed(columns[1:], [np.where(starts, n, 1)])
        parts = [(shorter, [none[:1].repeat(len(shorter[0])), *sums]), (after, [own[0], *[np.zeros_like(own[0])] * 4])]
        about = _packed([(group.column("file")[0].as_py(), [], [])], path, [int((n == k).sum()) for k in (1, 2, 3, 4)])
        if len(columns) > 2:
            dealt = [_dealt(c, f, table.column("n", np.int64), files) for c, f in parts]
        else:
            dealt = [_packed([(0, c, f) for c, f in parts])]
        return pa.Table.from_batches([about, *dealt])
    return run


def _word_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            yield pa.record_batch([*_unpacked(row, "words"), *_unpacked(row, "facts")], names=["id", *FACTS])


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Discounts of counts 1, 2 and more from how many entries have counts 1 to 4.

    A tiny corpus may lack one of these counts; its discount is then 0.5, 1 or 1.5.
    """
    if not (n1 and n2 and n3 and n4):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))


def train(documents: DataFrame, order: int = 3) -> Model:
    """Count the words and the runs of up to ``order`` words of all texts (column ``text``; null is empty).

    A word's probability depends on the ``order`` - 1 words before it; ``order`` is at least 2.
    With no rows at all the model has seen one empty text.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    spark = documents.sparkSession
    texts = documents.select("text")
    folder = work_folder(spark, "language-model")
    words = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                   "words")
    tokens, types = words.agg(F.sum("n"), F.count(F.lit(1))).first()
    if not types:
        return train(spark.createDataFrame([("",)], "text string"), order)
    parts = types // FILE_TOKENS + 1
    word_files = _word_files(words, f"{folder}/counts", ("n",), parts)
    files = tokens * (order - 1) // FILE_TOKENS + 1
    run_files, run_discounts = [], []
    with ExitStack() as longer:
        found = texts.mapInArrow(_count_runs(word_files, order, files), PACKED)
        for length in range(order, 1, -1):
            write = _write_runs(f"{folder}/runs-{length}", word_files, files, run_discounts[0] if run_discounts else None)
            # The texts are read once; a table of facts lies on disk already, and only a share of it a second time.
            shares = 1 if length == order else min(SHARES, files // SHARE_FILES + 1)
            table = ExitStack()
            facts = reduce(DataFrame.union, [table.enter_context(stored_meanwhile(
                found.where(F.col("file") % shares == k).groupBy("file").applyInArrow(write, PACKED), "run-facts"))
                for k in range(shares)])
            longer.close()      # the table that these facts come from is not read again
            longer.push(table)
            made = facts.where("path is not null").select("file", "path", "sizes").collect()
            have = {r.file: r.path for r in made}
            run_files.insert(0, tuple(have.get(f, "") for f in range(files)))
            run_discounts.insert(0, discounts(*[sum(r.sizes[k] for r in made) for k in range(4)]))
            found = facts.where("path is null")
        by_id = (found.mapInArrow(_word_facts, ", ".join(f"{c} long" for c in ("id", *FACTS)))
                 .groupBy("id").agg(*[F.sum(c).alias(c) for c in FACTS]))
        numbered = words.mapInArrow(_number(word_files), "word long, count long, id long")
        full = stored(numbered.join(by_id, "id"), "word-facts")
    a = F.col("continuations")
    n = full.agg(*[F.count_if(a == k) for k in (1, 2, 3, 4)], F.sum(a), F.count_if(a > 2)).first()
    d = discounts(*n[:4])
    return Model(_word_files(full.select("word", *WORD_COLUMNS), f"{folder}/words", WORD_COLUMNS, parts),
                 tuple(run_files), tokens, types, tuple(run_discounts), d, n[4],
                 (d[0] * n[0] + d[1] * n[1] + d[2] * n[5]) / n[4])


def _number(word_files: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _word_table(word_files).find(batch.column("word").to_numpy())
            yield pa.record_batch([batch.column("word"), batch.column("n"), pa.array(ids)],
                                  names=["word", "count", "id"])
    return run


class RunTable:
    """The facts of all runs of one length."""

    def __init__(self, files: tuple[str, ...], names: tuple[str, ...], plain: tuple[float, ...]):
        self.plain = plain      # the values of runs that are written without any
        self.files = [(_mapped(f"{f}.plain", np.uint64), _mapped(f"{f}.keys", np.uint64),
                       [_mapped(f"{f}.{name}", np.float32) for name in names]) if f else None for f in files]

    def find(self, columns: list[np.ndarray], rarest: np.ndarray) -> list[np.ndarray]:
        """Each fact of every run, 0 for unknown ones; ``rarest`` is the least count of the words before the last."""
        keys, before = _keys(columns)
        out = [np.zeros(len(keys)) for _ in self.plain]
        file = _file_of(before, columns[-1], rarest, len(self.files))
        order = np.argsort(keys)
        order = order[np.argsort(file[order], kind="stable")]
        cuts = np.searchsorted(file[order], np.arange(len(self.files) + 1))
        for found, lo, hi in zip(self.files, cuts, cuts[1:]):
            if found and lo < hi:
                here, asked = order[lo:hi], keys[order[lo:hi]]
                for table, values in ((found[0], self.plain), (found[1], found[2])):
                    if len(table):
                        at = np.minimum(np.searchsorted(table, asked), len(table) - 1)
                        known = table[at] == asked
                        for column, value in zip(out, values):
                            column[here[known]] = value[at[known]] if isinstance(value, np.ndarray) else value
        return out


class Scorer:
    """Looks up probabilities in the memory-mapped arrays of a model."""

    def __init__(self, model: Model):
        self.model, self.words = model, WordTable(model.word_files)
        self.columns = {c: self.words.column(c, np.int64) for c in WORD_COLUMNS}
        self.end = int(self.words.find(np.array([END]))[0])
        # The longest runs are no context of others.
        self.runs = [RunTable(files, ("n", "total", "left"), (1.0, 1.0, longer[0])) for files, longer
                     in zip(model.run_files, model.run_discounts[1:])] + [RunTable(model.run_files[-1], ("n",), (1.0,))]

    def log10(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's log10 probability after the tokens before it, and its training count."""
        m, ids = self.model, self.words.find(tokens)
        distinct, at = np.unique(ids, return_inverse=True)
        facts = {c: column[distinct].astype(np.float64) for c, column in self.columns.items()}

        def discount(n: np.ndarray, d: tuple[float, float, float]) -> np.ndarray:
            return np.array([0.0, *d])[np.minimum(n, 3).astype(np.int64)]

        a = facts["continuations"]
        p = ((a - discount(a, m.word_discounts)) / m.pairs + m.freed / (m.types + 1))[at]
        columns = _runs(ids, bounds, self.end, len(self.runs) + 1)
        where = np.searchsorted(distinct, columns[-2])  # each text ends here, so END is among them too
        d1, d2, d3 = m.run_discounts[0]
        left = (d1 * facts["once"] + d2 * facts["twice"] + d3 * facts["more"]) / np.maximum(facts["total"], 1)
        total, left = facts["total"][where], left[where]
        rarest, known, count = facts["count"][where], ids >= 0, facts["count"][at]
        for length, (table, d) in enumerate(zip(self.runs, m.run_discounts), 2):
            run = columns[-length:]
            known = known & (run[0] >= 0)
            if length > 2:
                rarest = np.minimum(rarest, facts["count"][np.searchsorted(distinct, run[0])])
            # One more run, of END only, is what stands before a text.
            asked = np.flatnonzero(known)
            ends = np.full(1, self.end)
            values = table.find([np.append(c[asked], ends) for c in run],
                                np.append(rarest[asked], self.columns["count"][ends]))
            n = np.zeros(len(ids))
            n[asked] = values[0][:-1]
            p = (n - discount(n, d)) / np.maximum(total, 1) + np.where(total > 0, left, 1.0) * p
            if len(values) > 1:
                total, left = np.zeros(len(ids)), np.zeros(len(ids))
                total[asked], left[asked] = values[1][:-1], values[2][:-1]
                total, left = (_previous(x, bounds, v[-1]) for x, v in ((total, values[1]), (left, values[2])))
        return np.log10(p), count


def _scorer(model: Model) -> Scorer:
    return worker_memory.held(("scorer", model), lambda: Scorer(model))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of every text (null is empty) under ``model``.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in the training texts), ``train_tokens``,
    ``base_score`` (the same under a unigram model with half a count added to
    each word) and ``score``.  Perplexity is 10 ** (-score / n_tokens).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                tokens, bounds = tokens_of(part.column("text"))
                logs, counts = _scorer(model).log10(tokens, bounds)
                base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
                known, base, logs = (np.add.reduceat(x, bounds[:-1]) for x in ((counts > 0).astype(np.int64), base, logs))
                yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(known),
                                       pa.array(np.full(part.num_rows, model.tokens)), pa.array(base), pa.array(logs)],
                                      names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
