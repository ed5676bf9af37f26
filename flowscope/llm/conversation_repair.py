"""Least-cost repair of the structure of conversations.

A sound conversation starts with at most one system message, then user and assistant
take turns, and the assistant has the last word.  Messages that are blank or repeat an
earlier one must go; others may be kept, given another role or deleted, and empty ones inserted.

What it costs to put the rest of a conversation right depends on the messages left and
on the turn that is due.  These costs, less the smallest of them, form only a few different
vectors.  For every block of four messages and every vector behind it, a table made in advance holds the
vector before it, so a conversation is read block by block from its end.  The edits are
then found from the front, block by block, with the vectors inside a block worked out again from its end.
Of edits that cost the same, the first in the alphabet is taken at each step.

Messages are numbered by a range partitioning.  A conversation is solved in segments of
up to 65,536 messages; a long one joins its segments through one small row for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.storage import stored

WHITE = " \t\n\x0b\f\r"
SEGMENT_BITS, BLOCK = 16, 4
#: A message as one letter: its role (x: another one), a capital where its text is cut off; "-" has to go.
SYMBOLS = "-suaxSUAX"
DELETE, INSERT, RELABEL, TRUNCATED = 3, 2, 2, 1
#: What has been said so far: nothing, system, user, assistant; and the turn that is due then.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}


def _options(symbol: str, said: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a message: their letter, cost and what has been said then."""
    yield "D", DELETE, said
    if symbol != "-":
        cut = TRUNCATED * symbol.isupper()
        role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower())
        if role == DUE[said] or (role, said) == (SYSTEM, NOTHING):
            yield "K", cut, role
        yield "R", RELABEL + cut, DUE[said]


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in DUE:
        costs = [min(c, INSERT + costs[due]) for c, due in zip(costs, DUE)]
    return costs


class Tables:
    """Transitions between cost vectors, by message and by block of messages.

    ``vectors[0]`` is the one at the end of a conversation.
    """

    def __init__(self):
        self.vectors = [tuple(_with_inserts([0, np.inf, np.inf, 0]))]
        before, self.edits = [], []
        for vector in self.vectors:         # grows while new vectors are found
            before.append([])
            self.edits.append([])
            for symbol in SYMBOLS:
                costs = _with_inserts([min(c + vector[to] for _, c, to in _options(symbol, said)) for said in range(4)])
                self.edits[-1].append([self._edit(symbol, said, costs, vector) for said in range(4)])
                least = min(costs)
                reduced = tuple(c - least for c in costs)
                if reduced not in self.vectors:
                    self.vectors.append(reduced)
                before[-1].append(self.vectors.index(reduced))
        self.before = np.array(before, dtype=np.uint8)
        blocks = np.arange(len(self.vectors), dtype=np.uint8)[:, None]
        for _ in range(BLOCK):              # one more message in front of each block
            blocks = self.before[blocks].transpose(0, 2, 1).reshape(len(self.vectors), -1)
        self.blocks = blocks.tolist()
        self.steps = self.before.tolist()

    @staticmethod
    def _edit(symbol: str, said: int, costs: list[float], vector: tuple) -> tuple[tuple[str, ...], str, int]:
        """Roles to insert before a message, its own edit, and what has been said then."""
        inserted = []
        while True:
            for letter, cost, to in sorted([*_options(symbol, said), ("I", INSERT, DUE[said])]):
                if cost + (costs if letter == "I" else vector)[to] == costs[said]:
                    break
            if letter != "I":
                return tuple(inserted), letter, to
            inserted.append(ROLES[to])
            said = to

    def solve(self, symbols: bytes, end: int = 0, said: int = NOTHING) -> tuple[list[tuple[tuple[str, ...], str, int]], int]:
        """The edit of each message (numbers into SYMBOLS), given the vector behind them and what was said before."""
        first = len(symbols) % BLOCK
        borders = [end]
        for at in range(len(symbols) - BLOCK, -1, -BLOCK):
            a, b, c, d = symbols[at:at + BLOCK]
            borders.append(self.blocks[borders[-1]][((a * 9 + b) * 9 + c) * 9 + d])
        out, at = [], 0
        for stop in range(first, len(symbols) + 1, BLOCK):
            behind = [borders.pop()]
            for symbol in reversed(symbols[at + 1:stop]):
                behind.append(self.steps[behind[-1]][symbol])
            for symbol in symbols[at:stop]:
                edit = self.edits[behind.pop()][symbol][said]
                out.append(edit)
                said = edit[2]
            at = stop
        return out, said

    def summary(self, symbols: bytes) -> tuple[list[int], list[int]]:
        """For every vector behind a segment: the one before it, and what has been said after it for each beginning."""
        after = np.array([[[to for *_, to in by_said] for by_said in by_symbol] for by_symbol in self.edits])
        behind = [np.arange(len(self.vectors))]
        for symbol in reversed(symbols):
            behind.append(self.before[behind[-1], symbol])
        before = behind.pop()
        said = np.tile(np.arange(4), (len(self.vectors), 1))
        for symbol in symbols:
            said = after[behind.pop()[:, None], symbol, said]
        return before.tolist(), said.ravel().tolist()


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


def _coded(symbols: str) -> bytes:
    return symbols.encode().translate(bytes.maketrans(SYMBOLS.encode(), bytes(range(len(SYMBOLS)))))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tables().summary(_coded(s)) for s in batch.column("symbols").to_pylist()]
        yield pa.record_batch([batch.column("conv_id"), batch.column("first"), pa.array([b for b, _ in found], pa.list_(pa.int64())),
                               pa.array([s for _, s in found], pa.list_(pa.int64()))],
                              names=["conv_id", "first", "before", "said"])


def _join_segments(group: pa.Table) -> pa.Table:
    """The vector behind each segment of a conversation, from the last one on, and what was said before, from the first one on."""
    group = group.sort_by("first")
    ends, before = [0], group.column("before").to_pylist()
    for segment in reversed(before[1:]):
        ends.append(segment[ends[-1]])
    starts = [NOTHING]
    for segment, end in zip(group.column("said").to_pylist()[:-1], reversed(ends)):
        starts.append(segment[end * 4 + starts[-1]])
    return pa.table({"first": group.column("first"), "end": pa.array(ends[::-1], pa.int64()),
                     "start": pa.array(starts, pa.int64()), "final": pa.array([k == len(ends) - 1 for k in range(len(ends))])})


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            found, said = tables().solve(_coded(row["symbols"]), row["end"], row["start"])
            after = [[] for _ in found]
            while row["final"] and said not in (NOTHING, ASSISTANT):
                said = DUE[said]
                after[-1].append(ROLES[said])
            yield pa.record_batch([
                pa.array(range(row["first"], row["first"] + len(found)), pa.int64()),
                pa.array([e[0] for e in found], pa.list_(pa.string())), pa.array([e[1] for e in found]),
                pa.array([ROLES[e[2]] if e[1] == "R" else None for e in found], pa.string()),
                pa.array(after, pa.list_(pa.string()))], names=["at", "before", "edit", "new_role", "after"])


def repair(messages: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation a sound structure.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text is read as one
    space.  Messages follow each other by turn (nulls first), then role, then text.  Deleting costs 3,
    another role 2, an inserted message 2, and a message that stays though its text does not end in ``.``, ``!`` or ``?`` costs 1.

    Returns a row for each message: ``conv_id``, ``turn``, ``role``, ``text``, ``at`` (rises in this order),
    ``fault`` (blank, duplicate, truncated or null), ``before`` and ``after`` (roles of empty messages to
    insert there), ``edit`` (K: keep, D: delete, R: change the role) and ``new_role``.
    """
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = messages.select("conv_id", "turn", space("role"), space("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role"]
    # Bounds need only the beginning of a text, so that the sampled bounds stay small.
    rows = stored(rows.repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
                  .withColumn("at", F.monotonically_increasing_id()), "ordered-messages")
    bare = F.rtrim("text", F.lit(WHITE))
    facts = rows.select("conv_id", "at", F.substring("role", 1, 1).alias("initial"), (bare == "").alias("blank"),
                        (~F.substring(bare, -1, 1).isin(*".!?")).alias("cut"),
                        F.xxhash64("role", "text").alias("one"), F.xxhash64("text", "role").alias("two"))
    first = facts.groupBy("conv_id", "one", "two").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    letter = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("x")
    judged = stored(facts.join(first, "at", "left").select(
        "conv_id", "at", F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate")
        .when(F.col("cut"), "truncated").alias("fault"), letter.alias("letter")), "judged-messages")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("letter"))
              .otherwise(F.col("letter")))
    segments = stored(judged.groupBy("conv_id", F.shiftright("at", SEGMENT_BITS).alias("segment"))
                      .agg(F.min("at").alias("first"), F.sort_array(F.collect_list(F.struct("at", symbol.alias("s")))).alias("all"))
                      .select("conv_id", "first", F.array_join("all.s", "").alias("symbols")), "segments")
    long = segments.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("conv_id"))).where("n > 1")
    kind = rows.schema["conv_id"].dataType.simpleString()
    borders = (long.select("conv_id", "first", "symbols")
               .mapInArrow(_summaries, f"conv_id {kind}, first long, before array<long>, said array<long>")
               .groupBy("conv_id").applyInArrow(_join_segments, "first long, end long, start long, final boolean"))
    edits = segments.join(borders, "first", "left").select(
        "first", "symbols", F.coalesce("end", F.lit(0)).alias("end"), F.coalesce("start", F.lit(NOTHING)).alias("start"),
        F.coalesce("final", F.lit(True)).alias("final")).mapInArrow(
        _edits, "at long, before array<string>, edit string, new_role string, after array<string>")
    return (rows.join(judged.select("at", "fault"), "at").join(edits, "at")
            .select("conv_id", "turn", "role", "text", "at", "fault", "before", "edit", "new_role", "after"))


def repaired(edits: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: ``conv_id``, ``at``, ``part`` (order at the same place), ``role``, ``text``."""
    empty = lambda roles: F.transform(roles, lambda r: F.struct(r.alias("role"), F.lit("").alias("text")))
    own = F.when(F.col("edit") != "D", F.array(F.struct(F.coalesce("new_role", "role").alias("role"), F.col("text"))))
    parts = F.concat(empty("before"), F.coalesce(own, F.array().cast("array<struct<role:string,text:string>>")), empty("after"))
    return edits.select("conv_id", "at", F.posexplode(parts).alias("part", "m")).select("conv_id", "at", "part", "m.role", "m.text")


class Report:
    """What is said about one conversation while its messages pass by."""
    NAMES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

    def __init__(self, conv_id):
        self.conv_id, self.faults = conv_id, {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first_turn = self.last_turn = None
        self.n_turns = self.illegal = self.cost = 0
        self.letters, self.digest, self.last, self.begun = [], hashlib.sha256(), None, False

    def say(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) * self.begun}{role}:{text}".encode())
        self.begun = True

    def add(self, m: dict) -> None:
        if m["turn"] not in (None, self.last_turn):
            self.first_turn = m["turn"] if self.last_turn is None else self.first_turn
            self.last_turn = m["turn"]
            self.n_turns += 1
        if m["fault"]:
            self.faults[m["fault"]] += 1
        initial = m["role"][:1]
        self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        for role in m["before"]:
            self.say(role, "")
        if m["edit"] != "D":
            self.say(m["new_role"] or m["role"], m["text"])
        for role in m["after"]:
            self.say(role, "")
        inserted = len(m["before"]) + len(m["after"])
        self.letters.append("I" * len(m["before"]) + m["edit"] + "I" * len(m["after"]))
        self.cost += (INSERT * inserted + {"D": DELETE, "K": 0, "R": RELABEL}[m["edit"]]
                      + TRUNCATED * (m["fault"] == "truncated" and m["edit"] != "D"))

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest())


def report(edits: DataFrame) -> DataFrame:
    """One row for each conversation, from the result of ``repair``.

    ``gaps`` (missing turn numbers), counts of ``blank``, ``duplicate`` and ``truncated`` messages, ``illegal``
    (neighbours whose roles do not follow each other), ``cost``, ``audit`` (the edits' letters in order, I: insert) and
    ``repaired_sha256`` of the repaired messages as ``role:text`` lines.  Messages are read as a stream, so
    memory does not grow with a conversation's texts.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in Report.NAMES[:6])}, audit string, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for m in batch.to_pylist():
                if now is None or now.conv_id != m["conv_id"]:
                    if now:
                        done.append(now.row())
                    now = Report(m["conv_id"])
                now.add(m)
            conv_type = batch.schema.field("conv_id").type
            yield _rows(done, names, conv_type)
        if now:
            yield _rows([now.row()], names, conv_type)

    names = ["conv_id", *Report.NAMES]
    return (edits.select("conv_id", "turn", "role", "text", "at", "fault", "before", "edit", "new_role", "after")
            .repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(run, schema))


def _rows(rows: list[tuple], names: list[str], conv_type: pa.DataType) -> pa.RecordBatch:
    types = [conv_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)
