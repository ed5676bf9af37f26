"""Repairs of made-up conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from flowscope.llm import conversation_repair
from flowscope.llm.conversation_repair import SYMBOLS, tables

WHITE = " \t\n\x0b\f\r"


def direct(rows):
    """Every conversation's report, from the least (cost, letters) over all edits of its messages."""
    by_conv = defaultdict(list)
    for c, turn, role, text in rows:
        by_conv[c].append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for c, messages in by_conv.items():
        messages.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
        faults, seen = [], set()
        for _, role, text in messages:
            bare = text.rstrip(WHITE)
            faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                          else "truncated" if bare[-1] not in ".!?" else None)
            seen.add((role, text))

        @lru_cache(maxsize=None)
        def best(k, roles, inserted=0):
            """``roles``: the last initial so far and whether it is the only one."""
            last, options = roles, []
            due = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
            if k == len(messages):
                if last in ("", "a"):
                    options.append((0, "", ()))
            else:
                step = lambda cost, letter, made, to: [(cost + n, letter + rest, made + more) for n, rest, more in [best(k + 1, to)]]
                options += step(3, "D", (), last)
                if faults[k] not in ("blank", "duplicate"):
                    extra, (_, role, text) = faults[k] == "truncated", messages[k]
                    if role[:1] == due or (role[:1] == "s" and not last):
                        options += step(extra, "K", ((role, text),), role[:1])
                    options += step(2 + extra, "R", (({"u": "user", "a": "assistant"}[due], text),), due)
            if inserted < 3:
                n, rest, more = best(k, due, inserted + 1)
                options.append((n + 2, "I" + rest, (({"u": "user", "a": "assistant"}[due], ""),) + more))
            return min(options, default=(10 ** 6, "", ()))

        cost, audit, made = best(0, "")
        turns = {m[0] for m in messages} - {None}
        initials = [m[1][:1] for m in messages]
        out[c] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
                  sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                  hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest())
    return out


def found(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    edits = conversation_repair.repair(table)
    return edits, {r[0]: tuple(r)[1:] for r in conversation_repair.report(edits).collect()}


def made_up(conversations, longest):
    pick = random.Random(8)
    roles = ["user", "assistant", "user", "assistant", "system", "tool"]
    texts = ["Made up.", "Is it?", "cut off", "", " \n", "Yes! ", "No.", "so ", "One more.", "And this.", "end"]
    return [(c, k + k // 4 if k % 9 else None, pick.choice(roles), pick.choice(texts)) for c in range(conversations)
            for k in range(pick.randrange(1, longest))]


def test_reports_equal_a_search_through_all_edits(spark):
    rows = made_up(300, 12)
    rows += [(None, 1, None, "Made up."), (None, 1, "user", None), (-3, None, "user", "é."), (-3, None, "user", "é.")]
    edits, reports = found(spark, rows)
    assert reports == direct(rows)
    made = defaultdict(str)
    for m in conversation_repair.repaired(edits).orderBy("conv_id", "at", "part").collect():
        made[m.conv_id] += m.role[0]
    assert all(re.fullmatch("s?(ua)+", initials) for initials in made.values())
    assert found(spark, [])[1] == {}


def test_segments_give_the_same_repair(spark, monkeypatch):
    """Segments of four messages: nearly every conversation lies in several."""
    rows = made_up(60, 40)
    _, whole = found(spark, rows)
    monkeypatch.setattr(conversation_repair, "SEGMENT_BITS", 2)
    assert found(spark, rows)[1] == whole


@pytest.mark.parametrize("size", [0, 1, 5, 4000])
def test_blocks_equal_single_steps(size):
    symbols = bytes(random.Random(size).randrange(len(SYMBOLS)) for _ in range(size))
    edits, said = tables().solve(symbols)
    behind = [0]
    for symbol in reversed(symbols):
        behind.append(tables().steps[behind[-1]][symbol])
    behind.pop()
    now = 0
    for symbol, edit in zip(symbols, edits):
        assert edit == tables().edits[behind.pop()][symbol][now]
        now = edit[2]
    assert now == said == tables().summary(symbols)[1][0]
