"""Secrets in documents, found through an inverted index of trigrams.

Each rule's regular expression yields a Boolean query: strings of which a match
must contain one, each as the trigrams it is made of.  The index holds, for the
trigrams that occur in queries, which texts have them.  Intersecting postings
leaves the texts that a rule can match, and only those are searched with it.
Rules without a mandatory trigram search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.storage import stored

# More variants of a literal than this end it; the query only becomes less selective.
VARIANTS = 64


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    group: int = 0        # the part that must have ``least`` characters
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def required_strings(pattern: str) -> list[set[str]]:
    """Clauses of lower-case strings: every match contains one string of each clause."""
    clauses: list[set[str]] = []

    def close(now: set[str]) -> set[str]:
        if min(map(len, now)) >= 3:
            clauses.append(now)
        return {""}

    def variants(items) -> set[str] | None:
        """All texts of a part without repetition; None if they are too many."""
        now = {""}
        for kind, value in items:
            more = one(str(kind), value)
            if more is None or len(now) * len(more) > VARIANTS:
                return None
            now = {a + b for a in now for b in more}
        return now

    def one(kind: str, value) -> set[str] | None:
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "SUBPATTERN":
            return variants(value[-1])
        if kind == "BRANCH":
            found = [variants(b) for b in value[1]]
            return None if None in found else set().union(*found)
        if kind == "MAX_REPEAT" and value[:2] == (0, 1):
            found = variants(value[2])
            return found and found | {""}
        if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            return {chr(v).lower() for _, v in value}
        return None

    now = {""}
    for kind, value in re._parser.parse(pattern):
        more = one(str(kind), value)
        if more is None or len(now) * len(more) > VARIANTS:
            now = close(now)
            if more is None:
                continue
        now = {a + b for a in now for b in more}
    close(now)
    return clauses


def trigrams(text: str) -> list[str]:
    return sorted({text[i:i + 3] for i in range(len(text) - 2)})


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def build_index(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Postings (``trigram``, ``text_key``) of the trigrams that the rules' queries use."""
    used = sorted({g for r in rules for clause in required_strings(r.pattern) for s in clause for g in trigrams(s)})
    has = F.filter(F.array(*map(F.lit, used)), lambda g: F.contains(F.col("folded"), g))
    return stored(texts.select("text_key", _lower(F.col("text")).alias("folded"))
                  .select(F.explode(has).alias("trigram"), "text_key").distinct(), "trigram-postings")


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``text_key`` and ``rules``: what each text may match, by intersecting postings."""
    def matches(rule: Rule) -> Column:
        wanted = F.lit(True)
        for clause in required_strings(rule.pattern):
            any_of = F.lit(False)
            for text in clause:
                grams = F.array(*map(F.lit, trigrams(text)))
                any_of = any_of | (F.size(F.array_except(grams, F.col("trigrams"))) == 0)
            wanted = wanted & any_of
        return wanted

    indexed = [r for r in rules if required_strings(r.pattern)]
    found = F.array_compact(F.array(*[F.when(matches(r), F.lit(r.kind)) for r in indexed]))
    return stored(index.groupBy("text_key").agg(F.collect_set("trigram").alias("trigrams"))
                  .select("text_key", found.alias("rules")).where(F.size("rules") > 0), "secret-candidates")


def _spans(rule: Rule, order: int) -> Column:
    """All matches of a rule, leftmost first and without overlap, as (start, order, kind, end)."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    whole, part = (F.regexp_extract_all(text, pattern, F.lit(g)) for g in (0, rule.group))
    # What lies between the matches gives their places.
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
                     .alias("found"))

    def step(state: Column, s: Column) -> Column:
        begin = state.at + F.char_length(s.gap)
        end = begin + F.coalesce(F.char_length(s.whole), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.char_length(s.part) >= max(rule.least, 1),
                                                F.concat(state.found, F.array(span))).otherwise(state.found).alias("found"))

    return F.aggregate(steps, start, step, lambda state: state.found)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to documents: (start, order, kind, end) spans sorted by start and rule order.

    Positions are code points, end exclusive.  Null and empty texts have no
    secrets.  All columns of ``documents`` are kept; it must have ``text``.
    """
    texts = documents.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    found = candidates(build_index(texts.select("text_key", "text"), rules), rules)
    nothing = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    spans = []
    for order, rule in enumerate(rules):
        may = F.array_contains("rules", rule.kind) if required_strings(rule.pattern) else F.lit(True)
        hit = may & F.coalesce(F.col("text").rlike(rule.pattern), F.lit(False))
        spans.append(F.when(hit, _spans(rule, order)).otherwise(nothing))
    return (texts.join(found, "text_key", "left")
            .withColumn("secrets", F.sort_array(F.concat(*spans))).drop("text_key", "rules"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret in ``text`` by its kind in brackets; overlapping ones count once."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(s: Column, x: Column) -> Column:
        new = F.concat(s.parts, F.array(F.substring(F.col("text"), s.at + 1, x.start - s.at),
                                        F.concat(F.lit("["), x.kind, F.lit("]"))))
        return F.struct(F.greatest(s.at, x.end).alias("at"), F.when(x.start >= s.at, new).otherwise(s.parts).alias("parts"))

    clean = F.aggregate("secrets", state, step, lambda s: F.concat(
        F.array_join(s.parts, ""), F.substring(F.col("text"), s.at + 1, F.char_length("text"))))
    return (find_secrets(documents, rules)
            .withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets"))
