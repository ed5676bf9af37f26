"""Training text from chat event logs.

A log holds what happened in the order of ``seq``: whole messages, streamed
deltas, edits, and regenerations that discard a draft.  The events of a message
are folded into its final text, the messages of a conversation are rendered
with turn markers, and a loss mask says which characters are assistant text.
Control strings inside a text get a backslash after their first character, so
none is mistaken for a marker and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Events that start a message's text anew; a delta adds to it.
RESETS = ("message", "edit", "regenerate")
# Starts of markers of common chat templates, with any backslashes that a text already has inside.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq`` (order in the conversation), ``message``
    (position of the message it belongs to), ``event`` (one of RESETS or
    ``delta``), ``role`` and ``text``; other columns are ignored.  Null texts are
    empty; the role is that of the last event that names one.
    """
    log = F.sort_array(F.collect_list(F.struct("seq", F.col("event").isin(*RESETS).alias("reset"),
                                               F.coalesce("text", F.lit("")).alias("text"))))
    last = F.array_max(F.transform(F.col("log"), lambda e, i: F.when(e.reset, i + 1).otherwise(1)))
    return (events.groupBy("conv_id", "message")
            .agg(log.alias("log"), F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"))
            .withColumn("last", last)
            .select("conv_id", "message", "role", F.array_join(F.transform(
                F.slice("log", F.col("last"), F.size("log")), lambda e: e.text), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists (start, end) of each assistant text in code points of
    ``formatted``, end exclusive.  Null roles and texts are rendered as empty.
    """
    head = F.concat(F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    text = escape(F.coalesce("text", F.lit("")))
    upto = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = (messages.select("conv_id", "message", "role", head.alias("head"), text.alias("body"))
             .withColumn("turn", F.concat("head", "body", F.lit(TURN_END)))
             .withColumn("start", F.coalesce(F.sum(F.char_length("turn")).over(upto), F.lit(0))
                         + F.char_length("head"))
             .withColumn("span", F.when(F.col("role") == "assistant", F.struct(
                 F.col("start"), (F.col("start") + F.char_length("body")).alias("end")))))
    return (turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", "turn"))).alias("turns"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"))
        .select("conv_id", F.array_join("turns.turn", "").alias("formatted"), "loss_spans"))


def read_back(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), F.lit(2), F.greatest(F.size(F.split(
        formatted, r"<\|im_start\|>")) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.char_length(role) + 1
        return F.struct(F.url_decode(role).alias("role"), unescape(F.substring(
            part, size + 1, F.char_length(part) - size - len(TURN_END))).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format a log and describe, from the output alone, what a reader gets back."""
    spans = F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), s.start.cast("int") + 1, (s.end - s.start).cast("int"))))
    return (render(fold_events(events)).withColumn("turns", read_back(F.col("formatted")))
            .withColumn("loss", F.array_join(spans, ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))),
                                        "").cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
