"""Chats from event logs, and their text for training with marked turns and a loss mask.

A chat service logs events: pieces of a streamed answer, edits of a message,
regenerated answers. The events of a message are folded into its final text,
the messages of a conversation are put in order, and each is written between
turn marks. Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """``text`` with a backslash put into every ``<|``, so it can hold no control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): every message as its last event left it.

    ``events`` has conv_id, message (any type with an order: the message's
    place in the conversation), seq (order of the events), kind, role and
    text. A ``delta`` adds its text to the message. An ``edit`` puts its text
    in the place of all before it. A ``regenerate`` discards all before it.
    Null texts are empty. Events repeated by the log count once. The role is
    the last one that isn't null. Messages spread over the cluster one by
    one, so a very long conversation is not folded in one task.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_set(event)).alias("events"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).alias("reset"))
    live = F.filter("events", lambda e: F.col("reset").isNull() | (e["seq"] >= F.col("reset")))
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def format_chats(messages: DataFrame) -> DataFrame:
    """(conv_id, segments, formatted): each conversation's training text.

    ``formatted`` holds every message in order as START role MIDDLE text END,
    with role and text escaped. ``segments`` is the same text in pieces with
    the loss mask: ``loss`` is true for the assistant's texts alone. Messages
    with equal places follow their role and text.
    """
    escaped = messages.select("conv_id", F.struct(
        "message", F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE)).alias("head"),
        escape(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("loss")).alias("turn"))
    turns = F.array_sort(F.collect_list("turn"))
    pieces = F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(t["head"].alias("text"), F.lit(False).alias("loss")),
        F.struct(t["text"].alias("text"), t["loss"].alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return escaped.groupBy("conv_id").agg(pieces.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) that ``formatted`` was made of, unescaped."""
    marked = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda t, k: k > 0)
    return F.transform(marked, lambda t: F.struct(
        unescape(F.substring_index(t, MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, MIDDLE, -1), END, 1)).alias("text")))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
