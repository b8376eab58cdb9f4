"""Chat logs folded into final messages and rendered as training text.

A log holds events of messages under construction: ``delta`` appends its text,
``edit`` replaces what the message said so far, ``regenerate`` discards it.
Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Make sure that no control string starts in a text: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages from events (conv_id, message_id, seq, role, kind, text).

    Returns conv_id, message_id, ``first_seq``, role and text.  Null texts are
    empty and an event of another or no kind counts as a delta; events of
    equal seq are taken by kind, then text, and repeated events each count.
    Other columns are not read.
    """
    resets = F.col("kind").isin("edit", "regenerate")
    said = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    event = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"), said.alias("text"))
    folded = events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("first_seq"),
        F.max("role").alias("role"),
        F.max(F.when(resets, event)).alias("reset"),
        F.array_sort(F.collect_list(event)).alias("events"),
    )
    later = F.filter("events", lambda e: F.col("reset").isNull() | (e > F.col("reset")))
    text = F.concat(F.coalesce("reset.text", F.lit("")), F.array_join(F.transform(later, lambda e: e["text"]), ""))
    return folded.select("conv_id", "message_id", "first_seq", "role", text.alias("text"))


def render(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``pieces``.

    ``formatted`` is the text of the pieces one after another; the flag
    ``loss`` of a piece says whether a model learns from it, which holds for
    the texts of the ``learned`` role.  Messages are ordered by first_seq,
    nulls first, then role and text.  Null roles and texts are empty.
    """
    role = F.coalesce("role", F.lit(""))
    turn = F.struct("first_seq", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == learned).alias("loss")),
            F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")),
        )

    return turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces")).select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part: part != "")
    ending = len(END) + 1

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - ending)
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def read_learned(pieces: Column) -> Column:
    """All text that a model learns from, in order."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, and what is learned from them."""
    out = render(fold_messages(events)).withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", read_learned(F.col("pieces")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
