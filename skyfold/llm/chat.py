"""Conversations as training text, built with Spark expressions alone.

The turns of a conversation are collected as structs and sorted.  Adjacent turns
of one role are merged into one block::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Everything that the template adds begins with ``<|`` and something other than
``|``.  In roles and texts ``<|`` is written as ``<||``, and a line break in a
role as ``<|nl|>``, so a text that holds control strings can't be taken for a
turn and everything can be read back as it was.

Besides the text, a conversation has its segments: the same text in pieces, each
marked with whether a model should learn from it.  Those are the texts of the
trained roles, without any part of the template.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

START, SEPARATOR, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|nl|>"


def escaped(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(
    turns: DataFrame, trained_roles: Sequence[str] = ("assistant",), conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted`` and its ``segments`` (structs of text and loss).

    Turns are ordered by number, then role, then text; a null number comes first.
    Null roles and texts count as empty.  Repeated rows are turns of their own.
    A conversation is one row, and so is held by one task.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), escaped(F.col(role_col).cast("string")).alias("role"), escaped(F.col(text_col)).alias("text"))
    collected = turns.select(F.col(conv_col).alias("conv"), turn.alias("turn")).groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    learn = lambda role: role.isin([r.replace("<|", "<||") for r in trained_roles])
    with_role = lambda turn, before: F.when(
        before.isNotNull() & (before["role"] == turn["role"]), F.array(_segment(F.lit(SEPARATOR), F.lit(False)))
    ).otherwise(F.array(_segment(
        F.concat(F.when(before.isNotNull(), END + "\n").otherwise(""), F.lit(START), F.replace(turn["role"], F.lit("\n"), F.lit(LINE)), F.lit("\n")), F.lit(False)
    )))
    pieces = F.transform("turns", lambda turn, i: F.concat(
        with_role(turn, F.get("turns", i - 1)), F.array(_segment(turn["text"], learn(turn["role"])))
    ))
    segments = F.concat(F.flatten(pieces), F.array(_segment(F.lit(END + "\n"), F.lit(False))))
    return collected.select("conv", segments.alias("segments")).select(
        F.col("conv").alias(conv_col), F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def parse_conversations(formatted: DataFrame, formatted_col: str = "formatted") -> DataFrame:
    """``formatted`` with a column ``turns``: the structs of role and text that its text was made of."""
    blocks = F.slice(F.split(formatted_col, r"<\|im_start\|>"), 2, F.length(formatted_col))
    role = lambda block: unescaped(F.replace(F.substring_index(block, "\n", 1), F.lit(LINE), F.lit("\n")))
    body = lambda block: F.regexp_replace(F.regexp_replace(block, r"\A[^\n]*\n", ""), r"<\|im_end\|>\n\z", "")
    turns = F.flatten(F.transform(blocks, lambda block: F.transform(
        F.split(body(block), r"<\|im_sep\|>"), lambda text: F.struct(role(block).alias("role"), unescaped(text).alias("text"))
    )))
    return formatted.withColumn("turns", turns)


def conversation_report(turns: DataFrame, **columns) -> DataFrame:
    """Per conversation what its formatted text gives when it is read back.

    Columns: the conversation's id, n_turns, turns_sha256 (of role, line break,
    text, line break for every turn), loss_chars and loss_sha256 (of the trained
    text), formatted_chars.
    """
    read = parse_conversations(format_conversations(turns, **columns))
    conv = read.columns[0]
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return read.select(conv, "turns", "formatted", trained.alias("trained")).select(
        conv, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
