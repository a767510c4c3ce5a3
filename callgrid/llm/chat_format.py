"""Conversations as training texts that can be read back turn by turn.

The template marks where turns begin and end.  A text may hold the same marks, so every
turn is parsed again after it was written; if other content comes out, its marks are
escaped.  All steps are SQL functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
LINE_BREAK = "<|line_break|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in each ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def header(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"))


def written(role: Column, text: Column) -> Column:
    """One turn in the template."""
    return F.concat(header(role), text, F.lit(f"{END}\n"))


def parsed(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of (``role``, ``text``).

    A turn runs from a start mark to the next end mark and the line break behind it; its
    first line is the role.  What does not follow this gives a null turn.
    """
    def turn(piece: Column) -> Column:
        parts = F.split(piece, re.escape(END))
        role = F.substring_index(parts[0], "\n", 1)
        text = F.substr(parts[0], F.char_length(role) + 2)
        whole = (F.size(parts) == 2) & (parts[1] == "\n") & parts[0].contains("\n")
        return F.when(whole, F.struct(
            unescaped(F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
            unescaped(text).alias("text")))

    pieces = F.split(formatted, re.escape(START))
    return F.transform(F.filter(pieces, lambda piece, i: (i > 0) | (piece != "")), turn)


def safe_turn(role: Column, text: Column) -> Column:
    """``role`` and ``text`` as they are written: plain if that reads back the same, else escaped."""
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    tries = [(role, text), (F.replace(escaped(role), F.lit("\n"), F.lit(LINE_BREAK)), escaped(text))]
    return F.coalesce(
        *(F.when(parsed(written(r, t)).eqNullSafe(source), F.struct(r.alias("role"), t.alias("text")))
          for r, t in tries),
        F.raise_error(F.lit("a turn does not read back from its template")))


def format_chats(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Per conversation its ``segments``: an array of (``text``, ``in_loss``) in reading order.

    The segments' texts together are the formatted conversation; ``in_loss`` marks what a
    model is trained to write, the texts of the assistant.  ``parsed`` reads the turns back.

    Rows are ordered by turn (null first), then role and text.  A null role or text is
    written as an empty one.  Repeated rows are repeated turns.  Rows without a conversation
    id form one conversation.  No rows give no conversations.  A conversation is one
    training text, so it must fit into one value.
    """
    plain = turns.select(F.col(key), F.col(turn).alias("turn"),
                         F.coalesce(F.col(role), F.lit("")).alias("role"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
    safe = plain.select(key, F.struct(
        "turn", "role", "text", safe_turn(F.col("role"), F.col("text")).alias("safe")).alias("row"))

    def segments(row: Column) -> Column:
        in_loss = row["role"] == TRAINED_ROLE
        parts = [(header(row["safe"]["role"]), F.lit(False)), (row["safe"]["text"], in_loss),
                 (F.lit(f"{END}\n"), F.lit(False))]
        return F.array(*(F.struct(t.alias("text"), flag.alias("in_loss")) for t, flag in parts))

    ordered = F.sort_array(F.collect_list("row"))
    return safe.groupBy(key).agg(F.flatten(F.transform(ordered, segments)).alias("segments"))


def formatted_text(segments: str | Column = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: str | Column = "segments") -> Column:
    """What a model is trained to write, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]),
                                    lambda s: unescaped(s["text"])), "")
