"""Conversations as training text, with a loss mask and a proven way back.

Each turn becomes ``<|im_start|>role``, a new line, the text, ``<|im_end|>``
and a new line.  A text may itself hold such control strings.  Every turn is
therefore rendered as it is, read back with the parser below and compared
with its source; where the two differ, the turn is rendered again with its
control strings escaped, which always reads back.  Ordinary text thus stays
untouched, and the parser needs no side information.

The escape puts one more backslash between ``<`` and ``|``; reading back takes
one away.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape_text(text: Column) -> Column:
    """``text`` with no control string left in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    """The text that :func:`escape_text` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    for plain, coded in (("%", "%25"), ("<", "%3C"), ("\n", "%0A")):
        role = F.replace(role, F.lit(plain), F.lit(coded))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, coded in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(coded), F.lit(plain))
    return role


def render_turn(role: Column, text: Column) -> Column:
    """One turn between its marks."""
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of rendered text: array of (role, text), escapes undone.

    A turn reaches from a start mark to the next end mark; its first line is
    the role.
    """

    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, END, 1)
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(_unescape_role(role).alias("role"), unescape_text(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by ``turn``, NULL first, then by role and text; repeated
    rows are turns of their own.  A NULL role or text counts as empty.
    ``loss_spans`` lists where assistant texts stand in ``formatted``, as
    (start, length) in code points from 0, without the marks around them.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    safe_role = _escape_role(role)
    plain = render_turn(safe_role, text)
    reads_back = parse_turns(plain) == F.array(F.struct(role.alias("role"), text.alias("text")))
    shown = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), safe_role.alias("_role"), reads_back.alias("_same"))
    shown = shown.select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            "text",
            F.col("_role").alias("shown_role"),
            F.when(F.col("_same"), F.col("text")).otherwise(escape_text(F.col("text"))).alias("shown"),
        ).alias("t"),
    )
    ordered = shown.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("_turns"))
    head = len(START) + 1

    def length(t: Column) -> Column:
        return F.length(t["shown_role"]) + F.length(t["shown"]) + head + len(END) + 1

    walk = F.aggregate(
        "_turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + length(t)).alias("at"),
            F.when(
                t["role"] == "assistant",
                F.concat(
                    acc["spans"],
                    F.array(
                        F.struct(
                            (acc["at"] + head + F.length(t["shown_role"])).alias("start"),
                            F.length(t["shown"]).alias("length"),
                        )
                    ),
                ),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
    )
    return ordered.select(
        "conv_id",
        F.array_join(F.transform("_turns", lambda t: render_turn(t["shown_role"], t["shown"])), "").alias("formatted"),
        walk["spans"].alias("loss_spans"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them alone.

    Returns conv_id, n_turns, a digest of all roles and texts, length and
    digest of the text under the loss mask, and the formatted length.
    """
    turns = parse_turns(F.col("formatted"))
    under_mask = F.array_join(
        F.transform("loss_spans", lambda s: unescape_text(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), ""
    )
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select("conv_id", "formatted", turns.alias("_turns"), under_mask.alias("_loss")).select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
