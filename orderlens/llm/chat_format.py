"""Format conversations for training, with marked turns and a loss mask, and read them back.

A conversation becomes one text. Neighbouring turns of one role share a block::

    ### user
    first turn
    <next/>
    second turn
    </turn>

Markers begin a line and are never preceded by a backslash. Where a turn's own text holds a marker, a
backslash goes in front of it and of the backslashes that already stand there, so taking one backslash
away gives back the text. Roles are written URL-encoded. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, NEXT, END = "### ", "\n<next/>\n", "\n</turn>\n"
_MARKER = r"(\\*+(?:###|<next/>|</turn>))"
_BLOCK = "struct<role:string,texts:array<string>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\){_MARKER}", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)\\{_MARKER}", "$1")


def _merged(turns: Column) -> Column:
    """Blocks of neighbouring turns with one role, from sorted turns."""

    def add(state: Column, turn: Column) -> Column:
        same = state["last"]["role"] == turn["role"]
        texts = F.when(same, F.concat(state["last"]["texts"], F.array(turn["text"]))).otherwise(F.array(turn["text"]))
        done = F.when(same | state["last"].isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(state["last"])))
        return F.struct(done.alias("done"), F.struct(turn["role"].alias("role"), texts.alias("texts")).alias("last"))

    start = F.struct(F.array().cast(f"array<{_BLOCK}>").alias("done"), F.lit(None).cast(_BLOCK).alias("last"))
    return F.aggregate(turns, start, add, lambda state: F.concat(state["done"], F.array(state["last"])))


def _segments(blocks: Column, learned: str) -> Column:
    """The pieces whose concatenation is the formatted text, each with its part in the loss mask."""

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(b: Column) -> Column:
        head, no = F.concat(F.lit(HEAD), F.url_encode(b["role"]), F.lit("\n")), F.lit(False)
        turn = lambda text, i: F.array(piece(F.when(i == 0, head).otherwise(F.lit(NEXT)), no), piece(text, b["role"] == learned))
        return F.concat(F.flatten(F.transform(b["texts"], turn)), F.array(piece(F.lit(END), no)))

    return F.flatten(F.transform(blocks, block))


def format_conversations(
    turns: DataFrame, learned: str = "assistant", id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: the id and ``segments``, an array of ``text`` and ``loss``.

    The texts of the segments make up the formatted conversation (:func:`formatted`), and ``loss`` marks
    those that a model should learn to write: whole turns of the role ``learned``, without markers.

    Turns are sorted by number, those without one last, ties by role and text. Null texts and roles count
    as empty, repeated rows stay, and rows without an id are one conversation. Turns may be of any length;
    other columns are not read, and an empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).isNull().alias("last"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    # Texts are sorted as they are and escaped after that: escaping could change the order of ties.
    listed = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    escaped = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), escape(t["text"]).alias("text")))
    return listed.select(F.col("id").alias(id_col), _segments(_merged(escaped), learned).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What the loss mask covers, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, ``role`` and ``text``, as they were before formatting."""

    def block(b: Column) -> Column:
        role = F.url_decode(F.substring_index(F.substring(b, len(HEAD) + 1, 2**31 - 1), "\n", 1))
        texts = F.split(F.regexp_replace(b, r"\A[^\n]*\n", ""), NEXT)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(text, END)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block))
