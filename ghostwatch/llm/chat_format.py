"""Render logged conversations, after dropping those that a longer log continues.

Chat logs often store a conversation anew after every turn, so most records
are the beginning of a later one. Each turn is hashed with its number, and the
exclusive or of these hashes up to a turn identifies that beginning. A
conversation whose whole hash is the beginning of a longer one is dropped by an
anti-join; of equal conversations the smallest id stays. Running hashes are
taken within parts of a conversation and then over its parts, so even an
endless conversation is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 1024
START, END = "<|im_start|>", "<|im_end|>"


def harmless(text: Column) -> Column:
    """Text in which the turn markers are broken up, so that it cannot forge a turn."""
    for mark in (START, END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("<|", "<| ")))
    return text


def _combined(prefix: str = "") -> list[Column]:
    return [F.bit_xor(prefix + "h1").alias("h1"), F.bit_xor(prefix + "h2").alias("h2"), F.sum(prefix + "n").alias("n")]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv, n_turns, n_copies`` of conversations that no longer one begins with.

    ``turns`` has ``conv, turn, role, text`` without nulls but in ``conv``.
    """
    part = F.floor(F.col("turn") / PART_TURNS).alias("part")
    hashed = turns.select(
        "conv", part, "turn",
        F.xxhash64("turn", "role", "text").alias("h1"),
        F.xxhash64(F.lit(1), "text", "role", "turn").alias("h2"),
        F.lit(1).alias("n"),
    ).distinct()
    by_turn = hashed.groupBy("conv", "part", "turn").agg(*_combined())
    parts = by_turn.groupBy("conv", "part").agg(*_combined())
    whole = parts.groupBy("conv").agg(*_combined())

    def running(keys: list[str], order: str, last: int, names: list[str]) -> list[Column]:
        span = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, last)
        return [
            F.coalesce(f(c).over(span), F.lit(0)).alias(name)
            for f, c, name in zip((F.bit_xor, F.bit_xor, F.sum), ("h1", "h2", "n"), names)
        ]

    earlier = parts.select(F.col("conv").alias("c"), F.col("part").alias("p"),
                           *running(["conv"], "part", -1, ["e1", "e2", "en"]))
    within = by_turn.select("conv", "part", *running(["conv", "part"], "turn", 0, ["w1", "w2", "wn"]))
    beginnings = within.join(earlier, F.col("conv").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))).select(
        "conv",
        F.col("w1").bitwiseXOR(F.col("e1")).alias("h1"),
        F.col("w2").bitwiseXOR(F.col("e2")).alias("h2"),
        (F.col("wn") + F.col("en")).alias("n"),
    )
    sizes = whole.select(F.col("conv").alias("c"), F.col("n").alias("all_turns"))
    shorter = (
        beginnings.join(sizes, F.col("conv").eqNullSafe(F.col("c")))
        .filter(F.col("n") < F.col("all_turns"))
        .select("h1", "h2", "n")
        .distinct()
    )
    different = whole.groupBy("h1", "h2", "n").agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_copies"))
    return different.join(shorter, ["h1", "h2", "n"], "left_anti").select("conv", F.col("n").alias("n_turns"), "n_copies")


def render_conversations(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per part of each maximal conversation: ``conv_id, part, n_turns, n_copies, text``.

    Turns are rendered in order between start and end markers. A conversation
    has one part unless it numbers more than ``PART_TURNS`` turns. Null roles
    and texts count as empty; turns without a number come first; repeated rows
    count once; rows that share a turn number are ordered by role and text;
    rows without a conversation id form one conversation. An empty table gives
    an empty result.
    """
    turns = conversations.select(
        F.col(id_col).alias("conv"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    part = F.floor(F.greatest("turn", F.lit(0)) / PART_TURNS)
    kept = maximal_conversations(turns)
    parts = turns.select(F.col("conv").alias("c"), part.alias("p")).distinct()
    # Joined by part, so that a very long conversation is not one task's work.
    wanted = kept.join(parts, F.col("conv").eqNullSafe(F.col("c"))).select("c", "p", "n_turns", "n_copies")
    shown = F.concat(F.lit(START), harmless(F.col("t.role")), F.lit("\n"), harmless(F.col("t.text")), F.lit(END + "\n"))
    lines = turns.select("conv", part.alias("part"), F.struct("turn", "role", "text").alias("t"))
    return (
        lines.join(wanted, F.col("conv").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")))
        .select("conv", "part", "n_turns", "n_copies", F.struct("t.turn", "t.role", "t.text", shown.alias("shown")).alias("t"))
        .groupBy("conv", "part")
        .agg(
            F.first("n_turns").alias("n_turns"),
            F.first("n_copies").alias("n_copies"),
            F.array_join(F.sort_array(F.collect_set("t"))["shown"], "").alias("text"),
        )
        .withColumnRenamed("conv", "conv_id")
    )
