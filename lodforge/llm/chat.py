"""Chat formatting of logged conversations, keeping only the longest snapshot of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodforge.llm.common import table, written

_SUMS = ["sum_a", "sum_b", "sum_c", "sum_d"]


def _halves(seed: int, *parts: Column) -> list[Column]:
    """A 64-bit hash as two 32-bit numbers, which can be summed without overflow."""
    h = F.xxhash64(F.lit(seed), *parts)
    return [F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF))]


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """One row per turn with a rolling hash over it and all turns before it.

    Turns are ordered by number (null last), role and text; exact repeats of a turn count once. Each turn
    is hashed together with its position, so that running sums of the hashes identify the whole prefix.
    """
    line = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    same = F.lit(True)
    for c in ("turn", "role", "text"):
        same = same & F.col(c).eqNullSafe(F.lag(c).over(line))
    first = F.row_number().over(line) == 1
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("fresh", first | ~same)
    rows = rows.withColumn("position", F.sum(F.col("fresh").cast("long")).over(so_far))
    parts = [F.col("position"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    for name, half in zip(_SUMS, [*_halves(1, *parts), *_halves(2, *parts)], strict=True):
        rows = rows.withColumn(name, F.sum(F.when(F.col("fresh"), half).otherwise(F.lit(0))).over(so_far))
    whole = Window.partitionBy("conv_id")
    return rows.filter("fresh").withColumn("turns", F.max("position").over(whole)).select(
        "conv_id", "position", "turns", *_SUMS)


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations that are no beginning of a longer one: ``conv_id``, ``turns`` and ``copies``.

    Logs often hold a snapshot of a conversation after every turn. Of equal conversations the smallest
    ``conv_id`` stays and ``copies`` counts them all.
    """
    prefixes = written(turn_prefixes(conversations), "turn-prefixes")
    whole = prefixes.filter("position = turns").groupBy("position", *_SUMS).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    longer = prefixes.filter("position < turns").select("position", *_SUMS).distinct()
    kept = whole.join(longer, ["position", *_SUMS], "left_anti")
    return kept.select("conv_id", F.col("position").alias("turns"), "copies")


def format_chats(conversations: DataFrame, begin: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Render every maximal conversation as one training text.

    Each turn becomes ``begin``, the role, a line break, the text, ``end`` and a line break. A null role is
    written as ``unknown`` and a null text as an empty one. Other columns of the input are ignored. The
    result has one row per kept conversation: ``conv_id``, ``turns``, ``copies`` and ``chat``.
    """
    kept = maximal_conversations(conversations)
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text")
    texts = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("lines"))
    rendered = F.array_join(F.transform("lines", lambda t: F.concat(
        F.lit(begin), F.coalesce(t["role"], F.lit("unknown")), F.lit("\n"),
        F.coalesce(t["text"], F.lit("")), F.lit(end + "\n"))), "")
    return texts.alias("t").join(kept.alias("k"), F.col("t.conv_id").eqNullSafe(F.col("k.conv_id"))).select(
        "k.conv_id", "turns", "copies", rendered.alias("chat"))


def format_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every logged conversation that no longer one contains, as chat text."""
    return format_chats(table(spark, sf_dir, "conversations"))
