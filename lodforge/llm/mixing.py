"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodforge.llm.common import table, text_or_empty, written

#: Words as runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def sainte_lague(df: DataFrame, votes: str, seats: str, by: Sequence[str], party: Sequence[str],
                 quota: str = "quota") -> DataFrame:
    """Give each row of a group its seats by the highest quotients votes / (2k - 1).

    ``seats`` holds the group's number of seats in every row. Rounding with a slightly too large and a
    slightly too small divisor bounds each row's seats from below and above; only the few quotients in
    between are ranked. Equal quotients go to the row that comes first by ``party``. Without votes there
    are no seats.
    """
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    n, total = F.count("*").over(group), F.sum(votes).over(group)

    def at(shift: Column) -> Column:
        share = F.col(votes) * F.greatest(F.col(seats) + shift, F.lit(0)) / F.col("__total")
        return F.floor(F.coalesce(share, F.lit(0.0)) + 0.5).cast("long")

    rows = df.withColumn("__n", n).withColumn("__total", F.when(total > 0, total.cast("double")))
    rows = rows.withColumn("__low", F.greatest(at(-F.col("__n") / 2) - 1, F.lit(0))).withColumn(
        "__high", F.when(F.col(votes) > 0, at(F.col("__n") / 2) + 1).otherwise(F.lit(0)))
    rows = rows.withColumn("__free", F.col(seats) - F.sum("__low").over(group))
    open_seats = F.when(F.col("__high") > F.col("__low"), F.sequence(F.col("__low") + 1, F.col("__high")))
    ranked = rows.withColumn("__k", F.explode_outer(open_seats)).withColumn(
        "__rank", F.row_number().over(group.orderBy(
            (F.col(votes) / (2 * F.col("__k") - 1)).desc_nulls_last(), *party)))
    won = (F.col("__rank") <= F.col("__free")) & F.col("__k").isNotNull()
    return (ranked.groupBy(*df.columns, "__low").agg(F.sum(won.cast("long")).alias("__won"))
            .withColumn(quota, F.col("__low") + F.col("__won")).drop("__low", "__won"))


def target_sizes(sources: DataFrame, size: str, weight: str, repeats: int) -> DataFrame:
    """Add ``target``: the total size shared by weight, where no source exceeds ``repeats`` times its own.

    What a capped source cannot take is shared again among the others by weight. With sources ordered
    by cap over weight, the common level of the uncapped ones follows from sums before and after each.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy("__ratio", "source")
    cap = F.col(size) * repeats
    rows = sources.withColumn("__ratio", cap / F.col(weight))
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("__level", (F.sum(size).over(everything) - before) / rest)
    level = F.max(F.when(F.col("__ratio") >= F.col("__level"), F.col("__level"))).over(everything)
    return rows.withColumn("target", F.least(cap.cast("double"), level * F.col(weight))).drop("__ratio", "__level")


def mix_sources(sizes: DataFrame, weights: DataFrame, repeats: int = 3, block: int = 64,
                shard_words: int = 2_000_000, seed: int = 17) -> DataFrame:
    """How many words of each document a mixture with given source weights takes.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` in words; ``weights`` has one positive ``weight`` per
    ``source`` (null is a source too). The mixture is as large as the corpus. It is cut into blocks of
    ``block`` words that Sainte-Laguë deals to the sources, and each source's blocks to its shards, which
    hold about ``shard_words`` words. Within a shard the documents stand in an order drawn from ``seed``;
    the shard's quota takes whole passes over that line and then its first blocks. So a document is taken
    up to ``repeats`` times and may be cut by a block's edge. Documents without words are never taken.

    Returns ``sizes`` with ``source_size``, ``target`` and ``taken``; one row per input row.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per_source = per_source.alias("s").join(
        weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "w.weight")
    goals = target_sizes(per_source, "source_size", "weight", repeats)
    all_blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block).cast("long")
    goals = sainte_lague(goals.withColumn("blocks", all_blocks), "target", "blocks", [], ["source"], "source_blocks")
    goals = goals.withColumn("shards", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words))
    goals = written(goals.select("source", "source_size", "target", "source_blocks", "shards"), "mix-goals")

    order = F.xxhash64(F.lit(seed), "doc_id")
    lines = sizes.alias("d").join(goals.alias("g"), F.col("d.source").eqNullSafe(F.col("g.source"))).select(
        "d.*", "source_size", "target", "source_blocks", F.xxhash64(F.lit(seed + 1), "doc_id").alias("__lot"), "shards")
    lines = lines.withColumn("shard", F.pmod(F.col("__lot"), F.col("shards"))).withColumn("__order", order)
    per_shard = lines.groupBy("source", "source_blocks", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = sainte_lague(per_shard, "shard_size", "source_blocks", ["source"], ["shard"]).select(
        "source", "shard", "shard_size", "quota")

    line = Window.partitionBy("source", "shard").orderBy("__order", "doc_id", "size")
    lines = lines.withColumn("__end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    wanted = F.least(F.col("quota") * block, F.col("shard_size") * repeats)
    passes = F.when(F.col("shard_size") > 0, F.floor(wanted / F.col("shard_size"))).otherwise(F.lit(0))
    rest = wanted - passes * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("__end") - F.col("size"))))
    return lines.alias("l").join(
        quotas.alias("q"), F.col("l.source").eqNullSafe(F.col("q.source")) & (F.col("l.shard") == F.col("q.shard"))
    ).select(*[F.col(f"l.{c}") for c in sizes.columns], "source_size", "target",
             (passes * F.col("size") + part).cast("long").alias("taken"))


def cycling_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources in code-point order with null last."""
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    return sizes.select("source").distinct().select("source", ((rank - 1) % cycle + 1).cast("double").alias("weight"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mixture with source weights 1, 2, 3, repeating, takes of every document."""
    docs = table(spark, sf_dir, "documents")
    sizes = written(docs.select("doc_id", "source", count_words("text").alias("size")), "mix-sizes")
    return mix_sources(sizes, cycling_weights(sizes)).select("doc_id", "size", "source_size", "target", "taken")
