"""Assigning records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodforge.llm.common import table, text_or_empty

#: Parts that each shard's rows are numbered in, so that no task sorts a whole shard.
SLOT_BUCKETS = 1024


def _lot(key: Column, shard: Column, weight: Column) -> Column:
    """The draw of one record for one shard: exponential with the shard's weight as rate; the smallest wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11).cast("double") + 0.5) / float(2**53)
    return -F.log(uniform) / weight


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins a record among ``len(weights)`` shards.

    Every shard draws a lot that depends only on the key and the shard, so a further shard takes records
    from all others in proportion to its weight and moves none between them. A null key counts as one key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    lots = F.transform(
        F.sequence(F.lit(0), F.lit(len(weights) - 1)),
        lambda i: F.struct(_lot(key, i, F.element_at(F.array(*map(F.lit, map(float, weights))), i + 1)).alias("lot"),
                           i.alias("shard")))
    return F.array_min(lots)["shard"]


def number_slots(df: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps.

    Rows are dealt into buckets within their shard and numbered there; the sizes of earlier buckets are
    added. Only these sizes, at most ``SLOT_BUCKETS`` rows per shard, are ever summed in order. Rows that
    agree in all of ``order`` are numbered in any order.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS))
    rows = df.withColumn("__bucket", bucket)
    sizes = rows.groupBy(shard, "__bucket").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy(shard, "__bucket").orderBy(*order)
    return (rows.withColumn("__row", F.row_number().over(within))
            .join(starts, [shard, "__bucket"])
            .withColumn(slot, F.col("__start") + F.col("__row") - 1)
            .drop("__bucket", "__row", "__start"))


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and a gapless ``slot`` within it; existing columns of these names are replaced.

    Repeated keys share a shard and get slots of their own. An empty table stays empty.
    """
    df = df.drop("shard", "slot").withColumn("shard", rendezvous_shard(F.col(key), weights))
    return number_slots(df, "shard", [key])


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """The shard of every document among equal shards, and where it would lie with one shard more."""
    docs = table(spark, sf_dir, "documents")
    text = text_or_empty("text")
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(rows, "doc_id", [1.0] * shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
