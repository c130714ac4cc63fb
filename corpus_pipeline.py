"""From raw documents to sharded training data: filter, deduplicate, decontaminate, mix and shard.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage before has left
and the folder of the other tables, and returns documents again; the last adds ``shard`` and ``slot``.
``run`` applies them all and writes the documents between stages as Parquet in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodforge.llm.common import numbered, table, written
from lodforge.llm.decontamination import find_benchmark
from lodforge.llm.mixing import count_words, cycling_weights, mix_sources
from lodforge.llm.sharding import assign_shards
from lodforge.llm.simhash import simhash_groups
from lodforge.llm.toxicity import fit_toxicity, sample_labelled, score_toxicity

SHARDS = 40
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below ``TOXIC``; all labelled ones may train the model."""
    model = fit_toxicity(sample_labelled(docs, table(spark, sf_dir, "labels")))
    scored = score_toxicity(docs.withColumnRenamed("score", "__score"), model)
    return scored.filter(F.col("score") < TOXIC).drop("score").withColumnRenamed("__score", "score").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the first by id, null last, and text."""
    rows = numbered(docs, "near-duplicate-rows", "__row")
    groups = simhash_groups(rows.select(F.col("__row").alias("doc_id"), "text"))
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("__row"))
    return rows.join(first, "__row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without any passage of a benchmark item."""
    ids = docs.select(F.struct(*docs.columns).alias("document"), "text")
    found = find_benchmark(ids, table(spark, sf_dir, "benchmark"), keep=["document"])
    return found.filter("n_hit = 0").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources come near their target weights.

    A document that the mixture takes in part counts as taken once more from half its words on.
    """
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "mix-rows")
    # Lots are drawn from id and text, so that rows without an id spread over the shards as well.
    sizes = written(rows.select("__row", F.xxhash64("doc_id", "text").alias("doc_id"), "source",
                                count_words("text").alias("size")), "mix-sizes")
    taken = mix_sources(sizes, cycling_weights(sizes)).filter("taken > 0").select(
        "__row", F.round(F.col("taken") / F.col("size")).cast("int").alias("__copies"))
    chosen = rows.join(taken.filter("__copies > 0"), "__row")
    return chosen.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into ``SHARDS`` equal shards by their ids and number them there."""
    return assign_shards(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
