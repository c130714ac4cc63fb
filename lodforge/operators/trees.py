"""Tree register preparation for placing tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodforge.operators import crop as cr

GROUND_RADIUS = 2.0
MAX_HEIGHT = 60.0


def species_key(col: F.Column) -> F.Column:
    """Trimmed, inner white space collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"\s+", " "))


def tree_ground_fill(trees: DataFrame, points: DataFrame, radius: float = GROUND_RADIUS) -> DataFrame:
    """Fill missing tree ground heights with the median of class 2 points within ``radius``.

    Only trees lacking a height probe the points, through an equi-join on a grid of ``radius``
    cells (3 x 3 neighbourhood), so the point table is joined, never scanned per tree.
    """
    g = cr.clean_points(points).filter(F.col("classification") == 2).select(
        *cr.POINT_KEY, F.floor(F.col("x") / radius).alias("gx"), F.floor(F.col("y") / radius).alias("gy"))
    need = trees.filter(F.col("z").isNull()).select(
        "tree_id", F.col("x").alias("tx"), F.col("y").alias("ty"))
    probes = (
        need.withColumn("gx", F.explode(F.sequence(F.floor((F.col("tx") - radius) / radius),
                                                   F.floor((F.col("tx") + radius) / radius))))
        .withColumn("gy", F.explode(F.sequence(F.floor((F.col("ty") - radius) / radius),
                                               F.floor((F.col("ty") + radius) / radius))))
    )
    near = g.join(probes, ["gx", "gy"]).filter(
        F.pow(F.col("x") - F.col("tx"), 2) + F.pow(F.col("y") - F.col("ty"), 2) <= radius * radius)
    near = near.dropDuplicates(["tree_id", "gx", "gy", *cr.POINT_KEY])
    med = near.groupBy("tree_id").agg(F.percentile("z", F.lit(0.5)).alias("z_med"))
    t = trees.join(med, "tree_id", "left")
    return t.select(
        "tree_id",
        F.coalesce("z", "z_med").alias("z_filled"),
        F.when(F.col("z").isNotNull(), "register").when(F.col("z_med").isNotNull(), "points").alias("z_origin"),
        species_key(F.col("species")).alias("species_key"),
        (F.col("height_m").isNotNull() & (F.col("height_m") > 0) & (F.col("height_m") <= MAX_HEIGHT)).alias("height_ok"),
    )
