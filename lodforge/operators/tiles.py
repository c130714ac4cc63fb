"""Quadtree tiling of meshes or instances for streamed 3D display."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_CAP = 64
#: Side of the tiles, in metres, in which items are first gathered, and how often these may be quartered.
BASE_SIDE, DEPTH = 1024.0, 10
TILE = ["level", "tx", "ty"]


def place_items(items: DataFrame, cap: int = FEATURE_CAP) -> tuple[DataFrame, float, float, float]:
    """The tile of each item (``id`` and bounds): ``level``, ``tx``, ``ty``; also the root's corner and side.

    Items count where the centre of their bounds lies. A base tile with more than ``cap`` items is quartered until
    no part has more. Nothing is grouped by larger tiles, so that no key holds more than the items of one base tile.
    """
    centred = items.withColumn("cx", (F.col("min_x") + F.col("max_x")) / 2).withColumn("cy", (F.col("min_y") + F.col("max_y")) / 2)
    west, south, east, north = centred.agg(F.min("cx"), F.min("cy"), F.max("cx"), F.max("cy")).first()
    x0, y0 = (math.floor((v or 0.0) / BASE_SIDE) * BASE_SIDE for v in (west, south))
    extent = max((east or 0.0) - x0, (north or 0.0) - y0, 1.0)
    base = max(0, math.ceil(math.log2(math.nextafter(extent, math.inf) / BASE_SIDE)))
    side = BASE_SIDE * 2 ** base
    own = F.lit(side) / F.pow(F.lit(2.0), F.col("level"))
    levels = centred.select("id", "cx", "cy", F.explode(F.sequence(F.lit(base), F.lit(base + DEPTH))).alias("level"))
    levels = levels.select("id", "level", F.floor((F.col("cx") - x0) / own).alias("tx"), F.floor((F.col("cy") - y0) / own).alias("ty"))
    fits = levels.groupBy(*TILE).agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") <= cap) | (F.col("level") == base + DEPTH))
    placed = levels.join(fits.select(*TILE), TILE).groupBy("id").agg(F.min(F.struct(*TILE)).alias("tile"))
    return placed.select("id", "tile.*"), x0, y0, side


def quadtree(items: DataFrame, weight: str = "triangles", payload: list[str] | None = None, cap: int = FEATURE_CAP) -> DataFrame:
    """Tiles of a quadtree over ``items`` (id, min/max x, y, z, ``weight``).

    Every item lies in one tile without parts, and a tile is kept when it or a part of it holds items. Its bounds cover all
    items below it, with their true z range. ``items`` lists what lies in the tile itself, with the ``payload`` columns.
    ``geometric_error`` is 0 for a tile that shows its items, and else an eighth of its side. ``parent_tx`` and
    ``parent_ty`` name the tile above.
    """
    placed, _, _, side = place_items(items, cap)
    bounds = [f(f"{e}_{a}").alias(f"{e}_{a}") for a in "xyz" for e, f in (("min", F.min), ("max", F.max))]
    full = items.join(placed, "id").groupBy(*TILE).agg(
        F.count(F.lit(1)).alias("features"), F.sum(weight).alias(weight), *bounds,
        F.collect_list(F.struct("id", ((F.col("min_x") + F.col("max_x")) / 2).alias("cx"), ((F.col("min_y") + F.col("max_y")) / 2).alias("cy"),
                                *(payload or []))).alias("items"))
    up = full.select("*", F.explode(F.sequence(F.lit(0), F.col("level"))).alias("above")).select(
        "*", (F.col("above") == F.col("level")).alias("own"), F.pow(F.lit(2), F.col("level") - F.col("above")).cast("long").alias("parts"))
    tiles = up.groupBy(F.col("above").alias("level"), F.floor(F.col("tx") / F.col("parts")).alias("tx"), F.floor(F.col("ty") / F.col("parts")).alias("ty")).agg(
        F.sum("features").alias("features_below"), F.sum(F.when(F.col("own"), F.col("features")).otherwise(0)).alias("features"),
        F.sum(F.when(F.col("own"), F.col(weight)).otherwise(0)).alias(weight), *bounds, F.first(F.when(F.col("own"), F.col("items")), True).alias("items"))
    error = F.when(F.col("features") > 0, 0.0).otherwise(side / 8 / F.pow(F.lit(2.0), F.col("level")))
    return tiles.withColumn("geometric_error", error).withColumns(
        {f"parent_{t}": F.when(F.col("level") > 0, F.floor(F.col(t) / 2)) for t in ("tx", "ty")})
