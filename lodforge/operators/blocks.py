"""Connected blocks of touching buildings (terraces, shared walls)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodforge.functions import geometry as G
from lodforge.operators.graph import connected_components

TOUCH_TOL = 0.01
PAIR_CELL = 25.0


def _verts(rings: str) -> str:
    return f"flatten({rings})"


def touching_pairs(bld: DataFrame, tol: float = TOUCH_TOL, cell: float = PAIR_CELL) -> DataFrame:
    """Pairs (a < b) of buildings whose outlines come within ``tol`` or where one holds a vertex of the other.

    Candidates meet through an equi-join on grid cells of their grown envelopes; each pair is kept
    only in the cell holding the lower-left corner of the envelopes' overlap, so no pair is tested
    twice and no deduplication shuffle is needed.
    """
    b = bld.select(
        "bid", "rings", "edges",
        (F.col("min_x") - tol).alias("x0"), (F.col("max_x") + tol).alias("x1"),
        (F.col("min_y") - tol).alias("y0"), (F.col("max_y") + tol).alias("y1"),
    )
    c = (
        b.withColumn("gx", F.explode(F.sequence(F.floor(F.col("x0") / cell), F.floor(F.col("x1") / cell))))
        .withColumn("gy", F.explode(F.sequence(F.floor(F.col("y0") / cell), F.floor(F.col("y1") / cell))))
    )
    l = c.select(*[F.col(n).alias(f"a_{n}") for n in b.columns], "gx", "gy")
    r = c.select(*[F.col(n).alias(f"b_{n}") for n in b.columns], "gx", "gy")
    j = l.join(r, ["gx", "gy"]).filter(F.col("a_bid") < F.col("b_bid"))
    j = j.filter(
        (F.col("a_x0") <= F.col("b_x1")) & (F.col("b_x0") <= F.col("a_x1"))
        & (F.col("a_y0") <= F.col("b_y1")) & (F.col("b_y0") <= F.col("a_y1"))
    )
    j = j.filter(
        (F.floor(F.greatest("a_x0", "b_x0") / cell) == F.col("gx"))
        & (F.floor(F.greatest("a_y0", "b_y0") / cell) == F.col("gy"))
    )
    ox, oy = "a_x0", "a_y0"
    t2 = tol * tol
    near_a = f"exists({_verts('a_rings')}, v -> {G.min_dist2_sql('b_edges', 'v.x', 'v.y', ox, oy)} <= {t2})"
    near_b = f"exists({_verts('b_rings')}, v -> {G.min_dist2_sql('a_edges', 'v.x', 'v.y', ox, oy)} <= {t2})"
    in_b = f"exists({_verts('a_rings')}, v -> {G.inside_sql('b_edges', 'v.x', 'v.y', ox, oy)})"
    in_a = f"exists({_verts('b_rings')}, v -> {G.inside_sql('a_edges', 'v.x', 'v.y', ox, oy)})"

    def orient(px, py, qx, qy, rx, ry):
        return f"((({qx}) - ({px})) * (({ry}) - ({py})) - (({qy}) - ({py})) * (({rx}) - ({px})))"

    ea = ("(e.ax - a_x0)", "(e.ay - a_y0)", "(e.bx - a_x0)", "(e.by - a_y0)")
    fb = ("(f.ax - a_x0)", "(f.ay - a_y0)", "(f.bx - a_x0)", "(f.by - a_y0)")
    o1 = orient(ea[0], ea[1], ea[2], ea[3], fb[0], fb[1])
    o2 = orient(ea[0], ea[1], ea[2], ea[3], fb[2], fb[3])
    o3 = orient(fb[0], fb[1], fb[2], fb[3], ea[0], ea[1])
    o4 = orient(fb[0], fb[1], fb[2], fb[3], ea[2], ea[3])
    cross = f"exists(a_edges, e -> exists(b_edges, f -> {o1} * {o2} < 0 AND {o3} * {o4} < 0))"
    touch = F.expr(f"({near_a}) OR ({near_b}) OR ({in_b}) OR ({in_a}) OR ({cross})")
    return j.filter(touch).select(F.col("a_bid").alias("a"), F.col("b_bid").alias("b"))


def connected_blocks(bld: DataFrame, pairs: DataFrame) -> DataFrame:
    """Label every building with the smallest id of its connected block, and the block size."""
    labels = connected_components(bld.select(F.col("bid").alias("v")), pairs).withColumnRenamed("v", "bid")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("block_size"))
    return labels.join(sizes, "label").select("bid", F.col("label").alias("block_id"), "block_size")
