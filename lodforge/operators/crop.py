"""Point-in-footprint cropping as a grid-keyed equi-join.

Each point falls in exactly one square grid cell; each building is exploded into every cell its
buffered envelope touches. The equi-join on the cell key replaces a range predicate that Spark would
otherwise run as a nested loop. The points are hash-partitioned on the cell key once: the join (a hash
table of the outlines in each partition) and the aggregation afterwards, which also settles repeated
point rows, both reuse that partitioning, so the point table is shuffled a single time. Small cells
spread a very large building, which may hold a large share of all points, over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodforge.functions import geometry as G

NODATA_Z = -9999.0
JOIN_CELL = 10.0
BUFFER = 2.0

POINT_KEY = ["source", "file_name", "x", "y", "z", "intensity", "return_number", "number_of_returns",
             "classification", "gps_time"]


def clean_points(points: DataFrame) -> DataFrame:
    """Drop no-data points (z = -9999)."""
    return points.filter(F.col("z") != F.lit(NODATA_Z))


def building_cells(bld: DataFrame, cell: float = JOIN_CELL, buffer: float = BUFFER) -> DataFrame:
    """Every join cell touched by a building's envelope grown by ``buffer``, with the edges that count there.

    Those are the edges within ``buffer`` of the cell and those that rays to the right from its points can cross. Other edges
    change nothing for a point in the cell, and a cell without edges holds no point inside or near the building.
    """
    near = (f"filter(edges, e -> greatest(e.ax, e.bx) + {buffer} >= gx * {cell} AND e.by + {buffer} >= gy * {cell} "
            f"AND e.ay - {buffer} <= (gy + 1) * {cell})")
    return (
        bld.select(
            "bid", "edges",
            (F.col("min_x") - buffer).alias("bx0"), (F.col("max_x") + buffer).alias("bx1"),
            (F.col("min_y") - buffer).alias("by0"), (F.col("max_y") + buffer).alias("by1"),
        )
        .withColumn("gx", F.explode(F.sequence(F.floor(F.col("bx0") / cell), F.floor(F.col("bx1") / cell))))
        .withColumn("gy", F.explode(F.sequence(F.floor(F.col("by0") / cell), F.floor(F.col("by1") / cell))))
        .withColumn("edges", F.expr(near))
    )


def crop_points(points: DataFrame, bld: DataFrame, buffer: float = BUFFER, cell: float = JOIN_CELL) -> DataFrame:
    """Points inside each building or within ``buffer`` metres of its outline.

    Returns one row per (building, distinct point) with the point columns plus ``inside`` and
    ``in_buffer`` (outside the building, within ``buffer`` of an exterior or hole edge). A point may
    lie in several buffers but, edges aside, inside one building only. No-data points are dropped and
    identical point rows count once.

    Plan: the points are hash-partitioned on their join cell once. The join with the building edges of
    that cell and the per-(point, building) aggregation of ray crossings and edge distances both group by
    keys that contain the cell, so neither shuffles again. A point that is repeated m times meets every edge
    m times: its crossings are divided by that, so points far from all buildings need no de-duplication.
    """
    pts = (
        clean_points(points)
        .select(*POINT_KEY, F.floor(F.col("x") / cell).alias("gx"), F.floor(F.col("y") / cell).alias("gy"))
        .repartition("gx", "gy")
    )
    cells = building_cells(bld, cell, buffer).withColumn("sides", F.size("edges"))
    # Spark takes these rows for as small as the outlines they come from, and would broadcast them all
    edges = G.edge_rows(cells, ("bid", "sides", "gx", "gy", "bx0", "bx1", "by0", "by1")).hint("shuffle_hash")
    joined = pts.join(edges, ["gx", "gy"]).filter(
        (F.col("x") >= F.col("bx0")) & (F.col("x") <= F.col("bx1"))
        & (F.col("y") >= F.col("by0")) & (F.col("y") <= F.col("by1"))
    )
    ox, oy = f"(gx * {cell})", f"(gy * {cell})"
    per = joined.groupBy("gx", "gy", "bid", "sides", *POINT_KEY).agg(
        (F.sum(G.crossing_flag("x", "y", ox, oy)) * F.col("sides") / F.count(F.lit(1))).alias("crossings"),
        F.min(G.edge_dist2("x", "y", ox, oy)).alias("d2"),
    )
    inside = (F.col("crossings") % 2) == 1
    return (
        per.withColumn("inside", inside)
        .withColumn("in_buffer", ~inside & (F.col("d2") <= F.lit(buffer * buffer)))
        .filter(F.col("inside") | F.col("in_buffer"))
        .select("bid", *POINT_KEY, "inside", "in_buffer")
    )


def distinct_clean_points(points: DataFrame) -> DataFrame:
    """All kept points, each identical row once (for jobs that are not cropped to buildings).

    The points are dealt by position first: looking for copies before that would hold a whole input split, some ten
    million points, in memory and find few.
    """
    return clean_points(points).repartition("x", "y").dropDuplicates(POINT_KEY)


def crop_counts(crops: DataFrame) -> DataFrame:
    """Per building and source: inside, buffer, roof (class 6 inside) and ground (class 2 buffer) points."""
    return crops.groupBy("bid", "source").agg(
        F.count_if("inside").alias("inside_points"),
        F.count_if("in_buffer").alias("buffer_points"),
        F.count_if(F.col("inside") & (F.col("classification") == 6)).alias("roof_points"),
        F.count_if(F.col("in_buffer") & (F.col("classification") == 2)).alias("ground_points"),
    )
