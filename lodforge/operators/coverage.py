"""Coverage of each building by each survey, and the choice of one survey per building.

All measures are aggregations keyed by (building, source): partial aggregation runs map-side, so a
building holding a large share of all points costs one small partial state per task, not one huge
group. Tables per building and survey are joined by merging: a broadcast of each would take 68 MB or more of the driver,
however few its rows. Percentiles use Spark's exact ``percentile`` (a frequency map of the distinct heights, bounded
by the centimetre grid of z, not by the point count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodforge.functions import geometry as G

RASTER_CELL = 0.5
CHOICE_CELL = 2.0  # coarser than the raster: sparse surveys leave 0.5 m cells empty on roofs they cover well
GPS_EPOCH_UNIX = 315964800  # 1980-01-06T00:00:00Z in Unix seconds
GPS_ADJUSTMENT = 1e9  # adjusted GPS time is GPS seconds minus 1e9
MAX_NODATA_FRACTION = 0.1
CHANGE_DZ = 1.2
CHANGE_SHARE = 0.5
DIM_SOURCE = "DIM"


def gps_year(gps_time: F.Column) -> F.Column:
    """UTC calendar year of an adjusted GPS time (leap seconds ignored), independent of session time zone."""
    unix_seconds = gps_time + F.lit(GPS_ADJUSTMENT) + F.lit(GPS_EPOCH_UNIX)
    return F.year(F.date_from_unix_date(F.floor(unix_seconds / 86400).cast("int")))


def source_names(point_sources: DataFrame) -> list[str]:
    """Names of the configured surveys: one row each, written by hand, whatever the number of points."""
    return sorted(r["source"] for r in point_sources.select("source").distinct().collect())


def with_sources(df: DataFrame, names: list[str], col: str = "source") -> DataFrame:
    """One copy of each row per configured source (a literal array, no join)."""
    return df.withColumn(col, F.explode(F.array(*[F.lit(n) for n in names])))


def rasterize(crops: DataFrame, cell: float = RASTER_CELL) -> DataFrame:
    """Per building, source and 0.5 m cell with inside points: count and z range.

    Also the number of ground points and the height of the highest roof point (null without any), so that later steps
    need not go through the points again.
    """
    return (
        crops.filter("inside")
        .withColumn("cx", F.floor(F.col("x") / cell))
        .withColumn("cy", F.floor(F.col("y") / cell))
        .groupBy("bid", "source", "cx", "cy")
        .agg(F.count(F.lit(1)).alias("n"), F.min("z").alias("z_min"), F.max("z").alias("z_max"),
             F.count_if(F.col("classification") == 2).alias("n_ground"), F.max(F.when(F.col("classification") == 6, F.col("z"))).alias("z_roof"))
    )


def source_metrics(crops: DataFrame) -> DataFrame:
    """Every per-(building, source) measure that is a plain aggregate over the crop, in one pass."""
    ground = F.col("in_buffer") & (F.col("classification") == 2)
    roof = F.col("inside") & (F.col("classification") == 6)
    return crops.groupBy("bid", "source").agg(
        F.count_if("inside").alias("inside_points"),
        F.count_if("in_buffer").alias("buffer_points"),
        F.count_if(roof).alias("roof_points"),
        F.count_if(ground).alias("ground_points"),
        F.percentile(F.when(ground, F.col("z")), F.lit(0.05)).alias("h_ground_buffer"),
        F.min(F.when(F.col("inside"), F.col("z"))).alias("z_min_inside"),
        F.percentile(F.when(roof, F.col("z")), F.lit(0.7)).alias("h_70p"),
        F.max(F.when(F.col("inside"), F.col("gps_time"))).alias("last_gps_time"),
    ).withColumn("h_ground", F.coalesce("h_ground_buffer", "z_min_inside"))


def ground_elevation(metrics: DataFrame) -> DataFrame:
    """Floor level per building and source: 5th percentile of class 2 buffer points, else lowest inside z."""
    return metrics.select("bid", "source", "ground_points", "h_ground")


def acquisition_year(metrics: DataFrame, point_sources: DataFrame) -> DataFrame:
    """Configured year, else the year of the latest GPS time of the inside points."""
    cfg = F.broadcast(point_sources.select("source", F.col("year").alias("cfg_year")))
    m = metrics.filter(F.col("inside_points") > 0).join(cfg, "source", "left")
    g = gps_year(F.col("last_gps_time"))
    return m.select(
        "bid", "source",
        F.coalesce(F.col("cfg_year"), g).cast("int").alias("year"),
        F.when(F.col("cfg_year").isNotNull(), "config").when(g.isNotNull(), "gps").alias("origin"),
    )


def point_density(bld: DataFrame, metrics: DataFrame, names: list[str]) -> DataFrame:
    """Inside points per m2 of footprint for every building and configured source (0 without points)."""
    b = with_sources(bld.select("bid", "area"), names)
    m = metrics.select("bid", "source", "inside_points")
    return b.join(m.hint("merge"), ["bid", "source"], "left").select(
        "bid", "source",
        F.coalesce(F.col("inside_points") / F.col("area"), F.lit(0.0)).alias("density"),
    )


def footprint_rows(bld: DataFrame, cell: float = RASTER_CELL) -> DataFrame:
    """The cells whose centres lie inside each building, as runs from ``first`` to ``last`` per row ``cy``.

    Each edge meets only the rows of cells that it crosses; between every second pair of crossings of a row
    lie the cells inside. The work grows with the edges' heights, not with the area.
    """
    low, high = F.ceil(F.col("ay") / cell - 0.5), F.ceil(F.col("by") / cell - 0.5) - 1
    centre = (F.col("cy") + 0.5) * cell
    crossings = (
        G.edge_rows(bld).filter(low <= high)
        .withColumn("cy", F.explode(F.sequence(low, high)))
        .groupBy("bid", "cy").agg(F.sort_array(F.collect_list(
            F.col("ax") + (centre - F.col("ay")) * (F.col("bx") - F.col("ax")) / (F.col("by") - F.col("ay")))).alias("x"))
    )
    spans = crossings.select("bid", "cy", F.explode(F.expr(
        "transform(sequence(0, size(x) - 2, 2), i -> named_struct('enter', x[i], 'leave', x[i + 1]))")).alias("s"))
    first, last = F.ceil(F.col("s.enter") / cell - 0.5), F.ceil(F.col("s.leave") / cell - 0.5) - 1
    return spans.select("bid", "cy", first.alias("first"), last.alias("last")).filter("first <= last")


def footprint_cells(bld: DataFrame, cell: float = RASTER_CELL) -> DataFrame:
    """The cells whose centres lie inside each building."""
    return footprint_rows(bld, cell).select("bid", F.explode(F.sequence("first", "last")).alias("cx"), "cy")


def outline_distance(cells: DataFrame, bld: DataFrame, cell: float = RASTER_CELL, block: int = 16) -> DataFrame:
    """``cells`` with the distance from each centre to the building's outline, ``d_outline``.

    Blocks of cells meet all edges of their building; a cell only meets the edges that can be nearest within
    its block: those no farther from the block's centre than its nearest edge plus the block's diagonal.
    Neither side of these joins is broadcast: both grow with the buildings, though Spark takes them for as small as outlines.
    """
    edge = ("ax", "ay", "bx", "by")
    dealt = cells.withColumn("tx", F.floor(F.col("cx") / block)).withColumn("ty", F.floor(F.col("cy") / block))
    side = cell * block
    blocks = (
        dealt.select("bid", "tx", "ty").distinct()
        .withColumn("px", (F.col("tx") + 0.5) * side).withColumn("py", (F.col("ty") + 0.5) * side)
        .join(G.edge_rows(bld).hint("merge"), "bid")
        .withColumn("d", F.sqrt(G.edge_dist2("px", "py", "px", "py")))
        .withColumn("nearest", F.min("d").over(Window.partitionBy("bid", "tx", "ty")))
    )
    close = blocks.filter(F.col("d") <= F.col("nearest") + side * 1.4143).select("bid", "tx", "ty", *edge)
    return (
        dealt.withColumn("px", (F.col("cx") + 0.5) * cell).withColumn("py", (F.col("cy") + 0.5) * cell)
        .join(close.hint("merge"), ["bid", "tx", "ty"])
        .groupBy("bid", "cx", "cy").agg(F.sqrt(F.min(G.edge_dist2("px", "py", "px", "py"))).alias("d_outline"))
    )


def filled_cells(raster: DataFrame) -> DataFrame:
    return raster.select("bid", "source", "cx", "cy").withColumn("filled", F.lit(True))


def nodata_fraction(rows: DataFrame, raster: DataFrame, names: list[str]) -> DataFrame:
    """Share of a building's cells without an inside point, per configured source.

    ``rows`` are the runs of :func:`footprint_rows`; filled cells meet the run that holds them, so no cell is listed.
    """
    length = F.col("last") - F.col("first") + 1
    total = with_sources(rows.groupBy("bid").agg(F.sum(length).alias("cells")), names)
    # Spark takes the runs for as small as the outlines they come from, and would send them all to every task
    filled = raster.select("bid", "source", "cx", "cy").join(rows.hint("merge"), ["bid", "cy"]).filter(
        F.col("cx").between(F.col("first"), F.col("last"))).groupBy("bid", "source").agg(F.count(F.lit(1)).alias("filled"))
    return total.join(filled.hint("merge"), ["bid", "source"], "left").select(
        "bid", "source", "cells", ((F.col("cells") - F.coalesce("filled", F.lit(0))) / F.col("cells")).alias("fraction"))


def nodata_radius(cells: DataFrame, raster: DataFrame, names: list[str], cell: float = RASTER_CELL,
                  band: int = 16) -> DataFrame:
    """Largest gap per building and source: over empty cells, the greatest of
    min(distance to the nearest filled cell centre, distance to the outline); 0 without empty cells.

    Exact separable distance transform. Along each row of cells a running max/min window gives the
    distance to the nearest filled cell in that row; down each column the squared distances combine
    with the row offsets. The column step only pairs an empty cell with rows closer than its own
    distance to the outline (beyond that they cannot lower the result), found by an equi-join on
    bands of rows, so no building is ever paired with all of its own cells.
    """
    per = with_sources(cells, names)
    j = per.join(filled_cells(raster), ["bid", "source", "cx", "cy"], "left").withColumn(
        "filled", F.coalesce("filled", F.lit(False)))
    row = Window.partitionBy("bid", "source", "cy").orderBy("cx")
    prev = F.max(F.when(F.col("filled"), F.col("cx"))).over(row.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.min(F.when(F.col("filled"), F.col("cx"))).over(row.rowsBetween(0, Window.unboundedFollowing))
    g = j.withColumn("g", F.least(F.col("cx") - prev, nxt - F.col("cx")))
    empty = g.filter(~F.col("filled")).withColumn(
        "reach", F.ceil(F.col("d_outline") / cell).cast("long"))
    rows_with_fill = g.filter(F.col("g").isNotNull()).select(
        "bid", "source", "cx", F.col("cy").alias("cy2"), "g", F.floor(F.col("cy") / band).alias("band"))
    probes = empty.select(
        "bid", "source", "cx", "cy", "reach",
        F.explode(F.sequence(F.floor((F.col("cy") - F.col("reach")) / band),
                             F.floor((F.col("cy") + F.col("reach")) / band))).alias("band"))
    near = probes.join(rows_with_fill, ["bid", "source", "cx", "band"]).filter(
        F.abs(F.col("cy") - F.col("cy2")) <= F.col("reach"))
    d_fill = near.groupBy("bid", "source", "cx", "cy").agg(
        F.min(F.pow(F.col("cy") - F.col("cy2"), 2) + F.pow(F.col("g"), 2)).alias("d2"))
    gaps = (
        empty.join(d_fill, ["bid", "source", "cx", "cy"], "left")
        .withColumn("gap", F.least(F.col("d_outline"), F.coalesce(F.sqrt("d2") * cell, F.col("d_outline"))))
        .groupBy("bid", "source").agg(F.max("gap").alias("gap"))
    )
    keys = per.select("bid", "source").distinct()
    return keys.join(gaps.hint("merge"), ["bid", "source"], "left").select(
        "bid", "source", F.coalesce("gap", F.lit(0.0)).alias("radius"))


def detect_change(bld: DataFrame, raster: DataFrame, lidar_sources: list[str], dim_source: str = DIM_SOURCE,
                  dz: float = CHANGE_DZ, share: float = CHANGE_SHARE) -> DataFrame:
    """Per building and lidar source: do more than ``share`` of the cells seen by both differ by over ``dz``?"""
    dim = raster.filter(F.col("source") == dim_source).select("bid", "cx", "cy", F.col("z_max").alias("z_dim"))
    lid = raster.filter(F.col("source").isin(lidar_sources)).select(
        "bid", "cx", "cy", F.col("source").alias("lidar_source"), F.col("z_max").alias("z_lidar"))
    common = lid.join(dim, ["bid", "cx", "cy"]).groupBy("bid", "lidar_source").agg(
        F.count(F.lit(1)).alias("common_cells"),
        F.count_if(F.abs(F.col("z_dim") - F.col("z_lidar")) > dz).alias("differ"),
    )
    keys = with_sources(bld.select("bid"), lidar_sources, "lidar_source")
    return keys.join(common.hint("merge"), ["bid", "lidar_source"], "left").select(
        "bid", "lidar_source",
        F.coalesce("common_cells", F.lit(0)).cast("long").alias("common_cells"),
        F.when(F.col("common_cells") > 0, F.col("differ") > F.col("common_cells") * share).alias("changed"),
    )


def usable_sources(bld: DataFrame, metrics: DataFrame, fraction: DataFrame, years: DataFrame,
                   point_sources: DataFrame, names: list[str],
                   max_gap: float = MAX_NODATA_FRACTION) -> DataFrame:
    """One row per building and configured source with everything the choice needs.

    ``fraction`` is the no-data fraction over cells of ``CHOICE_CELL``. A building too small to have a cell
    has no gap.
    """
    cfg = F.broadcast(point_sources.select("source", "quality", "date_only", "force_low_lod"))
    b = with_sources(bld.select("bid", "year_built"), names)
    m = (
        b.join(metrics.select("bid", "source", "inside_points").hint("merge"), ["bid", "source"], "left")
        .join(fraction.select("bid", "source", "fraction").hint("merge"), ["bid", "source"], "left")
        .join(years.select("bid", "source", "year").hint("merge"), ["bid", "source"], "left")
        .join(cfg, "source", "left")
        .withColumn("inside_points", F.coalesce("inside_points", F.lit(0)))
        .withColumn("gap", F.coalesce("fraction", F.lit(0.0))).drop("fraction")
    )
    usable = (
        (F.col("inside_points") > 0) & (F.col("gap") <= max_gap)
        & (F.col("year").isNull() | F.col("year_built").isNull() | (F.col("year") >= F.col("year_built")))
    )
    return m.withColumn("usable", usable)


def best_quality(point_sources: DataFrame) -> int | None:
    """Lowest quality rank among the not-date-only sources of the (fixed, small) configuration."""
    row = point_sources.filter(~F.coalesce(F.col("date_only"), F.lit(False))).agg(F.min("quality")).first()
    return row[0] if row else None


def select_source(candidates: DataFrame, change: DataFrame, point_sources: DataFrame,
                  dim_source: str = DIM_SOURCE) -> DataFrame:
    """Top-1 survey per building, with the reason.

    1. the usable, not date-only source of lowest quality: ``preferred`` when its quality is the best
       of all configured not-date-only sources, else ``fallback``;
    2. when there is none, or a usable DIM source is newer and flags a change against it, the newest
       usable source: ``newer``;
    3. otherwise the source with points and the lowest gap, date-only ones only without others:
       ``best_effort``; no points at all: ``no_points``. Ties go to the smaller source name.

    Each building carries at most one row per configured source, so the per-building list built here
    is bounded by the configuration, not by the data.
    """
    best_q = best_quality(point_sources)
    ch = change.select("bid", F.col("lidar_source").alias("source"), "changed")
    c = candidates.join(ch.hint("merge"), ["bid", "source"], "left")
    per = c.groupBy("bid").agg(F.collect_list(F.struct(
        "source", "quality", "date_only", "usable", "year", "gap", "inside_points", "changed",
        "force_low_lod")).alias("s"))
    per = per.withColumn("best_quality", F.lit(best_q).cast("int"))
    first = F.expr(
        "array_min(transform(filter(s, x -> x.usable AND NOT coalesce(x.date_only, false)), "
        "x -> named_struct('q', x.quality, 'source', x.source)))")
    per = per.withColumn("c1", first)
    c1 = F.expr("get(filter(s, x -> x.source = c1.source), 0)")
    per = per.withColumn("c1row", F.when(F.col("c1").isNotNull(), c1))
    newer_dim_change = F.expr(
        f"c1row IS NOT NULL AND coalesce(c1row.changed, false) AND exists(s, x -> x.usable AND "
        f"x.source = '{dim_source}' AND x.year > c1row.year)")
    newest = F.expr(
        "array_min(transform(filter(s, x -> x.usable), "
        "x -> named_struct('undated', x.year IS NULL, 'ny', -x.year, 'source', x.source)))")
    best_effort = F.expr(
        "array_min(transform(filter(s, x -> x.inside_points > 0), "
        "x -> named_struct('date_only', coalesce(x.date_only, false), 'gap', x.gap, 'source', x.source)))")
    any_usable = F.expr("exists(s, x -> x.usable)")
    per = per.withColumn(
        "choice",
        F.when(F.col("c1").isNotNull() & ~newer_dim_change,
               F.struct(F.col("c1.source").alias("source"),
                        F.when(F.col("c1.q") == F.col("best_quality"), "preferred").otherwise("fallback").alias("reason")))
        .when(any_usable, F.struct(newest.getField("source").alias("source"), F.lit("newer").alias("reason")))
        .when(best_effort.isNotNull(), F.struct(best_effort.getField("source").alias("source"),
                                                F.lit("best_effort").alias("reason")))
        .otherwise(F.struct(F.lit(None).cast("string").alias("source"), F.lit("no_points").alias("reason"))),
    )
    chosen = F.expr("get(filter(s, x -> x.source = choice.source), 0)")
    return per.select(
        "bid",
        F.col("choice.source").alias("source"),
        chosen.getField("year").cast("int").alias("year"),
        F.col("choice.reason").alias("reason"),
        F.coalesce(chosen.getField("inside_points"), F.lit(0)).cast("long").alias("inside_points"),
        F.coalesce(chosen.getField("force_low_lod"), F.lit(False)).alias("source_low_lod"),
    )


def route_lod(bld: DataFrame, choice: DataFrame) -> DataFrame:
    """Block only when the footprint flag or the chosen survey's ``force_low_lod`` is set."""
    j = bld.select("bid", "low_lod").join(choice.select("bid", "source_low_lod"), "bid", "left")
    fp = F.coalesce(F.col("low_lod"), F.lit(False))
    src = F.coalesce(F.col("source_low_lod"), F.lit(False))
    return j.select(
        "bid",
        (fp | src).alias("block_only"),
        F.when(fp & src, "both").when(fp, "footprint").when(src, "source").alias("cause"),
    )


def extrude_lod12(bld: DataFrame, choice: DataFrame, metrics: DataFrame) -> DataFrame:
    """LoD 1.2 block per building from its chosen survey: ground to the 70th percentile roof height."""
    m = metrics.select("bid", "source", "h_ground", "h_70p", "roof_points")
    j = (
        bld.select("bid", "area", "rings")
        .join(choice.filter(F.col("source").isNotNull()).select("bid", "source", "reason"), "bid")
        .join(m.hint("merge"), ["bid", "source"])
        .filter(F.col("roof_points") > 0)
    )
    return j.select(
        "bid", "source", "reason", "h_ground", F.col("h_70p").alias("h_roof"), "area",
        (F.col("area") * (F.col("h_70p") - F.col("h_ground"))).alias("volume"),
        (F.lit(2) + F.expr("aggregate(rings, 0, (a, r) -> a + size(r))")).cast("int").alias("face_count"),
    )
