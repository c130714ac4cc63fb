"""Survey files and configuration: file catalogue, ingest report, parameters, quick estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodforge.operators import coverage as cov
from lodforge.operators import crop as cr

TILE_SIZE = 1250.0


def listed_paths(point_sources: DataFrame) -> DataFrame:
    """(source, path) for every distinct path in a source's space-separated file list."""
    return (
        point_sources.select("source", F.explode(F.split(F.col("paths"), r"\s+")).alias("path"))
        .filter(F.length("path") > 0)
        .distinct()
    )


def file_stats(points: DataFrame) -> DataFrame:
    """Per (source, file) over kept, distinct points: count, bounds and latest GPS time.

    Distinct rows are found by a shuffle on the whole row, which spreads a file holding a large
    share of the points evenly; the per-file step then only merges partial aggregates.
    """
    kept = cr.distinct_clean_points(points)
    return kept.groupBy("source", "file_name").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"),
        F.min("z").alias("min_z"), F.max("z").alias("max_z"),
        F.max("gps_time").alias("last_gps_time"),
    )


def point_file_catalog(point_sources: DataFrame, points: DataFrame) -> DataFrame:
    """Every listed file with its point count, bounds and acquisition year (config, else GPS)."""
    paths = listed_paths(point_sources)
    stats = file_stats(points).withColumnRenamed("file_name", "path")
    cfg = point_sources.select("source", F.col("year").alias("cfg_year"))
    j = paths.join(stats, ["source", "path"], "left").join(cfg, "source", "left")
    return j.select(
        "source", "path",
        F.coalesce("point_count", F.lit(0)).cast("long").alias("point_count"),
        "min_x", "max_x", "min_y", "max_y", "min_z", "max_z",
        F.coalesce(F.col("cfg_year"), cov.gps_year(F.col("last_gps_time"))).cast("int").alias("year"),
    )


def ingest_report(points: DataFrame, point_sources: DataFrame) -> DataFrame:
    """Per file present in the points: rows, no-data rows, repeats, kept rows, listing and bounds."""
    groups = points.groupBy(*cr.POINT_KEY).agg(F.count(F.lit(1)).alias("n"))
    nodata = F.col("z") == F.lit(cr.NODATA_Z)
    kept = ~nodata
    rep = groups.groupBy("source", "file_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(nodata, F.col("n")).otherwise(0)).alias("nodata_rows"),
        F.sum(F.when(kept, F.col("n") - 1).otherwise(0)).alias("repeated_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.min(F.when(kept, F.col("x"))).alias("min_x"),
        F.max(F.when(kept, F.col("x"))).alias("max_x"),
        F.min(F.when(kept, F.col("y"))).alias("min_y"),
        F.max(F.when(kept, F.col("y"))).alias("max_y"),
        F.min(F.when(kept, F.col("z"))).alias("min_z"),
        F.max(F.when(kept, F.col("z"))).alias("max_z"),
    )
    listed = listed_paths(point_sources).select("source", F.col("path").alias("file_name"), F.lit(True).alias("on_list"))
    return rep.join(listed, ["source", "file_name"], "left").select(
        "source", "file_name",
        F.col("rows").cast("long"), F.col("nodata_rows").cast("long"), F.col("repeated_rows").cast("long"),
        F.col("kept_rows").cast("long"),
        F.coalesce("on_list", F.lit(False)).alias("listed"),
        "min_x", "max_x", "min_y", "max_y", "min_z", "max_z",
    )


def kept_points(points: DataFrame) -> DataFrame:
    """The points that pass ingest: no no-data rows, each identical row once."""
    return cr.distinct_clean_points(points)


def resolve_parameters(run_params: DataFrame, point_sources: DataFrame, dim_source: str = cov.DIM_SOURCE) -> DataFrame:
    """Per source and parameter: the kind's section value if present, else the general value (trimmed)."""
    p = run_params.dropDuplicates(["section", "name"]).withColumn("value", F.trim("value"))
    general = p.filter(F.col("section") == "general").select("name", F.col("value").alias("g"))
    general = general.withColumn("kind", F.explode(F.array(F.lit("dim"), F.lit("lidar"))))
    kinds = p.filter(F.col("section").isin("dim", "lidar")).select(
        F.col("section").alias("kind"), "name", F.col("value").alias("k"))
    merged = general.join(kinds, ["kind", "name"], "full_outer")
    src = point_sources.select(
        "source", F.when(F.col("source") == dim_source, "dim").otherwise("lidar").alias("kind"))
    return src.join(merged, "kind").select(
        "source", "kind", "name",
        F.coalesce("k", "g").alias("value"),
        F.col("k").isNotNull().alias("overridden"),
    )


def approx_ground(crops: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quick ground level: approximate 5th percentile of class 2 buffer points; exact count."""
    g = crops.filter(F.col("in_buffer") & (F.col("classification") == 2))
    return g.groupBy("bid", "source").agg(
        F.count(F.lit(1)).alias("ground_points"),
        F.percentile_approx("z", 0.05, accuracy).alias("h_ground"),
    )


def approx_roof(crops: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quick roof quantiles of class 6 inside points; exact count and maximum."""
    r = crops.filter(F.col("inside") & (F.col("classification") == 6))
    return r.groupBy("bid", "source").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("z", [0.5, 0.7], accuracy).alias("q"),
        F.max("z").alias("h_max"),
    ).select("bid", "source", "n", F.col("q")[0].alias("h_50p"), F.col("q")[1].alias("h_70p"), "h_max")


def tile_coverage(points: DataFrame, tile: float = TILE_SIZE, cell: float = cov.RASTER_CELL) -> DataFrame:
    """Points and distinct filled cells per tile and source.

    Points are counted per cell first, partly before the shuffle, so the second step only adds up cells.
    """
    cells = cr.clean_points(points).groupBy(
        "source",
        F.floor(F.col("x") / tile).alias("tile_x"), F.floor(F.col("y") / tile).alias("tile_y"),
        F.floor(F.col("x") / cell).alias("cx"), F.floor(F.col("y") / cell).alias("cy"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return cells.groupBy("tile_x", "tile_y", "source").agg(
        F.sum("n").alias("points"), F.count(F.lit(1)).alias("filled_cells"))
