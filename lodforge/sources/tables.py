"""Readers for the raw input tables, each with an explicit schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lodforge.session import ensure_shuffle_partitions

POINTS_PER_PARTITION = 500_000  # a task that crops them needs some 400 MB

VERTEX = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

FOOTPRINTS = T.StructType([
    T.StructField("identificatie", T.StringType()),
    T.StructField("voorkomenidentificatie", T.IntegerType()),
    T.StructField("rings", T.ArrayType(T.ArrayType(VERTEX))),
    T.StructField("kas_warenhuis", T.BooleanType()),
    T.StructField("oorspronkelijkbouwjaar", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("geconstateerd", T.BooleanType()),
    T.StructField("documentdatum", T.DateType()),
    T.StructField("documentnummer", T.StringType()),
    T.StructField("begingeldigheid", T.DateType()),
    T.StructField("eindgeldigheid", T.DateType()),
    T.StructField("tijdstipregistratie", T.TimestampType()),
    T.StructField("eindregistratie", T.TimestampType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])

POINTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("intensity", T.IntegerType()),
    T.StructField("return_number", T.IntegerType()),
    T.StructField("number_of_returns", T.IntegerType()),
    T.StructField("classification", T.IntegerType()),
    T.StructField("gps_time", T.DoubleType()),
])

POINT_SOURCES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("force_low_lod", T.BooleanType()),
    T.StructField("date_only", T.BooleanType()),
    T.StructField("paths", T.StringType()),
])

RUN_PARAMS = T.StructType([
    T.StructField("section", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

CITY_FEATURES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

CITY_TILES = T.StructType([
    T.StructField("tile_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("document", T.StringType()),
])

TREE_INSTANCES = T.StructType([
    T.StructField("tree_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("species", T.StringType()),
    T.StructField("height_m", T.DoubleType()),
    T.StructField("crown_diameter_m", T.DoubleType()),
    T.StructField("model", T.StringType()),
    T.StructField("planted_year", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

ORTHO_PIXELS = T.StructType([
    T.StructField("image_name", T.StringType()),
    T.StructField("origin_x", T.DoubleType()),
    T.StructField("origin_y", T.DoubleType()),
    T.StructField("pixel_size", T.DoubleType()),
    T.StructField("py", T.LongType()),
    T.StructField("px", T.LongType()),
    T.StructField("grey", T.ArrayType(T.IntegerType())),
])

SCHEMAS = {
    "footprints": FOOTPRINTS,
    "points": POINTS,
    "point_sources": POINT_SOURCES,
    "run_params": RUN_PARAMS,
    "city_features": CITY_FEATURES,
    "city_tiles": CITY_TILES,
    "tree_instances": TREE_INSTANCES,
    "ortho_pixels": ORTHO_PIXELS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder holding one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_footprints_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "footprints")


def read_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey points. Their number, which the file footers hold, decides how finely later steps are shuffled."""
    points = read_table(spark, data_dir, "points")
    ensure_shuffle_partitions(spark, points.count(), POINTS_PER_PARTITION)
    return points


def read_point_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_sources")


def read_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_params")


def read_city_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_features")


def read_city_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_tiles")


def read_tree_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_instances")


def read_ortho_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ortho_pixels")
