"""CityJSON feature lines as DataFrames.

A run writes one header line (``metadata.jsonl``: CRS and the ``transform``) and one
``CityJSONFeature`` line per building. Lines are parsed with ``from_json`` against fixed schemas;
``boundaries`` and ``semantics.values`` nest to a depth that depends on the geometry type, so they are
read as JSON text and parsed per type, then lifted to the Solid form

    shells -> faces -> rings -> vertex indices        (array<array<array<array<bigint>>>>)
    shells -> face labels                             (array<array<int>>)

A MultiSurface or CompositeSurface becomes a single shell. Vertex indices resolve against the
feature's own vertex list: ``world = integer * scale + translate`` of the run's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_FILE = "metadata.jsonl"
FEATURE_TYPE = "CityJSONFeature"

GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("lod", T.StringType()),
    T.StructField("boundaries", T.StringType()),
    T.StructField("semantics", T.StructType([
        T.StructField("surfaces", T.StringType()),
        T.StructField("values", T.StringType()),
    ])),
])

CITY_OBJECT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("parents", T.ArrayType(T.StringType())),
    T.StructField("children", T.ArrayType(T.StringType())),
    T.StructField("geometry", T.ArrayType(GEOMETRY)),
])

TRANSFORM = T.StructType([
    T.StructField("scale", T.ArrayType(T.DoubleType())),
    T.StructField("translate", T.ArrayType(T.DoubleType())),
])

FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("CityObjects", T.MapType(T.StringType(), CITY_OBJECT)),
    T.StructField("vertices", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("transform", TRANSFORM),
])

DOCUMENT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("transform", TRANSFORM),
    T.StructField("metadata", T.StringType()),
    T.StructField("CityObjects", T.MapType(T.StringType(), CITY_OBJECT)),
    T.StructField("vertices", T.ArrayType(T.ArrayType(T.LongType()))),
])

HEADER = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("transform", TRANSFORM),
])

SHELLS = "array<array<array<array<bigint>>>>"
SURFACES = "array<array<array<bigint>>>"


def is_one_json_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value.

    JSON readers accept objects that end early and stop at the end of the first value. Put into a list
    and into an object, a text that is cut off or goes on after its value breaks at least one of them.
    """
    return (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
            & F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull())


def parse_features(lines: DataFrame) -> DataFrame:
    """Parse the feature lines of ``city_features``-shaped rows.

    Keeps every non-header row once, adds ``f`` (the parsed feature, null when the line is not
    valid JSON) and ``valid`` (parses, and its type is CityJSONFeature).
    """
    rows = lines.filter(F.col("file_name") != HEADER_FILE).dropDuplicates(["run_id", "file_name", "written_at", "line"])
    f = F.from_json("line", FEATURE, {"mode": "PERMISSIVE"})
    return rows.withColumn("f", F.when(is_one_json_value(F.col("line")), f)).withColumn(
        "valid", F.coalesce(F.col("f.type") == F.lit(FEATURE_TYPE), F.lit(False)) & F.col("f.id").isNotNull())


def headers(lines: DataFrame) -> DataFrame:
    """One header per run: (run_id, scale, translate), from its metadata line with a transform."""
    h = lines.filter(F.col("file_name") == HEADER_FILE).withColumn("h", F.from_json("line", HEADER))
    h = h.filter(F.col("h.transform.scale").isNotNull() & F.col("h.transform.translate").isNotNull())
    return h.groupBy("run_id").agg(
        F.max_by(F.struct(F.col("h.transform.scale").alias("scale"), F.col("h.transform.translate").alias("translate")),
                 F.col("written_at")).alias("t")
    ).select("run_id", "t.scale", "t.translate")


def latest_features(lines: DataFrame) -> DataFrame:
    """Per feature id, the valid line with the greatest ``written_at``, with its run's transform.

    An aggregation (``max_by``) rather than a window: partial aggregation keeps only the newest
    line per id on each task before the shuffle.
    """
    p = parse_features(lines).filter("valid")
    order = F.struct("written_at", "run_id", "file_name", "line")
    latest = p.groupBy(F.col("f.id").alias("feature_id")).agg(
        F.max_by(F.struct("run_id", "written_at", "file_name", "line", "f"), order).alias("w")
    ).select("feature_id", "w.*")
    return latest.join(headers(lines), "run_id", "left")


def city_objects(features: DataFrame) -> DataFrame:
    """One row per city object: ids, type, parent, attributes and the normalised geometry list.

    ``geoms`` is ``array<struct<gidx, type, lod, shells, labels>>``; ``vertices``, ``scale`` and
    ``translate`` travel with each object so that coordinates resolve without a join.
    """
    o = features.select(
        "feature_id", "run_id", "written_at", "scale", "translate",
        F.col("f.vertices").alias("vertices"),
        F.explode("f.CityObjects").alias("object_id", "obj"),
    )
    g = F.expr(
        "transform(coalesce(obj.geometry, array()), (g, i) -> named_struct('gidx', i, 'type', g.type, "
        "'lod', g.lod, 'b', g.boundaries, 'v', g.semantics.`values`, 's', g.semantics.surfaces))")
    o = o.withColumn("g0", g)
    geoms = F.expr(
        f"transform(g0, g -> named_struct('gidx', g.gidx, 'type', g.type, 'lod', g.lod, "
        f"'shells', CASE WHEN g.type = 'Solid' THEN from_json(g.b, '{SHELLS}') "
        f"WHEN g.type IN ('MultiSurface', 'CompositeSurface') THEN array(from_json(g.b, '{SURFACES}')) END, "
        f"'labels', CASE WHEN g.type = 'Solid' THEN from_json(g.v, 'array<array<int>>') "
        f"WHEN g.type IN ('MultiSurface', 'CompositeSurface') THEN array(from_json(g.v, 'array<int>')) END, "
        f"'sem_surfaces', g.s, 'sem_values', g.v))")
    return o.select(
        "feature_id", "run_id", "written_at", "scale", "translate", "vertices", "object_id",
        F.col("obj.type").alias("type"),
        F.expr("get(obj.parents, 0)").alias("parent_id"),
        F.col("obj.children").alias("children"),
        F.col("obj.attributes").alias("attributes"),
        geoms.alias("geoms"),
    )


def world_sql(idx: str, vertices: str = "vertices", scale: str = "scale", translate: str = "translate") -> str:
    """SQL struct<x, y, z> of vertex ``idx`` in world coordinates (null when the index has no vertex)."""
    v = f"get({vertices}, CAST({idx} AS INT))"
    return (
        f"IF({v} IS NULL, CAST(NULL AS STRUCT<x: DOUBLE, y: DOUBLE, z: DOUBLE>), named_struct("
        f"'x', {v}[0] * {scale}[0] + {translate}[0], "
        f"'y', {v}[1] * {scale}[1] + {translate}[1], "
        f"'z', {v}[2] * {scale}[2] + {translate}[2]))"
    )


def faces(objects: DataFrame) -> DataFrame:
    """One row per face of every geometry: ring indices, ring coordinates and the face's label.

    Columns added: gidx, gtype, lod, n_geoms, shell_idx, n_shells, face_idx, label, ring_idx (arrays of
    vertex indices per ring) and rings (world coordinates per ring).
    """
    g = objects.select(
        "*", F.size("geoms").alias("n_geoms"), F.explode("geoms").alias("g")
    ).select(
        *[c for c in objects.columns if c != "geoms"], "n_geoms",
        F.col("g.gidx").alias("gidx"), F.col("g.type").alias("gtype"), F.col("g.lod").alias("lod"),
        F.col("g.labels").alias("labels"), F.size("g.shells").alias("n_shells"),
        F.posexplode("g.shells").alias("shell_idx", "shell"),
    )
    f = g.select(
        "*", F.posexplode("shell").alias("face_idx", "ring_idx")
    ).drop("shell")
    label = F.expr("get(get(labels, shell_idx), face_idx)")
    rings = F.expr(f"transform(ring_idx, r -> transform(r, i -> {world_sql('i')}))")
    last_label = F.expr("get(get(labels, size(labels) - 1), face_idx)")
    return f.withColumn("label", label).withColumn("last_label", last_label).withColumn("rings", rings)
