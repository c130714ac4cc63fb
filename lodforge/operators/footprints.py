"""Registry footprints: the current outline of each building and what hangs off it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodforge.functions import geometry as G

TILE_SIZE = 1250.0

REGISTRY_COLUMNS = [
    "kas_warenhuis", "oorspronkelijkbouwjaar", "status", "geconstateerd", "documentdatum",
    "documentnummer", "begingeldigheid", "eindgeldigheid", "tijdstipregistratie", "eindregistratie",
    "attributes",
]


def current_occurrences(footprints: DataFrame, id_col: str = "identificatie",
                        version_col: str = "voorkomenidentificatie", columns: list[str] | None = None) -> DataFrame:
    """One row per building id: its highest occurrence, plus the number of distinct occurrences.

    An aggregation with ``max_by`` rather than a window, so map-side partial aggregation keeps a
    building with many rows cheap. Only ``columns`` (default: all) are carried, so the scan reads
    no more than the caller needs.
    """
    cols = [c for c in (columns or footprints.columns) if c != id_col]
    if version_col not in cols:
        cols.append(version_col)
    return (
        footprints.groupBy(id_col)
        .agg(
            F.max_by(F.struct(*cols), F.col(version_col)).alias("cur"),
            F.countDistinct(version_col).cast("int").alias("versions"),
        )
        .select(id_col, "cur.*", "versions")
    )


def buildings(footprints: DataFrame, id_col: str = "identificatie", low_lod_col: str = "kas_warenhuis",
              year_col: str = "oorspronkelijkbouwjaar", keep_invalid: bool = False,
              registry: bool = False) -> DataFrame:
    """Current, cleaned building outlines.

    Columns: ``bid``, ``rings`` (2D, cleaned, exterior first), ``edges``, bounding box, ``area``,
    ``low_lod`` (flag, null as false), ``year_built``, ``versions`` and the registry fields.
    An id whose current outline is null or has an exterior under three vertices is quarantined:
    with ``keep_invalid`` it is returned with ``valid = false``, otherwise dropped. The registry
    fields are carried only with ``registry``.
    """
    extra = [c for c in REGISTRY_COLUMNS if c in footprints.columns] if registry else []
    needed = ["rings", low_lod_col, year_col, "voorkomenidentificatie", *extra]
    cur = current_occurrences(footprints, id_col, columns=list(dict.fromkeys(needed)))
    b = (
        cur.withColumnRenamed(id_col, "bid")
        .withColumn("raw_rings", F.col("rings"))
        .withColumn("rings", F.when(F.col("raw_rings").isNotNull(), G.clean_rings("raw_rings")))
        .withColumn("valid", F.coalesce(F.size(F.expr("get(rings, 0)")) >= 3, F.lit(False))
                    & F.col("rings").isNotNull() & (F.size("rings") > 0))
    )
    if not keep_invalid:
        b = b.filter("valid")
    bounds = G.ring_bounds("rings[0]")
    return (
        b.withColumn("edges", G.ring_edges("rings"))
        .withColumn("area", G.polygon_area("rings"))
        .select(
            "bid", "rings", "edges", *[v.alias(k) for k, v in bounds.items()], "area",
            F.coalesce(F.col(low_lod_col), F.lit(False)).alias("low_lod"),
            F.col(year_col).alias("year_built"),
            "versions", "valid", "voorkomenidentificatie",
            *[c for c in extra if c not in (low_lod_col, year_col)],
        )
    )


def footprint_summary(footprints: DataFrame) -> DataFrame:
    """One row per valid current building: ring and vertex counts, area, roles and version count."""
    b = buildings(footprints)
    return b.select(
        F.col("bid").alias("identificatie"),
        F.size("rings").cast("int").alias("ring_count"),
        F.expr("aggregate(rings, 0, (a, r) -> a + size(r))").cast("int").alias("vertex_count"),
        F.col("area").alias("area_m2"),
        "low_lod",
        "year_built",
        "versions",
    )


def quarantined_footprints(footprints: DataFrame) -> DataFrame:
    """Ids whose current outline is null or degenerate, with the reason."""
    b = buildings(footprints, keep_invalid=True).filter(~F.col("valid"))
    return b.select(
        F.col("bid").alias("identificatie"),
        F.when(F.col("rings").isNull(), "null_rings").otherwise("short_exterior").alias("reason"),
    )


def footprint_history(footprints: DataFrame) -> DataFrame:
    """Validity intervals per distinct occurrence, with the gap to the previous occurrence."""
    occ = (
        footprints.groupBy("identificatie", "voorkomenidentificatie")
        .agg(
            F.first("begingeldigheid", ignorenulls=True).alias("valid_from"),
            F.first("eindgeldigheid", ignorenulls=True).alias("valid_to"),
            F.max(F.col("rings").isNotNull()).alias("has_geometry"),
            F.first("status", ignorenulls=True).alias("status"),
        )
    )
    w = Window.partitionBy("identificatie").orderBy("voorkomenidentificatie")
    wall = Window.partitionBy("identificatie")
    return occ.select(
        "identificatie",
        "voorkomenidentificatie",
        "valid_from",
        "valid_to",
        (F.col("voorkomenidentificatie") == F.max("voorkomenidentificatie").over(wall)).alias("is_current"),
        "has_geometry",
        "status",
        F.datediff(F.col("valid_from"), F.lag("valid_to").over(w)).cast("int").alias("gap_days"),
    )


def assign_tiles(bld: DataFrame, size: float = TILE_SIZE) -> DataFrame:
    """Tile of the envelope centre of each building's exterior."""
    cx = (F.col("min_x") + F.col("max_x")) / 2
    cy = (F.col("min_y") + F.col("max_y")) / 2
    return bld.withColumn("tile_x", F.floor(cx / size)).withColumn("tile_y", F.floor(cy / size))


def local_origin(bld: DataFrame, size: float = TILE_SIZE,
                 override: tuple[float, float, float] | None = None) -> DataFrame:
    """One processing offset per tile: the smallest exterior x and y of its buildings, z 0.

    With ``override`` every tile gets exactly those values.
    """
    t = assign_tiles(bld, size).groupBy("tile_x", "tile_y").agg(
        F.min("min_x").alias("offset_x"), F.min("min_y").alias("offset_y"))
    if override is not None:
        ox, oy, oz = (float(v) for v in override)
        return t.select("tile_x", "tile_y", F.lit(ox).alias("offset_x"), F.lit(oy).alias("offset_y"),
                        F.lit(oz).alias("offset_z"))
    return t.withColumn("offset_z", F.lit(0.0))
