"""Jobs of the crop stage: each reads a data folder and returns one result table.

A job builds only the intermediate tables it needs; ``CropStage`` holds them lazily so that a job
asking for several (e.g. the source choice) declares them once and Spark plans a single DAG.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from lodforge.operators import coverage as cov
from lodforge.operators import crop as cr
from lodforge.operators import envelope as en
from lodforge.operators import footprints as fp
from lodforge.operators import unregistered as un
from lodforge.session import new_work_dir
from lodforge.sources import tables as tb


class CropStage:
    """Lazily built intermediate tables of the crop stage over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, crops: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._crops = crops
        self._settled = False

    @cached_property
    def footprints(self) -> DataFrame:
        return tb.read_footprints_table(self.spark, self.data_dir)

    @cached_property
    def points(self) -> DataFrame:
        return tb.read_points_table(self.spark, self.data_dir)

    @cached_property
    def point_sources(self) -> DataFrame:
        return tb.read_point_sources(self.spark, self.data_dir)

    @cached_property
    def names(self) -> list[str]:
        return cov.source_names(self.point_sources)

    @cached_property
    def buildings(self) -> DataFrame:
        return fp.buildings(self.footprints)

    @cached_property
    def crops(self) -> DataFrame:
        """The crop, computed once per job: every measure below reads it, so it is persisted
        (memory, spilling to disk) instead of being recomputed for each branch of the plan."""
        if self._crops is not None:
            return self._crops
        return cr.crop_points(self.points, self.buildings).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def metrics(self) -> DataFrame:
        return cov.source_metrics(self.crops)

    @cached_property
    def raster(self) -> DataFrame:
        return cov.rasterize(self.crops)

    @cached_property
    def cells(self) -> DataFrame:
        return cov.footprint_cells(self.buildings)

    @cached_property
    def fraction(self) -> DataFrame:
        return cov.nodata_fraction(cov.footprint_rows(self.buildings), self.raster, self.names)

    @cached_property
    def gaps(self) -> DataFrame:
        """No-data fraction over the coarse cells that the choice of a survey goes by."""
        cell = cov.CHOICE_CELL
        seen = self.raster.select("bid", "source", *[
            F.floor((F.col(c) + 0.5) * cov.RASTER_CELL / cell).alias(c) for c in ("cx", "cy")]).distinct()
        return cov.nodata_fraction(cov.footprint_rows(self.buildings, cell), seen, self.names)

    @cached_property
    def years(self) -> DataFrame:
        return cov.acquisition_year(self.metrics, self.point_sources)

    @cached_property
    def lidar_sources(self) -> list[str]:
        """Configured lidar surveys (every source but DIM) with points at any building."""
        lidar = self.point_sources.filter(F.col("source") != cov.DIM_SOURCE).select("source")
        present = lidar.join(self.crops.select("source").distinct(), "source", "left_semi")
        return sorted(r["source"] for r in present.collect())

    @cached_property
    def change(self) -> DataFrame:
        return cov.detect_change(self.buildings, self.raster, self.lidar_sources)

    @cached_property
    def candidates(self) -> DataFrame:
        return cov.usable_sources(self.buildings, self.metrics, self.gaps, self.years,
                                  self.point_sources, self.names)

    @cached_property
    def choice(self) -> DataFrame:
        return cov.select_source(self.candidates, self.change, self.point_sources)

    def settle(self) -> "CropStage":
        """Write the tables per building that many later steps read, so that each is computed and planned once.

        The raster, from which several of them come, is kept like the crop. Later calls change nothing.
        """
        if self._settled:
            return self
        self._settled = True
        self.buildings = self.buildings.checkpoint()
        self.raster = self.raster.persist(StorageLevel.MEMORY_AND_DISK)
        for name in ("metrics", "candidates", "choice"):
            setattr(self, name, getattr(self, name).checkpoint())
        return self


def _ident(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("bid", "identificatie")


def crop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building and survey: inside, buffer, roof and ground point counts."""
    s = CropStage(spark, data_dir)
    return _ident(cr.crop_counts(s.crops))


def rasterize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.5 m height raster per building and survey."""
    return _ident(CropStage(spark, data_dir).raster.drop("n_ground", "z_roof"))


def point_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inside points per square metre of footprint, for every building and configured survey."""
    s = CropStage(spark, data_dir)
    return _ident(cov.point_density(s.buildings, s.metrics, s.names))


def nodata_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each building's cells a survey leaves empty."""
    s = CropStage(spark, data_dir)
    return _ident(s.fraction.select("bid", "source", "cells", "fraction"))


def nodata_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the largest coverage gap per building and survey."""
    s = CropStage(spark, data_dir)
    return _ident(cov.nodata_radius(cov.outline_distance(s.cells, s.buildings), s.raster, s.names))


def acquisition_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each survey captured each building."""
    return _ident(CropStage(spark, data_dir).years)


def ground_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor level per building and survey."""
    return _ident(cov.ground_elevation(CropStage(spark, data_dir).metrics))


def detect_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings whose image-matching roof differs from a lidar survey."""
    return _ident(CropStage(spark, data_dir).change)


def select_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best survey per building, with the reason for the choice."""
    return _ident(CropStage(spark, data_dir).choice.select("bid", "source", "year", "reason"))


def route_lod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether only a block is built per building, and why."""
    s = CropStage(spark, data_dir)
    return _ident(cov.route_lod(s.buildings, s.choice))


def extrude_lod12(spark: SparkSession, data_dir: str) -> DataFrame:
    """LoD 1.2 block per building from its chosen survey."""
    s = CropStage(spark, data_dir)
    out = cov.extrude_lod12(s.buildings, s.choice, s.metrics)
    return _ident(out.select("bid", "source", "h_ground", "h_roof", "area", "volume", "face_count"))


def building_height_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tall and how large each building is, according to its best survey."""
    s = CropStage(spark, data_dir)
    out = cov.extrude_lod12(s.buildings, s.choice, s.metrics)
    return _ident(out.select("bid", "source", "reason", "h_ground", F.col("h_roof").alias("h_70p"), "volume"))


def building_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer walls, walls shared with neighbours and compactness per building, for heat demand estimates."""
    s = CropStage(spark, data_dir)
    blocks = cov.extrude_lod12(s.buildings, s.choice, s.metrics).checkpoint()
    return _ident(en.building_envelope(s.buildings, blocks))


def find_unregistered_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites where surveys see a building without a usable outline, as a work list for registry staff."""
    b = fp.buildings(tb.read_footprints_table(spark, data_dir))
    return un.stray_sites(un.stray_points(tb.read_points_table(spark, data_dir), b))


def assign_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing tile of each building."""
    b = fp.buildings(tb.read_footprints_table(spark, data_dir))
    return _ident(fp.assign_tiles(b).select("bid", "tile_x", "tile_y"))


def local_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing offset per tile."""
    b = fp.buildings(tb.read_footprints_table(spark, data_dir))
    return fp.local_origin(b)


def read_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cleaned outline per building, with its roles and version count.

    Ids without a usable outline are written, with the reason, to ``quarantined_footprints`` in the work folder.
    """
    footprints = tb.read_footprints_table(spark, data_dir)
    fp.quarantined_footprints(footprints).write.parquet(new_work_dir(spark, "quarantined_footprints"))
    return fp.footprint_summary(footprints)


def footprint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry history as validity intervals per occurrence."""
    return fp.footprint_history(tb.read_footprints_table(spark, data_dir))


def resolve_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruction parameters per survey: general values overridden by the survey kind's section."""
    from lodforge.operators import surveys as sv
    return sv.resolve_parameters(tb.read_run_params(spark, data_dir), tb.read_point_sources(spark, data_dir))


def point_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed survey file with point count, bounds and acquisition year."""
    from lodforge.operators import surveys as sv
    return sv.point_file_catalog(tb.read_point_sources(spark, data_dir), tb.read_points_table(spark, data_dir))


def ingest_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every survey file and write the kept points partitioned by survey.

    The no-data points go to a quarantine table beside them; the report per file is returned.
    """
    from lodforge.operators import surveys as sv
    points = tb.read_points_table(spark, data_dir)
    out = new_work_dir(spark, "ingest")
    sv.kept_points(points).write.mode("overwrite").partitionBy("source").parquet(f"{out}/points")
    points.filter(F.col("z") == F.lit(cr.NODATA_Z)).write.mode("overwrite").parquet(f"{out}/quarantine")
    return sv.ingest_report(points, tb.read_point_sources(spark, data_dir))


def approx_ground_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick per-survey ground level with an approximate percentile."""
    from lodforge.operators import surveys as sv
    return _ident(sv.approx_ground(CropStage(spark, data_dir).crops))


def approx_roof_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick roof height quantiles per building and survey."""
    from lodforge.operators import surveys as sv
    return _ident(sv.approx_roof(CropStage(spark, data_dir).crops))


def approx_tile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct filled 0.5 m cells per tile and survey."""
    from lodforge.operators import surveys as sv
    return sv.tile_coverage(tb.read_points_table(spark, data_dir))


def survey_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile and survey: buildings covered, usable and chosen, mean density and no-data share."""
    s = CropStage(spark, data_dir).settle()
    tiles = fp.assign_tiles(s.buildings).select("bid", "tile_x", "tile_y")
    dens = cov.point_density(s.buildings, s.metrics, s.names)
    cand = s.candidates.select("bid", "source", "usable", "inside_points")
    chosen = s.choice.select("bid", F.col("source").alias("chosen_source"))
    per = (
        cand.join(dens.hint("merge"), ["bid", "source"]).join(s.fraction.select("bid", "source", "fraction").hint("merge"), ["bid", "source"], "left")
        .join(chosen.hint("merge"), "bid", "left").join(tiles.hint("merge"), "bid")
        .withColumn("has_cells", F.col("fraction").isNotNull())
    )
    agg = per.groupBy("tile_x", "tile_y", "source").agg(
        F.count_if("has_cells").alias("buildings"),
        F.count_if(F.col("has_cells") & (F.col("inside_points") > 0)).alias("covered"),
        F.count_if(F.col("has_cells") & F.col("usable")).alias("usable"),
        F.count_if(F.col("has_cells") & (F.col("chosen_source") == F.col("source"))).alias("chosen"),
        F.avg(F.when(F.col("has_cells"), F.col("density"))).alias("mean_density"),
        F.avg(F.when(F.col("has_cells"), F.col("fraction"))).alias("mean_fraction"),
    )
    return agg


def change_report_by_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile and lidar survey: buildings compared with DIM and how many changed."""
    s = CropStage(spark, data_dir)
    tiles = fp.assign_tiles(s.buildings).select("bid", "tile_x", "tile_y")
    agg = s.change.join(tiles, "bid").groupBy("tile_x", "tile_y", "lidar_source").agg(
        F.count_if(F.col("changed").isNotNull()).alias("compared"),
        F.count_if(F.col("changed")).alias("changed"),
    )
    return agg.withColumn("share", F.when(F.col("compared") > 0, F.col("changed") / F.col("compared")))


def tree_ground_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree register with ground heights filled from survey ground points and size checks."""
    from lodforge.operators import trees as tr
    return tr.tree_ground_fill(tb.read_tree_instances(spark, data_dir), tb.read_points_table(spark, data_dir))


def connected_building_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks of touching buildings: the smallest id of the block and its size."""
    from lodforge.operators import blocks as bk
    b = fp.buildings(tb.read_footprints_table(spark, data_dir))
    return _ident(bk.connected_blocks(b, bk.touching_pairs(b)))


def reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned footprint vertices in longitude and latitude (EPSG:2154 to EPSG:4326), z untouched."""
    from lodforge.functions import projection as pj
    pj.check_pair("EPSG:2154", "EPSG:4326")
    cur = fp.current_occurrences(tb.read_footprints_table(spark, data_dir), columns=["rings"])
    b = fp.buildings(tb.read_footprints_table(spark, data_dir)).select("bid")
    raw = cur.select(F.col("identificatie").alias("bid"), "rings").join(b, "bid")
    # cleaned 3D rings: the same cleaning as the 2D outline, keeping z
    from lodforge.functions.geometry import clean_ring_sql
    rings = F.expr(f"transform(filter(rings, r -> r IS NOT NULL), r -> {clean_ring_sql('r')})")
    v = raw.select("bid", F.posexplode(rings).alias("ring_idx", "ring")).select(
        "bid", "ring_idx", F.posexplode("ring").alias("vertex_idx", "v"))
    v = pj.with_lonlat(v.select("bid", "ring_idx", "vertex_idx", F.col("v.x").alias("x"), F.col("v.y").alias("y"),
                                F.col("v.z").alias("z")), "x", "y")
    return v.select(
        F.col("bid").alias("identificatie"), F.col("ring_idx").cast("int"), F.col("vertex_idx").cast("int"),
        "lon", "lat", "z")


def classify_unlabelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label unclassified points near buildings as ground or building with a model learned from the rest."""
    from lodforge.operators import classify as cl
    s = CropStage(spark, data_dir)
    feats = cl.point_features(s.crops)
    model = cl.train(cl.labelled(feats))
    return _ident(cl.predict_unlabelled(model, feats))
