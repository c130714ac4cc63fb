"""Reconstruction jobs: normals, planes, roof parts, solids, terrain clipping and the per-building summary.

They work on the roof points (class 6, inside) of each building's chosen survey.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodforge.operators import coverage as cov
from lodforge.operators import imagelines as il
from lodforge.operators import planes as pn
from lodforge.operators import reconstruct as rc
from lodforge.operators import solids as so
from lodforge.plans.coverage import CropStage
from lodforge.session import new_work_dir
from lodforge.sinks import cityjson as cw
from lodforge.sources import tables as tb


#: The settings that these jobs read.
PARAMETERS = (
    "plane_detect__k", "plane_detect__epsilon", "plane_detect__min_points", "plane_detect__normal_angle",
    "plane_detect__ransac_cluster_epsilon", "plane_detect__ransac_probability", "plane_reg__angle", "plane_reg__offset",
    "lod13__step_height", "clip_ground", "thres_reg_line_dist", "thres_reg_line_ext",
)


def _params(spark: SparkSession, data_dir: str) -> dict[str, str]:
    p = tb.read_run_params(spark, data_dir).filter(
        (F.col("section") == "general") & F.col("name").isin(*PARAMETERS)).select("name", "value")
    return {r["name"]: r["value"].strip() for r in p.collect()}


def roof_points(stage: CropStage) -> DataFrame:
    """Class 6 inside points of each building's chosen survey, with stable point ids."""
    ch = stage.choice.filter(F.col("source").isNotNull()).select("bid", "source")
    pts = stage.crops.filter(F.col("inside") & (F.col("classification") == 6)).join(ch, ["bid", "source"])
    return rc.with_point_ids(pts.select("bid", "source", "x", "y", "z"))


def point_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal of every roof point from its k nearest neighbours."""
    prm = _params(spark, data_dir)
    pts = roof_points(CropStage(spark, data_dir).settle())
    normals, _ = rc.point_normals(pts, int(prm.get("plane_detect__k", rc.KNN_K)))
    return normals.select(F.col("bid").alias("identificatie"), "source", "pid", "x", "y", "z",
                          F.col("n.x").alias("nx"), F.col("n.y").alias("ny"), F.col("n.z").alias("nz"),
                          F.col("count").alias("neighbourhood"))


def _planes(stage: CropStage, prm: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """The roof points of each building's chosen survey with their planes, and these planes with nearly coplanar ones merged."""
    pts = stage.crops.filter(F.col("inside") & (F.col("classification") == 6)).select("bid", "source", "x", "y", "z")
    labelled, planes = rc.detect_planes(
        rc.local_normals(pts, chosen=stage.choice.filter("source IS NOT NULL")),
        epsilon=float(prm.get("plane_detect__epsilon", rc.PLANE_EPSILON)),
        min_points=int(prm.get("plane_detect__min_points", rc.PLANE_MIN_POINTS)),
        normal_angle=float(prm.get("plane_detect__normal_angle", rc.PLANE_NORMAL_ANGLE)))
    return labelled, rc.regularize_planes(planes, float(prm.get("plane_reg__angle", rc.REG_ANGLE_DEG)),
                                          float(prm.get("plane_reg__offset", rc.REG_OFFSET)))


def detect_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roof planes per building by region growing: support, centroid, normal, slope and offset."""
    prm = _params(spark, data_dir)
    _, planes = pn.detect_planes(
        roof_points(CropStage(spark, data_dir).settle()), float(prm.get("plane_detect__epsilon", rc.PLANE_EPSILON)),
        int(prm.get("plane_detect__min_points", rc.PLANE_MIN_POINTS)),
        float(prm.get("plane_detect__normal_angle", rc.PLANE_NORMAL_ANGLE)), int(prm.get("plane_detect__k", rc.KNN_K)))
    return planes.select(F.col("bid").alias("identificatie"), "source", "plane_id", F.col("count").alias("points"),
                         "mx", "my", "mz", F.col("n.x").alias("nx"), F.col("n.y").alias("ny"),
                         F.col("n.z").alias("nz"), "slope_deg", "offset")


def regularize_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roof planes with nearly coplanar ones merged (angle and offset limits from the parameters)."""
    _, merged = _planes(CropStage(spark, data_dir).settle(), _params(spark, data_dir))
    return merged.select(F.col("bid").alias("identificatie"), "source", "plane_id", "merged_id",
                         F.col("count").alias("points"), "slope_deg")


def chosen_raster(stage: CropStage) -> DataFrame:
    """The raster cells of each building's chosen survey."""
    ch = stage.choice.filter(F.col("source").isNotNull()).select("bid", "source")
    return stage.raster.join(ch.hint("merge"), ["bid", "source"])


def roof_raster(stage: CropStage) -> DataFrame:
    """Per building and 0.5 m cell of its footprint: the highest roof point of its chosen survey.

    Cells without a roof point take the height of the nearest cell that has one.
    """
    seen = chosen_raster(stage).filter("z_roof IS NOT NULL").select("bid", "cx", "cy", F.col("z_roof").alias("h"))
    cells = stage.cells.select("bid", "cx", "cy").join(seen, ["bid", "cx", "cy"], "left")
    return rc.fill_nearest(cells, "h").filter(F.col("h").isNotNull())


def lod13(stage: CropStage, cells: DataFrame) -> DataFrame:
    """Heights, area and volume of each LoD 1.3 part, from the ``cells`` of :func:`rc.lod13_parts`."""
    parts = cells.groupBy("bid", "part").agg(
        F.count(F.lit(1)).alias("cells"), F.percentile("h", F.lit(0.7)).alias("h_70p"),
        F.min("h").alias("h_min"), F.max("h").alias("h_max"), F.percentile("h", F.lit(0.5)).alias("h_50p"))
    area = F.col("cells") * (cov.RASTER_CELL ** 2)
    return parts.join(ground_heights(stage), "bid", "left").withColumn("area", area).withColumn(
        "volume", area * (F.col("h_70p") - F.col("h_ground")))


def ground_heights(s: CropStage) -> DataFrame:
    """Ground height of each building by its chosen survey."""
    return s.metrics.join(s.choice.select("bid", "source"), ["bid", "source"]).select("bid", "h_ground")


def flat_planes(faces: DataFrame, *keys: str) -> DataFrame:
    """Level planes at the 70th percentile height of each roof part."""
    zero = [F.lit(0.0).alias(c) for c in ("px", "py", "gx", "gy")]
    return faces.groupBy("bid", "face", *keys).agg(F.percentile("h", F.lit(0.7)).alias("pz")).select("bid", "face", *keys, "pz", *zero)


def face_planes(faces: DataFrame, refit: DataFrame) -> DataFrame:
    """The plane of each sloped roof face: a point and the slopes along x and y."""
    n = F.col("n")
    return faces.select("bid", "face", "plane_id").distinct().join(refit, ["bid", "plane_id"]).select(
        "bid", "face", F.col("mx").alias("px"), F.col("my").alias("py"), F.col("mz").alias("pz"),
        (-n.x / n.z).alias("gx"), (-n.y / n.z).alias("gy"))


class Reconstruction:
    """Roof faces and solids of every building at its levels of detail: 1.2, and 1.3 and 2.2 unless only a block is built."""

    def __init__(self, spark: SparkSession, data_dir: str, stage: CropStage | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.stage = (stage or CropStage(spark, data_dir)).settle()

    @cached_property
    def route(self) -> DataFrame:
        return cov.route_lod(self.stage.buildings, self.stage.choice)

    @cached_property
    def blocks(self) -> DataFrame:
        return cov.extrude_lod12(self.stage.buildings, self.stage.choice, self.stage.metrics).checkpoint()

    @cached_property
    def _roofs(self) -> tuple[DataFrame, DataFrame]:
        """Raster cells (bid, lod, cx, cy, face, h) and planes (bid, lod, face, ...) of all roof faces."""
        s = self.stage
        raster = roof_raster(s).checkpoint()
        _, sloped, refit = _partition(self.spark, self.data_dir, s, raster)
        step = float(_params(self.spark, self.data_dir).get("lod13__step_height", rc.STEP_HEIGHT))
        parts = rc.lod13_parts(raster, step).withColumnRenamed("part", "face").checkpoint()
        whole = raster.withColumn("face", F.lit(0).cast("long"))
        level = self.blocks.select("bid", F.lit(0).cast("long").alias("face"), F.col("h_roof").alias("pz"),
                                   *[F.lit(0.0).alias(c) for c in ("px", "py", "gx", "gy")])
        detailed = self.route.filter(~F.col("block_only")).select("bid")
        columns = ["bid", "cx", "cy", "face", "h"]
        cells, planes = whole.select(*columns, F.lit("1.2").alias("lod")), level.withColumn("lod", F.lit("1.2"))
        for lod, faces, its in (("1.3", parts, flat_planes(parts)), ("2.2", sloped, face_planes(sloped, refit))):
            cells = cells.unionByName(faces.join(detailed, "bid", "left_semi").select(*columns, F.lit(lod).alias("lod")))
            planes = planes.unionByName(its.join(detailed, "bid", "left_semi").withColumn("lod", F.lit(lod)))
        return cells.checkpoint(), planes.checkpoint()

    @cached_property
    def solids(self) -> DataFrame:
        """Faces of all solids: (bid, lod, label, face, ring). Each building and level of detail is built on its own."""
        def keyed(df):
            return df.withColumn("bid", F.concat("lod", F.lit(" "), "bid")).drop("lod")

        cells, planes = self._roofs
        built = cells.select("bid", "lod").distinct()
        out = so.build_solids(keyed(self.stage.buildings.select("bid", "edges").join(built, "bid")), keyed(cells), keyed(planes),
                              keyed(ground_heights(self.stage).join(built, "bid")), "")
        return out.withColumn("lod", F.substring_index("bid", " ", 1)).withColumn("bid", F.expr("substr(bid, 5)")).checkpoint()

    def features(self, run_id: str, translate: tuple[float, float, float]) -> DataFrame:
        """City features of all solids."""
        return cw.solid_features(self.stage.buildings, ground_heights(self.stage), self.solids, run_id, translate)

    def roof_parts(self) -> DataFrame:
        """Each roof part with its outline and the heights of its raster cells."""
        cells, _ = self._roofs
        heights = cells.groupBy("bid", "lod", "face").agg(
            F.min("h").alias("h_min"), F.percentile("h", F.lit(0.5)).alias("h_50p"),
            F.percentile("h", F.lit(0.7)).alias("h_70p"), F.max("h").alias("h_max"))
        corner = "concat(CAST(CAST(p.x / 1000D AS DECIMAL(24,3)) AS STRING), ' ', CAST(CAST(p.y / 1000D AS DECIMAL(24,3)) AS STRING))"
        polygon = F.expr(f"concat('((', array_join(transform(concat(ring, slice(ring, 1, 1)), p -> {corner}), ','), '))')")
        outlines = self.solids.filter("label = 1").groupBy("bid", "lod", "face").agg(F.concat(
            F.lit("MULTIPOLYGON("), F.array_join(F.sort_array(F.collect_list(polygon)), ","), F.lit(")")).alias("wkt"))
        return outlines.join(heights, ["bid", "lod", "face"])

    def summary(self) -> DataFrame:
        """One row per building: route, roof faces, volume and validity per level of detail, and a status.

        A building that cannot be built has a status that says why; it never fails the job.
        """
        made = so.solid_summary(self.solids)
        wide = made.groupBy("bid").agg(*[
            F.max(F.when(F.col("lod") == lod, F.col(c))).alias(f"lod{lod.replace('.', '')}_{c}")
            for lod in ("1.2", "1.3", "2.2") for c in ("roof_faces", "volume", "valid")])
        j = self.stage.buildings.select("bid").join(self.stage.choice.select("bid", "source", "reason"), "bid", "left").join(
            self.route.select("bid", "block_only"), "bid", "left").join(wide, "bid", "left").join(
            self.blocks.select("bid", F.lit(True).alias("block")), "bid", "left")
        status = (F.when(F.col("reason") == "no_points", "no_points").when(F.col("block").isNull(), "no_roof_points")
                  .when(F.col("lod12_volume").isNull(), "failed")
                  .when(F.col("block_only"), "block_only").when(F.col("lod22_volume").isNull(), "no_roof_planes").otherwise("reconstructed"))
        return j.withColumn("status", status).withColumn(
            "incomplete", ~F.col("status").isin("reconstructed", "block_only")).drop("reason", "block")


def extrude_lod13(spark: SparkSession, data_dir: str) -> DataFrame:
    """LoD 1.3 solids: roof parts merged where heights differ less than the step, each flat at its 70th percentile.

    One row per face: 0 floor, 1 roof (with its part), 2 outer and 3 inner wall; corners in whole millimetres.
    """
    s = CropStage(spark, data_dir).settle()
    step = float(_params(spark, data_dir).get("lod13__step_height", rc.STEP_HEIGHT))
    faces = rc.lod13_parts(roof_raster(s), step).withColumnRenamed("part", "face").checkpoint()
    return so.build_solids(s.buildings, faces, flat_planes(faces), ground_heights(s), "1.3").withColumnRenamed("bid", "identificatie")


def clip_ground(spark: SparkSession, data_dir: str, max_ground_share: float = 0.5) -> DataFrame:
    """LoD 1.3 parts with their share of ground points; parts that are really terrain are flagged and dropped."""
    prm = _params(spark, data_dir)
    s = CropStage(spark, data_dir).settle()
    cells = rc.lod13_parts(roof_raster(s), float(prm.get("lod13__step_height", rc.STEP_HEIGHT))).checkpoint()
    parts = lod13(s, cells)
    share = chosen_raster(s).join(cells.select("bid", "cx", "cy", "part"), ["bid", "cx", "cy"]).groupBy("bid", "part").agg(
        (F.sum("n_ground") / F.sum("n")).alias("ground_share"))
    out = parts.join(share, ["bid", "part"], "left").withColumn(
        "terrain", F.coalesce(F.col("ground_share") > max_ground_share, F.lit(False)))
    clip = prm.get("clip_ground", "true").lower() == "true"
    if clip:
        out = out.filter(~F.col("terrain"))
    return out.withColumnRenamed("bid", "identificatie")


def reconstruct_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the solids of every building at LoD 1.2, 1.3 and 2.2, write them and report one row per building."""
    r = Reconstruction(spark, data_dir)
    r.solids.write.parquet(new_work_dir(spark, "solids"))
    return r.summary().withColumnRenamed("bid", "identificatie")


def _partition(spark: SparkSession, data_dir: str, stage: CropStage | None = None, raster: DataFrame | None = None):
    """Roof faces of every building: planes, merged, assigned to raster cells with the data term.

    ``raster`` is the result of :func:`roof_raster`, if it is at hand.
    """
    from lodforge.operators import surveys as sv

    prm = _params(spark, data_dir)
    s = stage or CropStage(spark, data_dir).settle()
    labelled, merged = _planes(s, prm)
    merged = merged.checkpoint()
    refit = rc.merged_planes(merged)
    terms = sv.resolve_parameters(tb.read_run_params(spark, data_dir), s.point_sources).filter(
        F.col("name") == "optimisation_data_term").select("source", F.col("value").cast("double").alias("data_term"))
    per_building = s.choice.select("bid", "source").join(terms, "source")
    faces = rc.partition_roof(roof_raster(s) if raster is None else raster, rc.roof_votes(labelled, merged), refit, per_building)
    return s, faces, refit


def partition_roof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roof faces per building: plane, cells, area and heights of each face."""
    _, faces, refit = _partition(spark, data_dir)
    out = faces.groupBy("bid", "face", "plane_id").agg(
        F.count(F.lit(1)).alias("cells"), F.min("h").alias("h_min"), F.max("h").alias("h_max"),
        F.percentile("h", F.lit(0.5)).alias("h_50p"))
    out = out.join(refit.select("bid", "plane_id", F.degrees(F.acos(F.abs(F.col("n.z")))).alias("slope_deg")),
                   ["bid", "plane_id"], "left")
    return out.withColumn("area", F.col("cells") * cov.RASTER_CELL ** 2).withColumnRenamed("bid", "identificatie")


def extrude_lod22(spark: SparkSession, data_dir: str) -> DataFrame:
    """LoD 2.2 solids: sloped roof faces on their planes, with walls and floor, as rows like those of LoD 1.3."""
    s, faces, refit = _partition(spark, data_dir)
    return so.build_solids(s.buildings, faces, face_planes(faces, refit), ground_heights(s), "2.2").withColumnRenamed(
        "bid", "identificatie")


def plane_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline of every roof face at raster resolution: boundary sides, perimeter and shared sides."""
    _, faces, _ = _partition(spark, data_dir)
    e = rc.outline_edges(faces)
    return e.groupBy("bid", "face", "plane_id").agg(
        F.count(F.lit(1)).alias("sides"), (F.count(F.lit(1)) * cov.RASTER_CELL).alias("perimeter"),
        F.count_if(F.col("other_face").isNotNull()).alias("shared_sides"),
        F.collect_list(F.struct("x0", "y0", "x1", "y1")).alias("segments"),
    ).withColumnRenamed("bid", "identificatie")


def detect_planes_ransac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roof planes by random sampling (cluster epsilon and probability from the parameters)."""
    prm = _params(spark, data_dir)
    pts = roof_points(CropStage(spark, data_dir).settle())
    # farther neighbours take no part in a triple
    pairs = rc.knn(pts, min(max(rc.TRIPLE_RANKS), int(prm.get("plane_detect__k", rc.KNN_K))))
    planes = rc.ransac_planes(
        pts, pairs, epsilon=float(prm.get("plane_detect__ransac_cluster_epsilon", rc.RANSAC_EPSILON)),
        probability=float(prm.get("plane_detect__ransac_probability", rc.RANSAC_PROBABILITY)),
        min_points=int(prm.get("plane_detect__min_points", rc.PLANE_MIN_POINTS)))
    return planes.select(F.col("bid").alias("identificatie"), "source", "round", "inliers",
                         "nx", "ny", "nz", "d", "ox", "oy", "oz", F.degrees(F.acos(F.abs(F.col("nz")))).alias("slope_deg"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge and step lines between neighbouring roof faces, plus the footprint outline edges.

    Where two faces on different planes share raster sides, the line is where their planes meet
    (z1 = z2, solved in coordinates local to the shared sides), clipped to the extent of those sides.
    It is a ridge when both planes slope, a step otherwise.
    """
    s, faces, refit = _partition(spark, data_dir)
    e = rc.outline_edges(faces).filter(F.col("other_face").isNotNull())
    other = faces.select("bid", F.col("face").alias("other_face"), F.col("plane_id").alias("other_plane")).distinct()
    shared = e.join(other, ["bid", "other_face"]).filter(F.col("plane_id") < F.col("other_plane")).select(
        "bid", F.col("plane_id").alias("pa"), F.col("other_plane").alias("pb"),
        ((F.col("x0") + F.col("x1")) / 2).alias("mx"), ((F.col("y0") + F.col("y1")) / 2).alias("my"))
    cen = shared.groupBy("bid", "pa", "pb").agg(F.avg("mx").alias("sx"), F.avg("my").alias("sy"),
                                               F.count(F.lit(1)).alias("sides"))
    pl = refit.select("bid", "plane_id", F.col("n.x").alias("nx"), F.col("n.y").alias("ny"), F.col("n.z").alias("nz"),
                      "mx", "my", "mz")
    a = pl.select(*[F.col(c).alias(f"a_{c}") for c in pl.columns])
    b = pl.select(*[F.col(c).alias(f"b_{c}") for c in pl.columns])
    j = cen.join(a, (F.col("bid") == F.col("a_bid")) & (F.col("pa") == F.col("a_plane_id"))).join(
        b, (F.col("bid") == F.col("b_bid")) & (F.col("pb") == F.col("b_plane_id")))
    for p in ("a", "b"):
        j = j.withColumn(f"{p}_A", -F.col(f"{p}_nx") / F.col(f"{p}_nz")).withColumn(f"{p}_B", -F.col(f"{p}_ny") / F.col(f"{p}_nz"))
        j = j.withColumn(f"{p}_Z", F.col(f"{p}_mz") + F.col(f"{p}_A") * (F.col("sx") - F.col(f"{p}_mx"))
                         + F.col(f"{p}_B") * (F.col("sy") - F.col(f"{p}_my")))
    j = j.withColumn("la", F.col("a_A") - F.col("b_A")).withColumn("lb", F.col("a_B") - F.col("b_B")).withColumn(
        "lc", F.col("b_Z") - F.col("a_Z")).withColumn("l2", F.col("la") ** 2 + F.col("lb") ** 2).filter(F.col("l2") > 1e-6)
    j = j.withColumn("u0", F.col("lc") * F.col("la") / F.col("l2")).withColumn("v0", F.col("lc") * F.col("lb") / F.col("l2"))
    j = j.withColumn("tx", -F.col("lb") / F.sqrt("l2")).withColumn("ty", F.col("la") / F.sqrt("l2"))
    pr = shared.join(j.select("bid", "pa", "pb", "sx", "sy", "u0", "v0", "tx", "ty",
                              F.least(F.abs("a_nz"), F.abs("b_nz")).alias("minz")), ["bid", "pa", "pb"])
    pr = pr.withColumn("s", (F.col("mx") - F.col("sx") - F.col("u0")) * F.col("tx")
                       + (F.col("my") - F.col("sy") - F.col("v0")) * F.col("ty"))
    seg = pr.groupBy("bid", "pa", "pb", "sx", "sy", "u0", "v0", "tx", "ty", "minz").agg(
        F.min("s").alias("s0"), F.max("s").alias("s1"))
    ridges = seg.select(
        "bid",
        F.when(F.col("minz") < math.cos(math.radians(5)), "ridge").otherwise("step").alias("kind"),
        (F.col("sx") + F.col("u0") + F.col("s0") * F.col("tx")).alias("x0"),
        (F.col("sy") + F.col("v0") + F.col("s0") * F.col("ty")).alias("y0"),
        (F.col("sx") + F.col("u0") + F.col("s1") * F.col("tx")).alias("x1"),
        (F.col("sy") + F.col("v0") + F.col("s1") * F.col("ty")).alias("y1"))
    outline = s.buildings.select("bid", F.explode("edges").alias("e")).select(
        "bid", F.lit("outline").alias("kind"), F.col("e.ax").alias("x0"), F.col("e.ay").alias("y0"),
        F.col("e.bx").alias("x1"), F.col("e.by").alias("y1"))
    lines = ridges.unionByName(outline)
    return lines.withColumn("length", F.sqrt((F.col("x1") - F.col("x0")) ** 2 + (F.col("y1") - F.col("y0")) ** 2))


def detect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roof lines per building: ridges and steps where roof faces meet, and the outline edges."""
    return _lines(spark, data_dir).filter(F.col("length") > 0).withColumnRenamed("bid", "identificatie")


def image_rooflines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra roof lines from true-ortho images, for buildings whose chosen survey comes from image matching."""
    s = CropStage(spark, data_dir)
    matched = s.choice.filter(F.col("source") == cov.DIM_SOURCE).select("bid")
    bld = s.buildings.join(matched, "bid", "left_semi").select("bid", "edges").checkpoint()
    return il.image_lines(bld, tb.read_ortho_pixels(spark, data_dir)).withColumnRenamed("bid", "identificatie")


def regularize_lines(spark: SparkSession, data_dir: str, angle_deg: float = 5.0) -> DataFrame:
    """Roof lines with nearly parallel ones merged and extended, by the parameters' distance and extension."""
    prm = _params(spark, data_dir)
    merged = merge_lines(_lines(spark, data_dir).filter(F.col("length") > 0), float(prm.get("thres_reg_line_dist", 0.6)),
                         float(prm.get("thres_reg_line_ext", 3.0)), angle_deg)
    return merged.withColumnRenamed("bid", "identificatie")


def merge_lines(lines: DataFrame, dist: float, ext: float, angle_deg: float = 5.0) -> DataFrame:
    """Merge a building's lines (bid, kind, x0, y0, x1, y1, length) within ``angle_deg`` and ``dist`` of each other.

    Lines are bucketed by direction and by offset from the building centre; pairs are only compared
    across neighbouring buckets. At 180 degrees directions start again, with offsets of the other sign.
    Connected lines merge into one that spans them all along their mean direction, longer by ``ext`` at both ends.
    """
    from lodforge.operators import graph as gr

    ln = lines.withColumn("lid", F.monotonically_increasing_id()).checkpoint()
    c = ln.groupBy("bid").agg(F.avg((F.col("x0") + F.col("x1")) / 2).alias("cx"), F.avg((F.col("y0") + F.col("y1")) / 2).alias("cy"))
    ln = ln.join(c, "bid").withColumn("ang", F.pmod(F.degrees(F.atan2(F.col("y1") - F.col("y0"), F.col("x1") - F.col("x0"))), F.lit(180.0)))
    ln = ln.withColumn("off", -F.sin(F.radians("ang")) * ((F.col("x0") + F.col("x1")) / 2 - F.col("cx"))
                       + F.cos(F.radians("ang")) * ((F.col("y0") + F.col("y1")) / 2 - F.col("cy")))
    ln = ln.withColumn("ab", F.floor(F.col("ang") / angle_deg)).withColumn("ob", F.floor(F.col("off") / dist))
    turns = int(180 // angle_deg)
    probe = ln.select("bid", "lid", "ang", "off", F.explode(F.sequence(F.col("ab") - 1, F.col("ab") + 1)).alias("jb"))
    probe = probe.withColumn("off", F.when(F.col("jb").between(0, turns - 1), F.col("off")).otherwise(-F.col("off"))).withColumn(
        "jb", F.pmod(F.col("jb"), F.lit(turns))).withColumn(
        "jo", F.explode(F.sequence(F.floor(F.col("off") / dist) - 1, F.floor(F.col("off") / dist) + 1)))
    tgt = ln.select("bid", F.col("lid").alias("other"), F.col("ang").alias("ang2"), F.col("off").alias("off2"),
                    F.col("ab").alias("jb"), F.col("ob").alias("jo"))
    pairs = probe.join(tgt, ["bid", "jb", "jo"]).filter(F.col("lid") != F.col("other"))
    dang = F.abs(F.col("ang") - F.col("ang2"))
    pairs = pairs.filter((F.least(dang, 180 - dang) <= angle_deg) & (F.abs(F.col("off") - F.col("off2")) <= dist))
    comp = gr.connected_components(ln.select(F.col("lid").alias("v")), pairs.select(F.col("lid").alias("a"), F.col("other").alias("b")))
    m = ln.join(comp.withColumnRenamed("v", "lid"), "lid")
    # Doubled angles let directions around 0 and 180 degrees have a mean.
    g = m.groupBy("bid", "label").agg(
        (F.atan2(F.sum(F.sin(F.radians(2 * F.col("ang"))) * F.col("length")), F.sum(F.cos(F.radians(2 * F.col("ang"))) * F.col("length"))) / 2).alias("mean"),
        F.avg((F.col("x0") + F.col("x1")) / 2).alias("px"), F.avg((F.col("y0") + F.col("y1")) / 2).alias("py"),
        F.count(F.lit(1)).alias("members"), F.first("kind").alias("kind"),
        F.collect_list(F.struct("x0", "y0", "x1", "y1")).alias("segs"))
    g = g.withColumn("dx", F.cos("mean")).withColumn("dy", F.sin("mean"))
    proj = "flatten(transform(segs, s -> array((s.x0 - px) * dx + (s.y0 - py) * dy, (s.x1 - px) * dx + (s.y1 - py) * dy)))"
    g = g.withColumn("t0", F.expr(f"array_min({proj})") - ext).withColumn("t1", F.expr(f"array_max({proj})") + ext)
    return g.select(
        "bid", "kind", "members",
        (F.col("px") + F.col("t0") * F.col("dx")).alias("x0"), (F.col("py") + F.col("t0") * F.col("dy")).alias("y0"),
        (F.col("px") + F.col("t1") * F.col("dx")).alias("x1"), (F.col("py") + F.col("t1") * F.col("dy")).alias("y1"),
        (F.col("t1") - F.col("t0")).alias("length"))
