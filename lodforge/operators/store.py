"""The feature store: one current CityJSON feature line per building, merged from all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodforge.operators import city as ct
from lodforge.sources import cityjson as cj

STORE_COLUMNS = ["id", "run_id", "written_at", "line", "runs"]


def line_report(lines: DataFrame) -> DataFrame:
    """Per distinct (run, file) other than the header: validity, id, sizes and whether the run has a header."""
    p = cj.parse_features(lines).dropDuplicates(["run_id", "file_name"])
    h = cj.headers(lines).select("run_id", F.lit(True).alias("has_header"))
    return p.join(h, "run_id", "left").select(
        "run_id", "file_name", "valid",
        F.when(F.col("valid"), F.col("f.id")).alias("id"),
        F.when(F.col("valid"), F.size("f.CityObjects")).cast("int").alias("object_count"),
        F.when(F.col("valid"), F.size("f.vertices")).cast("int").alias("vertex_count"),
        F.coalesce("has_header", F.lit(False)).alias("has_header"),
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Feature lines that are not valid JSON of type CityJSONFeature (the quarantine)."""
    return cj.parse_features(lines).filter(~F.col("valid")).select("run_id", "file_name", "written_at", "line")


def as_store_rows(lines: DataFrame) -> DataFrame:
    """Valid feature lines in store form: one candidate per line, with its run as the run set."""
    p = cj.parse_features(lines).filter("valid")
    return p.select(F.col("f.id").alias("id"), "run_id", "written_at", "line", F.array("run_id").alias("runs"))


def merge_store(store: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge feature lines into the store by id: the greatest ``written_at`` wins; runs accumulate.

    Ties on ``written_at`` go to the greater (run, line), so the result does not depend on the order
    in which lines arrive, and merging the same lines again changes nothing.
    """
    new = as_store_rows(lines)
    both = new if store is None else store.select(*STORE_COLUMNS).unionByName(new)
    return both.groupBy("id").agg(
        F.max_by(F.struct("run_id", "written_at", "line"), F.struct("written_at", "run_id", "line")).alias("w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("runs"),
    ).select("id", "w.run_id", "w.written_at", "w.line", "runs")


def store_view(store: DataFrame) -> DataFrame:
    return store.select("id", "run_id", "written_at", F.size("runs").cast("int").alias("versions"), "line")


def run_quality(lines: DataFrame) -> DataFrame:
    """Per run: lines, unreadable lines, features, invalid and open LoD 2.2 solids, mean LoD 2.2 volume."""
    p = cj.parse_features(lines).dropDuplicates(["run_id", "file_name"])
    base = p.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).alias("unreadable"),
        F.countDistinct(F.when(F.col("valid"), F.col("f.id"))).alias("features"),
    )
    feats = p.filter("valid").select(
        F.col("f.id").alias("feature_id"), "run_id", "written_at", "file_name", "line", "f"
    ).join(cj.headers(lines), "run_id", "left")
    fm = ct.face_measures(cj.faces(ct.with_origin(cj.city_objects(feats))))
    lod22 = F.expr("try_cast(lod AS DOUBLE) = 2.2")
    errs = ct.validate_solids(fm).filter(lod22)
    per_feature = errs.groupBy("run_id", "feature_id").agg(
        F.max(F.size("errors") > 0).alias("invalid"),
        F.max(F.array_contains("errors", 302)).alias("open"),
    ).groupBy("run_id").agg(F.count_if("invalid").alias("invalid_lod22"), F.count_if("open").alias("open_lod22"))
    vols = ct.solid_volume(fm).filter(lod22).groupBy("run_id").agg(F.avg("volume").alias("mean_volume_lod22"))
    return base.join(per_feature, "run_id", "left").join(vols, "run_id", "left").select(
        "run_id", "lines", "unreadable", "features",
        F.coalesce("invalid_lod22", F.lit(0)).cast("long").alias("invalid_lod22"),
        F.coalesce("open_lod22", F.lit(0)).cast("long").alias("open_lod22"),
        "mean_volume_lod22",
    )


def remaining_work(bld: DataFrame, lines: DataFrame) -> DataFrame:
    """Current buildings without a valid feature line at ``features/<id>.city.jsonl`` whose id matches."""
    p = cj.parse_features(lines).filter("valid")
    done = p.filter(F.col("file_name") == F.concat(F.lit("features/"), F.col("f.id"), F.lit(".city.jsonl"))).select(
        F.col("f.id").alias("bid"))
    return bld.select("bid").join(done, "bid", "left_anti").select(F.col("bid").alias("identificatie"))
