"""Comparison of each building's models between its latest two reconstruction runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodforge.operators import city as ct
from lodforge.sources import cityjson as cj


def latest_two_runs(lines: DataFrame) -> DataFrame:
    """The newest readable feature of each id in its latest two runs, with ``age`` 1 (new) or 2 (old).

    Ids with a single run are left out; runs whose lines are equally late are ordered by run_id.
    """
    p = cj.parse_features(lines).filter("valid").select(F.col("f.id").alias("feature_id"), "run_id", "written_at", "file_name", "line", "f")
    newest = p.groupBy("feature_id", "run_id").agg(
        F.max_by(F.struct("written_at", "f"), F.struct("written_at", "file_name", "line")).alias("w")).select(
        "feature_id", "run_id", "w.*")
    per_id = Window.partitionBy("feature_id")
    ranked = newest.withColumn("runs", F.count(F.lit(1)).over(per_id)).withColumn(
        "age", F.row_number().over(per_id.orderBy(F.desc("written_at"), F.desc("run_id"))))
    return ranked.filter("runs > 1 AND age <= 2").drop("runs").join(cj.headers(lines), "run_id", "left")


def compare_model_runs(lines: DataFrame) -> DataFrame:
    """Volume and validity per id and level of detail in its latest run and the run before."""
    features = latest_two_runs(lines).checkpoint()
    objects = cj.city_objects(features)
    solids = objects.select("feature_id", "run_id", F.explode("geoms").alias("g")).filter(
        (F.col("g.type") == "Solid") & F.col("g.lod").isNotNull()).select("feature_id", "run_id", F.col("g.lod").alias("lod")).distinct()
    measured = ct.face_measures(cj.faces(ct.with_origin(objects)))
    per_run = ["feature_id", "run_id", "lod"]
    volume = ct.solid_volume(measured).groupBy(*per_run).agg(F.sum("volume").alias("volume"))
    valid = ct.validate_solids(measured).groupBy(*per_run).agg(F.min("valid").alias("valid"))
    ages = features.select("feature_id", "run_id", "age")
    runs = ages.groupBy("feature_id").agg(F.max_by("run_id", "age").alias("old_run"), F.min_by("run_id", "age").alias("new_run"))
    both = solids.join(volume, per_run, "left").join(valid, per_run, "left").join(ages, ["feature_id", "run_id"])
    pick = [F.max(F.when(F.col("age") == age, F.col(c))).alias(f"{name}_{c}")
            for c in ("volume", "valid") for name, age in (("old", 2), ("new", 1))]
    out = both.groupBy("feature_id", "lod").agg(*pick).join(runs, "feature_id")
    change = F.when(F.col("old_volume") != 0, F.col("new_volume") / F.col("old_volume") - 1)
    return out.select(F.col("feature_id").alias("identificatie"), "lod", "old_run", "new_run", "old_volume", "new_volume",
                      change.alias("change"), "old_valid", "new_valid")
