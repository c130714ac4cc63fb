"""Taking in raw survey files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodforge.session import new_work_dir
from lodforge.sources import las


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """All points of the delivered LAS files, written partitioned by survey; unusable files are set aside."""
    files = spark.read.parquet(f"{data_dir}/las_files.parquet")
    las.unusable_las(files).write.parquet(new_work_dir(spark, "unusable_point_files"))
    out = new_work_dir(spark, "survey_points")
    points = las.read_las(files)
    points.write.partitionBy("source").parquet(out)
    return spark.read.schema(points.schema).parquet(out).select(points.columns)
