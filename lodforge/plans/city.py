"""Jobs over the CityJSON features written by reconstruction runs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodforge.operators import city as ct
from lodforge.sources import cityjson as cj
from lodforge.sources import tables as tb


class CityModel:
    """Latest features of a ``city_features``-shaped table and the tables derived from them."""

    def __init__(self, lines: DataFrame | None, features: DataFrame | None = None):
        self.lines = lines
        if features is not None:
            self.features = features

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "CityModel":
        return cls(tb.read_city_features_table(spark, data_dir))

    @cached_property
    def features(self) -> DataFrame:
        return cj.latest_features(self.lines)

    @cached_property
    def objects(self) -> DataFrame:
        return cj.city_objects(self.features)

    @cached_property
    def faces(self) -> DataFrame:
        return cj.faces(ct.with_origin(self.objects))

    @cached_property
    def face_measures(self) -> DataFrame:
        return ct.face_measures(self.faces)


def import_city_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city object of the latest features, with type, parent, attributes and geometry summary."""
    o = CityModel.from_dir(spark, data_dir).objects
    idx = "flatten(flatten(flatten(flatten(transform(geoms, g -> coalesce(g.shells, array()))))))"
    return o.select(
        "object_id", "feature_id", "type", "parent_id", "attributes",
        F.size("geoms").cast("int").alias("geometry_count"),
        F.expr("transform(geoms, g -> g.lod)").alias("lods"),
        F.expr(f"size({idx})").cast("long").alias("vertex_count"),
        F.expr(f"exists({idx}, i -> i < 0 OR i >= size(vertices))").alias("bad"),
    )


def footprint_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground outline of every building as POLYGONZ text."""
    return ct.footprint_polygon(CityModel.from_dir(spark, data_dir).objects)


def part_multipolygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solid of every building part as MULTIPOLYGONZ text, one polygon per face."""
    return ct.part_multipolygon(CityModel.from_dir(spark, data_dir).objects)


def semantic_surfaces(spark: SparkSession, data_dir: str, labels=(ct.ROOF,)) -> DataFrame:
    """Roof faces (or other labels) of every building part as MULTIPOLYGONZ text."""
    return ct.semantic_surfaces(CityModel.from_dir(spark, data_dir).objects, labels)


def building_surface_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor, roof and wall rows per building part with the part's attributes."""
    rows = ct.building_surface_table(CityModel.from_dir(spark, data_dir).objects)
    return rows.select("ogc_fid", "id", "buildingpart", "face_count", "json_attributes", "wkt")


def update_object_geometry(spark: SparkSession, data_dir: str, mode: str = "solid") -> DataFrame:
    """One display geometry per object."""
    return ct.update_object_geometry(CityModel.from_dir(spark, data_dir).objects, mode)


def attach_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building parts with their parent's id and year."""
    return ct.attach_attributes(CityModel.from_dir(spark, data_dir).objects)


def select_lod(spark: SparkSession, data_dir: str, lod: str = "best") -> DataFrame:
    """One level of detail per building part (the highest by default)."""
    return ct.select_lod(CityModel.from_dir(spark, data_dir).objects, lod)


def filter_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings with a string id and an integer year."""
    return ct.filter_objects(CityModel.from_dir(spark, data_dir).objects)


def layer_solids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three 3D solid layers as one table keyed by part and lod."""
    return ct.layer_solids(CityModel.from_dir(spark, data_dir).objects)


def triangulate_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faces, triangles and area per object and level of detail."""
    return ct.triangulate_surfaces(CityModel.from_dir(spark, data_dir).face_measures)


def solid_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enclosed volume per object and level of detail."""
    return ct.solid_volume(CityModel.from_dir(spark, data_dir).face_measures).select("object_id", "lod", "volume")


def validate_solids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity codes per object and level of detail."""
    return ct.validate_solids(CityModel.from_dir(spark, data_dir).face_measures).select(
        "object_id", "lod", "errors", "valid")


def classify_roof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roof type per building from its LoD 2.2 roof faces."""
    m = CityModel.from_dir(spark, data_dir)
    return ct.classify_roof(m.objects, m.face_measures)


def roof_height_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roof height summary per object and level of detail over a 0.5 m raster."""
    return ct.roof_height_stats(CityModel.from_dir(spark, data_dir).face_measures)


def apply_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display style and per-triangle colours of the LoD 2.2 solids."""
    return ct.apply_style(CityModel.from_dir(spark, data_dir).face_measures)


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertical RMSE of each building's chosen-survey roof points against its roof faces, per lod."""
    from lodforge.operators import fit
    from lodforge.plans.coverage import CropStage

    m = CityModel.from_dir(spark, data_dir)
    s = CropStage(spark, data_dir)
    faces = fit.roof_faces(m.objects, m.face_measures).join(s.buildings.select("bid"), "bid")
    return fit.model_rmse(faces, s.crops, s.choice).withColumnRenamed("bid", "identificatie")
