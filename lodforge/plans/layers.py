"""GIS layers and 3D tile trees: the building layer, roof-part layers, solid layers and their export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodforge.functions import projection as pj
from lodforge.operators import city as ct
from lodforge.operators import coverage as cov
from lodforge.operators import fit
from lodforge.operators import footprints as fp
from lodforge.operators import tiles as tl
from lodforge.operators import trees as tr
from lodforge.operators.mesh import with_triangles
from lodforge.plans import reconstruction as prc
from lodforge.plans.city import CityModel
from lodforge.plans.coverage import CropStage
from lodforge.session import new_work_dir
from lodforge.sinks.gltf import tile_contents
from lodforge.sources import tables as tb

LODS = ["1.2", "1.3", "2.2"]
# registry columns of the building layer; those missing from the footprint table come from its
# open attributes, else stay null
REGISTRY = [
    "identificatie", "oorspronkelijkbouwjaar", "status", "geconstateerd", "documentdatum", "documentnummer",
    "voorkomenidentificatie", "begingeldigheid", "eindgeldigheid", "eindregistratie", "tijdstipregistratie",
    "tijdstipregistratielv", "tijdstipeindregistratielv", "tijdstipinactief", "tijdstipinactieflv", "tijdstipnietbaglv",
]


def _suffix(name: str) -> str:
    return name.lower().replace(" ", "_")


def _lod_suffix(lod: str) -> str:
    return lod.replace(".", "")


def outline_wkt(rings: str = "rings") -> F.Column:
    """POLYGON text of cleaned 2D rings, each closed."""
    v = "concat_ws(' ', CAST(CAST(p.x AS DECIMAL(24,3)) AS STRING), CAST(CAST(p.y AS DECIMAL(24,3)) AS STRING))"
    ring = f"concat('(', array_join(transform(concat(r, slice(r, 1, 1)), p -> {v}), ','), ')')"
    return F.expr(f"concat('POLYGON(', array_join(transform({rings}, r -> {ring}), ','), ')')")


def model_measures(model: CityModel, stage: CropStage) -> DataFrame:
    """Per building and lod: volume, validity codes and RMSE of its modelled parts."""
    fm = model.face_measures
    parts = model.objects.filter(F.col("type") == "BuildingPart").select("feature_id", "object_id", "parent_id")
    vol = ct.solid_volume(fm).join(parts, ["feature_id", "object_id"]).groupBy("parent_id", "lod").agg(
        F.sum("volume").alias("volume"))
    val = ct.validate_solids(fm).join(parts, ["feature_id", "object_id"]).groupBy("parent_id", "lod").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("errors")))).alias("errors"))
    faces = fit.roof_faces(model.objects, fm)
    rmse = fit.model_rmse(faces, stage.crops, stage.choice).withColumnRenamed("bid", "parent_id")
    m = vol.join(val, ["parent_id", "lod"], "full_outer").join(rmse.select("parent_id", "lod", "rmse"),
                                                               ["parent_id", "lod"], "full_outer")
    return m.withColumnRenamed("parent_id", "bid").filter(F.col("lod").isin(LODS))


def layer_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The building layer: one row per building with its outline, registry columns and measures of its latest model."""
    return building_layer(CropStage(spark, data_dir).settle(), CityModel.from_dir(spark, data_dir))


def building_layer(s: CropStage, m: CityModel) -> DataFrame:
    """The building layer of one crop stage and one city model.

    A building is incomplete if its chosen survey gives no block. The measures are written one by one before they are
    joined: a single plan of all of them would fill the memory of the program that plans it.
    """
    names = s.names
    b = fp.buildings(s.footprints, registry=True)
    fraction = s.fraction.select("bid", "source", "fraction")
    dens = cov.point_density(b, s.metrics, names)
    rad = cov.nodata_radius(cov.outline_distance(s.cells, s.buildings), s.raster, names)
    per_src = dens.join(fraction.hint("merge"), ["bid", "source"], "left").join(rad.hint("merge"), ["bid", "source"], "left")
    wide_src = per_src.groupBy("bid").pivot("source", names).agg(
        F.first("fraction").alias("nodata_fractie"), F.first("radius").alias("nodata_radius"),
        F.first("density").alias("puntdichtheid")).checkpoint()
    for n in names:
        for k in ("nodata_fractie", "nodata_radius", "puntdichtheid"):
            wide_src = wide_src.withColumnRenamed(f"{n}_{k}", f"b3_{k}_{_suffix(n)}")
    lidar = s.lidar_sources
    wide_ch = s.change.groupBy("bid").pivot("lidar_source", lidar).agg(F.first("changed")).checkpoint()
    for n in lidar:
        wide_ch = wide_ch.withColumnRenamed(n, f"b3_mutatie_dim_{_suffix(n)}")
    mm = model_measures(m, s)
    wide_m = mm.groupBy("bid").pivot("lod", LODS).agg(
        F.first("volume").alias("volume"), F.first(F.to_json("errors")).alias("val3dity"), F.first("rmse").alias("rmse")).checkpoint()
    for lod in LODS:
        for k in ("volume", "val3dity", "rmse"):
            wide_m = wide_m.withColumnRenamed(f"{lod}_{k}", f"b3_{k}_lod{_lod_suffix(lod)}")
    roof = ct.classify_roof(m.objects, m.face_measures).select(
        F.col("identificatie").alias("bid"), F.col("roof_type").alias("b3_dak_type")).checkpoint()
    built = cov.extrude_lod12(s.buildings, s.choice, s.metrics).select("bid", F.lit(False).alias("missing"))
    recon = s.buildings.select("bid").join(built, "bid", "left").select(
        "bid", F.coalesce("missing", F.lit(True)).alias("b3_reconstructie_onvolledig"))
    ch = s.choice.select("bid", F.col("source").alias("b3_pw_bron"), F.col("year").alias("b3_pw_datum"),
                         F.col("reason").alias("b3_pw_selectie_reden"))
    g = s.metrics.join(s.choice.select("bid", "source"), ["bid", "source"]).select(
        "bid", F.col("h_ground").alias("b3_h_maaiveld"))
    reg = []
    for c in REGISTRY:
        if c == "identificatie":
            reg.append(F.col("bid").alias("identificatie"))
        elif c == "oorspronkelijkbouwjaar":
            reg.append(F.col("year_built").alias(c))
        elif c in b.columns:
            reg.append(F.col(c))
        else:
            reg.append(F.col("attributes").getItem(c).alias(c))
    base = b.select(*reg, F.col("low_lod").alias("b3_kas_warenhuis"), outline_wkt().alias("wkt"), "bid")
    for measures in (ch, g, wide_src, wide_ch, wide_m, roof, recon):
        base = base.join(measures.hint("merge"), "bid", "left")
    return base.drop("bid")


def roof_part_rows(r: prc.Reconstruction) -> DataFrame:
    """Roof parts per level of detail with three ids, four heights over the 0.5 m raster and their outline."""
    rank = F.dense_rank().over(Window.partitionBy("bid", "lod").orderBy("face")) - 1
    return r.roof_parts().select(F.col("bid").alias("identificatie"), F.lit(0).alias("b3_pand_deel_id"), "lod", rank.alias("b3_dd_id"),
                                 *[F.col(h).alias(f"b3_{h}") for h in ("h_min", "h_50p", "h_70p", "h_max")], "wkt")


def layer_roof_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2D roof-part layers (LoD 1.2, 1.3 and 2.2) as one table keyed by building, lod and part."""
    return roof_part_rows(prc.Reconstruction(spark, data_dir))


def export_gis_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the building layer, three roof-part layers and three solid layers, partitioned by tile."""
    return write_gis_layers(prc.Reconstruction(spark, data_dir), CityModel.from_dir(spark, data_dir))


def write_gis_layers(r: prc.Reconstruction, m: CityModel) -> DataFrame:
    """Write the seven layers of a reconstruction and a city model; returns the rows per layer."""
    spark = r.spark
    b = fp.assign_tiles(r.stage.buildings).select(F.col("bid").alias("identificatie"), "tile_x", "tile_y")
    out = new_work_dir(spark, "gis_layers")
    layers = {"pand": building_layer(r.stage, m)}
    parts, solids = roof_part_rows(r).checkpoint(), ct.layer_solids(m.objects).checkpoint()
    for lod in LODS:
        layers[f"lod{_lod_suffix(lod)}_2d"] = parts.filter(F.col("lod") == lod)
        layers[f"lod{_lod_suffix(lod)}_3d"] = solids.filter(F.col("lod") == lod)
    counts = None
    for name, df in layers.items():
        df.join(b, "identificatie", "left").repartition("tile_x", "tile_y").write.partitionBy("tile_x", "tile_y").parquet(f"{out}/{name}")
        rows = spark.read.parquet(f"{out}/{name}").agg(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("rows"))
        counts = rows if counts is None else counts.unionByName(rows)
    return counts


def building_meshes(m: CityModel, attributes: tuple[str, ...]) -> DataFrame:
    """Triangles of each building's latest LoD 2.2 solids: one row per face, with display colour and chosen attributes."""
    solids = m.face_measures.filter((F.col("type") == "BuildingPart") & (F.col("gtype") == "Solid") & F.expr("try_cast(lod AS DOUBLE) = 2.2"))
    faces = with_triangles(solids, ["feature_id", "object_id", "gidx", "label"]).filter(F.size("corner_numbers") > 0)
    last = faces.groupBy("object_id").agg(F.max("gidx").alias("gidx"))
    colour = F.when(F.col("label") == ct.ROOF, ct.ROOF_COLOR).when(F.col("label") == ct.GROUND, ct.FLOOR_COLOR).otherwise(ct.WALL_COLOR)
    chosen = m.objects.filter(F.col("type") == "Building").groupBy("feature_id").agg(F.first("attributes").alias("attributes")).select(
        "feature_id", F.to_json(F.struct(*[F.get_json_object("attributes", f"$.{a}").alias(a) for a in attributes])).alias("properties"))
    return faces.join(last, ["object_id", "gidx"]).join(chosen, "feature_id", "left").select(
        F.col("feature_id").alias("id"), "properties", colour.alias("colour"), "corners", "corner_numbers")


def mesh_bounds(faces: DataFrame) -> DataFrame:
    """Bounds and triangle count per building."""
    ends = [(f"{e}_{a}", F.expr(f"array_{e}(transform(corners, c -> c[{i}]))")) for i, a in enumerate("xyz") for e in ("min", "max")]
    return faces.select("id", (F.size("corner_numbers") / 3).cast("long").alias("triangles"), *[c.alias(n) for n, c in ends]).groupBy("id").agg(
        F.sum("triangles").alias("triangles"), *[(F.min if n.startswith("min") else F.max)(n).alias(n) for n, _ in ends])


def building_tiles(m: CityModel, attributes: tuple[str, ...] = ("identificatie", "oorspronkelijkbouwjaar"), outlines: bool = False) -> DataFrame:
    """A quadtree of tiles over the latest models; tiles with buildings hold their meshes as glTF bytes in ``content``.

    Places in a tile's mesh count from ``origin``: the middle of its bounds, at their lowest height.
    """
    faces = building_meshes(m, attributes).checkpoint()
    origin = F.array((F.col("min_x") + F.col("max_x")) / 2, (F.col("min_y") + F.col("max_y")) / 2, F.col("min_z"))
    tiles = tl.quadtree(mesh_bounds(faces)).withColumn("origin", origin).checkpoint()
    of = tiles.filter("features > 0").select(*tl.TILE, "origin", F.explode("items").alias("i")).select(*tl.TILE, "origin", "i.id")
    return tiles.join(tile_contents(faces.join(of, "id"), tl.TILE, outlines), tl.TILE, "left")


def export_3d_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quadtree of 3D tiles over the latest buildings: bounds, counts, geometric error and meshes per tile."""
    return building_tiles(CityModel.from_dir(spark, data_dir))


def tileset_json(tiles: DataFrame) -> DataFrame:
    """``tileset``: each tile as a tileset of its own, which names its mesh and the tilesets of its parts.

    ``tiles`` has bounds in degrees and metres, and ``transform``. No document holds more than one tile and its parts.
    """
    region = F.array(*[F.radians(c) for c in ("west", "south", "east", "north")], "min_z", "max_z")
    name = F.concat_ws("/", *[F.col(c).cast("string") for c in tl.TILE])
    described = tiles.withColumn("volume", F.struct(region.alias("region"))).withColumn("name", name)
    part = F.struct(F.col("volume").alias("boundingVolume"), F.col("geometric_error").alias("geometricError"),
                    F.struct(F.concat(F.lit("/"), "name", F.lit(".json")).alias("uri")).alias("content"))
    parts = described.filter("level > 0").groupBy((F.col("level") - 1).alias("level"), F.col("parent_tx").alias("tx"), F.col("parent_ty").alias("ty")).agg(
        F.sort_array(F.collect_list(F.struct("name", part.alias("part")))).alias("parts"))
    own = F.when(F.col("features") > 0, F.struct(F.concat(F.lit("/"), "name", F.lit(".glb")).alias("uri")))
    root = F.struct(F.col("volume").alias("boundingVolume"), F.col("geometric_error").alias("geometricError"), F.lit("ADD").alias("refine"),
                    F.when(F.col("features") > 0, F.col("transform")).alias("transform"), own.alias("content"), F.col("parts.part").alias("children"))
    document = F.to_json(F.struct(F.struct(F.lit("1.1").alias("version")).alias("asset"), F.col("geometric_error").alias("geometricError"), root.alias("root")))
    return described.join(parts, tl.TILE, "left").withColumn("tileset", document).drop("volume", "name", "parts")


def publish_3d_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3D tiles on the globe: bounds in longitude and latitude, the place of each mesh and a tileset document per tile.

    The tiles are written, meshes included, as a table under the work folder; the returned rows are read back from it.
    Heights count as heights above the ellipsoid.
    """
    t = export_3d_tiles(spark, data_dir)
    # The axes of the two systems are turned against each other, so every corner can be the outermost.
    corners = [(x, y) for x in ("min_x", "max_x") for y in ("min_y", "max_y")]
    for n, (x, y) in enumerate(corners):
        t = pj.with_lonlat(t, x, y, f"_lon{n}", f"_lat{n}")
    lons, lats = [f"_lon{n}" for n in range(4)], [f"_lat{n}" for n in range(4)]
    t = t.withColumns({"west": F.least(*lons), "south": F.least(*lats), "east": F.greatest(*lons),
                       "north": F.greatest(*lats)}).drop(*lons, *lats)
    tileset_json(pj.with_globe_transform(t, "origin")).write.parquet(out := new_work_dir(spark, "tiles"))
    return spark.read.parquet(out)


def export_instance_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quadtree of tree instances: per tile its bounds and instance count; leaves list the instances.

    Trees stand on the ground height of the register, else of nearby survey points; without either it is null.
    """
    register = tb.read_tree_instances(spark, data_dir)
    ground = tr.tree_ground_fill(register, tb.read_points_table(spark, data_dir)).select("tree_id", "z_filled", "height_ok")
    height = F.when(F.col("height_ok"), F.col("height_m")).otherwise(F.lit(0.0))
    trees = register.join(ground, "tree_id").select(
        F.col("tree_id").cast("string").alias("id"), F.col("x").alias("min_x"), F.col("x").alias("max_x"),
        F.col("y").alias("min_y"), F.col("y").alias("max_y"), F.col("z_filled").alias("min_z"),
        (F.col("z_filled") + height).alias("max_z"), F.lit(1).alias("triangles"), "model")
    return tl.quadtree(trees, weight="triangles", payload=["model"])


def write_geopackage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One GeoPackage file per tile with the building footprints; stored as one row per tile."""
    from lodforge.sinks import geopackage as gp

    b = fp.assign_tiles(fp.buildings(tb.read_footprints_table(spark, data_dir)))
    out = new_work_dir(spark, "geopackages")
    gp.tile_geopackages(b).write.mode("overwrite").partitionBy("tile_x", "tile_y").parquet(out)
    return spark.read.parquet(out).select("tile_x", "tile_y", "features", F.length("gpkg").alias("bytes"))
