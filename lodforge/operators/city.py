"""Operators over city objects: WKT, display rows, attributes, LoD choice and geometric measures.

Objects come from :func:`lodforge.sources.cityjson.city_objects`; per-face work uses
:func:`lodforge.sources.cityjson.faces`. Everything stays inside one object's row (higher-order
functions over its own small arrays) or is a plain aggregation keyed by object, so nothing here pairs
objects with each other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodforge.operators.mesh import with_triangles
from lodforge.sources import cityjson as cj

ROOF, GROUND, WALL, INNER_WALL = 1, 0, 2, 3
SURFACE_CLASSES = [("floor", [GROUND]), ("roof", [ROOF]), ("wall", [WALL, INNER_WALL])]
SLOPE_DEG = 5.0
FLAT_TOL = 0.01
PLANARITY_TOL = 0.01
ROOF_CELL = 0.5
# A geometry is identified within the run and feature that wrote it.
GEOM_KEY = ["run_id", "feature_id", "object_id", "gidx", "lod"]

# Display colours of the styled LoD 2.2 layer: walls, roofs, floors.
WALL_COLOR, ROOF_COLOR, FLOOR_COLOR = "#EEC900", "#FF0000", "#008000"
NO_METALLIC_ROUGHNESS = "#000000"


def fmt_sql(e: str) -> str:
    """A number in metres with at most 3 decimals, trailing zeros and point dropped."""
    return f"regexp_replace(regexp_replace(CAST(CAST({e} AS DECIMAL(24,3)) AS STRING), '0+$', ''), '[.]$', '')"


def vertex_text_sql(i: str) -> str:
    v = f"get(vertices, CAST({i} AS INT))"
    coords = [f"({v}[{k}] * scale[{k}] + translate[{k}])" for k in range(3)]
    return f"concat_ws(' ', {fmt_sql(coords[0])}, {fmt_sql(coords[1])}, {fmt_sql(coords[2])})"


def ring_text_sql(ring: str, close: bool = True) -> str:
    """Vertices of an index ring as 'x y z,x y z,...', closed by repeating the first vertex."""
    r = f"concat({ring}, slice({ring}, 1, 1))" if close else ring
    return f"array_join(transform({r}, i -> {vertex_text_sql('i')}), ',')"


LAST_GEOM = "get(geoms, size(geoms) - 1)"
LAST_SHELL = f"get({LAST_GEOM}.shells, size({LAST_GEOM}.shells) - 1)"
LAST_LABELS = f"get({LAST_GEOM}.labels, size({LAST_GEOM}.labels) - 1)"


def _in_list(col: str, values: Iterable[int]) -> str:
    vals = ", ".join(str(int(v)) for v in values)
    return f"{col} IN ({vals})"


def footprint_polygon(objects: DataFrame) -> DataFrame:
    """Each Building's last surface of its last geometry as POLYGONZ text (rings spliced, closed)."""
    b = objects.filter(F.col("type") == "Building")
    surf = f"get({LAST_SHELL}, size({LAST_SHELL}) - 1)"
    idx = f"flatten({surf})"
    wkt = F.expr(f"IF(size(geoms) = 0 OR {surf} IS NULL, NULL, concat('POLYGONZ((', {ring_text_sql(idx)}, '))'))")
    return b.select("object_id", wkt.alias("wkt")).dropDuplicates()


def part_multipolygon(objects: DataFrame) -> DataFrame:
    """Each BuildingPart's last shell as MULTIPOLYGONZ text, one polygon per face (exterior ring only)."""
    p = objects.filter((F.col("type") == "BuildingPart") & (F.size("geoms") > 0))
    polys = f"transform({LAST_SHELL}, fc -> concat('((', {ring_text_sql('get(fc, 0)')}, '))'))"
    return p.select(
        "object_id",
        F.expr(f"size({LAST_SHELL})").cast("int").alias("face_count"),
        F.expr(f"concat('MULTIPOLYGONZ(', array_join({polys}, ','), ')')").alias("wkt"),
    )


def labelled_faces_sql(labels: Iterable[int]) -> str:
    """SQL: faces of the last shell whose label (same position, last values list) is in ``labels``."""
    zipped = f"transform({LAST_SHELL}, (fc, i) -> named_struct('f', fc, 'l', get({LAST_LABELS}, i)))"
    return f"transform(filter({zipped}, z -> z.l IS NOT NULL AND {_in_list('z.l', labels)}), z -> z.f)"


def faces_wkt_sql(faces: str) -> str:
    polys = f"transform({faces}, fc -> concat('((', {ring_text_sql('get(fc, 0)')}, '))'))"
    return f"concat('MULTIPOLYGONZ(', array_join({polys}, ','), ')')"


def semantic_surfaces(objects: DataFrame, labels: Iterable[int] = (ROOF,)) -> DataFrame:
    """Faces of each BuildingPart's last shell carrying one of ``labels``, as MULTIPOLYGONZ text."""
    labels = list(labels)
    p = objects.filter((F.col("type") == "BuildingPart") & (F.size("geoms") > 0))
    p = p.withColumn("kept", F.expr(labelled_faces_sql(labels))).filter(F.size("kept") > 0)
    return p.select("object_id", F.size("kept").cast("int").alias("face_count"),
                    F.expr(faces_wkt_sql("kept")).alias("wkt"))


def surface_rows(objects: DataFrame) -> DataFrame:
    """Up to three display rows per BuildingPart: floor, roof and wall faces with the part's attributes."""
    p = objects.filter((F.col("type") == "BuildingPart") & (F.size("geoms") > 0))
    classes = F.array(*[F.struct(F.lit(n).alias("name"), F.array(*[F.lit(v) for v in vs]).alias("labels"))
                        for n, vs in SURFACE_CLASSES])
    p = p.withColumn("cls", F.explode(classes))
    zipped = f"transform({LAST_SHELL}, (fc, i) -> named_struct('f', fc, 'l', get({LAST_LABELS}, i)))"
    kept = f"transform(filter({zipped}, z -> z.l IS NOT NULL AND array_contains(cls.labels, z.l)), z -> z.f)"
    p = p.withColumn("kept", F.expr(kept)).filter(F.size("kept") > 0)
    return p.select(
        F.col("object_id").alias("id"),
        F.col("cls.name").alias("buildingpart"),
        F.size("kept").cast("int").alias("face_count"),
        F.col("attributes").alias("json_attributes"),
        F.expr(faces_wkt_sql("kept")).alias("wkt"),
        *[c for c in ("tile_name",) if c in objects.columns],
    )


def building_surface_table(objects: DataFrame) -> DataFrame:
    """Display table rows with a unique positive key."""
    rows = surface_rows(objects)
    return rows.select((F.monotonically_increasing_id() + 1).alias("ogc_fid"), *rows.columns)


def color_of(seed: int, *cols: str) -> F.Column:
    """'#' and six lower-case hex digits of an integer in 0..10,000,000 fixed by the columns and seed."""
    n = F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.lit(int(seed))), F.lit(10_000_001))
    return F.concat(F.lit("#"), F.lpad(F.lower(F.hex(n)), 6, "0"))


def update_object_geometry(objects: DataFrame, mode: str = "solid") -> DataFrame:
    """One display geometry per object: the outline for buildings, the solid (or roofs) for parts."""
    if mode not in ("solid", "roof"):
        raise ValueError("mode must be 'solid' or 'roof'")
    surf = f"get({LAST_SHELL}, size({LAST_SHELL}) - 1)"
    bwkt = f"concat('POLYGONZ((', {ring_text_sql(f'flatten({surf})')}, '))')"
    part_faces = labelled_faces_sql([ROOF]) if mode == "roof" else LAST_SHELL
    polys = f"transform(pf, fc -> concat('((', {ring_text_sql('get(fc, 0)')}, '))'))"
    pwkt = f"concat('MULTIPOLYGONZ(', array_join({polys}, ','), ')')"
    o = objects.withColumn("has_geom", F.size("geoms") > 0).withColumn(
        "pf", F.when(F.col("has_geom"), F.expr(part_faces)))
    is_b = F.col("type") == "Building"
    is_p = F.col("type") == "BuildingPart"
    b_ok = is_b & F.col("has_geom") & F.expr(f"{surf} IS NOT NULL")
    p_ok = is_p & F.col("has_geom") & (F.size("pf") > 0)
    return o.select(
        "object_id", "type",
        F.when(b_ok, F.expr(f"size({surf})")).when(is_p, F.coalesce(F.size("pf"), F.lit(0)))
        .when(is_b, F.lit(0)).cast("int").alias("face_count"),
        F.when(b_ok, F.expr(bwkt)).when(p_ok, F.expr(pwkt)).alias("geom_wkt"),
    )


def _attr(name: str, typ: str = "string") -> F.Column:
    v = F.get_json_object(F.col("attributes"), f"$.{name}")
    return v if typ == "string" else F.expr(f"try_cast(get_json_object(attributes, '$.{name}') AS {typ})")


def parents(objects: DataFrame) -> DataFrame:
    """Building objects keyed for a join from their parts (same feature, parent id)."""
    return objects.filter(F.col("type") == "Building").select(
        "feature_id", F.col("object_id").alias("parent_id"),
        F.col("attributes").alias("parent_attributes"), F.col("children").alias("parent_children"))


def attach_attributes(objects: DataFrame) -> DataFrame:
    """Parts with their parent Building's id and year (inner join: parts without a parent drop out)."""
    p = objects.filter(F.col("type") == "BuildingPart").join(parents(objects), ["feature_id", "parent_id"])
    return p.select(
        "object_id", "parent_id",
        F.get_json_object("parent_attributes", "$.identificatie").alias("identificatie"),
        F.expr("try_cast(get_json_object(parent_attributes, '$.oorspronkelijkbouwjaar') AS INT)").alias(
            "oorspronkelijkbouwjaar"),
        F.col("attributes").alias("part_attributes"),
    )


def select_lod(objects: DataFrame, lod: str = "best") -> DataFrame:
    """One geometry per BuildingPart: the requested lod (last one if repeated) or the highest."""
    p = objects.filter(F.col("type") == "BuildingPart").select(
        "object_id", "parent_id", F.explode("geoms").alias("g"))
    p = p.withColumn("lodnum", F.expr("try_cast(g.lod AS DOUBLE)"))
    if lod != "best":
        p = p.filter((F.col("g.lod") == F.lit(lod)) | (F.col("lodnum") == F.lit(float(lod))))
    else:
        p = p.filter(F.col("g.lod").isNotNull())
    best = p.groupBy("object_id", "parent_id").agg(
        F.max_by("g", F.struct(F.col("lodnum"), F.col("g.gidx"))).alias("g"))
    return best.select(
        "object_id", "parent_id", F.col("g.lod").alias("lod"),
        F.expr("size(get(g.shells, 0))").cast("int").alias("face_count"),
        F.col("g.sem_values").isNotNull().alias("has_semantics"),
    )


def filter_objects(objects: DataFrame, types: Iterable[str] = ("Building",),
                   attributes: dict[str, str] | None = None) -> DataFrame:
    """Objects of the given types with typed attribute columns (null when missing or uncastable)."""
    attributes = attributes or {"identificatie": "string", "oorspronkelijkbouwjaar": "int"}
    o = objects.filter(F.col("type").isin(list(types)))
    return o.select("object_id", "type", *[_attr(n, t).alias(n) for n, t in attributes.items()])


def layer_solids(objects: DataFrame, lods: Iterable[str] = ("1.2", "1.3", "2.2")) -> DataFrame:
    """One row per BuildingPart and Solid geometry of the listed lods, every face with all its rings."""
    lods = list(lods)
    p = objects.filter(F.col("type") == "BuildingPart").join(parents(objects), ["feature_id", "parent_id"], "left")
    g = p.select("*", F.explode("geoms").alias("g")).filter(
        (F.col("g.type") == "Solid") & (F.col("g.lod").isin(lods)))
    ring = f"concat('(', {ring_text_sql('r')}, ')')"
    poly = f"concat('(', array_join(transform(fc, r -> {ring}), ','), ')')"
    wkt = f"concat('MULTIPOLYGONZ(', array_join(transform(flatten(g.shells), fc -> {poly}), ','), ')')"
    pos = F.expr("array_position(parent_children, object_id)")
    return g.select(
        F.get_json_object("parent_attributes", "$.identificatie").alias("identificatie"),
        F.when(pos > 0, pos - 1).cast("int").alias("b3_pand_deel_id"),
        F.col("g.lod").alias("lod"),
        "object_id",
        F.expr("size(flatten(g.shells))").cast("int").alias("face_count"),
        F.expr(wkt).alias("wkt"),
    )


# ---------------------------------------------------------------- per-face geometry


def newell_sql(ring: str, o: str) -> str:
    """Newell area vector (twice the vector area) of a ring of world points, relative to point ``o``."""
    n = f"size({ring})"
    a, b = f"{ring}[i]", f"{ring}[(i + 1) % {n}]"
    ax, ay, az = f"({a}.x - {o}.x)", f"({a}.y - {o}.y)", f"({a}.z - {o}.z)"
    bx, by, bz = f"({b}.x - {o}.x)", f"({b}.y - {o}.y)", f"({b}.z - {o}.z)"
    return (
        f"IF({n} < 3, named_struct('x', 0D, 'y', 0D, 'z', 0D), aggregate(sequence(0, {n} - 1), "
        f"named_struct('x', 0D, 'y', 0D, 'z', 0D), (acc, i) -> named_struct("
        f"'x', acc.x + ({ay} - {by}) * ({az} + {bz}), "
        f"'y', acc.y + ({az} - {bz}) * ({ax} + {bx}), "
        f"'z', acc.z + ({ax} - {bx}) * ({ay} + {by}))))"
    )


def _norm(v: str) -> str:
    return f"sqrt({v}.x * {v}.x + {v}.y * {v}.y + {v}.z * {v}.z)"


def _dot(a: str, b: str) -> str:
    return f"({a}.x * {b}.x + {a}.y * {b}.y + {a}.z * {b}.z)"


def with_origin(objects: DataFrame) -> DataFrame:
    """Adds ``origin``: the smallest x, y, z over the vertices the object's geometries reference."""
    idx = "flatten(flatten(flatten(flatten(transform(geoms, g -> coalesce(g.shells, array()))))))"
    pts = f"filter(transform({idx}, i -> {cj.world_sql('i')}), p -> p IS NOT NULL)"
    return objects.withColumn("pts", F.expr(pts)).withColumn(
        "origin", F.expr("named_struct('x', array_min(transform(pts, p -> p.x)), "
                         "'y', array_min(transform(pts, p -> p.y)), 'z', array_min(transform(pts, p -> p.z)))")
    ).drop("pts")


def face_measures(faces: DataFrame) -> DataFrame:
    """Per face: integer-clean rings, triangle count, 3D area, signed volume term and plane data."""
    vi = "transform(ring_idx, r -> transform(r, i -> get(vertices, CAST(i AS INT))))"
    clean = (
        "transform(vi, r -> transform(array(filter(r, (v, k) -> k = 0 OR v != get(r, k - 1))), "
        "d -> IF(size(d) > 1 AND d[size(d) - 1] = d[0], slice(d, 1, size(d) - 1), d))[0])"
    )
    f = faces.withColumn("vi", F.expr(vi)).withColumn("ci", F.expr(clean))
    ext_n = "size(get(ci, 0))"
    valid_holes = "filter(slice(ci, 2, greatest(size(ci) - 1, 0)), r -> size(r) >= 3)"
    tri = (f"IF(size(ci) = 0 OR {ext_n} < 3, 0, {ext_n} + aggregate({valid_holes}, 0, (a, r) -> a + size(r)) - 2 "
           f"+ 2 * size({valid_holes}))")
    ext = "get(rings, 0)"
    f = f.withColumn("triangles", F.expr(tri))
    origin = "coalesce(origin, get(get(rings, 0), 0))" if "origin" in faces.columns else "get(get(rings, 0), 0)"
    f = f.withColumn("o", F.expr(origin))
    f = f.withColumn("normals", F.expr(f"transform(rings, r -> {newell_sql('r', 'o')})"))
    area = (f"IF(size(rings) = 0, 0D, {_norm('normals[0]')} / 2 - "
            f"aggregate(slice(normals, 2, greatest(size(normals) - 1, 0)), 0D, (a, n) -> a + {_norm('n')} / 2))")
    f = f.withColumn("area", F.expr(area))
    # cone volume of each ring seen from the origin: (N . p0) / 6; holes oriented like the exterior subtract
    p0 = "named_struct('x', get(rg, 0).x - o.x, 'y', get(rg, 0).y - o.y, 'z', get(rg, 0).z - o.z)"
    cones = f"transform(rings, (rg, k) -> {_dot('normals[k]', p0)} / 6)"
    holes = (f"aggregate(sequence(1, greatest(size(rings) - 1, 1)), 0D, (a, k) -> a + IF(k < size(rings), "
             f"signum({_dot('normals[k]', 'normals[0]')}) * coalesce(cones[k], 0D), 0D))")
    vol = f"IF(size(rings) = 0 OR get(rings, 0) IS NULL OR size(get(rings, 0)) < 3, 0D, cones[0] - {holes})"
    f = f.withColumn("cones", F.expr(cones)).withColumn("volume_term", F.expr(vol))
    return f


def triangulate_surfaces(fm: DataFrame) -> DataFrame:
    """Per object and geometry with a lod: its faces, their triangles and the triangles' area."""
    mesh = with_triangles(fm.filter(F.col("lod").isNotNull()), GEOM_KEY)
    return mesh.groupBy(*GEOM_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("face_count"),
        (F.sum(F.size("corner_numbers")) / 3).cast("int").alias("triangle_count"),
        F.sum("mesh_area").alias("area"),
    ).drop("gidx", "run_id", "feature_id")


def solid_volume(fm: DataFrame) -> DataFrame:
    """Signed volume of the outer shell of every Solid (divergence theorem over its faces)."""
    s = fm.filter((F.col("gtype") == "Solid") & (F.col("shell_idx") == 0))
    return s.groupBy(*GEOM_KEY).agg(F.sum("volume_term").alias("volume"))


def validate_solids(fm: DataFrame) -> DataFrame:
    """Validity codes per object and Solid geometry.

    101 too few distinct vertices, 102 repeated consecutive vertex, 203 non-planar face, 302 edge used
    by one ring only, 303 edge used more than twice, 307 a face oriented against its neighbour.
    Edges are rows keyed by their two vertices (integer coordinates), counted by a plain aggregation.
    """
    s = fm.filter(F.col("gtype") == "Solid")
    r101 = "exists(vi, r -> size(array_distinct(r)) < 3)"
    r102 = "exists(vi, r -> size(r) > 1 AND exists(sequence(0, size(r) - 1), k -> r[k] = r[(k + 1) % size(r)]))"
    ext = "get(rings, 0)"
    mean = (f"named_struct('x', aggregate({ext}, 0D, (a, p) -> a + p.x) / size({ext}), "
            f"'y', aggregate({ext}, 0D, (a, p) -> a + p.y) / size({ext}), "
            f"'z', aggregate({ext}, 0D, (a, p) -> a + p.z) / size({ext}))")
    n0 = "normals[0]"
    dev = f"abs(((p.x - m.x) * {n0}.x + (p.y - m.y) * {n0}.y + (p.z - m.z) * {n0}.z)) / {_norm(n0)}"
    r203 = (f"size(rings) > 0 AND size({ext}) >= 3 AND {_norm(n0)} > 0 AND "
            f"exists(flatten(rings), p -> {dev} > {PLANARITY_TOL})")
    per_face = s.withColumn("m", F.expr(f"IF(size(rings) > 0 AND size({ext}) > 0, {mean}, NULL)")).select(
        *GEOM_KEY, "vi",
        F.expr(r101).alias("e101"), F.expr(r102).alias("e102"),
        F.coalesce(F.expr(r203), F.lit(False)).alias("e203"),
    )
    face_flags = per_face.groupBy(*GEOM_KEY).agg(
        F.max("e101").alias("e101"), F.max("e102").alias("e102"), F.max("e203").alias("e203"))
    edges = per_face.select(
        *GEOM_KEY,
        F.explode(F.expr(
            "flatten(transform(vi, r -> filter(transform(sequence(0, greatest(size(r), 1) - 1), "
            "k -> named_struct('a', get(r, k), 'b', get(r, (k + 1) % greatest(size(r), 1)))), "
            "e -> size(r) > 1 AND e.a != e.b)))")).alias("e"),
    ).select(
        *GEOM_KEY,
        F.least("e.a", "e.b").alias("lo"), F.greatest("e.a", "e.b").alias("hi"),
        (F.col("e.a") < F.col("e.b")).alias("fwd"),
    )
    per_edge = edges.groupBy(*GEOM_KEY, "lo", "hi").agg(
        F.count(F.lit(1)).alias("uses"), F.count_if("fwd").alias("nf"))
    edge_flags = per_edge.groupBy(*GEOM_KEY).agg(
        F.max(F.col("uses") == 1).alias("e302"),
        F.max(F.col("uses") > 2).alias("e303"),
        F.max((F.col("uses") == 2) & ((F.col("nf") == 2) | (F.col("nf") == 0))).alias("same_dir"),
    )
    j = face_flags.join(edge_flags, GEOM_KEY, "left")
    e302 = F.coalesce("e302", F.lit(False))
    e303 = F.coalesce("e303", F.lit(False))
    e307 = ~e302 & ~e303 & F.coalesce("same_dir", F.lit(False))
    codes = F.array(
        F.when(F.col("e101"), F.lit(101)), F.when(F.col("e102"), F.lit(102)), F.when(F.col("e203"), F.lit(203)),
        F.when(e302, F.lit(302)), F.when(e303, F.lit(303)), F.when(e307, F.lit(307)),
    )
    errors = F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    return j.select(*GEOM_KEY, errors.alias("errors")).withColumn(
        "valid", F.size("errors") == 0)


def classify_roof(objects: DataFrame, fm: DataFrame) -> DataFrame:
    """Roof type per Building from the roof faces of its parts' last LoD 2.2 geometry."""
    last22 = fm.filter((F.col("type") == "BuildingPart") & (F.col("gtype") == "Solid")).filter(
        F.expr("try_cast(lod AS DOUBLE) = 2.2"))
    last_gidx = last22.groupBy("object_id").agg(F.max("gidx").alias("gidx"))
    roof = last22.join(last_gidx, ["object_id", "gidx"]).filter(F.col("label") == ROOF)
    n0 = "normals[0]"
    roof = roof.select(
        "feature_id", "parent_id",
        F.expr(f"IF({_norm(n0)} > 0, degrees(acos(least(1D, abs({n0}.z) / {_norm(n0)}))), 90D)").alias("slope"),
        F.expr("array_min(transform(flatten(rings), p -> p.z))").alias("zmin"),
        F.expr("array_max(transform(flatten(rings), p -> p.z))").alias("zmax"),
    )
    per_b = roof.groupBy("feature_id", "parent_id").agg(
        F.count(F.lit(1)).cast("int").alias("roof_faces"),
        F.max(F.col("slope") > SLOPE_DEG).alias("sloped"),
        (F.max("zmax") - F.min("zmin")).alias("zrange"),
    ).withColumnRenamed("parent_id", "object_id")
    b = objects.filter(F.col("type") == "Building").select("feature_id", "object_id")
    j = b.join(per_b, ["feature_id", "object_id"], "left")
    rt = (
        F.when(F.coalesce("roof_faces", F.lit(0)) == 0, "no_planes")
        .when(F.col("sloped"), "sloped")
        .when(F.col("zrange") <= 2 * FLAT_TOL, "flat")
        .otherwise("multi_flat")
    )
    return j.select(F.col("object_id").alias("identificatie"),
                    F.coalesce("roof_faces", F.lit(0)).cast("int").alias("roof_faces"), rt.alias("roof_type"))


def roof_cells(fm: DataFrame, cell: float = ROOF_CELL) -> DataFrame:
    """Cells of 0.5 m whose centre lies under a roof face (label 1) of a Solid, with the roof height there.

    Roof faces are planes through the exterior's mean with its Newell normal; the inside test joins the
    candidate cells of each face with that face's edges as rows (crossing parity), like the crop.
    """
    roof = fm.filter((F.col("gtype") == "Solid") & (F.col("label") == ROOF)).filter(
        F.expr("size(rings) > 0 AND size(get(rings, 0)) >= 3"))
    n0 = "normals[0]"
    ext = "get(rings, 0)"
    roof = roof.select(
        "object_id", "gidx", "lod", "shell_idx", "face_idx", "rings",
        F.expr(f"{n0}").alias("n"),
        F.expr(f"aggregate({ext}, 0D, (a, p) -> a + p.x) / size({ext})").alias("mx"),
        F.expr(f"aggregate({ext}, 0D, (a, p) -> a + p.y) / size({ext})").alias("my"),
        F.expr(f"aggregate({ext}, 0D, (a, p) -> a + p.z) / size({ext})").alias("mz"),
        F.expr(f"array_min(transform({ext}, p -> p.x))").alias("x0"),
        F.expr(f"array_max(transform({ext}, p -> p.x))").alias("x1"),
        F.expr(f"array_min(transform({ext}, p -> p.y))").alias("y0"),
        F.expr(f"array_max(transform({ext}, p -> p.y))").alias("y1"),
    ).filter(F.abs(F.col("n.z")) > 1e-12)
    key = ["object_id", "gidx", "lod", "shell_idx", "face_idx"]
    cand = (
        roof.withColumn("cx", F.explode(F.sequence(F.floor(F.col("x0") / cell), F.floor(F.col("x1") / cell))))
        .withColumn("cy", F.explode(F.sequence(F.floor(F.col("y0") / cell), F.floor(F.col("y1") / cell))))
        .select(*key, "cx", "cy", "n", "mx", "my", "mz", "x0", "y0",
                ((F.col("cx") + 0.5) * cell).alias("px"), ((F.col("cy") + 0.5) * cell).alias("py"))
    )
    canon = (
        "flatten(transform(filter(rings, r -> size(r) >= 2), r -> transform(sequence(0, size(r) - 1), i -> "
        "IF(r[i].y < r[(i + 1) % size(r)].y OR (r[i].y = r[(i + 1) % size(r)].y AND r[i].x <= r[(i + 1) % size(r)].x), "
        "named_struct('ax', r[i].x, 'ay', r[i].y, 'bx', r[(i + 1) % size(r)].x, 'by', r[(i + 1) % size(r)].y), "
        "named_struct('ax', r[(i + 1) % size(r)].x, 'ay', r[(i + 1) % size(r)].y, 'bx', r[i].x, 'by', r[i].y)))))")
    edges = roof.select(*key, F.explode(F.expr(canon)).alias("e")).select(*key, "e.ax", "e.ay", "e.bx", "e.by")
    from lodforge.functions import geometry as G
    j = cand.join(edges, key).groupBy(*key, "cx", "cy", "n", "mx", "my", "mz").agg(
        F.sum(G.crossing_flag("px", "py", "x0", "y0")).alias("crossings"))
    inside = j.filter((F.col("crossings") % 2) == 1)
    px, py = (F.col("cx") + 0.5) * cell, (F.col("cy") + 0.5) * cell
    h = F.col("mz") - (F.col("n.x") * (px - F.col("mx")) + F.col("n.y") * (py - F.col("my"))) / F.col("n.z")
    return inside.select("object_id", "gidx", "lod", "cx", "cy", h.alias("h")).groupBy(
        "object_id", "gidx", "lod", "cx", "cy").agg(F.max("h").alias("h"))


def roof_height_stats(fm: DataFrame, cell: float = ROOF_CELL) -> DataFrame:
    """Per object and Solid geometry: roof cell count and min, median, 70th percentile and max height."""
    c = roof_cells(fm, cell)
    return c.groupBy("object_id", "gidx", "lod").agg(
        F.count(F.lit(1)).alias("cells"),
        F.min("h").alias("h_min"),
        F.percentile("h", F.lit(0.5)).alias("h_50p"),
        F.percentile("h", F.lit(0.7)).alias("h_70p"),
        F.max("h").alias("h_max"),
    ).drop("gidx")


def style_json() -> F.Column:
    return F.to_json(F.struct(F.lit(WALL_COLOR).alias("walls"), F.lit(ROOF_COLOR).alias("roof"),
                              F.lit(FLOOR_COLOR).alias("floor")))


def apply_style(fm: DataFrame) -> DataFrame:
    """Per-triangle material colours for the LoD 2.2 solid of every fully labelled BuildingPart."""
    s = fm.filter((F.col("type") == "BuildingPart") & (F.col("gtype") == "Solid")).filter(
        F.expr("try_cast(lod AS DOUBLE) = 2.2"))
    color = (F.when(F.col("label") == GROUND, F.lit(FLOOR_COLOR)).when(F.col("label") == ROOF, F.lit(ROOF_COLOR))
             .when(F.col("label").isin(WALL, INNER_WALL), F.lit(WALL_COLOR)))
    s = s.withColumn("color", color)
    per = s.groupBy("object_id", "gidx").agg(
        F.count_if(F.col("color").isNull()).alias("unlabelled"),
        F.sort_array(F.collect_list(F.struct("shell_idx", "face_idx", "triangles", "color"))).alias("fc"),
    )
    last = per.groupBy("object_id").agg(F.max_by(F.struct("fc", "unlabelled"), "gidx").alias("g")).filter(
        F.col("g.unlabelled") == 0).select("object_id", F.col("g.fc").alias("fc"))
    colors = F.expr("flatten(transform(fc, f -> array_repeat(f.color, f.triangles)))")
    return last.select(
        "object_id",
        F.expr("aggregate(fc, 0, (a, f) -> a + f.triangles)").cast("int").alias("triangle_count"),
        style_json().alias("style"),
        colors.alias("base_colors"),
        F.expr(f"array_repeat('{NO_METALLIC_ROUGHNESS}', aggregate(fc, 0, (a, f) -> a + f.triangles))").alias(
            "metallic_roughness"),
    )
