"""City-model operators on a made-up gable house with closed-form answers."""

import pytest

import citydata
from lodforge.operators import city as ct
from lodforge.plans.city import CityModel
from lodforge.sources import cityjson as cj


@pytest.fixture(scope="module")
def model(spark):
    return CityModel(citydata.lines(spark))


def test_latest_feature_wins_and_truncated_line_is_invalid(spark, model):
    p = cj.parse_features(citydata.lines(spark)).collect()
    assert sorted((r.file_name, r.valid) for r in p) == [
        ("features/HOUSE1.city.jsonl", True), ("features/HOUSE1.city.jsonl", True),
        ("features/HOUSE2.city.jsonl", False)]
    f = model.features.collect()
    assert [(r.feature_id, r.run_id) for r in f] == [("HOUSE1", "r2")]


def test_footprint_polygon(model):
    rows = ct.footprint_polygon(model.objects).collect()
    assert [(r.object_id, r.wkt) for r in rows] == [("HOUSE1", "POLYGONZ((0 0 0,10 0 0,10 6 0,0 6 0,0 0 0))")]


def test_semantic_surfaces_roof(model):
    rows = ct.semantic_surfaces(model.objects).collect()
    assert len(rows) == 1 and rows[0].face_count == 2
    assert rows[0].wkt == ("MULTIPOLYGONZ(((0 0 3,10 0 3,10 3 4.5,0 3 4.5,0 0 3)),"
                           "((10 6 3,0 6 3,0 3 4.5,10 3 4.5,10 6 3)))")


def test_display_geometry(model):
    outline = ("HOUSE1", 1, "POLYGONZ((0 0 0,10 0 0,10 6 0,0 6 0,0 0 0))")
    solid = {r.object_id: r for r in ct.update_object_geometry(model.objects).collect()}
    part = ct.part_multipolygon(model.objects).first()
    assert tuple(solid["HOUSE1"][i] for i in (0, 2, 3)) == outline
    assert (solid["HOUSE1-0"].face_count, solid["HOUSE1-0"].geom_wkt) == (part.face_count, part.wkt)
    roofs = {r.object_id: r for r in ct.update_object_geometry(model.objects, "roof").collect()}
    assert roofs["HOUSE1-0"].geom_wkt == ct.semantic_surfaces(model.objects).first().wkt


def test_surface_rows(model):
    rows = {r.buildingpart: r.face_count for r in ct.building_surface_table(model.objects).collect()}
    assert rows == {"floor": 1, "roof": 2, "wall": 4}


def test_volume_area_triangles(model):
    v = ct.solid_volume(model.face_measures).collect()
    assert len(v) == 1 and v[0].volume == pytest.approx(225.0)
    t = {r.lod: r for r in ct.triangulate_surfaces(model.face_measures).collect()}
    # floor 60, two roofs 10 x sqrt(3^2 + 1.5^2), long walls 30 each, gables 18 + 4.5 each
    assert t["2.2"].area == pytest.approx(60 + 2 * 10 * (3 ** 2 + 1.5 ** 2) ** 0.5 + 60 + 2 * 22.5)
    assert t["2.2"].triangle_count == 2 + 2 + 2 + 2 + 3 + 2 + 3
    assert t["0"].triangle_count == 2


def test_validate_solids(model):
    rows = ct.validate_solids(model.face_measures).collect()
    assert [(r.object_id, r.errors, r.valid) for r in rows] == [("HOUSE1-0", [], True)]


def test_roof_height_stats(model):
    r = ct.roof_height_stats(model.face_measures).collect()[0]
    assert r.cells == 240
    assert (r.h_min, r.h_50p, r.h_70p, r.h_max) == pytest.approx((3.125, 3.75, 4.125, 4.375))


def test_classify_roof(model):
    r = ct.classify_roof(model.objects, model.face_measures).collect()
    assert [(x.identificatie, x.roof_faces, x.roof_type) for x in r] == [("HOUSE1", 2, "sloped")]


def test_apply_style(model):
    r = ct.apply_style(model.face_measures).collect()[0]
    assert r.triangle_count == 16
    assert r.base_colors[:2] == ["#008000"] * 2 and r.base_colors[2:6] == ["#FF0000"] * 4
    assert r.metallic_roughness == ["#000000"] * 16


def test_layer_solids_and_attributes(model):
    r = ct.layer_solids(model.objects).collect()[0]
    assert (r.identificatie, r.b3_pand_deel_id, r.lod, r.face_count) == ("HOUSE1", 0, "2.2", 7)
    a = ct.attach_attributes(model.objects).collect()[0]
    assert (a.identificatie, a.oorspronkelijkbouwjaar, a.part_attributes) == ("HOUSE1", 1990, None)
