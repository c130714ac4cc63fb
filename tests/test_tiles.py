"""Tile trees and the meshes in them."""

import json
import math
import random
import struct

import numpy as np
import pytest

import citydata
from lodforge.functions import projection as pj
from lodforge.operators import tiles as tl
from lodforge.plans import layers
from lodforge.plans.city import CityModel


def test_tree_holds_every_item_once(spark):
    pick = random.Random(4)
    places = [(pick.uniform(0, 300), pick.uniform(0, 300)) for _ in range(400)] + [(pick.uniform(0, 9000), pick.uniform(0, 5000)) for _ in range(60)]
    places += [(7000.0, 100.0)] * 30  # more in one place than a tile holds
    items = spark.createDataFrame([(str(i), x, x + 5, y, y + 5, 0.0, float(i), 2) for i, (x, y) in enumerate(places)],
                                  "id string, min_x double, max_x double, min_y double, max_y double, min_z double, max_z double, triangles int")
    tiles = {(r.level, r.tx, r.ty): r for r in tl.quadtree(items, cap=20).collect()}
    assert sorted(i.id for t in tiles.values() for i in t["items"] or []) == sorted(str(i) for i in range(len(places)))
    root = [t for t in tiles.values() if t.level == 0]
    assert len(root) == 1 and root[0].features_below == len(places)
    for (level, tx, ty), t in tiles.items():
        parts = [p for p in tiles.values() if p.level == level + 1 and (p.parent_tx, p.parent_ty) == (tx, ty)]
        assert t.features + sum(p.features_below for p in parts) == t.features_below
        assert not (t.features and parts) and (t.geometric_error == 0) == (t.features > 0)
        assert t.features <= 20 or {(places[int(i.id)]) for i in t["items"]} == {(7000.0, 100.0)}
        for p in parts:
            assert t.min_x <= p.min_x and p.max_x <= t.max_x and t.max_z >= p.max_z


def read_glb(content):
    """Triangles (as corner arrays, z up) and the feature of each, from the bytes of a binary glTF file."""
    magic, version, length = struct.unpack_from("<4sII", content)
    assert (magic, version, length) == (b"glTF", 2, len(content))
    size, kind = struct.unpack_from("<I4s", content, 12)
    document, data = json.loads(content[20:20 + size]), content[28 + size:]
    assert kind == b"JSON" and len(data) == document["buffers"][0]["byteLength"]

    def values(i):
        a = document["accessors"][i]
        view = document["bufferViews"][a["bufferView"]]
        found = np.frombuffer(data, {5126: "<f4", 5125: "<u4"}[a["componentType"]], offset=view["byteOffset"], count=a["count"] * (3 if a["type"] == "VEC3" else 1))
        return found.reshape(-1, 3) if a["type"] == "VEC3" else found

    triangles, owners, lines = [], [], 0
    for p in document["meshes"][0]["primitives"]:
        at = values(p["attributes"]["POSITION"])[:, [0, 2, 1]] * [1, -1, 1]
        if p.get("mode") == 1:
            lines += len(values(p["indices"])) // 2
            continue
        numbers = values(p["indices"]).reshape(-1, 3)
        normals = values(p["attributes"]["NORMAL"])[:, [0, 2, 1]] * [1, -1, 1]
        for t in numbers:
            a, b, c = at[t]
            assert np.cross(b - a, c - a) @ normals[t[0]] > 0
        triangles += list(at[numbers])
        owners += list(values(p["attributes"]["_FEATURE_ID_0"])[numbers[:, 0]].astype(int))
    return triangles, owners, document["extras"]["features"], lines


def test_mesh_bytes_hold_the_house(spark):
    tiles = layers.building_tiles(CityModel(citydata.lines(spark)), outlines=True).collect()
    full = [t for t in tiles if t.features]
    assert [(t.features, t.triangles) for t in full] == [(1, 16)]
    triangles, owners, features, lines = read_glb(bytes(full[0].content))
    assert features == [{"id": "HOUSE1", "properties": {"identificatie": "HOUSE1", "oorspronkelijkbouwjaar": "1990"}}]
    assert len(triangles) == 16 and set(owners) == {0} and lines == sum(len(r) for f in citydata.GABLE_FACES for r in f)
    corners = np.array(triangles) + full[0].origin
    assert {tuple(np.round(p * 1000).astype(int)) for p in corners.reshape(-1, 3)} == {tuple(v) for v in citydata.GABLE_VERTICES}
    volume = sum(np.linalg.det(t) for t in corners) / 6
    assert volume == pytest.approx(225, rel=1e-5)


def test_published_tiles_name_their_parts(spark, sf001):
    rows = {f"/{r.level}/{r.tx}/{r.ty}.json": r for r in layers.publish_3d_tiles(spark, sf001).collect()}
    sets = {name: json.loads(r.tileset) for name, r in rows.items()}
    todo, seen = [name for name, r in rows.items() if r.level == 0], []
    while todo:
        seen.append(todo.pop())
        todo += [part["content"]["uri"] for part in sets[seen[-1]]["root"].get("children", [])]
    assert sorted(seen) == sorted(rows)
    for r in rows.values():
        assert (r.content is not None) == (r.features > 0) and r.west < r.east and r.south < r.north
        x, y, z = r.transform[12:15]
        assert math.degrees(math.atan2(y, x)) == pytest.approx((r.west + r.east) / 2, abs=1e-4)
        east, north, up = (np.array(r.transform[i:i + 3]) for i in (0, 4, 8))
        assert np.cross(east, north) == pytest.approx(up, abs=2e-3)


def test_a_step_on_the_grid_is_a_step_on_the_globe(spark):
    place = spark.createDataFrame([([380950.3, 6263549.0, 20.0],), ([381950.3, 6263549.0, 20.0],)], "origin array<double>")
    a, b = (np.array(r.transform).reshape(4, 4).T for r in pj.with_globe_transform(place, "origin").collect())
    assert (a @ [1000, 0, 0, 1])[:3] == pytest.approx(b[:3, 3], abs=0.15)  # the earth curves by 8 cm over a kilometre
