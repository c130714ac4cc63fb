"""Crop-stage jobs against loop-based reimplementations on the small and the odd tables."""

import os
import re

import duckdb
import numpy as np
import pandas as pd
import pytest

import bruteforce as bf
from data_folder import data_root
from lodforge.operators import coverage as cov
from lodforge.operators import crop as cr
from lodforge.plans import coverage as pc
from lodforge.plans import reconstruction as prc


def _table(d, name):
    return duckdb.connect().execute(f"select * from '{d}/{name}.parquet'").df()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    d = os.path.join(data_root(), request.param)
    fp = _table(d, "footprints")
    fp["rings"] = fp["rings"].apply(lambda r: None if r is None or r is pd.NA else [None if x is None or x is pd.NA else list(x) for x in r])
    pts = _table(d, "points")
    bld = bf.current_buildings(fp)
    crops = bf.crops(bld, pts)
    sources = sorted(_table(d, "point_sources")["source"])
    return dict(d=d, bld=bld, crops=crops, sources=sources)


def _cmp(a: pd.DataFrame, b: pd.DataFrame, key, tol=1e-9):
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)[list(a.columns)]
    assert len(a) == len(b), (len(a), len(b))
    for c in a.columns:
        if a[c].dtype.kind == "f" or b[c].dtype.kind == "f":
            np.testing.assert_allclose(a[c].astype(float), b[c].astype(float), atol=tol, rtol=1e-9, err_msg=c)
        else:
            assert list(a[c]) == list(b[c]), c


def test_crop_points(spark, case):
    got = pc.crop_points(spark, case["d"]).toPandas()
    _cmp(got, bf.crop_counts(case["crops"]), ["identificatie", "source"])


def test_rasterize_points(spark, case):
    got = pc.rasterize_points(spark, case["d"]).toPandas()
    _cmp(got, bf.raster(case["crops"]), ["identificatie", "source", "cx", "cy"])


def test_ground_elevation(spark, case):
    got = pc.ground_elevation(spark, case["d"]).toPandas()
    _cmp(got, bf.ground(case["crops"]), ["identificatie", "source"], tol=1e-6)


def test_nodata_fraction_and_radius(spark, case):
    want = bf.fraction_and_radius(case["bld"], case["crops"], case["sources"])
    got = pc.nodata_fraction(spark, case["d"]).toPandas()
    _cmp(got, want[["identificatie", "source", "cells", "fraction"]], ["identificatie", "source"])
    got = pc.nodata_radius(spark, case["d"]).toPandas()
    _cmp(got, want[["identificatie", "source", "radius"]], ["identificatie", "source"], tol=1e-9)


def test_point_density(spark, case):
    got = pc.point_density(spark, case["d"]).toPandas()
    counts = bf.crop_counts(case["crops"]).set_index(["identificatie", "source"])["inside_points"]
    rows = []
    for bid, b in case["bld"].items():
        for s in case["sources"]:
            n = counts.get((bid, s), 0)
            rows.append(dict(identificatie=bid, source=s, density=n / bf.area(b["rings"])))
    _cmp(got, pd.DataFrame(rows), ["identificatie", "source"], tol=1e-9)


def test_select_source(spark, case):
    want = bf.choices(case["bld"], case["crops"], _table(case["d"], "point_sources"))
    got = pc.select_source(spark, case["d"]).toPandas()
    both = want.merge(got, on="identificatie", how="outer", suffixes=("", "_got")).astype(object)
    both = both.where(both.notna(), None)
    for c in ("source", "year", "reason"):
        assert list(both[c]) == list(both[f"{c}_got"])


def _joins(df, capsys):
    """The joins of a plan, without column numbers."""
    df.explain()
    return [re.sub(r"#\d+L?", "", line) for line in capsys.readouterr().out.splitlines() if "Join" in line]


def test_cells_of_buildings_are_not_broadcast(spark, sf001, capsys):
    """Cells outgrow the outlines that they come from, so no task may get all of them."""
    s = pc.CropStage(spark, sf001)
    by_row = [j for j in _joins(s.fraction, capsys) if "[bid, cy" in j or "[bid, cx, cy" in j]
    assert by_row and not any("Broadcast" in j for j in by_row)


def test_edges_are_not_broadcast_to_points(spark, sf001, capsys):
    by_cell = [j for j in _joins(pc.CropStage(spark, sf001).crops, capsys) if "[gx, gy" in j]
    assert by_cell and not any("Broadcast" in j for j in by_cell)


def test_distances_to_outlines_broadcast_nothing(spark, sf001, capsys):
    s = pc.CropStage(spark, sf001)
    joins = _joins(pc.cov.outline_distance(s.cells, s.buildings), capsys)
    assert joins and not any("Broadcast" in j for j in joins)


def test_measures_per_survey_are_not_broadcast(spark, sf001):
    """Each broadcast keyed by building and survey takes 68 MB or more of the driver, and a layer joins dozens of them."""
    s = pc.CropStage(spark, sf001).settle()
    density = cov.point_density(s.buildings, s.metrics, s.names)
    for table in (density, s.fraction, cov.usable_sources(s.buildings, s.metrics, s.gaps, s.years, s.point_sources, s.names)):
        table.write.format("noop").mode("overwrite").save()
        joins = re.findall(r"BroadcastHashJoin \[bid\S*, (?:lidar_)?source", table._jdf.queryExecution().executedPlan().toString())
        assert not joins


def test_cells_hold_only_edges_that_count(spark):
    """A point meets the edges near its cell and those to the right of it, not the whole outline."""
    corners = [(0.0, 0.0), (100.0, 0.0), (100.0, 100.0), (0.0, 100.0)]
    ends = [sorted(e, key=lambda p: (p[1], p[0])) for e in zip(corners, corners[1:] + corners[:1])]
    bld = spark.createDataFrame([("a", 0.0, 0.0, 100.0, 100.0, [(*a, *b) for a, b in ends])], (
        "bid string, min_x double, min_y double, max_x double, max_y double, "
        "edges array<struct<ax: double, ay: double, bx: double, by: double>>"))
    count = {(r.gx, r.gy): len(r.edges) for r in cr.building_cells(bld).collect()}
    assert count[5, 5] == 1 and count[0, 5] == 2 and count[5, 0] == 2 and count[0, 0] == 3 and count[10, 5] == 1


def test_parts_are_cut_once_to_clip_the_ground(spark, sf001, monkeypatch):
    calls, cut = [], prc.rc.lod13_parts
    monkeypatch.setattr(prc.rc, "lod13_parts", lambda *a, **k: calls.append(a) or cut(*a, **k))
    assert prc.clip_ground(spark, sf001).count() > 0
    assert len(calls) == 1


def test_random_planes_look_up_only_neighbours_in_triples(spark, sf001, monkeypatch):
    """Fifty neighbours per point would be ranked to keep two of them."""
    asked = []

    def few(points, k):
        asked.append(k)
        raise InterruptedError

    monkeypatch.setattr(prc.rc, "knn", few)
    with pytest.raises(InterruptedError):
        prc.detect_planes_ransac(spark, sf001)
    assert asked == [5]
