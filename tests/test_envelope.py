"""Shared walls and stray survey points on made-up boxes with known answers."""

import pytest

import citydata
from lodforge.operators import footprints as fp
from lodforge.operators import runs


def boxes(spark, corners):
    """Registry rows of axis-parallel boxes (id, x0, y0, x1, y1)."""
    rows = [(i, 1, [[(x0, y0, None), (x1, y0, None), (x1, y1, None), (x0, y1, None)]]) for i, x0, y0, x1, y1 in corners]
    raw = spark.createDataFrame(rows, "identificatie string, voorkomenidentificatie int, rings array<array<struct<x double, y double, z double>>>")
    return fp.buildings(raw.selectExpr("*", "false AS kas_warenhuis", "2000 AS oorspronkelijkbouwjaar"))


def test_runs_compared(spark):
    lines = citydata.lines(spark)
    # the older run, made up for the test, had its ridge at 6 m
    lines = lines.selectExpr("file_name", "run_id", "written_at", "IF(run_id = 'r1', replace(line, '4500', '6000'), line) AS line")
    got = runs.compare_model_runs(lines).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.identificatie, r.lod, r.old_run, r.new_run, r.old_valid, r.new_valid) == ("HOUSE1", "2.2", "r1", "r2", True, True)
    assert (r.old_volume, r.new_volume, r.change) == pytest.approx((270, 225, 225 / 270 - 1))
