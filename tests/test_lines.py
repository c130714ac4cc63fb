"""Merging of nearly parallel roof lines."""

import pytest

from lodforge.plans.reconstruction import merge_lines


def merged(spark, *segments):
    rows = [("b", "ridge", *map(float, s), ((s[2] - s[0]) ** 2 + (s[3] - s[1]) ** 2) ** 0.5) for s in segments]
    df = spark.createDataFrame(rows, "bid string, kind string, x0 double, y0 double, x1 double, y1 double, length double")
    return sorted((r.members, round(r.length, 2), min(r.x0, r.x1), max(r.x0, r.x1)) for r in merge_lines(df, dist=0.6, ext=1.0).collect())


def test_lines_on_both_sides_of_180_degrees_merge(spark):
    found = merged(spark, (0, 5, 10, 5.02), (8, 5.12, 20, 5.1), (0, -5, 10, -5))
    assert [m for m, *_ in found] == [1, 2]
    assert found[1][1] == pytest.approx(22, abs=0.01) and found[1][2:] == pytest.approx((-1, 21), abs=0.01)


def test_distant_and_crossing_lines_stay(spark):
    assert [m for m, *_ in merged(spark, (0, 0, 10, 0), (0, 1, 10, 1), (5, -5, 5, 5), (0, 0, 10, 2))] == [1] * 4
