"""Choice of a survey per building, on made-up candidates with known answers."""

import pytest

from lodforge.operators import coverage as cov

COLUMNS = ("bid string, source string, quality int, date_only boolean, usable boolean, year int, gap double, "
           "inside_points long, force_low_lod boolean")


def candidate(source, quality=1, usable=True, year=2020, date_only=False, gap=0.05, points=100):
    return source, quality, date_only, usable, year, gap, points, False


CASES = {
    "preferred": ([candidate("NEW", 1), candidate("OLD", 2, year=2015)], [], ("NEW", "preferred")),
    "fallback": ([candidate("NEW", 1, usable=False), candidate("OLD", 2, year=2015)], [], ("OLD", "fallback")),
    "newer": ([candidate("NEW", 1, year=2018), candidate("DIM", 3, year=2021, date_only=True)], ["NEW"], ("DIM", "newer")),
    "undated is not newest": ([candidate("A", 3, year=None, date_only=True), candidate("B", 3, year=2020, date_only=True)], [], ("B", "newer")),
    "tie": ([candidate("B", 1), candidate("A", 1)], [], ("A", "preferred")),
    "best_effort": ([candidate("A", usable=False, gap=0.6), candidate("B", usable=False, gap=0.4)], [], ("B", "best_effort")),
    "date_only last": ([candidate("A", usable=False, gap=0.2, date_only=True), candidate("B", usable=False, gap=0.4)], [], ("B", "best_effort")),
    "only date_only": ([candidate("A", usable=False, gap=0.2, date_only=True), candidate("B", usable=False, points=0)], [], ("A", "best_effort")),
    "no_points": ([candidate("A", usable=False, gap=1.0, points=0)], [], (None, "no_points")),
}


@pytest.mark.parametrize("name", CASES)
def test_choice(spark, name):
    rows, changed, want = CASES[name]
    candidates = spark.createDataFrame([("b", *r) for r in rows], COLUMNS)
    change = spark.createDataFrame([("b", s, True) for s in changed], "bid string, lidar_source string, changed boolean")
    sources = spark.createDataFrame([("NEW", 1), ("OLD", 2), ("A", 1), ("DIM", 3)], "source string, quality int").selectExpr(
        "source", "quality", "false AS date_only", "false AS force_low_lod")
    got = cov.select_source(candidates, change, sources).first()
    assert (got.source, got.reason) == want
