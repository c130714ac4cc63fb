"""Lambert-93 to longitude and latitude."""

import pytest

from lodforge.functions import projection as pj


def test_sample_point(spark):
    df = spark.createDataFrame([(380950.3, 6263549.0)], "x double, y double")
    r = pj.with_lonlat(df, "x", "y").collect()[0]
    assert r.lon == pytest.approx(-0.9380183, abs=1e-7)
    assert r.lat == pytest.approx(43.3994453, abs=1e-7)


def test_projection_origin(spark):
    # the projection's own origin maps to 3 E, 46.5 N
    df = spark.createDataFrame([(700000.0, 6600000.0)], "x double, y double")
    r = pj.with_lonlat(df, "x", "y").collect()[0]
    assert (r.lon, r.lat) == pytest.approx((3.0, 46.5), abs=1e-9)


def test_other_systems_rejected():
    with pytest.raises(ValueError):
        pj.check_pair("EPSG:2154", "EPSG:3857")
