"""EPSG:2154 (RGF93 / Lambert-93) to EPSG:4326 as column arithmetic.

Inverse Lambert conformal conic with two standard parallels on the GRS80 ellipsoid, after Snyder,
Map Projections: A Working Manual (1987), equations 15-1 to 15-11 and 7-9. The latitude is found by
a fixed number of fixed-point steps, enough for full double precision at these latitudes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lambert-93 definition: GRS80 ellipsoid, standard parallels 44 and 49 N, origin 3 E / 46.5 N,
# false easting 700000 m, false northing 6600000 m.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
LAMBERT93 = dict(lat1=44.0, lat2=49.0, lat0=46.5, lon0=3.0, false_easting=700000.0, false_northing=6600000.0)

SUPPORTED = {("EPSG:2154", "EPSG:4326"), ("EPSG:2154", "EPSG:2154"), ("EPSG:4326", "EPSG:4326")}
LATITUDE_STEPS = 8


def _constants(lat1, lat2, lat0, **_):
    f = 1.0 / GRS80_INV_F
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

    def t(phi):
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = GRS80_A * big_f * t(p0) ** n
    return e, n, big_f, rho0


def lambert93_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """Longitude and latitude in degrees of Lambert-93 easting ``x`` and northing ``y``."""
    e, n, big_f, rho0 = _constants(**LAMBERT93)
    dx = x - F.lit(LAMBERT93["false_easting"])
    dy = F.lit(rho0) - (y - F.lit(LAMBERT93["false_northing"]))
    rho = F.sqrt(dx * dx + dy * dy)
    t = F.pow(rho / F.lit(GRS80_A * big_f), F.lit(1.0 / n))
    theta = F.atan2(dx, dy)
    lon = theta / F.lit(n) + F.lit(math.radians(LAMBERT93["lon0"]))
    phi = F.lit(math.pi / 2) - 2 * F.atan(t)
    for _ in range(LATITUDE_STEPS):
        s = F.sin(phi)
        phi = F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - F.lit(e) * s) / (1 + F.lit(e) * s), F.lit(e / 2)))
    return F.degrees(lon), F.degrees(phi)


def with_lonlat(df, x: str, y: str, lon: str = "lon", lat: str = "lat"):
    """Add ``lon`` and ``lat`` (degrees) for Lambert-93 columns ``x`` and ``y``.

    Each fixed-point step of the latitude becomes its own column, so the expression stays linear in
    the number of steps instead of doubling with each one.
    """
    e, n, big_f, rho0 = _constants(**LAMBERT93)
    dx = F.col(x) - F.lit(LAMBERT93["false_easting"])
    dy = F.lit(rho0) - (F.col(y) - F.lit(LAMBERT93["false_northing"]))
    out = df.withColumn("_t", F.pow(F.sqrt(dx * dx + dy * dy) / F.lit(GRS80_A * big_f), F.lit(1.0 / n)))
    out = out.withColumn(lon, F.degrees(F.atan2(dx, dy) / F.lit(n) + F.lit(math.radians(LAMBERT93["lon0"]))))
    out = out.withColumn("_phi", F.lit(math.pi / 2) - 2 * F.atan(F.col("_t")))
    for _ in range(LATITUDE_STEPS):
        s = F.sin(F.col("_phi"))
        out = out.withColumn("_phi", F.lit(math.pi / 2) - 2 * F.atan(
            F.col("_t") * F.pow((1 - F.lit(e) * s) / (1 + F.lit(e) * s), F.lit(e / 2))))
    return out.withColumn(lat, F.degrees(F.col("_phi"))).drop("_t", "_phi")


def with_globe_transform(df, origin: str, column: str = "transform"):
    """Add the 4 x 4 matrix, by columns, that takes metres east, north and up of a Lambert-93 place to the globe.

    ``origin`` is an array of x, y and height. The result counts in metres from the earth's centre. The directions of
    the grid are measured over 100 m, so that its turn and scale at the place are included.
    """
    e2 = (2 - 1 / GRS80_INV_F) / GRS80_INV_F
    places = {"o": (0, 0), "e": (100, 0), "n": (0, 100)}
    out = df
    for p, (dx, dy) in places.items():
        out = out.withColumn("_x", F.col(origin)[0] + dx).withColumn("_y", F.col(origin)[1] + dy)
        out = with_lonlat(out, "_x", "_y", "_lon", "_lat")
        lon, lat, h = F.radians("_lon"), F.radians("_lat"), F.col(origin)[2]
        across = GRS80_A / F.sqrt(1 - e2 * F.sin(lat) ** 2)
        out = out.withColumn(f"_{p}", F.array((across + h) * F.cos(lat) * F.cos(lon), (across + h) * F.cos(lat) * F.sin(lon),
                                              (across * (1 - e2) + h) * F.sin(lat)))
        if p == "o":
            out = out.withColumn("_up", F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))
    axes = [F.array(*[(F.col(f"_{p}")[i] - F.col("_o")[i]) / 100 for i in range(3)], F.lit(0.0)) for p in "en"]
    matrix = F.concat(*axes, F.concat("_up", F.array(F.lit(0.0))), F.concat("_o", F.array(F.lit(1.0))))
    return out.withColumn(column, matrix).drop("_x", "_y", "_lon", "_lat", "_up", *[f"_{p}" for p in places])


def check_pair(src: str, dst: str) -> None:
    if (src.upper(), dst.upper()) not in SUPPORTED:
        raise ValueError(f"unsupported transformation {src} -> {dst}")
