"""One GeoPackage per tile, built inside the task that holds the tile.

Each tile's buildings are grouped to one task (a tile is bounded in size), written into an in-memory
SQLite database with the GeoPackage tables (spatial reference systems, contents, geometry columns and
a ``pand`` feature table of footprint polygons in standard GeoPackage binary geometry), and returned
as the bytes of that file. The job stores one row per tile (tile, feature count, file bytes) in a
tile-partitioned table; unloading the bytes of a row gives the .gpkg file of that tile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GPKG_SCHEMA = "tile_x long, tile_y long, features long, gpkg binary"
LAMBERT93_WKT = (
    'PROJCS["RGF93 v1 / Lambert-93",GEOGCS["RGF93 v1",DATUM["Reseau_Geodesique_Francais_1993_v1",'
    'SPHEROID["GRS 1980",6378137,298.257222101]],PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]],'
    'PROJECTION["Lambert_Conformal_Conic_2SP"],PARAMETER["standard_parallel_1",49],'
    'PARAMETER["standard_parallel_2",44],PARAMETER["latitude_of_origin",46.5],PARAMETER["central_meridian",3],'
    'PARAMETER["false_easting",700000],PARAMETER["false_northing",6600000],UNIT["metre",1],'
    'AUTHORITY["EPSG","2154"]]'
)


def tile_geopackages(bld: DataFrame, srs_id: int = 2154, srs_wkt: str = LAMBERT93_WKT) -> DataFrame:
    """Per tile: a GeoPackage of its buildings' footprints (``bld`` needs tile_x, tile_y, bid, rings,
    year_built, area)."""
    rows = bld.select("tile_x", "tile_y", F.col("bid").alias("identificatie"), "rings", "year_built", "area")

    # defined here so that it is shipped to the executors by value, with no import of this package
    def build(pdf):
        import sqlite3
        import struct

        import pandas as pd

        def vertex(v):
            return (v["x"], v["y"]) if isinstance(v, dict) else (v[0], v[1])

        con = sqlite3.connect(":memory:")
        con.execute("PRAGMA application_id = 1196444487")
        con.execute("PRAGMA user_version = 10400")
        con.execute("CREATE TABLE gpkg_spatial_ref_sys (srs_name TEXT NOT NULL, srs_id INTEGER PRIMARY KEY, "
                    "organization TEXT NOT NULL, organization_coordsys_id INTEGER NOT NULL, definition TEXT NOT NULL, "
                    "description TEXT)")
        con.executemany("INSERT INTO gpkg_spatial_ref_sys VALUES (?, ?, ?, ?, ?, ?)", [
            ("Undefined cartesian SRS", -1, "NONE", -1, "undefined", None),
            ("Undefined geographic SRS", 0, "NONE", 0, "undefined", None),
            ("RGF93 v1 / Lambert-93", srs_id, "EPSG", srs_id, srs_wkt, None)])
        con.execute("CREATE TABLE gpkg_contents (table_name TEXT NOT NULL PRIMARY KEY, data_type TEXT NOT NULL, "
                    "identifier TEXT UNIQUE, description TEXT DEFAULT '', last_change DATETIME NOT NULL DEFAULT "
                    "(strftime('%Y-%m-%dT%H:%M:%fZ','now')), min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE, "
                    "srs_id INTEGER)")
        con.execute("CREATE TABLE gpkg_geometry_columns (table_name TEXT NOT NULL, column_name TEXT NOT NULL, "
                    "geometry_type_name TEXT NOT NULL, srs_id INTEGER NOT NULL, z TINYINT NOT NULL, m TINYINT NOT NULL, "
                    "CONSTRAINT pk_geom_cols PRIMARY KEY (table_name, column_name))")
        con.execute("CREATE TABLE pand (fid INTEGER PRIMARY KEY AUTOINCREMENT, geom POLYGON, identificatie TEXT, "
                    "oorspronkelijkbouwjaar INTEGER, area DOUBLE)")
        bounds = [float("inf"), float("inf"), float("-inf"), float("-inf")]
        for r in pdf.itertuples(index=False):
            rings = [[vertex(v) for v in ring] for ring in r.rings if ring is not None and len(ring) >= 3]
            if not rings:
                continue
            xs = [p[0] for p in rings[0]]
            ys = [p[1] for p in rings[0]]
            env = (min(xs), max(xs), min(ys), max(ys))
            bounds = [min(bounds[0], env[0]), min(bounds[1], env[2]), max(bounds[2], env[1]), max(bounds[3], env[3])]
            wkb = struct.pack("<BII", 1, 3, len(rings))
            for ring in rings:
                closed = ring + [ring[0]]
                wkb += struct.pack("<I", len(closed)) + b"".join(struct.pack("<dd", *p) for p in closed)
            # 'GP', version 0, flags: little endian with an [minx, maxx, miny, maxy] envelope
            blob = b"GP" + struct.pack("<BBi", 0, 0b011, srs_id) + struct.pack("<dddd", *env) + wkb
            year = None if r.year_built is None or pd.isna(r.year_built) else int(r.year_built)
            con.execute("INSERT INTO pand (geom, identificatie, oorspronkelijkbouwjaar, area) VALUES (?, ?, ?, ?)",
                        (blob, r.identificatie, year, float(r.area)))
        n = con.execute("SELECT count(*) FROM pand").fetchone()[0]
        con.execute("INSERT INTO gpkg_contents (table_name, data_type, identifier, min_x, min_y, max_x, max_y, srs_id) "
                    "VALUES ('pand', 'features', 'pand', ?, ?, ?, ?, ?)", (*bounds, srs_id))
        con.execute("INSERT INTO gpkg_geometry_columns VALUES ('pand', 'geom', 'POLYGON', ?, 0, 0)", (srs_id,))
        con.commit()
        data = con.serialize()
        con.close()
        return pd.DataFrame({"tile_x": [int(pdf["tile_x"].iloc[0])], "tile_y": [int(pdf["tile_y"].iloc[0])],
                             "features": [int(n)], "gpkg": [bytes(data)]})

    return rows.groupBy("tile_x", "tile_y").applyInPandas(build, GPKG_SCHEMA)
