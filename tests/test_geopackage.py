"""Per-tile GeoPackages open in SQLite with the expected tables, rows and geometry blobs."""

import sqlite3
import struct

from lodforge.operators import footprints as fp
from lodforge.sinks import geopackage as gp
from lodforge.sources import tables as tb


def test_tile_geopackages(spark, sf01):
    b = fp.assign_tiles(fp.buildings(tb.read_footprints_table(spark, sf01)))
    tiles = gp.tile_geopackages(b).collect()
    per_tile = {(r.tile_x, r.tile_y): r.n for r in b.groupBy("tile_x", "tile_y").count()
                .withColumnRenamed("count", "n").collect()}
    assert {(t.tile_x, t.tile_y): t.features for t in tiles} == per_tile
    con = sqlite3.connect(":memory:")
    con.deserialize(tiles[0].gpkg)
    assert con.execute("PRAGMA application_id").fetchone()[0] == 0x47504B47
    assert con.execute("SELECT data_type, srs_id FROM gpkg_contents").fetchall() == [("features", 2154)]
    assert con.execute("SELECT count(*) FROM pand").fetchone()[0] == tiles[0].features
    blob = con.execute("SELECT geom FROM pand LIMIT 1").fetchone()[0]
    magic, version, flags, srs = struct.unpack("<2sBBi", blob[:8])
    assert (magic, version, flags, srs) == (b"GP", 0, 3, 2154)
    byte_order, wkb_type = struct.unpack("<BI", blob[40:45])
    assert (byte_order, wkb_type) == (1, 3)
