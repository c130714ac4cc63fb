"""Made-up CityJSON feature lines for tests: a gable house and a flat block.

The gable house is 10 x 6 m with eaves at 3 m and the ridge at 4.5 m along y = 3, origin on the grid,
so its volume is 225 m3 and its roof heights over a 0.5 m raster are known in closed form.
"""

import datetime as dt
import json

# integer millimetres with scale 0.001 and translate 0
GABLE_VERTICES = [
    [0, 0, 0], [10000, 0, 0], [10000, 6000, 0], [0, 6000, 0],
    [0, 0, 3000], [10000, 0, 3000], [10000, 6000, 3000], [0, 6000, 3000],
    [0, 3000, 4500], [10000, 3000, 4500],
]
GABLE_FACES = [
    [[0, 3, 2, 1]],          # floor
    [[4, 5, 9, 8]],          # roof, south
    [[6, 7, 8, 9]],          # roof, north
    [[0, 1, 5, 4]],          # wall, south
    [[1, 2, 6, 9, 5]],       # wall, east gable
    [[2, 3, 7, 6]],          # wall, north
    [[3, 0, 4, 8, 7]],       # wall, west gable
]
GABLE_LABELS = [0, 1, 1, 2, 2, 2, 2]
SURFACES = [{"type": "GroundSurface"}, {"type": "RoofSurface"}, {"type": "WallSurface"}, {"type": "WallSurface"}]


def header(translate=(0.0, 0.0, 0.0)) -> str:
    return json.dumps({"type": "CityJSON", "version": "1.1",
                       "transform": {"scale": [0.001, 0.001, 0.001], "translate": list(translate)},
                       "CityObjects": {}, "vertices": []})


def gable_feature(bid="HOUSE1", year=1990, shift=0) -> str:
    part = f"{bid}-0"
    verts = [[v[0] + shift, v[1], v[2]] for v in GABLE_VERTICES]
    return json.dumps({
        "type": "CityJSONFeature", "id": bid,
        "CityObjects": {
            bid: {"type": "Building", "attributes": {"identificatie": bid, "oorspronkelijkbouwjaar": year},
                  "children": [part],
                  "geometry": [{"type": "MultiSurface", "lod": "0", "boundaries": [[[0, 1, 2, 3]]]}]},
            part: {"type": "BuildingPart", "parents": [bid],
                   "geometry": [{"type": "Solid", "lod": "2.2", "boundaries": [GABLE_FACES],
                                 "semantics": {"surfaces": SURFACES, "values": [GABLE_LABELS]}}]},
        },
        "vertices": verts,
    })


def lines(spark):
    t0 = dt.datetime(2023, 8, 17, 9, 0)
    t1 = dt.datetime(2023, 8, 18, 9, 0)
    good = gable_feature()
    rows = [
        ("metadata.jsonl", "r1", t0, header()),
        ("metadata.jsonl", "r2", t1, header()),
        # older run wrote the house shifted by 1 m; the later run counts
        ("features/HOUSE1.city.jsonl", "r1", t0 + dt.timedelta(hours=1), gable_feature(shift=1000)),
        ("features/HOUSE1.city.jsonl", "r2", t1 + dt.timedelta(hours=1), good),
        ("features/HOUSE1.city.jsonl", "r2", t1 + dt.timedelta(hours=1), good),
        # a line cut off in the middle, made up for the test
        ("features/HOUSE2.city.jsonl", "r2", t1 + dt.timedelta(hours=2), good[: len(good) // 2]),
    ]
    return spark.createDataFrame(rows, "file_name string, run_id string, written_at timestamp, line string")
