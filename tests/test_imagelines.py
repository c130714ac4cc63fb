"""Lines found in made-up roof images with known borders."""

import math

import numpy as np
import pytest

from lodforge.operators import imagelines as il

SIZE = (12.0, 8.0)  # of each roof, in metres


def roof(number, turn, paint, split=None):
    """Edges of a turned rectangle and the image rows around it; ``paint`` gives the grey at a place on the roof."""
    x0, y0 = 1000.0 + 40 * number, 2000.0
    c, s = math.cos(math.radians(turn)), math.sin(math.radians(turn))
    corners = [(x0 + c * u - s * v, y0 + s * u + c * v) for u, v in ((0, 0), (SIZE[0], 0), SIZE, (0, SIZE[1]))]
    edges = [tuple(v for p in sorted((corners[i], corners[(i + 1) % 4]), key=lambda p: (p[1], p[0])) for v in p) for i in range(4)]
    noise = np.random.default_rng(number)
    rows = []
    west, south = int(min(p[0] for p in corners) * 4) - 8, int(min(p[1] for p in corners) * 4) - 8
    east, north = int(max(p[0] for p in corners) * 4) + 8, int(max(p[1] for p in corners) * 4) + 8
    for py in range(south, north):
        grey = []
        for px in range(west, east):
            x, y = (px + 0.5) / 4 - x0, (py + 0.5) / 4 - y0
            u, v = c * x + s * y, -s * x + c * y
            value = paint(u, v) if 0 <= u < SIZE[0] and 0 <= v < SIZE[1] else 40
            grey.append(None if value is None else int(value + noise.integers(-4, 5)))
        cut = (int(split * 4) if split else east) - west
        rows.append(("a", 0.0, 0.0, 0.25, py, west, grey[:cut]))
        if grey[cut:]:  # the rest stands in the next image, which counts from its own corner
            rows.append(("b", split, 0.0, 0.25, py, 0, grey[cut:]))
    to_world = lambda u, v: (x0 + c * u - s * v, y0 + s * u + c * v)
    return edges, rows, to_world


def halves(u, v):
    return 100 if v < 4 else 150


def with_specks(u, v):
    return 255 if (int(u * 4) % 9, int(v * 4) % 7) == (3, 3) else 20 if 5 < u < 6.1 and 2 < v < 3.1 else 120


CASES = {  # what is painted, and the ends of the line that it has
    "level border": (0, halves, None, ((0, 4), (12, 4))),
    "turned border": (33, halves, None, ((0, 4), (12, 4))),
    "upright border": (0, lambda u, v: 100 if u < 5 else 60, None, ((5, 0), (5, 8))),
    "slanted border": (0, lambda u, v: 180 if u + v < 10 else 90, None, ((2, 8), (10, 0))),
    "border that ends": (20, lambda u, v: 170 if u < 6 and v < 4 else 110, None, None),
    "two images": (0, halves, 1247.0, ((0, 4), (12, 4))),
    "hidden strip": (0, lambda u, v: None if 5 < u < 6.5 else halves(u, v), None, ((0, 4), (12, 4))),
    "even": (15, lambda u, v: 130, None, ()),
    "specks": (0, with_specks, None, ()),
    "beside the outline": (0, lambda u, v: 100 if v < 0.4 else 150, None, ()),
    "short border": (0, lambda u, v: 30 if 11 < u and 4 < v < 5.2 else 130, None, ()),
}


@pytest.fixture(scope="module")
def lines(spark):
    made = {name: roof(i, turn, paint, split) for i, (name, (turn, paint, split, _)) in enumerate(CASES.items())}
    bld = spark.createDataFrame([(name, [dict(zip(("ax", "ay", "bx", "by"), e)) for e in edges]) for name, (edges, _, _) in made.items()],
                                "bid string, edges array<struct<ax:double,ay:double,bx:double,by:double>>")
    pixels = spark.createDataFrame([r for _, rows, _ in made.values() for r in rows],
                                   "image_name string, origin_x double, origin_y double, pixel_size double, py long, px long, grey array<int>")
    found = {name: [] for name in CASES}
    for r in il.image_lines(bld, pixels).collect():
        found[r.bid].append(r)
    return {name: (found[name], made[name][2]) for name in CASES}


@pytest.mark.parametrize("name", [n for n, c in CASES.items() if c[3] is not None])
def test_lines(lines, name):
    found, to_world = lines[name]
    want = CASES[name][3]
    assert len(found) == (1 if want else 0)
    if want:
        a, b = (to_world(*p) for p in want)
        p, q = (found[0].x1, found[0].y1), (found[0].x2, found[0].y2)
        assert min(max(math.dist(a, p), math.dist(b, q)), max(math.dist(a, q), math.dist(b, p))) <= 0.75
        paint = CASES[name][1]
        contrast = abs(paint(4, 1) - paint(7, 7))
        assert found[0].contrast == pytest.approx(contrast, rel=0.1)


def test_a_corner_gives_two_lines(lines):
    found, to_world = lines["border that ends"]
    ends = [sorted([(r.x1, r.y1), (r.x2, r.y2)], key=lambda p: math.dist(p, to_world(6, 4))) for r in found]
    assert len(ends) == 2 and all(math.dist(e[0], to_world(6, 4)) < 0.75 for e in ends)
    assert min(math.dist(e[1], to_world(0, 4)) for e in ends) < 0.75 and min(math.dist(e[1], to_world(6, 0)) for e in ends) < 0.75
