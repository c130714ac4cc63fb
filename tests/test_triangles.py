"""Triangulated polygons: number, area and orientation."""

import math
import random

import numpy as np
import pytest

from lodforge.functions.triangles import triangulate


def area(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1])) / 2


def star(seed, n, x=0.0, y=0.0, size=10.0):
    """A made-up ring that turns left around its middle, mostly concave."""
    pick = random.Random(seed)
    return [(x + size * r * math.cos(2 * math.pi * i / n), y + size * r * math.sin(2 * math.pi * i / n))
            for i, r in ((i, pick.uniform(0.4, 1)) for i in range(n))]


def check(rings, tilt=0.0):
    flat = [p for r in rings for p in r]
    corners = np.array([(x, y * math.cos(tilt), 5 + y * math.sin(tilt)) for x, y in flat]) + [370_000, 6_250_000, 0]
    found = triangulate(corners, [len(r) for r in rings])
    holes = len(rings) - 1
    assert len(found) == len(flat) - 2 + 2 * holes
    parts = [area([flat[i] for i in t]) for t in found]
    whole = area(rings[0])
    want = abs(whole) - sum(abs(area(r)) for r in rings[1:])
    assert all(p * whole >= -1e-6 for p in parts) and abs(sum(parts)) == pytest.approx(want, rel=1e-7)


@pytest.mark.parametrize("seed", range(30))
def test_concave_polygons(seed):
    ring = star(seed, 3 + seed)
    check([ring], tilt=seed / 10)
    check([ring[::-1]])


@pytest.mark.parametrize("seed", range(30))
def test_polygons_with_holes(seed):
    places = [(-1.8, 0), (1.8, 0), (0, 1.8), (0, -1.8), (0, 0)]
    holes = [star(seed + i, 3 + seed % 5, x, y, 0.8)[::random.Random(seed).choice((1, -1))] for i, (x, y) in enumerate(places[:1 + seed % 5])]
    check([star(seed, 9 + seed), *holes], tilt=1.0)


def test_courtyard_and_straight_corners():
    outer = [(0, 0), (5, 0), (10, 0), (10, 10), (5, 10), (0, 10)]
    check([outer, [(3, 3), (7, 3), (7, 7), (3, 7)]])
    check([outer])
    check([[(0, 0), (10, 0), (10, 2), (2, 2), (2, 8), (10, 8), (10, 10), (0, 10)]], tilt=math.pi / 2)


def test_polygon_without_area():
    assert len(triangulate(np.array([(0.0, 0, 0), (1, 0, 0), (2, 0, 0), (3, 0, 0)]), [4])) == 2
