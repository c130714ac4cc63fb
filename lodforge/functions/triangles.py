"""Triangles of plane polygons with holes, by cutting off ears."""

from __future__ import annotations

import numpy as np

Point = tuple[float, float]


def _turn(a: Point, b: Point, c: Point) -> float:
    """Twice the area of a triangle, positive if it turns left."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _cross(a: Point, b: Point, c: Point, d: Point) -> bool:
    """Whether two segments meet other than in a common end."""
    if {a, b} & {c, d}:
        # From a common end, they only meet again if one runs along the other.
        s, t = (a, b) if a in (c, d) else (b, a)
        o = d if s == c else c
        return _turn(s, t, o) == 0 and (t[0] - s[0]) * (o[0] - s[0]) + (t[1] - s[1]) * (o[1] - s[1]) > 0
    p, q, r, s = _turn(a, b, c), _turn(a, b, d), _turn(c, d, a), _turn(c, d, b)
    return min(p, q) <= 0 <= max(p, q) and min(r, s) <= 0 <= max(r, s) and not p == q == 0


def _flat(corners: np.ndarray, sizes: list[int]) -> list[Point]:
    """Corners seen along the outer ring's normal, so that this ring turns left."""
    ring = corners[:sizes[0]] - corners[0]
    normal = np.cross(ring, np.roll(ring, -1, axis=0)).sum(axis=0)
    drop = int(abs(normal).argmax())
    axes = [(drop + 1) % 3, (drop + 2) % 3]
    if normal[drop] < 0:
        axes.reverse()
    return list(map(tuple, (corners[:, axes] - corners[0, axes]).tolist()))


def _bridged(points: list[Point], rings: list[list[int]]) -> list[int]:
    """One ring for all: each hole is tied to the nearest corner that it sees, by an edge that is passed twice."""
    outer, *holes = rings
    holes.sort(key=lambda h: -max(points[i][0] for i in h))
    for k, hole in enumerate(holes):
        start = max(range(len(hole)), key=lambda i: points[hole[i]])
        p = points[hole[start]]
        walls = [(r[i - 1], r[i]) for r in (outer, *holes[k:]) for i in range(len(r))]
        near = sorted(range(len(outer)), key=lambda i: (points[outer[i]][0] - p[0]) ** 2 + (points[outer[i]][1] - p[1]) ** 2)

        def seen(i: int) -> bool:
            a, q, b = points[outer[i - 1]], points[outer[i]], points[outer[(i + 1) % len(outer)]]
            # The edge has to leave its corner into the polygon; this matters where earlier holes are tied.
            inner = (_turn(a, q, p) > 0 and _turn(q, b, p) > 0) if _turn(a, q, b) > 0 else (_turn(a, q, p) > 0 or _turn(q, b, p) > 0)
            return inner and not any(_cross(p, q, points[c], points[d]) for c, d in walls)

        at = next((i for i in near if seen(i)), near[0])
        outer = outer[:at + 1] + hole[start:] + hole[:start + 1] + outer[at:]
    return outer


def triangulate(corners: np.ndarray, sizes: list[int]) -> list[tuple[int, int, int]]:
    """Triangles, as numbers of corners, of a polygon whose rings have ``sizes`` corners each, the outer one first.

    A polygon of n corners and h holes has n - 2 + 2h triangles that turn like its outer ring, whatever the holes' order.
    Where a polygon crosses itself or has no area, there are as many, but they may overlap.
    """
    points = _flat(corners, sizes)
    rings, start = [], 0
    for size in sizes:
        ring = list(range(start, start + size))
        area = sum(points[ring[i - 1]][0] * points[ring[i]][1] - points[ring[i]][0] * points[ring[i - 1]][1] for i in range(size))
        rings.append(ring[::-1] if start and area > 0 else ring)
        start += size
    ring = _bridged(points, rings) if len(rings) > 1 else rings[0]
    found = []
    while len(ring) > 3:
        best = None
        for i, b in enumerate(ring):
            a, c = ring[i - 1], ring[(i + 1) % len(ring)]
            p, q, r = points[a], points[b], points[c]
            area = _turn(p, q, r)
            if area <= 0:
                continue
            if all(v in (p, q, r) or _turn(p, q, v) < 0 or _turn(q, r, v) < 0 or _turn(r, p, v) < 0 for v in (points[k] for k in ring)):
                best = i
                break
        if best is None:  # without an ear, what is left is flat: take off its flattest corner
            best = min(range(len(ring)), key=lambda i: abs(_turn(points[ring[i - 1]], points[ring[i]], points[ring[(i + 1) % len(ring)]])))
        found.append((ring[best - 1], ring[best], ring[(best + 1) % len(ring)]))
        del ring[best]
    return [*found, tuple(ring)]
