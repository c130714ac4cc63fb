"""Polygon arithmetic as Spark SQL expressions.

Rings are ``array<struct<x, y>>`` (exterior first, then holes), open (no closing vertex) and in any
orientation. Everything here is a built-in expression, so it runs inside the JVM next to the scan.

Edges are stored canonically: the end with the smaller ``(y, x)`` comes first. Two buildings that share
a wall then test a point on that wall with identical arithmetic, so it falls in exactly one of them.
World coordinates exceed 6,000,000 m, so products are formed only after subtracting a local origin.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_ring_sql(ring: str) -> str:
    """SQL for a ring without consecutive repeated vertices and without a closing vertex."""
    dedup = f"filter({ring}, (v, i) -> i = 0 OR v.x != get({ring}, i - 1).x OR v.y != get({ring}, i - 1).y)"
    return (
        f"transform(array({dedup}), d -> IF(size(d) > 1 AND d[size(d) - 1].x = d[0].x "
        f"AND d[size(d) - 1].y = d[0].y, slice(d, 1, size(d) - 1), d))[0]"
    )


def clean_rings(rings: str = "rings") -> Column:
    """2D cleaned rings; null rings inside the list are dropped."""
    flat = f"transform(filter({rings}, r -> r IS NOT NULL), r -> transform(r, v -> named_struct('x', v.x, 'y', v.y)))"
    return F.expr(f"transform({flat}, r -> {clean_ring_sql('r')})")


def ring_area_sql(ring: str, ox: str, oy: str) -> str:
    """Unsigned shoelace area of one ring, relative to origin (ox, oy)."""
    n = f"size({ring})"
    nxt = f"{ring}[(i + 1) % {n}]"
    cur = f"{ring}[i]"
    return (
        f"IF({n} < 3, 0D, abs(aggregate(sequence(0, {n} - 1), 0D, (a, i) -> a + "
        f"(({cur}.x - {ox}) * ({nxt}.y - {oy}) - ({nxt}.x - {ox}) * ({cur}.y - {oy})))) / 2)"
    )


def polygon_area(rings: str = "rings") -> Column:
    """Exterior area minus hole areas, whatever the ring orientation."""
    ox, oy = f"{rings}[0][0].x", f"{rings}[0][0].y"
    ext = ring_area_sql(f"{rings}[0]", ox, oy)
    holes = f"aggregate(slice({rings}, 2, size({rings})), 0D, (a, h) -> a + {ring_area_sql('h', ox, oy)})"
    return F.expr(f"IF(size({rings}) > 1, {ext} - {holes}, {ext})")


def ring_edges(rings: str = "rings") -> Column:
    """All edges of all rings, each as ``struct(ax, ay, bx, by)`` with (ay, ax) <= (by, bx)."""
    seg = (
        "transform(sequence(0, greatest(size(r), 1) - 1), i -> "
        "named_struct('p', get(r, i), 'q', get(r, (i + 1) % greatest(size(r), 1))))"
    )
    canon = (
        "IF(s.p.y < s.q.y OR (s.p.y = s.q.y AND s.p.x <= s.q.x), "
        "named_struct('ax', s.p.x, 'ay', s.p.y, 'bx', s.q.x, 'by', s.q.y), "
        "named_struct('ax', s.q.x, 'ay', s.q.y, 'bx', s.p.x, 'by', s.p.y))"
    )
    return F.expr(f"flatten(transform(filter({rings}, r -> size(r) >= 2), r -> transform({seg}, s -> {canon})))")


def inside_sql(edges: str, px: str, py: str, ox: str, oy: str) -> str:
    """SQL boolean: even-odd crossing test of (px, py) against all edges, relative to (ox, oy).

    Half-open in y, strict in x: a point on an edge shared by two polygons lands in exactly one.
    No division, so horizontal edges need no special case.
    """
    lx, ly = f"({px} - {ox})", f"({py} - {oy})"
    ax, ay, bx, by = f"(e.ax - {ox})", f"(e.ay - {oy})", f"(e.bx - {ox})", f"(e.by - {oy})"
    cond = (
        f"e.ay <= {py} AND {py} < e.by AND "
        f"({lx} - {ax}) * ({by} - {ay}) < ({ly} - {ay}) * ({bx} - {ax})"
    )
    return f"(aggregate({edges}, 0, (c, e) -> c + IF({cond}, 1, 0)) % 2 = 1)"


def min_dist2_sql(edges: str, px: str, py: str, ox: str, oy: str) -> str:
    """SQL double: smallest squared distance from (px, py) to any edge."""
    lx, ly = f"({px} - {ox})", f"({py} - {oy})"
    ax, ay = f"(e.ax - {ox})", f"(e.ay - {oy})"
    dx, dy = "(e.bx - e.ax)", "(e.by - e.ay)"
    ll = f"({dx} * {dx} + {dy} * {dy})"
    t = f"IF({ll} = 0, 0D, least(1D, greatest(0D, (({lx} - {ax}) * {dx} + ({ly} - {ay}) * {dy}) / {ll})))"
    d2 = f"pow({lx} - {ax} - {t} * {dx}, 2) + pow({ly} - {ay} - {t} * {dy}, 2)"
    return f"aggregate({edges}, CAST('Infinity' AS DOUBLE), (m, e) -> least(m, {d2}))"


def inside(edges: str, px: str, py: str, ox: str, oy: str) -> Column:
    return F.expr(inside_sql(edges, px, py, ox, oy))


def min_dist2(edges: str, px: str, py: str, ox: str, oy: str) -> Column:
    return F.expr(min_dist2_sql(edges, px, py, ox, oy))


def ring_bounds(ring: str) -> dict[str, Column]:
    """Bounding box columns of one ring."""
    return {
        "min_x": F.expr(f"array_min(transform({ring}, v -> v.x))"),
        "max_x": F.expr(f"array_max(transform({ring}, v -> v.x))"),
        "min_y": F.expr(f"array_min(transform({ring}, v -> v.y))"),
        "max_y": F.expr(f"array_max(transform({ring}, v -> v.y))"),
    }


def crossing_flag(px: str, py: str, ox: str, oy: str, ax: str = "ax", ay: str = "ay", bx: str = "bx",
                  by: str = "by") -> Column:
    """1 when the rightward ray from (px, py) crosses the canonical edge (ax, ay)-(bx, by), else 0.

    The per-row form of :func:`inside_sql`: edges as rows, summed by a plain aggregate, so the test
    runs in generated code instead of an interpreted lambda.
    """
    lx, ly = f"({px} - {ox})", f"({py} - {oy})"
    lax, lay, lbx, lby = f"({ax} - {ox})", f"({ay} - {oy})", f"({bx} - {ox})", f"({by} - {oy})"
    cond = (
        f"{ay} <= {py} AND {py} < {by} AND "
        f"({lx} - {lax}) * ({lby} - {lay}) < ({ly} - {lay}) * ({lbx} - {lax})"
    )
    return F.expr(f"IF({cond}, 1, 0)")


def edge_dist2(px: str, py: str, ox: str, oy: str, ax: str = "ax", ay: str = "ay", bx: str = "bx",
               by: str = "by") -> Column:
    """Squared distance from (px, py) to the segment (ax, ay)-(bx, by), per row."""
    lx, ly = f"({px} - {ox})", f"({py} - {oy})"
    lax, lay = f"({ax} - {ox})", f"({ay} - {oy})"
    dx, dy = f"({bx} - {ax})", f"({by} - {ay})"
    ll = f"({dx} * {dx} + {dy} * {dy})"
    t = f"IF({ll} = 0, 0D, least(1D, greatest(0D, (({lx} - {lax}) * {dx} + ({ly} - {lay}) * {dy}) / {ll})))"
    ex, ey = f"({lx} - {lax} - {t} * {dx})", f"({ly} - {lay} - {t} * {dy})"
    return F.expr(f"{ex} * {ex} + {ey} * {ey}")


def edge_rows(bld, cols=("bid",)):
    """One row per building edge: ``cols`` plus ax, ay, bx, by (canonical order)."""
    return bld.select(*cols, F.explode("edges").alias("e")).select(*cols, "e.ax", "e.ay", "e.bx", "e.by")
