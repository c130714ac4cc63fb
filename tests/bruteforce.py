"""Independent, loop-based reimplementations of the crop-stage measures, for small test tables.

They follow the written rules directly (per building, per point, with numpy) and share no code
with the Spark jobs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def clean_ring(ring):
    pts = [(v["x"], v["y"]) for v in ring]
    out = []
    for p in pts:
        if not out or out[-1] != p:
            out.append(p)
    if len(out) > 1 and out[-1] == out[0]:
        out.pop()
    return out


def current_buildings(fp: pd.DataFrame) -> dict:
    """bid -> dict(rings, year_built, low_lod) for valid current outlines."""
    out = {}
    for bid, g in fp.groupby("identificatie"):
        row = g.sort_values("voorkomenidentificatie").iloc[-1]
        rings = row["rings"]
        if rings is None:
            continue
        rings = [clean_ring(r) for r in rings if r is not None]
        if not rings or len(rings[0]) < 3:
            continue
        kw = row["kas_warenhuis"]
        yb = row["oorspronkelijkbouwjaar"]
        out[bid] = dict(
            rings=rings,
            low_lod=bool(kw) if kw is not None and not pd.isna(kw) else False,
            year_built=None if yb is None or pd.isna(yb) else int(yb),
        )
    return out


def area(rings) -> float:
    def a(r):
        if len(r) < 3:
            return 0.0
        x0, y0 = rings[0][0]
        s = 0.0
        for i in range(len(r)):
            (x1, y1), (x2, y2) = r[i], r[(i + 1) % len(r)]
            s += (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)
        return abs(s) / 2

    return a(rings[0]) - sum(a(h) for h in rings[1:])


def inside_and_dist(rings, px: np.ndarray, py: np.ndarray):
    """Even-odd inside flags and distance to the nearest edge, vectorised over points."""
    cross = np.zeros(len(px), dtype=np.int64)
    d2 = np.full(len(px), np.inf)
    for r in rings:
        n = len(r)
        if n < 2:
            continue
        for i in range(n):
            (x1, y1), (x2, y2) = r[i], r[(i + 1) % n]
            if (y1, x1) > (y2, x2):
                x1, y1, x2, y2 = x2, y2, x1, y1
            if y1 != y2:
                xi = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                cross += ((y1 <= py) & (py < y2) & (px < xi)).astype(np.int64)
            dx, dy = x2 - x1, y2 - y1
            ll = dx * dx + dy * dy
            t = np.zeros(len(px)) if ll == 0 else np.clip(((px - x1) * dx + (py - y1) * dy) / ll, 0, 1)
            d2 = np.minimum(d2, (px - x1 - t * dx) ** 2 + (py - y1 - t * dy) ** 2)
    return cross % 2 == 1, np.sqrt(d2)


def clean_points(pts: pd.DataFrame) -> pd.DataFrame:
    p = pts[pts["z"] != -9999.0]
    return p.drop_duplicates()


def crops(bld: dict, pts: pd.DataFrame, buffer: float = 2.0) -> pd.DataFrame:
    """One row per (building, distinct kept point) that is inside or in the buffer."""
    pts = clean_points(pts).reset_index(drop=True)
    px, py = pts["x"].to_numpy(), pts["y"].to_numpy()
    parts = []
    for bid, b in bld.items():
        ext = b["rings"][0]
        xs, ys = [v[0] for v in ext], [v[1] for v in ext]
        m = (px >= min(xs) - buffer) & (px <= max(xs) + buffer) & (py >= min(ys) - buffer) & (py <= max(ys) + buffer)
        if not m.any():
            continue
        sub = pts[m].copy()
        ins, d = inside_and_dist(b["rings"], sub["x"].to_numpy(), sub["y"].to_numpy())
        sub["inside"] = ins
        sub["in_buffer"] = (~ins) & (d <= buffer)
        sub = sub[sub["inside"] | sub["in_buffer"]]
        sub["bid"] = bid
        parts.append(sub)
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


def percentile(values, q):
    v = np.sort(np.asarray(values, dtype=float))
    if len(v) == 0:
        return None
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return float(v[lo] + (v[hi] - v[lo]) * (pos - lo))


def crop_counts(c: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for (bid, src), g in c.groupby(["bid", "source"]):
        rows.append(dict(
            identificatie=bid, source=src,
            inside_points=int(g["inside"].sum()), buffer_points=int(g["in_buffer"].sum()),
            roof_points=int((g["inside"] & (g["classification"] == 6)).sum()),
            ground_points=int((g["in_buffer"] & (g["classification"] == 2)).sum()),
        ))
    return pd.DataFrame(rows)


def ground(c: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for (bid, src), g in c.groupby(["bid", "source"]):
        gp = g[g["in_buffer"] & (g["classification"] == 2)]["z"]
        h = percentile(gp, 0.05)
        if h is None and g["inside"].any():
            h = float(g[g["inside"]]["z"].min())
        rows.append(dict(identificatie=bid, source=src, ground_points=len(gp), h_ground=h))
    return pd.DataFrame(rows)


def cells_of(b, cell=0.5):
    ext = b["rings"][0]
    xs, ys = [v[0] for v in ext], [v[1] for v in ext]
    cxs = np.arange(math.floor(min(xs) / cell), math.floor(max(xs) / cell) + 1)
    cys = np.arange(math.floor(min(ys) / cell), math.floor(max(ys) / cell) + 1)
    gx, gy = np.meshgrid(cxs, cys, indexing="ij")
    gx, gy = gx.ravel(), gy.ravel()
    ins, d = inside_and_dist(b["rings"], (gx + 0.5) * cell, (gy + 0.5) * cell)
    return gx[ins], gy[ins], d[ins]


def fraction_and_radius(bld: dict, c: pd.DataFrame, sources: list[str], cell=0.5) -> pd.DataFrame:
    inside = c[c["inside"]]
    filled = {}
    for (bid, src), g in inside.groupby(["bid", "source"]):
        filled[(bid, src)] = set(zip(np.floor(g["x"] / cell).astype(int), np.floor(g["y"] / cell).astype(int)))
    rows = []
    for bid, b in bld.items():
        gx, gy, dout = cells_of(b, cell)
        if len(gx) == 0:
            continue
        for src in sources:
            f = filled.get((bid, src), set())
            is_f = np.array([(int(a), int(bb)) in f for a, bb in zip(gx, gy)], dtype=bool)
            frac = float((~is_f).sum() / len(gx))
            if (~is_f).sum() == 0:
                rad = 0.0
            else:
                fx, fy = gx[is_f], gy[is_f]
                best = 0.0
                for ex, ey, eo in zip(gx[~is_f], gy[~is_f], dout[~is_f]):
                    dfill = np.sqrt(((fx - ex) ** 2 + (fy - ey) ** 2).min()) * cell if len(fx) else np.inf
                    best = max(best, min(dfill, eo))
                rad = float(best)
            rows.append(dict(identificatie=bid, source=src, cells=len(gx), fraction=frac, radius=rad))
    return pd.DataFrame(rows)


def raster(c: pd.DataFrame, cell=0.5) -> pd.DataFrame:
    i = c[c["inside"]].copy()
    i["cx"] = np.floor(i["x"] / cell).astype(np.int64)
    i["cy"] = np.floor(i["y"] / cell).astype(np.int64)
    r = i.groupby(["bid", "source", "cx", "cy"]).agg(n=("z", "size"), z_min=("z", "min"), z_max=("z", "max"))
    return r.reset_index().rename(columns={"bid": "identificatie"})


def choices(bld: dict, c: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """The survey chosen per building, straight from its points: gaps over 2 m cells, years, change, ranks."""
    inside = c[c["inside"]]
    groups = {k: g for k, g in inside.groupby(["bid", "source"])}
    config = {r.source: r for r in sources.itertuples()}
    best = min(r.quality for r in config.values() if not r.date_only)

    def year(source, g):
        if not pd.isna(config[source].year):
            return int(config[source].year)
        last = g["gps_time"].max()
        return None if pd.isna(last) else pd.Timestamp(last + 1e9 + 315964800, unit="s").year

    def changed(lidar, dim):
        tops = [g.assign(cx=np.floor(g["x"] / 0.5), cy=np.floor(g["y"] / 0.5)).groupby(["cx", "cy"])["z"].max()
                for g in (lidar, dim)]
        both = pd.concat(tops, axis=1, join="inner").to_numpy()
        return len(both) > 0 and (abs(both[:, 0] - both[:, 1]) > 1.2).sum() > len(both) / 2

    rows = []
    for bid, b in bld.items():
        gx, gy, _ = cells_of(b, 2.0)
        own = set(zip(gx.astype(int), gy.astype(int)))
        seen = {s: groups[bid, s] for s in config if (bid, s) in groups}
        gap = {s: 0.0 if not own else 1 - len(own & set(zip((g["x"] // 2).astype(int), (g["y"] // 2).astype(int)))) / len(own)
               for s, g in seen.items()}
        years = {s: year(s, g) for s, g in seen.items()}
        usable = [s for s in seen if gap[s] <= 0.1 + 1e-12 and (years[s] is None or b["year_built"] is None or years[s] >= b["year_built"])]
        ranked = sorted((s for s in usable if not config[s].date_only), key=lambda s: (config[s].quality, s))
        pick, reason = (ranked[0], "preferred" if config[ranked[0]].quality == best else "fallback") if ranked else (None, None)
        newer = (pick and "DIM" in usable and pick != "DIM" and None not in (years["DIM"], years[pick])
                 and years["DIM"] > years[pick] and changed(seen[pick], seen["DIM"]))
        if usable and (not pick or newer):
            pick, reason = min(usable, key=lambda s: (years[s] is None, -(years[s] or 0), s)), "newer"
        elif not pick and seen:
            pick, reason = min(seen, key=lambda s: (bool(config[s].date_only), gap[s], s)), "best_effort"
        rows.append(dict(identificatie=bid, source=pick, year=years.get(pick), reason=reason or "no_points"))
    return pd.DataFrame(rows)
