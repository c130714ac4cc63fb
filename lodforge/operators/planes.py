"""Roof planes of all buildings at once, by region growing over small patches.

* A building's roof points fall into square patches that hold a few points each. Every patch starts as a region with
  the plane through its points.
* In each round, a region joins the largest neighbouring region whose plane its points fit. Only the regions' moments are
  added, so a plane is refitted without reading its points again.
* When no region fits a neighbour any more, every point takes the nearest plane among those around its patch.

The points stay spread over many tasks, by joins and aggregations keyed by building, survey and patch. Only the moments
of the patches of one roof, which its area bounds, meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodforge.operators import reconstruct as rc

OWNER = ["bid", "source"]
PAIRS = ("xx", "yy", "zz", "xy", "xz", "yz")
MOMENTS = ("c", "x", "y", "z", *PAIRS)
MIN_PATCH_POINTS = 4
MINOR = 4  # strips of patches that straddle a ridge are smaller than its roofs by more than this factor


def with_patches(points: DataFrame, k: int) -> DataFrame:
    """Add each point's place relative to its building (lx, ly, lz) and its patch (cx, cy).

    Patches are squares sized by the density of a building's points, so that two by two of them hold about ``k`` points.
    """
    squares = points.groupBy(*OWNER, F.floor("x").alias("sx"), F.floor("y").alias("sy")).agg(
        F.count(F.lit(1)).alias("c"), *[F.sum(v).alias(v) for v in "xyz"])
    frame = squares.groupBy(*OWNER).agg(
        F.greatest(F.lit(0.5), F.sqrt(F.lit(k / 4.0) * F.count(F.lit(1)) / F.sum("c"))).alias("patch"),
        *[(F.sum(v) / F.sum("c")).alias(f"o{v}") for v in "xyz"])
    p = points.join(frame, OWNER).select(*points.columns, "patch", *[(F.col(v) - F.col(f"o{v}")).alias(f"l{v}") for v in "xyz"])
    return p.withColumn("cx", F.floor(F.col("lx") / F.col("patch"))).withColumn("cy", F.floor(F.col("ly") / F.col("patch")))


def grow_regions(patches: DataFrame, epsilon: float, normal_angle: float) -> DataFrame:
    """Grow planar regions from patches (bid, source, cx, cy and moments).

    Returns each patch with its region ``r`` and that region's plane: its points ``c``, centre (mx, my, mz) and slopes
    along x and y (gx, gy). All rounds over one building and survey run in one task. It holds only the moments of the
    patches, of which there are at most four a square metre, however dense the points.

    A region fits a larger neighbour if their normals agree and its points lie off the neighbour's plane by less than
    half of ``epsilon`` more than off their own. It joins the largest one that it fits, provided that this one stays
    where it is in this round. Rounds end when no region fits a neighbour.
    """
    # defined here so that it is shipped to the executors by value, with no import of this package
    moments = list(MOMENTS)

    def _grow(pdf):
        """Join the patches of one building and survey into regions."""
        import numpy as np

        def fit(m):
            """Planes (c, mx, my, mz, gx, gy) and covariances; slopes are NaN where all points lie on one line."""
            mean = m[:, 1:4] / m[:, :1]
            cov = m[:, 4:] / m[:, :1] - mean[:, [0, 1, 2, 0, 0, 1]] * mean[:, [0, 1, 2, 1, 2, 2]]
            xx, yy, _, xy, xz, yz = cov.T
            spread = xx * yy - xy * xy
            spread = np.where(spread > 1e-6 * (xx + yy) ** 2, spread, np.nan)
            return np.column_stack([m[:, 0], mean, (xz * yy - yz * xy) / spread, (yz * xx - xz * xy) / spread]), cov

        def product(p, q):
            """Product of the upward normals of two planes, both one long vertically."""
            return 1 + p[:, 4] * q[:, 4] + p[:, 5] * q[:, 5]

        def variance_off(p, cov):
            """Variance of a region's points along the normal of a plane."""
            gx, gy = p[:, 4], p[:, 5]
            xx, yy, zz, xy, xz, yz = cov.T
            return (gx * gx * xx + gy * gy * yy + zz + 2 * (gx * gy * xy - gx * xz - gy * yz)) / product(p, p)

        sums = pdf[moments].to_numpy(float)
        plane, cov = fit(sums)
        flat = variance_off(plane, cov) <= epsilon ** 2
        pdf, sums, plane, cov = pdf[flat], sums[flat], plane[flat], cov[flat]
        at = {place: i for i, place in enumerate(zip(pdf["cx"], pdf["cy"]))}
        beside = [(i, at.get((x + dx, y + dy))) for (x, y), i in at.items() for dx, dy in ((1, 0), (0, 1), (1, 1), (1, -1))]
        borders = np.array([b for b in beside if b[1] is not None], np.int64).reshape(-1, 2)
        tie = np.empty(len(pdf), np.int64)  # settles which of two regions with as many points is the larger one
        tie[np.lexsort((pdf["r"], pdf["h"]))] = np.arange(len(pdf))
        region = np.arange(len(pdf))
        while len(borders):
            a, b = np.concatenate([borders, borders[:, ::-1]]).T
            larger = (plane[b, 0] > plane[a, 0]) | ((plane[b, 0] == plane[a, 0]) & (tie[b] > tie[a]))
            a, b = a[larger], b[larger]
            p, q = plane[a], plane[b]
            off = p[:, 3] - q[:, 3] - q[:, 4] * (p[:, 1] - q[:, 1]) - q[:, 5] * (p[:, 2] - q[:, 2])
            # a plane through few points lies closer to them than their noise: three of its degrees of freedom are theirs
            noise = variance_off(p, cov[a]) * p[:, 0] / (p[:, 0] - 3)
            fits = (product(p, q) / np.sqrt(product(p, p) * product(q, q)) >= normal_angle) & (
                off * off / product(q, q) + variance_off(q, cov[a]) - noise <= (epsilon / 2) ** 2)
            a, b = a[fits], b[fits]
            into = np.arange(len(pdf))
            order = np.lexsort((tie[b], plane[b, 0]))  # of several, the last and largest one is kept
            into[a[order]] = b[order]
            moves = np.flatnonzero((into != np.arange(len(into))) & (into[into] == into))
            if not len(moves):
                break
            new = np.arange(len(pdf))
            new[moves] = into[moves]
            np.add.at(sums, new[moves], sums[moves])
            grown = np.unique(new[moves])
            plane[grown], cov[grown] = fit(sums[grown])
            region, borders = new[region], np.sort(new[borders], axis=1)
            borders = np.unique(borders[borders[:, 0] != borders[:, 1]], axis=0)
        out = pdf[["bid", "source", "cx", "cy"]].copy()
        out["r"] = pdf["r"].to_numpy()[region]
        for i, name in enumerate(("c", "mx", "my", "mz", "gx", "gy")):
            out[name] = plane[region, i]
        return out

    number = F.shiftleft(F.col("cx").cast("long"), 32) + F.col("cy")
    return patches.filter(F.col("c") >= MIN_PATCH_POINTS).withColumn("r", number).withColumn("h", F.xxhash64("r")).groupBy(*OWNER).applyInPandas(
        _grow, "bid string, source string, cx long, cy long, r long, c double, mx double, my double, mz double, gx double, gy double")


def detect_planes(points: DataFrame, epsilon: float = rc.PLANE_EPSILON, min_points: int = rc.PLANE_MIN_POINTS,
                  normal_angle: float = rc.PLANE_NORMAL_ANGLE, k: int = rc.KNN_K) -> tuple[DataFrame, DataFrame]:
    """Planes of each building and survey by region growing, from points (pid, bid, source, x, y, z).

    Returns the points with their ``plane_id`` and the planes. Regions join only if the cosine between their normals is at
    least ``normal_angle``. A point belongs to the nearest plane around it that is at most ``epsilon`` away, but not
    to one that is far smaller than another such plane. Planes with fewer than ``min_points`` points are dropped; their
    points, like all others without a plane, have a null ``plane_id``. Roofs that don't touch get planes of their own,
    even at one height.
    """
    p = with_patches(points, k)
    products = [F.sum(F.col(f"l{a}") * F.col(f"l{b}")).alias(a + b) for a, b in PAIRS]
    patches = p.groupBy(*OWNER, "cx", "cy").agg(F.count(F.lit(1)).alias("c"), *[F.sum(f"l{v}").alias(v) for v in "xyz"], *products)
    regions = grow_regions(patches, epsilon, normal_angle)
    # at most nine regions lie around a patch, so they fit into one row beside each of its points
    steps = F.sequence(F.lit(-1), F.lit(1))
    around = regions.withColumn("i", F.explode(steps)).withColumn("j", F.explode(steps)).groupBy(
        *OWNER, (F.col("cx") + F.col("i")).alias("cx"), (F.col("cy") + F.col("j")).alias("cy")).agg(
        F.collect_set(F.struct("r", "c", "mx", "my", "mz", "gx", "gy")).alias("planes"))
    near = p.join(around, [*OWNER, "cx", "cy"], "left").withColumn("near", F.expr(f"""filter(transform(planes, q -> struct(
        abs(lz - q.mz - q.gx * (lx - q.mx) - q.gy * (ly - q.my)) / sqrt(1 + q.gx * q.gx + q.gy * q.gy) AS d, q.r AS r, q.c AS c)),
        q -> q.d <= {float(epsilon)!r}D)"""))
    near = near.withColumn("most", F.array_max("near.c")).withColumn("near", F.expr(f"array_min(filter(near, q -> {MINOR} * q.c >= most))"))
    near = near.withColumn("plane_id", F.when(F.col("near").isNotNull(), F.xxhash64(*OWNER, "near.r"))).select(
        "pid", *OWNER, "x", "y", "z", "plane_id").checkpoint()
    planes = rc.covariance_normal(near.filter(F.col("plane_id").isNotNull()), [*OWNER, "plane_id"]).filter(F.col("count") >= min_points)
    labelled = near.join(planes.select(*OWNER, "plane_id", F.lit(True).alias("keep")), [*OWNER, "plane_id"], "left").withColumn(
        "plane_id", F.when(F.col("keep"), F.col("plane_id"))).drop("keep")
    n = F.col("n")
    return labelled.select("pid", *OWNER, "x", "y", "z", "plane_id"), planes.withColumn(
        "slope_deg", F.degrees(F.acos(F.least(F.lit(1.0), F.abs(n.z))))).withColumn(
        "offset", n.x * F.col("mx") + n.y * F.col("my") + n.z * F.col("mz"))
