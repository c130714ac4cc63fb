"""Straight lines in true-ortho images along which a roof's grey value changes.

Runs of pixels meet the rows of each building, so that only pixels on roofs are kept. Strips of a roof are searched
for the places where grey changes between neighbouring pixels; those places of a building then vote for lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodforge.functions import geometry as G
from lodforge.operators import coverage as cov

PIXEL = 0.25
#: Pixels are joined in blocks of so many columns, and searched in strips of so many rows that overlap by MARGIN.
BLOCK, STRIP, MARGIN = 256, 256, 6
MIN_CHANGE = 20.0
MIN_LENGTH = 1.5
NEAR_OUTLINE = 0.5
MAX_GAP = 0.75
#: Half the width, in metres, in which places count for a line.
TOLERANCE = 0.3

PLACES = "bid string, x double, y double, east double, north double"
LINES = "bid string, line_id int, x1 double, y1 double, x2 double, y2 double, contrast double"


def roof_pixels(bld: DataFrame, pixels: DataFrame, pixel: float = PIXEL) -> DataFrame:
    """Pieces of image rows that lie on a building: ``bid``, row, first column and grey values.

    Rows and columns count from the origin of the coordinates, so that images join without a seam.
    """
    def column(origin: str, own: str) -> F.Column:
        return (F.round(F.col(origin) / pixel) + F.col(own)).cast("long")

    def blocks(first: str, last: str) -> F.Column:
        return F.explode(F.sequence(F.floor(F.col(first) / BLOCK), F.floor(F.col(last) / BLOCK))).alias("block")

    runs = pixels.filter((F.col("pixel_size") == pixel) & (F.size("grey") > 0)).select(
        column("origin_y", "py").alias("cy"), column("origin_x", "px").alias("start"), "grey").withColumn(
        "end", F.col("start") + F.size("grey") - 1)
    rows = cov.footprint_rows(bld, pixel)
    both = runs.select("*", blocks("start", "end")).join(rows.select("*", blocks("first", "last")), ["cy", "block"])
    a = F.greatest("start", "first", F.col("block") * BLOCK)
    b = F.least("end", "last", (F.col("block") + 1) * BLOCK - 1)
    return both.withColumn("a", a).withColumn("n", b - a + 1).filter("n > 0").select(
        "bid", "cy", F.col("a").alias("cx"), F.slice("grey", (F.col("a") - F.col("start") + 1).cast("int"), F.col("n").cast("int")).alias("grey"))


def _without_specks(image: np.ndarray) -> np.ndarray:
    """Each pixel's median over 5 x 5 pixels; glare and small chimneys vanish, straight borders stay."""
    padded = np.pad(image, 2, constant_values=np.nan)
    around = np.stack([padded[j:j + image.shape[0], i:i + image.shape[1]] for j in range(5) for i in range(5)])
    around.sort(axis=0)  # missing values come last
    seen = (~np.isnan(around)).sum(axis=0)
    low, high = (np.take_along_axis(around, np.maximum(k, 0)[None], 0)[0] for k in ((seen - 1) // 2, seen // 2))
    return np.where(np.isnan(image), np.nan, (low + high) / 2)


def _changes(image: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and size of each change of grey along the rows: where it crosses the middle of both sides."""
    wide = np.pad(image, ((0, 0), (3, 4)), constant_values=np.nan)
    at = [wide[:, k:k + image.shape[1]] for k in range(8)]  # the pixel itself is at 3
    before, here, after, beyond = at[2], at[3], at[4], at[5]
    middle = (before + beyond) / 2
    left, right = (np.where(np.isnan(far), near, far) for far, near in ((at[0], before), (at[7], beyond)))
    change = right - left
    with np.errstate(invalid="ignore", divide="ignore"):
        crosses = (abs(beyond - before) >= MIN_CHANGE) & (abs(change) >= MIN_CHANGE) & ((here - middle) * (after - middle) <= 0) & (here != after)
        part = np.clip((middle - here) / (after - here), 0, 1)
    row, column = np.nonzero(crosses)
    return row, column + part[row, column], change[row, column]


def find_changes(strip: pd.DataFrame, pixel: float) -> pd.DataFrame:
    """Places of one strip of a building where grey changes, to the east or north; hidden pixels have neither."""
    bid, number = strip["bid"].iloc[0], strip["strip"].iloc[0]
    x0, y0 = strip["cx"].min(), strip["cy"].min()
    image = np.full((strip["cy"].max() - y0 + 1, (strip["cx"] + strip["grey"].str.len()).max() - x0), np.nan)
    hidden = []
    for cy, cx, grey in zip(strip["cy"], strip["cx"], strip["grey"]):
        values = np.array(grey, float)
        image[cy - y0, cx - x0:cx - x0 + len(values)] = values
        hidden += [(cx + i + 0.5, cy + 0.5, 0.0, 0.0) for i in np.flatnonzero(np.isnan(values))]
    image = _without_specks(image)
    row, column, change = _changes(image)
    found = [np.column_stack([x0 + column + 1, y0 + row + 0.5, change, np.zeros(len(row))])]
    column, row, change = _changes(image.T)
    found += [np.column_stack([x0 + column + 0.5, y0 + row + 1, np.zeros(len(row)), change]), np.array(hidden).reshape(-1, 4)]
    places = np.concatenate(found)
    places = places[np.floor(places[:, 1] / STRIP) == number]
    return pd.DataFrame({"bid": bid, "x": places[:, 0] * pixel, "y": places[:, 1] * pixel, "east": places[:, 2], "north": places[:, 3]})


def _best_line(x: np.ndarray, y: np.ndarray, votes: np.ndarray) -> tuple[float, float]:
    """Direction of the normal, and offset, of the line with most votes."""
    angles = np.radians(np.arange(0, 180, 2))
    offsets = np.floor((np.outer(np.cos(angles), x) + np.outer(np.sin(angles), y)) / TOLERANCE).astype(int)
    low = offsets.min()
    width = offsets.max() - low + 2
    count = np.bincount((offsets - low + width * np.arange(len(angles))[:, None]).ravel(), np.tile(votes, len(angles)), width * len(angles))
    pairs = count + np.append(count[1:], 0)  # a line may lie between two bins
    best = int(pairs.argmax())
    return float(angles[best // width]), (best % width + low + 1) * TOLERANCE


def _runs(t: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the places along a line, parted at gaps."""
    order = np.argsort(t, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(t[order]) > MAX_GAP) + 1)


def find_lines(places: pd.DataFrame) -> pd.DataFrame:
    """Lines of one building, the one with most places first; every place belongs to one line at most."""
    bid = places["bid"].iloc[0]
    origin = places["x"].mean(), places["y"].mean()
    x, y = places["x"].to_numpy() - origin[0], places["y"].to_numpy() - origin[1]
    east, north = places["east"].to_numpy(), places["north"].to_numpy()
    seen = (east != 0) | (north != 0)
    free, lines = seen.copy(), []
    while free.sum() * PIXEL >= MIN_LENGTH:
        angle, offset = _best_line(x[free], y[free], np.ones(free.sum()))
        normal = np.array([np.cos(angle), np.sin(angle)])
        for _ in range(4):  # fit the line to the places near it
            near = free & (abs(x * normal[0] + y * normal[1] - offset) <= TOLERANCE)
            if near.sum() < 2:
                break
            own = np.column_stack([x[near], y[near]])
            centre = own.mean(axis=0)
            normal = np.linalg.eigh(np.cov((own - centre).T))[1][:, 0]
            offset = centre @ normal
        along = np.array([-normal[1], normal[0]])
        on_line = np.flatnonzero((free | ~seen) & (abs(x * normal[0] + y * normal[1] - offset) <= TOLERANCE))
        run = max(_runs(x[on_line] * along[0] + y[on_line] * along[1]), key=lambda r: free[on_line[r]].sum(), default=[])
        own = on_line[run][free[on_line[run]]] if len(on_line) else on_line
        if len(own) * PIXEL < MIN_LENGTH:
            break
        free[own] = False
        t = x[own] * along[0] + y[own] * along[1]
        ends = [np.array(origin) + offset * normal + e * along for e in (t.min() - PIXEL / 2, t.max() + PIXEL / 2)]
        across = np.where(east[own] != 0, east[own] * np.sign(normal[0]), north[own] * np.sign(normal[1]))
        if t.max() - t.min() + PIXEL >= MIN_LENGTH:
            lines.append((bid, len(lines), *ends[0], *ends[1], abs(float(np.median(across)))))
    return pd.DataFrame(lines, columns=["bid", "line_id", "x1", "y1", "x2", "y2", "contrast"])


def image_lines(bld: DataFrame, pixels: DataFrame, pixel: float = PIXEL) -> DataFrame:
    """Lines on each building's roof along which grey changes, apart from those that follow its outline.

    Lines are at least ``MIN_LENGTH`` long. A strip of pixels that no camera saw doesn't part a line.
    """
    strips = roof_pixels(bld, pixels, pixel).withColumn("strip", F.explode(F.array_distinct(F.array(
        *[F.floor((F.col("cy") + d) / STRIP) for d in (-MARGIN, 0, MARGIN)]))))
    places = strips.groupBy("bid", "strip").applyInPandas(lambda s: find_changes(s, pixel), PLACES)
    lines = places.groupBy("bid").applyInPandas(find_lines, LINES)
    # A line follows the outline if most of it lies near it. Lines are found to about a quarter of a pixel.
    samples = lines.select("*", F.explode(F.array(*[F.lit(k / 10) for k in range(11)])).alias("k")).withColumn(
        "px", F.col("x1") + F.col("k") * (F.col("x2") - F.col("x1"))).withColumn("py", F.col("y1") + F.col("k") * (F.col("y2") - F.col("y1")))
    near = samples.join(G.edge_rows(bld), "bid").groupBy(*lines.columns, "k").agg(F.min(G.edge_dist2("px", "py", "px", "py")).alias("d2"))
    return near.groupBy(*lines.columns).agg(F.avg((F.col("d2") <= (NEAR_OUTLINE + pixel / 4) ** 2).cast("int")).alias("share")).filter(
        "share <= 0.7").select(lines.columns)
