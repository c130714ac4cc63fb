"""Eigenvalues and eigenvectors of a symmetric matrix that grows by outer products."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Differences root_i - pole_j for the roots of 1 + sum_j weights_j / (poles_j - x).

    The poles ascend and the weights are positive, so that one root follows each pole. A root is sought as its
    distance from the nearer pole, which keeps small differences exact.
    """
    gap = np.diff(poles, append=poles[-1] + weights.sum())
    middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(axis=1)
    right = middle < 0
    right[-1] = False
    origin = np.where(right, np.append(poles[1:], poles[-1]), poles)
    away = poles - origin[:, None]
    low, high = np.where(right, -gap / 2, 0), np.where(right, 0, gap / 2)
    high[-1] = gap[-1]
    for _ in range(56):
        x = (low + high) / 2
        above = 1 + (weights / (away - x[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, x), np.where(above, x, high)
    return ((low + high) / 2)[:, None] - away


def add_outer_product(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of A + row' row from that of A, eigenvalues ascending.

    Deflation: of equal eigenvalues only one keeps a share of the row, after a reflection among their vectors;
    eigenvectors without a share stay as they are. The others come from the secular equation.
    """
    z = row @ vectors
    total = abs(values).max() + z @ z
    if total == 0:
        return values, vectors
    near = 8 * EPS * total
    vectors = vectors.copy()
    for same in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > near) + 1):
        if len(same) > 1 and (length := np.sqrt(z[same] @ z[same])) > 0:
            mirror = z[same].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            vectors[:, same] -= np.outer(vectors[:, same] @ mirror, 2 * mirror / (mirror @ mirror))
            z[same] = 0
            z[same[-1]] = -np.copysign(length, mirror[-1])
    live = np.flatnonzero(abs(z) * np.sqrt(z @ z) > near)
    if not len(live):
        return values, vectors
    poles = values[live]
    apart = secular_roots(poles, z[live] ** 2)
    # The row for which these roots are exact; with it the new vectors are orthogonal to full precision.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    exact = np.copysign(np.exp((np.log(abs(apart)).sum(axis=0) - np.log(abs(between)).sum(axis=0)) / 2), z[live])
    mixed = exact / -apart
    mixed /= np.sqrt((mixed ** 2).sum(axis=1))[:, None]
    values = values.copy()
    values[live] = poles + np.diag(apart)
    vectors[:, live] = vectors[:, live] @ mixed.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def add_rows(values: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    for row in rows:
        values, vectors = add_outer_product(values, vectors, row)
    return values, vectors
