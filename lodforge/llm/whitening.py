"""Whitening of embeddings: principal components scaled to unit variance.

Every partition follows the spectrum of its own vectors by outer products of centred rows. Spectra are combined by
adding the scaled eigenvectors of one to the other in the same way. The combined basis is refined by one pass over
all vectors, which diagonalises their covariance within it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from lodforge.llm.common import written
from lodforge.llm.spectrum import EPS, add_rows

#: Spectra that one task combines.
COMBINED = 32


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector x: ((n * x - sums) / n) @ scaled. Every field's size depends on the vectors' length only."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray  # one column per component: the eigenvector over the root of its eigenvalue
    explained: np.ndarray  # share of the whole variance per component
    identity_error: float


def _vectors(batch: pa.RecordBatch, column: str, length: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _summed(fit: DataFrame, length: int, zero: np.ndarray, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors. Tasks return one row for each entry of their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = zero.copy()
        for batch in batches:
            total += part(_vectors(batch, "vector", length))
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    kind = "long" if zero.dtype == np.int64 else "double"
    total = zero.copy()
    for r in fit.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect():
        total.flat[r.place] = r.value
    return total


def _spectra(length: int, centre: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The spectrum of a partition's vectors.

    QR steps first condense its rows to as many as a vector has entries; their outer products have the same sum.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.empty((0, length))
        for batch in batches:
            rows = np.linalg.qr(np.concatenate([rows, centre(_vectors(batch, "vector", length))]), mode="r")
        if len(rows):
            yield _spectrum(*add_rows(np.zeros(length), np.eye(length), rows))

    return run


def _spectrum(values: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"rows": pa.array([(np.sqrt(np.maximum(values, 0)) * vectors).T.ravel()], pa.list_(pa.float64()))})


def _combine(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, vectors = np.zeros(length), np.eye(length)
        some = False
        for batch in batches:
            for rows in _vectors(batch, "rows", length * length):
                some = True
                values, vectors = add_rows(values, vectors, rows.reshape(length, length))
        if some:
            yield _spectrum(values, vectors)

    return run


def combined_basis(fit: DataFrame, length: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Orthonormal columns near the eigenvectors of the covariance, from the spectra of all partitions."""
    spectra = written(fit.mapInArrow(_spectra(length, centre), "rows array<double>"), "spectra")
    while (n := spectra.count()) > 1:
        spectra = written(spectra.repartition(-(-n // COMBINED)).mapInArrow(_combine(length), "rows array<double>"), "spectra")
    rows = np.array(spectra.first().rows).reshape(length, length)
    sizes = np.linalg.norm(rows, axis=1)
    return np.linalg.qr(rows[np.argsort(-sizes)].T + EPS * sizes.max() * np.eye(length))[0]


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Learn from each distinct vector once; None without any."""
    fit = written(vectors.select(F.col(column).alias("vector")).distinct(), "distinct-vectors")
    n = fit.count()
    if not n:
        return None
    length = fit.select(F.size("vector")).first()[0]
    sums = _summed(fit, length, np.zeros(length, np.int64), lambda x: x.sum(axis=0))

    def centre(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    basis = combined_basis(fit, length, centre)

    def within_basis(x: np.ndarray) -> np.ndarray:
        turned = centre(x) @ basis
        return turned.T @ turned

    values, turn = np.linalg.eigh(_summed(fit, length, np.zeros((length, length)), within_basis) / n)
    values, turn = values[::-1], turn[:, ::-1]
    total = values.sum()
    kept = min(components, int((values > length * EPS * total).sum()))
    scaled = basis @ turn[:, :kept] / np.sqrt(values[:kept])

    def whitened(x: np.ndarray) -> np.ndarray:
        white = centre(x) @ scaled
        return white.T @ white

    error = abs(_summed(fit, length, np.zeros((kept, kept)), whitened) / n - np.eye(kept)).max(initial=0)
    return Whitening(n, sums, scaled, values[:kept] / total if total else values[:0], float(error))


def whiten(vectors: DataFrame, column: str = "vector", keep: tuple[str, ...] = ("vec_id",), components: int = 16) -> DataFrame:
    """Project vectors on up to ``components`` principal components, each with variance one.

    ``column`` holds arrays of whole numbers, such as scaled and rounded embeddings, up to 2^53 over the number of
    distinct vectors; sums are then exact however the rows are dealt. Rows whose array is null, empty, holds nulls or has
    another length than most are left out. Equal vectors count once in what is learnt, and each row gets its result.
    Components without variance are left out, so that equal vectors alone have none.

    Adds ``n`` (distinct vectors), ``deviation`` (sum over entries of (n * x - sum of all x)^2, exact), ``whitened`` and
    ``explained`` (one value per component, in falling order of variance) and ``identity_error`` (how far the covariance of
    the whitened vectors is from the identity). They replace kept columns of the same name.
    """
    added = T.StructType.fromDDL("n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double")
    keep = [c for c in keep if c not in added.names]
    entries = F.col(column).cast("array<long>")
    rows = vectors.withColumn("__vector", entries).filter((F.size("__vector") > 0) & F.forall("__vector", lambda x: x.isNotNull()))
    usual = rows.groupBy(F.size("__vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.filter(F.size("__vector") == (usual.size if usual else 0)).select(*keep, "__vector")
    model = fit_whitening(rows, "__vector", components) if usual else None
    kinds = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = model.n * _vectors(batch, "__vector", len(model.sums)) - model.sums
            white = apart / model.n @ model.scaled
            if abs(apart).max(initial=0) ** 2 > 2 ** 62 / len(model.sums):
                apart = apart.astype(object)
            deviation = [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]
            same = [[model.n] * len(apart), deviation, list(white), [model.explained] * len(apart), [model.identity_error] * len(apart)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], *[pa.array(v, k) for v, k in zip(same, kinds, strict=True)]], names=[*keep, *added.names])

    return rows.mapInArrow(run, T.StructType([rows.schema[c] for c in keep] + list(added)))
