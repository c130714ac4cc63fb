"""Triangle meshes of city-object faces."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lodforge.functions.triangles import triangulate

MESH = T.StructType([
    T.StructField("corners", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("corner_numbers", T.ArrayType(T.IntegerType())),
    T.StructField("mesh_area", T.DoubleType()),
])
_ARROW = [pa.list_(pa.list_(pa.float64())), pa.list_(pa.int32()), pa.float64()]


def face_mesh(rings: list[list[list[int]]], scale: list[float], translate: list[float]) -> tuple[list, list[int], float]:
    """World corners, corner numbers of the triangles and their area, of one face with whole-number vertices."""
    rings = [[v for v in ring if v is not None] for ring in rings or []]
    if not rings or len(rings[0]) < 3:
        return [], [], 0.0
    rings = [r for r in rings if len(r) > 2]
    near = np.array([v for r in rings for v in r], float) * scale
    found = np.array(triangulate(near, [len(r) for r in rings]))
    a, b, c = (near[found[:, i]] for i in range(3))
    area = float(np.linalg.norm(np.cross(b - a, c - a), axis=1).sum() / 2)
    return (near + translate).tolist(), found.ravel().tolist(), area


def with_triangles(fm: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each face's corners and triangles: ``corners``, ``corner_numbers`` (three per triangle) and ``mesh_area``.

    ``fm`` holds faces as in :func:`lodforge.operators.city.face_measures`. Concave faces and faces with holes are
    covered exactly; a face with an outer ring under three vertices has no triangle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [face_mesh(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("ci", "scale", "translate")))]
            columns = list(zip(*made)) if made else [[], [], []]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], *[pa.array(v, k) for v, k in zip(columns, _ARROW)]],
                                             names=[*keep, *MESH.names])

    return fm.select(*keep, "ci", "scale", "translate").mapInArrow(run, T.StructType([fm.schema[c] for c in keep] + list(MESH)))
