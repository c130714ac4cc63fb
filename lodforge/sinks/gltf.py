"""Binary glTF files of building meshes, one per tile."""

from __future__ import annotations

import json
import struct
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_FLOAT, _UNSIGNED = 5126, 5125
_LINES = 1


def _linear(colour: str) -> list[float]:
    """A '#RRGGBB' display colour as linear red, green, blue and alpha."""
    parts = [int(colour[i:i + 2], 16) / 255 for i in (1, 3, 5)]
    return [round(c / 12.92 if c <= 0.04045 else ((c + 0.055) / 1.055) ** 2.4, 6) for c in parts] + [1.0]


class _Buffer:
    def __init__(self):
        self.data, self.views, self.accessors = b"", [], []

    def add(self, values: np.ndarray, component: int, bounds: bool = False) -> int:
        """Append an array and return the number of its accessor."""
        self.views.append({"buffer": 0, "byteOffset": len(self.data), "byteLength": values.nbytes})
        self.data += values.tobytes()
        accessor = {"bufferView": len(self.views) - 1, "componentType": component, "count": len(values),
                    "type": "VEC3" if values.ndim == 2 else "SCALAR"}
        if bounds:
            accessor |= {"min": values.min(axis=0).tolist(), "max": values.max(axis=0).tolist()}
        self.accessors.append(accessor)
        return len(self.accessors) - 1


def encode_tile(faces: pd.DataFrame, origin: Sequence[float], outlines: bool = False) -> bytes:
    """One glTF file with the faces of a tile.

    ``faces`` has ``id``, ``properties`` (JSON text), ``colour``, ``corners`` and ``corner_numbers``. Places count from
    ``origin``; as in every glTF file, y points up. Faces of one colour form one mesh part with a normal per face and the
    number of their feature, whose id and properties stand in the file's ``extras``. ``outlines`` adds the faces' borders.
    """
    buffer, primitives, materials = _Buffer(), [], []
    features = faces.drop_duplicates("id")[["id", "properties"]]
    number = {f: i for i, f in enumerate(features["id"])}
    for colour, part in faces.groupby("colour", sort=True):
        places, normals, owners, triangles, borders, n = [], [], [], [], [], 0
        for own, corners, numbers in zip(part["id"], part["corners"], part["corner_numbers"]):
            at = np.array([list(c) for c in corners]) - origin
            own_triangles = np.array(numbers, np.uint32).reshape(-1, 3)
            a, b, c = (at[own_triangles[:, i]] for i in range(3))
            normal = np.cross(b - a, c - a).sum(axis=0)
            places.append(at)
            normals.append(np.tile(normal / (np.linalg.norm(normal) or 1), (len(at), 1)))
            owners.append(np.full(len(at), number[own]))
            triangles.append(own_triangles + n)
            sides = np.sort(own_triangles[:, [0, 1, 1, 2, 2, 0]].reshape(-1, 2), axis=1)
            sides, uses = np.unique(sides, axis=0, return_counts=True)
            borders.append(sides[uses == 1] + n)
            n += len(at)
        upright = [np.concatenate(v)[:, [0, 2, 1]] * [1, 1, -1] for v in (places, normals)]
        attributes = {"POSITION": buffer.add(upright[0].astype("<f4"), _FLOAT, bounds=True), "NORMAL": buffer.add(upright[1].astype("<f4"), _FLOAT),
                      "_FEATURE_ID_0": buffer.add(np.concatenate(owners).astype("<f4"), _FLOAT)}
        materials.append({"pbrMetallicRoughness": {"baseColorFactor": _linear(colour), "metallicFactor": 0.0}})
        ids = {"EXT_mesh_features": {"featureIds": [{"featureCount": len(features), "attribute": 0}]}}
        primitives.append({"attributes": attributes, "indices": buffer.add(np.concatenate(triangles).astype("<u4").ravel(), _UNSIGNED),
                           "material": len(materials) - 1, "extensions": ids})
        if outlines:
            primitives.append({"attributes": {"POSITION": attributes["POSITION"]}, "mode": _LINES,
                               "indices": buffer.add(np.concatenate(borders).astype("<u4").ravel(), _UNSIGNED)})
    document = {
        "asset": {"version": "2.0"}, "extensionsUsed": ["EXT_mesh_features"], "scene": 0, "scenes": [{"nodes": [0]}], "nodes": [{"mesh": 0}],
        "meshes": [{"primitives": primitives}], "materials": materials, "accessors": buffer.accessors, "bufferViews": buffer.views,
        "buffers": [{"byteLength": len(buffer.data)}],
        "extras": {"features": [{"id": i, "properties": json.loads(p or "{}")} for i, p in zip(features["id"], features["properties"])]},
    }
    text = json.dumps(document, ensure_ascii=False, separators=(",", ":")).encode()
    text += b" " * (-len(text) % 4)
    chunks = struct.pack("<I4s", len(text), b"JSON") + text + struct.pack("<I4s", len(buffer.data), b"BIN\0") + buffer.data
    return struct.pack("<4sII", b"glTF", 2, 12 + len(chunks)) + chunks


def tile_contents(faces: DataFrame, tile: Sequence[str], outlines: bool = False) -> DataFrame:
    """``content`` of each tile as glTF bytes, from faces with their tile's columns and ``origin`` (x, y, z).

    A task holds the faces of one tile at a time; tiles hold a bounded number of buildings.
    """
    def encode(part: pd.DataFrame) -> pd.DataFrame:
        content = encode_tile(part, np.array(list(part["origin"].iloc[0]), float), outlines)
        return pd.DataFrame({**{c: [part[c].iloc[0]] for c in tile}, "content": [content]})

    kinds = dict(faces.dtypes)
    return faces.groupBy(*tile).applyInPandas(encode, ", ".join(f"{c} {kinds[c]}" for c in tile) + ", content binary")
