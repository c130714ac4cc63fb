"""Reading uncompressed LAS files that are held as binary values."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Points that one Arrow batch holds at most.
BATCH = 1 << 17
POINTS = ("file_name string, point_idx long, source string, x double, y double, z double, intensity int, return_number int, "
          "number_of_returns int, classification int, gps_time double")

_START = [("x", "<i4"), ("y", "<i4"), ("z", "<i4"), ("intensity", "<u2"), ("returns", "u1")]
#: The layout of the supported point formats, the bits of a return number, and those of the classification.
_FORMATS = {
    1: (np.dtype(_START + [("classification", "u1"), ("rest", "V4"), ("gps_time", "<f8")]), 3, 0x1F),
    6: (np.dtype(_START + [("flags", "u1"), ("classification", "u1"), ("rest", "V5"), ("gps_time", "<f8")]), 4, 0xFF),
}


def _layout(content: bytes | None) -> tuple[str | None, int, int, int, int]:
    """Why a file is unusable, or None; its point format, first point's place, record length and count."""
    nothing = (0, 0, 0, 0)
    if not content or content[:4] != b"LASF":
        return ("not a LAS file", *nothing)
    if len(content) < 227 or content[25] >= 4 and len(content) < 255:
        return ("header cut off", *nothing)
    start, = struct.unpack_from("<I", content, 96)
    kind, length, count = struct.unpack_from("<BHI", content, 104)
    if content[25] >= 4:
        count, = struct.unpack_from("<Q", content, 247)
    if kind not in _FORMATS or length < _FORMATS[kind][0].itemsize:
        return (f"unsupported point format {kind}", *nothing)
    if start + count * length > len(content):
        return ("fewer points than stated", *nothing)
    return None, kind, start, length, count


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, source, content in zip(*(batch.column(c).to_pylist() for c in ("file_name", "source", "content")), strict=True):
            problem, kind, start, length, count = _layout(content)
            if problem:
                continue
            layout, bits, mask = _FORMATS[kind]
            scale, offset = np.frombuffer(content, "<f8", 6, 131).reshape(2, 3)
            record = np.dtype({"names": layout.names, "formats": [layout[n] for n in layout.names],
                               "offsets": [layout.fields[n][1] for n in layout.names], "itemsize": length})
            for first in range(0, count, BATCH):
                p = np.frombuffer(content, record, min(BATCH, count - first), start + first * length)
                ones = (1 << bits) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * len(p)), pa.array(np.arange(first, first + len(p))), pa.array([source] * len(p), pa.string()),
                    *(pa.array(p[axis] * scale[i] + offset[i]) for i, axis in enumerate("xyz")),
                    *(pa.array(v.astype(np.int32)) for v in (
                        p["intensity"], p["returns"] & ones, p["returns"] >> bits & ones, p["classification"] & mask)),
                    pa.array(p["gps_time"].copy())], names=[c.split()[0] for c in POINTS.split(", ")])


def read_las(files: DataFrame) -> DataFrame:
    """The points of all usable files (``file_name``, ``source``, ``content``), as stored and in file order.

    Files of version 1.2 with point format 1 and of version 1.4 with point format 6 can be read.
    """
    return files.select("file_name", "source", "content").mapInArrow(_read, POINTS)


def unusable_las(files: DataFrame) -> DataFrame:
    """``file_name``, ``source`` and ``reason`` of each file that ``read_las`` leaves out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reasons = pa.array([_layout(c)[0] for c in batch.column("content").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("file_name"), batch.column("source"), reasons],
                                             names=["file_name", "source", "reason"])

    found = files.select("file_name", "source", "content").mapInArrow(run, "file_name string, source string, reason string")
    return found.filter("reason is not null")
