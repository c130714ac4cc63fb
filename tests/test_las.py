"""Reading LAS files that the test writes itself."""

import struct

from lodforge.sources.las import read_las, unusable_las


def las_file(minor: int, points: list[tuple], stated: int | None = None) -> bytes:
    """A made-up LAS file with a record before the points and two extra bytes per point in version 1.4."""
    size, kind, length = (227, 1, 28) if minor == 2 else (375, 6, 32)
    head = bytearray(size)
    head[:4], head[24], head[25] = b"LASF", 1, minor
    struct.pack_into("<HII", head, 94, size, size + 60, 1)
    count = len(points) if stated is None else stated
    struct.pack_into("<BHI", head, 104, kind, length, count if minor == 2 else 0)
    struct.pack_into("<6d", head, 131, 0.01, 0.01, 0.001, 370000, 6250000, 0)
    if minor == 4:
        struct.pack_into("<Q", head, 247, count)
    body = b""
    for x, y, z, intensity, number, returns, code, time in points:
        body += struct.pack("<3iH", x, y, z, intensity)
        body += (struct.pack("<BBbBHd", number | returns << 3, code | 0x80, 0, 0, 0, time) if minor == 2
                 else struct.pack("<BBBBhHdH", number | returns << 4, 0, code, 0, 0, 0, time, 7))
    return bytes(head) + b"\1" * 60 + body


def test_points_and_unusable_files(spark):
    points = [(100, -200, 12345, 7, 1, 2, 6, 1.5), (0, 0, 0, 65535, 2, 2, 2, -3.25), (0, 0, 0, 65535, 2, 2, 2, -3.25)]
    old, new = las_file(2, points), las_file(4, points)
    files = [("old", "A", old), ("new", "B", new), ("cut", "A", new[:-1]), ("more", "A", las_file(2, points, 4)), ("page", "B", b"<html>"),
             ("head", "B", old[:100]), ("none", "A", None), ("empty", "A", las_file(4, []))]
    df = spark.createDataFrame(files, "file_name string, source string, content binary")
    rows = sorted(map(tuple, read_las(df).collect()))
    want = [(370001.0, 6249998.0, 12.345, 7, 1, 2, 6, 1.5), *[(370000.0, 6250000.0, 0.0, 65535, 2, 2, 2, -3.25)] * 2]
    assert rows == sorted((name, i, source, *p) for name, source in (("old", "A"), ("new", "B")) for i, p in enumerate(want))
    assert {r.file_name for r in unusable_las(df).collect()} == {"cut", "more", "page", "head", "none"}
