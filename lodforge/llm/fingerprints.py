"""Document fingerprints by context-triggered piecewise hashing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodforge.llm.common import table, text_or_empty, written

#: Bytes that the rolling hash sees.
CONTEXT = 7
#: A signature has fewer pieces than this, but for the last one.
PIECES = 64
_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _rolling(data: np.ndarray) -> np.ndarray:
    """A mixed hash of the ``CONTEXT`` bytes that end at each position."""
    wide = data.astype(np.uint32)
    out, factor = wide.copy(), 1
    for back in range(1, CONTEXT):
        factor = factor * 0x01000193 % 2**32
        out[back:] += wide[:-back] * np.uint32(factor)
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x85EBCA6B)
    return out ^ (out >> np.uint32(13))


def _pieces(text: bytes, ends: np.ndarray) -> str:
    out, start = [], 0
    for end in ends.tolist():
        out.append(_SYMBOLS[crc32(text[start:end]) & 63])
        start = end
    if start < len(text):
        out.append(_SYMBOLS[crc32(text[start:]) & 63])
    return "".join(out)


def fingerprint(text: bytes) -> str:
    """``level:signature:signature at twice the block size``.

    A piece ends where the low ``level`` bits of the rolling hash are all ones, so a change moves only
    the pieces around it. The level is the lowest that gives fewer than ``PIECES`` ends.
    """
    if not text:
        return "0::"
    hashes = _rolling(np.frombuffer(text, np.uint8))

    def ends(level: int) -> np.ndarray:
        mask = np.uint32(2**level - 1)
        return np.flatnonzero(hashes & mask == mask) + 1

    level = max(0, (len(text) // PIECES).bit_length() - 1)
    found = ends(level)
    while len(found) >= PIECES and level < 32:
        level += 1
        found = ends(level)
    while level and len(lower := ends(level - 1)) < PIECES:
        level, found = level - 1, lower
    return f"{level}:{_pieces(text, found)}:{_pieces(text, ends(min(level + 1, 32)))}"


def _common_subsequence(a: str, b: str) -> int:
    """Length of the longest common subsequence, with one machine-level step per symbol of ``b``."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    state = full
    for c in b:
        both = state & places.get(c, 0)
        state = ((state + both) | (state - both)) & full
    return len(a) - state.bit_count()


def _signature_likeness(a: str, b: str) -> float:
    """One less the edit distance (insertions and deletions) over both lengths.

    Signatures without a common run of ``CONTEXT`` symbols (or of half the shorter signature) only agree by
    chance and count as unlike.
    """
    if a == b:
        return 1.0
    run = min(CONTEXT, (min(len(a), len(b)) + 1) // 2)
    if not run or {a[i:i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i:i + run] for i in range(len(b) - run + 1)):
        return 0.0
    return 2 * _common_subsequence(a, b) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; only signatures at the same block size are compared."""
    if a == b:
        return 1.0
    (la, a1, a2), (lb, b1, b2) = a.split(":"), b.split(":")
    if la == lb:
        return max(_signature_likeness(a1, b1), _signature_likeness(a2, b2))
    if abs(int(la) - int(lb)) > 1:
        return 0.0
    return _signature_likeness(a2, b1) if int(la) < int(lb) else _signature_likeness(a1, b2)


def _edited(text: str, following: str) -> bytes:
    """The text with its last third replaced by as much of the beginning of the following one."""
    n = len(text) // 3
    return (text[:len(text) - n] + following[:n]).encode()


def _compare(text: str, own: str, following: str, next_print: str) -> tuple:
    edited = _edited(text, following)
    edited_print = fingerprint(edited)
    return (len(text), hashlib.sha256(edited).hexdigest(), own, edited_print, likeness(own, edited_print),
            likeness(own, next_print))


_RESULT = [("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
           ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
_DDL = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
        "near_next double")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of (doc_id, result or six nulls, edge, text) as a batch."""
    kinds = [("doc_id", pa.int64()), *_RESULT, ("edge", pa.string()), ("text", pa.string())]
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds, strict=True)],
                                      names=[n for n, _ in kinds])


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with the next; pass on the first and last row as edges."""
    nothing = (None,) * len(_RESULT)
    before = None
    for batch in batches:
        out = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            own = fingerprint(text.encode())
            if before is None:
                out.append((doc_id, *nothing, "first", text))
            else:
                out.append((before[0], *_compare(before[1], before[2], text, own), None, None))
            before = doc_id, text, own
        yield _batch(out)
    if before:
        yield _batch([(before[0], *nothing, "last", before[1])])


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch([(r["doc_id"], *_compare(r["text"], fingerprint(r["text"].encode()), r["following"],
                                              fingerprint(r["following"].encode())), None, None)
                      for r in batch.to_pylist()])


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited copy of it and the next document, by descending ``doc_id``.

    The texts are sorted into ranges once, and each range is read as a stream that remembers one row. Only
    the first and last row of every range, which have their neighbour elsewhere, are matched afterwards.
    A null text is empty; a null ``doc_id`` comes last; after the last document follows the first.
    """
    order = F.col("doc_id").desc_nulls_last()
    ranges = docs.select("doc_id", text_or_empty("text").alias("text")).repartitionByRange(order)
    schema = f"doc_id long, {_DDL}, edge string, text string"
    rows = written(ranges.sortWithinPartitions(order, "text").mapInArrow(_stream, schema), "fingerprints")
    edges = rows.filter("edge is not null").select("doc_id", "edge", F.xxhash64("text").alias("mark"))
    # "last" rows sort before "first" rows of the same id only where a range holds one row.
    line = Window.partitionBy(F.lit(0)).orderBy(order, "edge")
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    head = F.struct("doc_id", "mark")
    pairs = edges.withColumn("head", F.when(F.col("edge") == "first", head)).withColumn(
        "following", F.coalesce(F.first("head", True).over(line.rowsBetween(1, Window.unboundedFollowing)),
                                F.first("head", True).over(whole))).filter("edge = 'last'")
    texts = rows.filter("edge = 'first'").select(F.col("doc_id").alias("next_id"), F.xxhash64("text").alias("next_mark"),
                                                 F.col("text").alias("following"))
    last = rows.filter("edge = 'last'").select("doc_id", "text")
    matched = last.alias("l").join(pairs.alias("p"), F.col("l.doc_id").eqNullSafe(F.col("p.doc_id"))).join(
        texts.alias("t"), F.col("p.following.doc_id").eqNullSafe(F.col("t.next_id"))
        & (F.col("p.following.mark") == F.col("t.next_mark"))).select("l.doc_id", "l.text", "t.following")
    return rows.filter("edge is null").union(matched.mapInArrow(_join_edges, schema)).drop("edge", "text")


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited copy, and how near they are."""
    return compare_with_next(table(spark, sf_dir, "documents"))
