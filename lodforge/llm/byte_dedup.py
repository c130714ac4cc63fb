"""Removing repeated strings of bytes from a corpus with suffix arrays over the places that can repeat."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodforge.llm.common import numbered, table, text_or_empty, written
from lodforge.llm.suffix_array import suffix_array

#: Length of the strings that may not repeat.
WIDTH = 100
#: Length of the anchors within them, a power of two.
ANCHOR = 32
#: Segments of one anchor that one suffix array holds at most; more are split into blocks.
BLOCK = 1 << 16
#: Bytes of text that a task gathers for one suffix array, unless a block alone is larger.
GATHER = 1 << 16
_PLACE = np.uint64(2**31 - 1)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place, first and last window start of every anchor of a text.

    Each window of ``WIDTH`` bytes has as its anchor the ``ANCHOR`` bytes with the smallest hash in it, the
    leftmost of equal ones. Equal windows so have equal anchors at the same place, wherever they stand.
    Windows with the same anchor lie next to each other and form a segment.
    """
    hashes = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    factor, step = 0x9E3779B97F4A7C15, 1
    while step < ANCHOR:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor, step = factor * factor % 2**64, 2 * step
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    width, step = WIDTH - ANCHOR + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[:step - width], least[width - step:])
    places = (least & _PLACE).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
    last = np.concatenate([first[1:], [len(places)]]) - 1
    return hashes[places[first]].view(np.int64), places[first], first, last


#: ``extent`` is the segment's length and, in the bits above the tenth, the anchor's place in it. A segment that
#: is settled as a repeat has its negative length instead.
_SEGMENT = ["anchor", "segment", "row", "start", "extent"]


def _rows(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of all texts. Of equal ones within a batch, the later are settled."""
    for batch in batches:
        parts = []
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if len(text) < WIDTH:
                continue
            found, places, first, last = anchors(text)
            digest = xxhash.xxh3_64_intdigest
            content = np.array([digest(text[a:b]) for a, b in zip(first.tolist(), (last + WIDTH).tolist(), strict=True)], np.uint64)
            parts.append((found, content.view(np.int64), np.full(len(first), row), first, (places - first << 10) + last - first + WIDTH))
        if not parts:
            continue
        anchor, content, row, start, extent = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.lexsort((start, row, content, anchor))
        anchor, content, row, start, extent = (c[order] for c in (anchor, content, row, start, extent))
        again = np.concatenate([[False], (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])])
        # Repeats are settled; they travel with their text's row as key, joined to stretches.
        stretch = _stretches(row[again], start[again], start[again] + (extent[again] & 1023))
        yield _rows(_SEGMENT, [np.concatenate(c) for c in (
            (anchor[~again], stretch[0]), (content[~again], stretch[0] * 0), (row[~again], stretch[0]),
            (start[~again], stretch[1]), (extent[~again], stretch[1] - stretch[2]))])


def _stretches(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of each document, joined where they touch or overlap."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    if not len(row):
        return row, start, end
    document = np.concatenate([[0], np.cumsum(row[1:] != row[:-1])])
    # Shifting each document past all earlier ones lets one running maximum serve them all.
    shift = document * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    new = np.concatenate([[True], (start + shift)[1:] > reach[:-1]])
    heads = np.flatnonzero(new)
    tails = np.concatenate([heads[1:], [len(new)]]) - 1
    return row[heads], start[heads], (reach - shift)[tails]


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through segments sorted by anchor, content and place.

    Repeats of a segment come out settled; the first ones come out as they are if their
    anchor has other segments too, and not at all if it has none.
    """
    before: np.ndarray | None = None  # the last first segment, and whether it has come out
    out = False
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in _SEGMENT])
        settled = rows[4] < 0
        open_rows = rows[:, ~settled]
        if before is not None:
            open_rows = np.concatenate([before, open_rows], axis=1)
        if not open_rows.shape[1]:
            yield _rows(_SEGMENT, list(rows[:, settled]))
            continue
        anchor, content = open_rows[:2]
        again = np.concatenate([[False], (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])])
        repeats, heads = open_rows[:, again], open_rows[:, ~again]
        repeats[4] = -(repeats[4] & 1023)
        same = heads[0][1:] == heads[0][:-1]
        mixed = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        before, carried = heads[:, -1:], out
        out = bool(mixed[-1]) or (carried and heads.shape[1] == 1)
        if carried:
            mixed[0] = False
        yield _rows(_SEGMENT, list(np.concatenate([rows[:, settled], repeats, heads[:, mixed]], axis=1)))


_FOUND = ["row", "start", "end", "high", "low"]


def _repeats(pieces: list[tuple[int, int, bytes, bool]]) -> Iterator[tuple[int, int, int, int, int]]:
    """Repeated windows among pieces of text, by a suffix array over all of them.

    Neighbours in the suffix array that agree in ``WIDTH`` bytes form an interval of equal windows. All but
    the first of them, by document and place, repeat. Where other blocks hold the same anchor, the first
    comes out as well, with the window's hash, to be compared with theirs.
    """
    symbols: list[int] = []
    owner: list[int] = []
    offsets = []
    for number, (_, _, piece, _) in enumerate(pieces):
        offsets.append(len(symbols))
        symbols.extend(piece)
        symbols.append(256)
        owner += [number] * (len(piece) - WIDTH + 1) + [-1] * WIDTH
    text = b"\0".join(p[2] for p in pieces)
    window, places, shared = None, [], False

    def settle() -> Iterator[tuple[int, int, int, int, int]]:
        places.sort()
        for row, start in places[1:]:
            yield row, start, start + WIDTH, 0, 0
        if shared:
            digest = xxhash.xxh3_128_intdigest(window)
            yield *places[0], places[0][1] + WIDTH, (digest >> 64) - 2**63, (digest & (2**64 - 1)) - 2**63

    for at in suffix_array(symbols):
        if (number := owner[at]) < 0:
            continue
        row, start, _, several = pieces[number]
        here = text[at:at + WIDTH]
        if here != window:
            if len(places) > 1 or shared:
                yield from settle()
            window, places = here, []
        places.append((row, start + at - offsets[number]))
        shared = several
    if places:
        yield from settle()


def _shared_lengths(parts: list[bytes]) -> list[int]:
    """For each part the longest beginning that another one has too: that of a neighbour in sorted order."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    shared = [0] * len(parts)
    for i, j in zip(order, order[1:]):
        a, b = parts[i], parts[j]
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            if a[:middle] == b[:middle]:
                low = middle
            else:
                high = middle - 1
        shared[i], shared[j] = max(shared[i], low), low
    return shared


def _narrow(pieces: list[tuple]) -> tuple[list[tuple], list[tuple[int, int, int]]]:
    """Cut the pieces around one anchor to what any other piece shares; equal ones leave their first.

    Nothing outside can belong to a repeated window. Returns the different pieces that are left, and the
    ranges of those that repeat a whole one.
    """
    left = _shared_lengths([piece[:place][::-1] for _, _, piece, _, place in pieces])
    right = _shared_lengths([piece[place:] for _, _, piece, _, place in pieces])
    texts: dict[bytes, list[tuple[int, int]]] = {}
    for (row, start, piece, _, place), a, b in zip(pieces, left, right, strict=True):
        if a + b >= WIDTH:
            texts.setdefault(piece[place - a:place + b], []).append((row, start + place - a))
    kept, covered = [], []
    for text, places in texts.items():
        places.sort()
        kept.append((*places[0], text, False))
        covered += [(row, start, start + len(text)) for row, start in places[1:]]
    return kept if len(kept) > 1 else [], covered


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of a partition sorted by anchor and block, a few groups at a time."""
    key, group, pieces, covered, size = None, [], [], [], 0

    def close() -> None:
        """Add the group at hand to the next suffix array."""
        nonlocal size
        if group and not group[0][3]:
            kept, repeated = _narrow(group)
            covered.extend(repeated)
        else:
            kept = [piece[:4] for piece in group]
        pieces.extend(kept)
        size += sum(len(piece[2]) for piece in kept)
        group.clear()

    def flush() -> pa.RecordBatch:
        nonlocal size
        found = np.array([(*r, 0, 0) for r in covered] + (list(_repeats(pieces)) if pieces else []), np.int64).reshape(-1, 5)
        settled = found[(found[:, 3] == 0) & (found[:, 4] == 0)]
        joined = _stretches(settled[:, 0], settled[:, 1], settled[:, 2])
        rest = found[(found[:, 3] != 0) | (found[:, 4] != 0)].T
        pieces.clear()
        covered.clear()
        size = 0
        return _rows(_FOUND, [np.concatenate(c) for c in zip([*joined, joined[0] * 0, joined[0] * 0], rest, strict=True)])

    names = ("anchor", "block", "row", "start", "piece", "several", "place")
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            if key != row[:2]:
                close()
                key = row[:2]
                if size >= GATHER or len(covered) >= GATHER:
                    yield flush()
            group.append(row[2:])
    close()
    yield flush()


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges ``start`` to ``end`` of bytes covered by windows that also start earlier in the corpus.

    ``docs`` has a different ``row`` number for every text, in the corpus's order.

    Only windows with the same anchor can be equal, so segments are dealt by anchor, once, as short rows
    without text. Equal segments leave only their first one. Where an anchor keeps several different
    segments, their text is fetched, and suffix arrays find the windows that they share. An anchor with
    very many segments is split into blocks, whose first windows are compared by hash afterwards.
    """
    texts = docs.select("row", text_or_empty("text").cast("binary").alias("text"))
    schema = ", ".join(f"{c} long" for c in _SEGMENT)
    dealt = texts.mapInArrow(_segments, schema).repartition("anchor").sortWithinPartitions(*_SEGMENT[:4])
    rows = written(dealt.mapInArrow(_match, schema), "segments")
    settled = rows.filter("extent < 0").select("row", "start", (F.col("start") - F.col("extent")).alias("end"))

    mixed = rows.filter("extent > 0")
    large = mixed.groupBy("anchor").count().filter(F.col("count") > BLOCK)
    several = F.col("count").isNotNull()
    block = F.when(several, F.pmod(F.xxhash64("row", "start"), F.ceil(F.col("count") / BLOCK))).otherwise(F.lit(0))
    wanted = mixed.join(large, "anchor", "left").select(
        "row", F.struct("anchor", block.cast("long").alias("block"), "start", "extent", several.alias("several")).alias("s"))
    wanted = wanted.groupBy("row").agg(F.collect_list("s").alias("wanted"))
    pieces = texts.join(wanted, "row").select("row", F.explode(F.transform("wanted", lambda s: F.struct(
        s["anchor"].alias("anchor"), s["block"].alias("block"), s["start"].alias("start"), s["several"].alias("several"),
        F.shiftright(s["extent"], 10).alias("place"),
        F.substring("text", (s["start"] + 1).cast("int"), s["extent"].bitwiseAND(1023).cast("int")).alias("piece")))).alias("p")).select("row", "p.*")
    found = written(pieces.repartition("anchor", "block").sortWithinPartitions("anchor", "block").mapInArrow(
        _search, ", ".join(f"{c} long" for c in _FOUND)), "repeats")
    final = found.filter("high = 0 and low = 0").select("row", "start", "end")
    across = found.filter("high <> 0 or low <> 0")
    first = across.groupBy("high", "low").agg(F.min(F.struct("row", "start")).alias("first"))
    later = across.join(first, ["high", "low"]).filter(
        F.struct("row", "start") != F.col("first")).select("row", "start", "end")
    return settled.union(final).union(later)


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:long,end:long>>"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ranges")), strict=True):
            places = np.array([(r["start"], r["end"]) for r in ranges or []], np.int64).reshape(-1, 2)
            _, starts, ends = _stretches(places[:, 0] * 0, places[:, 0], places[:, 1])
            kept, at = hashlib.sha256(), 0
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                kept.update(text[at:a])
                at = b
            kept.update(text[at:])
            out.append({"doc_id": doc_id, "n_bytes": len(text), "n_removed": int((ends - starts).sum()), "n_spans": len(starts),
                        "kept_sha256": kept.hexdigest(),
                        "spans": [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]})
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
            ("kept_sha256", pa.string()), ("spans", span)]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The bytes of each text that a string of ``WIDTH`` bytes covers which also starts earlier.

    Earlier means in a row that comes first by ``doc_id``, null last, and then by text, or before in the same
    one. Every row is a text of its own, also where rows share an id, and gives one row. Texts are read as
    UTF-8, null as empty. Repeats are judged on the input, so a later copy goes even where the first one is
    itself part of a repeat. ``spans`` holds the removed byte ranges, which may start or end within a character.
    """
    rows = numbered(docs.select("doc_id", text_or_empty("text").alias("text")), "texts")
    ranges = repeated_ranges(rows).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    texts = rows.select("row", "doc_id", F.col("text").cast("binary").alias("text"))
    return texts.join(ranges, "row", "left").mapInArrow(_cut, _RESULT)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of what remains."""
    return remove_repeats(table(spark, sf_dir, "documents"))
