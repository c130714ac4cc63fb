"""Finding benchmark passages in documents with one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodforge.llm.common import map_texts, table, text_or_empty

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Bytes of windows in one automaton, which takes some 40 times as much memory.
WINDOW_BYTES = 1 << 21
SPANS = "array<struct<start:long,end:long,first_word:long,last_word:long>>"


def normalise(text: bytes) -> bytes:
    """The text's words in lower case, joined by single spaces."""
    return b" ".join(text.translate(_FOLD).split())


def windows(item: bytes, width: int) -> Iterator[bytes]:
    """All runs of ``width`` consecutive words; a shorter item is one run, an empty one none."""
    words = normalise(item).split()
    for i in range(max(1, len(words) - width + 1) if words else 0):
        yield b" ".join(words[i:i + width])


def automatons(items: Sequence[tuple[str, bytes]], width: int, most: int) -> Iterator[ahocorasick.Automaton]:
    """Automatons of all the items' windows, each of bounded size; the last is yielded even without any window."""
    patterns: dict[str, list[str]] = defaultdict(list)

    def built() -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for window, ids in patterns.items():
            machine.add_word(f" {window} ", (len(window) + 1, ids))
        machine.make_automaton()
        return machine

    size = 0
    for item, text in items:
        for window in set(windows(text, width)):
            if size > most:
                yield built()
                patterns.clear()
                size = 0
            patterns[window.decode("latin-1")].append(item)
            size += len(window)
    if patterns or not size:
        yield built()


def _scan(items: Sequence[tuple[str, bytes]], width: int, most: int):
    """A scanner for one task: texts in; word counts, hit words, item ids and spans out.

    A benchmark that needs several automatons has them built one after another for each batch of texts, so that a task
    never holds more than two.
    """
    first = list(islice(automatons(items, width, most), 2))
    only = first if len(first) == 1 else None
    del first

    def finish(text: bytes, words: bytes, found: list[tuple[int, tuple[int, list[str]]]]) -> tuple[int, int, list[str], list[dict]]:
        n_words = words.count(b" ") + 1 if words else 0
        if not found:
            return n_words, 0, [], []
        spaces = np.flatnonzero(np.frombuffer(b" " + words, np.uint8) == 32)
        ends = np.array([end for end, _ in found])
        starts = np.searchsorted(spaces, ends - np.array([length for _, (length, _) in found]))
        stops = np.searchsorted(spaces, ends, side="left")
        change = np.zeros(n_words + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, stops, -1)
        hit = np.concatenate([[0], (np.cumsum(change[:-1]) > 0).astype(np.int8), [0]])
        first, last = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1) - 1
        places = [m.span() for m in _WORD.finditer(text)]
        spans = [{"start": len(text[:places[a][0]].decode(errors="replace")),
                  "end": len(text[:places[b][1]].decode(errors="replace")), "first_word": int(a), "last_word": int(b)}
                 for a, b in zip(first, last, strict=True)]
        return n_words, int((last - first + 1).sum()), sorted({i for _, (_, items) in found for i in items}), spans

    def scan(texts: list[bytes]) -> list:
        words = [normalise(t) for t in texts]
        found: list[list] = [[] for _ in texts]
        for machine in only or automatons(items, width, most):
            for own, w in zip(found, words, strict=True):
                if w:  # one character per byte, so that positions are byte positions
                    own.extend(machine.iter(f" {w.decode('latin-1')} "))
        return list(zip(*map(finish, texts, words, found), strict=True)) if texts else [[], [], [], []]

    return scan


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
                   width: int = 10, max_bytes: int = 64 << 20, window_bytes: int = WINDOW_BYTES) -> DataFrame:
    """Mark the words of each document that lie in ``width`` consecutive words of a benchmark item.

    All items form one automaton, and each text is scanned once. An automaton holds up to
    ``window_bytes`` of windows, about those of 200 kB of item text; a larger benchmark forms several, with the same result. Each task holds the items' text, of at most
    ``max_bytes``, and two automatons; beyond that an error asks for several calls with parts of the benchmark.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted as text) and ``spans``: character positions in the
    original text and word numbers of each hit passage. Null texts and items have no words.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             text_or_empty("text").cast("binary").alias("text"))
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > max_bytes:
        raise ValueError(f"the benchmark holds more than {max_bytes} bytes; pass it in parts")
    shared = docs.sparkSession.sparkContext.broadcast([(r.item_id or "", bytes(r.text)) for r in items.collect()])
    return map_texts(docs, text, keep or docs.columns, f"n_words long, n_hit long, item_ids array<string>, spans {SPANS}",
                     lambda: _scan(shared.value, width, window_bytes))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_benchmark(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "spans")
