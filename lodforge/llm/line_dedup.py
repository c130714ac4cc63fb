"""Deleting repeated runs of lines, found by prefix doubling over line ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodforge.llm.common import table, text_or_empty, written


#: Finds texts with two blank lines in a row.
_BLANKS = r"(^|\n)[ \t\x0B\f\r]*\n[ \t\x0B\f\r]*(\n|\z)"


def _repeated(suffixes: DataFrame, prefix: list[str], keep: str = "words") -> DataFrame:
    """The suffixes that share their prefix with another, and the group's first one (``doc``, ``at``).

    Groups are counted before they are joined back, so a very common line is one row on that side.
    """
    groups = suffixes.groupBy(*prefix).agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    return suffixes.join(groups.filter("n > 1"), prefix).select(
        "doc_id", "line", keep, F.col("first.doc_id").alias("doc"), F.col("first.line").alias("at"))


def _blank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of a line with words and two or more of the blank lines right after or before it."""
    for batch in batches:
        out = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            lines = text.split(b"\n")
            for step in (1, -1):
                digest, start, size = None, 0, 0
                for at in range(len(lines))[::step]:
                    if lines[at].strip():
                        digest, start, size = xxhash.xxh3_64(lines[at], seed=step + 1), at, len(lines[at])
                    elif digest:
                        digest.update(b"\n" + lines[at])
                        size += len(lines[at])
                        if abs(at - start) > 1:
                            out.append((doc_id, min(at, start), abs(at - start) + 1, digest.intdigest() - 2**63, size))
        columns = zip(*out, strict=True) if out else [[]] * 5
        kinds = [batch.schema.field("doc_id").type, pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         names=["doc_id", "line", "lines", "id", "size"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """For each line, the longest run found from there on that has words in it and stands earlier too.

    The suffixes of all documents' line sequences are grouped by ever longer prefixes, as in building a
    suffix array by prefix doubling: a prefix of 2n lines is the pair of its halves' groups. A group is
    an interval of suffixes with that longest common prefix and is named by its first member, by
    ``doc_id`` and line; the order between groups is not needed. Suffixes whose prefix is unique drop
    out, so a round only handles what still repeats, and the rounds end when nothing does.

    Runs of 1, 2, 4, ... lines count if any of them has words; blank lines alone don't. Longer runs are covered
    by overlapping ones, but for several blank lines at a line with words, whose runs are compared as a whole.
    Returns ``doc_id``, ``line``, ``lines``, ``source_doc`` and ``source_line``.
    """
    lines = docs.select("doc_id", F.posexplode(F.split(text_or_empty("text"), "\n")).alias("line", "content"))
    level = written(_repeated(lines.select("doc_id", "line", F.regexp_count("content", F.lit(r"\S+")).alias("words"),
                                           F.xxhash64("content").alias("id"), F.length("content").alias("size")), ["id", "size"]), "lines")
    earlier = (F.col("doc") != F.col("doc_id")) | (F.col("at") != F.col("line"))
    texts = docs.select("doc_id", "text").filter(F.col("text").rlike(_BLANKS)).withColumn("text", F.col("text").cast("binary"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    blank = _repeated(texts.mapInArrow(_blank_runs, f"doc_id {kind}, line int, lines int, id long, size long"),
                      ["id", "size", "lines"], "lines")
    found, length = blank.filter(earlier).select(
        "doc_id", "line", "lines", F.col("doc").alias("source_doc"), F.col("at").alias("source_line")), 1
    while True:
        runs = level.filter(earlier & (F.col("words") > 0)).select(
            "doc_id", "line", F.lit(length).alias("lines"), F.col("doc").alias("source_doc"), F.col("at").alias("source_line"))
        found = found.union(runs)
        second = Window.partitionBy("doc_id").orderBy("line").rangeBetween(length, length)
        pairs = level.withColumn("half", F.first(F.struct("doc", "at", "words")).over(second)).filter("half is not null").select(
            "doc_id", "line", (F.col("words") + F.col("half.words")).alias("words"), "doc", "at", F.col("half.doc").alias("doc2"), F.col("half.at").alias("at2"))
        level = written(_repeated(pairs.withColumnsRenamed({"doc": "doc1", "at": "at1"}), ["doc1", "at1", "doc2", "at2"]), "lines")
        length *= 2
        if level.isEmpty():
            break
    longest = found.groupBy("doc_id", "line").agg(F.max(F.struct("lines", "source_doc", "source_line")).alias("r"))
    return longest.select("doc_id", "line", "r.*")


def delete_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove every later copy of a repeated run of lines; the first copy, by ``doc_id`` and line, stays.

    A run may have any number of lines, but needs a word in it: blank lines alone stay.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``runs``: the removed stretches
    with their first line, number of lines and where the beginning stood first. A null text is empty and
    has one line. ``doc_id`` identifies a document and is not null; of rows that share one, all lose the
    lines that any of them repeats.
    """
    line = Window.partitionBy("doc_id").orderBy("line", "lines")
    before = F.max(F.col("line") + F.col("lines")).over(line.rowsBetween(Window.unboundedPreceding, -1))
    islands = repeated_runs(docs).withColumn("starts", (F.coalesce(before, F.lit(-1)) < F.col("line")).cast("int"))
    islands = islands.withColumn("island", F.sum("starts").over(line)).groupBy("doc_id", "island").agg(
        F.min(F.struct("line", "source_doc", "source_line")).alias("head"), F.max(F.col("line") + F.col("lines")).alias("end"))
    removed = islands.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("head.line").alias("first_line"), (F.col("end") - F.col("head.line")).alias("lines"),
        F.col("head.source_doc").alias("source_doc"), F.col("head.source_line").alias("source_line")))).alias("runs"))
    none = F.array().cast(removed.schema["runs"].dataType)
    lines = F.split(text_or_empty("text"), "\n")
    texts = docs.select("doc_id", "text").join(removed, "doc_id", "left").withColumn("runs", F.coalesce("runs", none))

    def stretch(lines: Column, i: Column) -> Column:
        """The lines between the removed run before ``i`` and the next one."""
        before, after = F.get("runs", i - 1), F.get("runs", i)
        start = F.coalesce(before["first_line"] + before["lines"], F.lit(0))
        return F.slice(lines, start + 1, F.coalesce(after["first_line"], F.size(lines)) - start)

    # The one-element array binds a text's lines, which are then split once and not for every run.
    kept = F.transform(F.array(lines), lambda own: F.flatten(F.transform(
        F.sequence(F.lit(0), F.size("runs")), lambda i: stretch(own, i))))[0]
    return texts.select(
        "doc_id", F.when(F.size("runs") == 0, text_or_empty("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["lines"]).alias("n_removed"), "runs")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents, or earlier lines, already hold."""
    return delete_repeated_lines(table(spark, sf_dir, "documents"))
