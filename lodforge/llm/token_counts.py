"""Token counts of whole texts, from the pieces of each distinct word.

A SentencePiece model whose pieces hold a space only at their start, and no line break, never joins characters
across the beginning of a word or line. A text therefore has as many tokens as its words have pieces. Each
distinct word of the corpus is split into pieces once; texts only look their words up.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodforge.llm.common import map_texts, table, written

#: SentencePiece's mark for a space; one also stands before every text.
MARK = "▁"
WORD = re.compile(f"\n[^{MARK}\n]*|{MARK}+[^{MARK}\n]*")
#: Up to so many of the most frequent words, of up to this length, are sent to every task, which holds them in some 50 MB.
COMMON_WORDS, COMMON_LENGTH = 1 << 18, 64
#: Distinct words that a task gathers before it passes their counts on.
HELD_WORDS = 1 << 18


def split_words(text: str) -> list[str]:
    """The words of a text: each stands for a space and what follows it, or begins with its line break."""
    if text.startswith(" ") or "  " in text or MARK in text:
        words = WORD.findall(MARK + text.replace(" ", MARK))
        return [w if w[0] == "\n" else w[1:] for w in words]
    return text.replace("\n", " \n").split(" ") if text else []


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, if its texts can be counted word by word; else a ValueError."""
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
    probe = "a  ﬁ\n b "
    if any(MARK in p.lstrip(MARK) or "\n" in p for p in pieces) or loaded.decode(loaded.encode(probe)) != probe:
        raise ValueError("the model joins characters across words or changes texts; its tokens can't be counted by word")
    return loaded


def count_pieces(model: sentencepiece.SentencePieceProcessor, words: Sequence[str]) -> list[int]:
    """How many pieces each word adds to its text.

    A line break before the word keeps the mark that the library puts before every text away from it; the
    pieces of the two are taken off again.
    """
    alone = len(model.encode("\n"))
    encoded = model.encode([w if w[:1] == "\n" else f"\n{MARK}{w}" for w in words], num_threads=1)
    return [len(ids) - (alone - 1 if w[:1] == "\n" else alone) for w, ids in zip(words, encoded, strict=True)]


def distinct_words(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Every word of the corpus once: ``word``, its occurrences ``n`` and its ``pieces``."""
    counts = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                held.update(split_words(value.as_py() or ""))
                if len(held) >= HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], schema=counts)
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], schema=counts)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            pieces = pa.array(count_pieces(loaded, batch.column("word").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces], names=["word", "n", "pieces"])

    words = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return written(words.mapInArrow(split, "word string, n long, pieces long"), "word-pieces")


def common_words(words: DataFrame, most: int) -> dict[str, int]:
    """The pieces of at most ``most`` frequent words: all that occur more often than some number of times.

    That number comes from how many words there are of each order of frequency.
    """
    order = F.floor(F.log2("n") * 8)
    short = words.filter(F.length("word") <= COMMON_LENGTH)
    found, least = 0, None
    for r in sorted(short.groupBy(order.alias("order")).count().collect(), key=lambda r: -r.order):
        found += r["count"]
        if found > most:
            break
        least = r.order
    return {} if least is None else {r.word: r.pieces for r in short.filter(order >= least).select("word", "pieces").collect()}


def look_up(common: dict[str, int]) -> Callable[[], Callable[[list[bytes]], Sequence[Sequence]]]:
    """Per text: its bytes, the pieces of its common words, and its other words with their numbers."""
    class Pieces(dict):
        """Pieces of common words; any other word is noted and adds nothing."""

        def __missing__(self, word: str) -> int:
            self.others.append(word)
            return 0

    def make():
        known = Pieces(common)

        def compute(texts: list[bytes]) -> Sequence[Sequence]:
            sums, rest = [], []
            for t in texts:
                known.others = []
                sums.append(sum(map(known.__getitem__, split_words(t.decode("utf-8", "replace")))))
                rest.append([{"word": w, "n": n} for w, n in Counter(known.others).items()])
            return [len(t) for t in texts], sums, rest

        return compute

    return make


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text, without begin or end tokens.

    ``model`` is the content of a SentencePiece model file. Only the columns in ``keep`` stay beside the new
    ones, which replace kept columns of the same name. A null text counts as empty and has no tokens; every
    row is counted on its own, repeated rows and rows without an id included.

    The most frequent words travel to the texts in a table of bounded size; the other words of each text meet
    theirs in a join, where no key is frequent.
    """
    load_model(model)
    words = distinct_words(docs, model, text)
    keep = [c for c in keep if c not in ("n_bytes", "n_tokens")]
    added = "__bytes long, __known long, __others array<struct<word:string,n:long>>"
    texts = map_texts(docs, text, keep, added, look_up(common_words(words, COMMON_WORDS)))
    texts = written(texts.withColumn("__row", F.monotonically_increasing_id()), "text-words")
    others = texts.select("__row", F.inline("__others")).join(words.select("word", "pieces"), "word").groupBy("__row").agg(
        F.sum(F.col("n") * F.col("pieces")).alias("__more"))
    return texts.join(others, "__row", "left").select(
        *keep, F.col("__bytes").alias("n_bytes"), (F.col("__known") + F.coalesce("__more", F.lit(0))).alias("n_tokens"))


def token_counts(spark: SparkSession, sf_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether there are more than ``limit``.

    ``model_path`` names a SentencePiece model on the machine that starts the job; by default it is
    ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        counted = count_tokens(table(spark, sf_dir, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
