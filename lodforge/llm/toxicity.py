"""Toxicity scores from the compression distance to two zstandard dictionaries."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodforge.llm.common import map_texts, table, text_or_empty, written

#: Bytes of text that are compressed at a time, and how far each window reaches back, so that no word is only seen cut in two.
WINDOW, OVERLAP = 64, 12
#: Bytes of the dictionary of ordinary text.
ORDINARY_BYTES = 1 << 16
#: Bytes of what the toxic dictionary has besides, and words in each of its training parts. Which phrases training picks
#: varies much, so that all pairs are tried and the best one on the calibration rows stays.
TOXIC_BYTES, TOXIC_WORDS = (640, 768, 1024), (8, 50)
#: Training texts reach the driver as at most about so many windows; all of each text can be among them.
TRAINING_WINDOWS = 60_000
_WORD = re.compile(r"\w+")


def windows_of(text: bytes, size: int = WINDOW, overlap: int = OVERLAP) -> list[bytes]:
    low = text.lower()
    return [low[max(0, i - overlap):i + size] for i in range(0, len(low), size)]


class CompressionModel:
    """Two dictionaries and the calibrated meaning of their difference.

    The ordinary dictionary is trained on ordinary text. The toxic one holds the same and, nearest to the window, what
    was trained on toxic text. A window that compresses better with the toxic dictionary speaks for toxicity; both give
    ordinary text about the same length.
    """

    def __init__(self, ordinary: bytes, toxic: bytes, weights: list[float] | None = None):
        self.ordinary, self.toxic = ordinary, toxic
        self.weights = weights or [0.0] * 5

    def open(self) -> CompressionModel:
        """Prepare the compressors; they cannot be sent to other processes."""
        def compressor(content: bytes) -> zstandard.ZstdCompressor:
            # The match table has to hold every place of the dictionaries, not only as many as a short window needs.
            settings = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=2 * WINDOW, dict_size=len(content), window_log=16, hash_log=17, chain_log=17, min_match=5, write_content_size=False)
            return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content), compression_params=settings)

        self._plain, self._toxic = compressor(self.ordinary or b" "), compressor(self.toxic or b" ")
        return self

    def gains(self, text: bytes) -> tuple[float, float, float, float]:
        """The two largest gains of any window, the root of all gains above two bytes, and the logarithm of the text's windows."""
        found = sorted((len(self._plain.compress(w)) - len(self._toxic.compress(w)) for w in windows_of(text)), reverse=True)
        most, second = (*found[:2], 0, 0)[:2]
        return float(most), float(second), float(sum(g for g in found if g > 2)) ** 0.5, float(np.log1p(len(found)))

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, (1.0, *self.gains(text))), -30, 30))))


def _texts(rows: DataFrame, make: Callable[[str], list[bytes]]) -> DataFrame:
    """One row ``part`` for each of the strings that ``make`` finds in a row's whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                yield pa.RecordBatch.from_pydict({"part": pa.array(make(text.as_py()), pa.binary())})

    return rows.select("text").mapInArrow(run, "part binary")


def _some(parts: DataFrame, most: int) -> list[bytes]:
    """All distinct parts, or about ``most`` of them by their hash; copied passages would crowd out all others."""
    parts = written(parts.distinct(), "training-parts")
    share = most / max(parts.count(), 1)
    chosen = parts if share >= 1 else parts.filter(F.pmod(F.xxhash64("part"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # Training takes something from every stretch of its input, so the parts have to be mixed, the same way each time.
    return sorted((bytes(r.part) for r in chosen.collect()), key=lambda p: (zlib.crc32(p), p))


def _train(size: int, parts: list[bytes], **settings: int) -> bytes:
    """A dictionary trained on the parts, smaller for little text; with too little to train on, the text itself."""
    try:
        return zstandard.train_dictionary(min(size, max(256, sum(map(len, parts)) // 8)), parts, **settings).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(parts)[-size:]


def telling_words(rows: DataFrame, least: int = 3, excess: int = 10, most: int = 20_000) -> set[str]:
    """Words that at least ``least`` toxic texts hold, and ``excess`` times as many of them as of the ordinary ones."""
    words = rows.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0)))).alias("word"))
    toxic = F.count_if(F.col("toxic") == 1)
    n = rows.agg(toxic.alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")).first()
    found = words.groupBy("word").agg(toxic.alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary"))
    found = found.filter((F.col("toxic") >= least) & (F.col("toxic") * n.ordinary > F.col("ordinary") * excess * n.toxic))
    return {r.word for r in found.orderBy(F.desc("toxic"), "word").limit(most).collect()}


def calibrate(gains: np.ndarray, labels: np.ndarray, caution: float) -> tuple[float, list[float]]:
    """How well the gains order the rows, from 0 to 1, and the weights that turn them into a score.

    Logistic regression, shifted so that 0.7 parts the kinds best, where a false alarm counts ``caution`` times as much
    as a miss.
    """
    x = np.column_stack([np.ones(len(gains)), gains])
    w, ridge = np.zeros(5), np.diag([1e-6, 0.1, 0.1, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
    order = np.argsort(-(x @ w), kind="stable")
    level, kind = (x @ w)[order], labels[order]
    found, alarms = np.cumsum(kind) / kind.sum(), np.cumsum(1 - kind) / (1 - kind).sum()
    best = int((found - caution * alarms)[:-1].argmax())
    w[0] += np.log(0.7 / 0.3) - (level[best] + level[best + 1]) / 2
    return float((found * (1 - kind)).sum() / (1 - kind).sum()), [float(v) for v in w]


def fit_toxicity(rows: DataFrame, caution: float = 5.0) -> CompressionModel:
    """Train both dictionaries on two thirds of the labelled texts (``text``, ``toxic``) and calibrate on the rest.

    The toxic dictionary learns from toxic texts without the words that ordinary texts hold as often. Without rows of
    both kinds every text scores the share of toxic rows (0 without rows).
    """
    rows = written(rows.select(text_or_empty("text").alias("text"), F.col("toxic").cast("int").alias("toxic")).distinct(), "labelled-texts")
    third = F.pmod(F.xxhash64(F.lit(7), "text"), F.lit(3)) == 0
    fit, held = rows.filter(~third), rows.filter(third)
    base = _train(ORDINARY_BYTES, _some(_texts(fit.filter("toxic = 0"), lambda t: windows_of(t.encode(), 2 * WINDOW, 0)), TRAINING_WINDOWS))
    telling = telling_words(fit)

    def told(length: int) -> Callable[[str], list[bytes]]:
        def parts(text: str) -> list[bytes]:
            words = [w for w in _WORD.findall(text.lower()) if w in telling]
            return [f" {' '.join(words[i:i + length])} ".encode() for i in range(0, len(words), length)]

        return parts

    toxic = []
    for length in TOXIC_WORDS:
        parts = _some(_texts(fit.filter("toxic = 1"), told(length)), TRAINING_WINDOWS)
        toxic += [base + b" " + _train(size, parts, k=12, d=8) for size in TOXIC_BYTES]

    def measure() -> Callable[[list[bytes]], list[list]]:
        models = [CompressionModel(base, t).open() for t in toxic]
        return lambda texts: [[[m.gains(t) for m in models] for t in texts]]

    found = map_texts(held, "text", ["toxic"], "gains array<array<double>>", measure).collect()
    labels = np.array([r.toxic for r in found], float)
    share = float(labels.mean()) if len(labels) else 0.0
    if not 0 < share < 1:
        return CompressionModel(base, toxic[0], [float(np.log((share + 1e-9) / (1 - share + 1e-9))), 0.0, 0.0, 0.0, 0.0])
    gains = np.array([r.gains for r in found])
    tried = [(*calibrate(gains[:, i], labels, caution), t) for i, t in enumerate(toxic)]
    _, weights, best = max(tried, key=lambda t: t[0])
    return CompressionModel(base, best, weights)


def sample_labelled(docs: DataFrame, labels: DataFrame, toxic_rows: int = 1500, ordinary_rows: int = 4500) -> DataFrame:
    """A bounded, reproducible sample of whole labelled texts for training: rows with the smallest hash of their id."""
    chosen = None
    for value, rows in ((1, toxic_rows), (0, ordinary_rows)):
        part = labels.filter(F.col("toxic") == value).select("doc_id", "toxic").orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = part if chosen is None else chosen.union(part)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: CompressionModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, from every window of each whole text. Null and empty texts have no gain."""
    shared = docs.sparkSession.sparkContext.broadcast((model.ordinary, model.toxic, model.weights))

    def make():
        scorer = CompressionModel(*shared.value).open()
        return lambda texts: [[scorer.score(t) for t in texts]]

    return map_texts(docs, text, keep or docs.columns, "score double", make)


def toxic_documents(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; a third of the labels, chosen by id, is kept from training."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(sample_labelled(docs, labels.filter(~held_out)))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
