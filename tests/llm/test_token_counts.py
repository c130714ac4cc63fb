"""Token counts by word against the tokenizer's own split of whole texts."""

import os
import random

import pytest
import sentencepiece

from lodforge.llm import token_counts as tc


@pytest.fixture(scope="module")
def model() -> bytes:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_counts_equal_those_of_whole_texts(spark, model, prose, monkeypatch):
    monkeypatch.setattr(tc, "COMMON_WORDS", 50)
    pick = random.Random(1)
    signs = [" ", "  ", "\n", "\t", "\r\n", "a", "the", "é", "中文", "▁", "<s>", "</s>", "<unk>", "<0x0A>", "😀", ".", "--", "12", "\x00", " "]
    texts = [None, "", " ", "\n", "a ", " \n a", "x" * 5000, prose(1, 30_000, 9_000)]
    texts += ["".join(pick.choice(signs) for _ in range(pick.randrange(1, 40))) for _ in range(400)] + [prose(i, 200, 5000) for i in range(50)]
    rows = [(i if i % 50 else None, t, i) for i, t in enumerate(texts)]
    rows.append(rows[-1])
    got = tc.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens long"), model, keep=["doc_id", "text", "n_tokens"])
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert got.columns == ["doc_id", "text", "n_bytes", "n_tokens"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(
        repr((i, t, len((t or "").encode()), len(own.encode(t or "")))) for i, t, _ in rows)


def test_no_documents(spark, model):
    assert tc.count_tokens(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_tables(spark, sf01, odd):
    for folder in (sf01, odd):
        got = tc.token_counts(spark, folder)
        own = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
        rows = got.collect()
        assert len(rows) == len(texts)
        for r in rows:
            n = len(own.encode(texts[r.doc_id]))
            assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 4096, len(texts[r.doc_id].encode()))
