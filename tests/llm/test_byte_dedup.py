import hashlib
import random

import pytest

from lodforge.llm import byte_dedup
from lodforge.llm.suffix_array import suffix_array


def test_suffix_array_equals_sorted_suffixes():
    pick = random.Random(5)
    for _ in range(3000):
        text = bytes(pick.choice(b"abc"[:pick.randrange(1, 4)]) for _ in range(pick.randrange(16)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i:i + 100]
            if window in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("block", [2048, 2])
def test_removed_bytes_equal_brute_force(spark, prose, monkeypatch, block):
    monkeypatch.setattr(byte_dedup, "BLOCK", block)
    shared = prose(1, 60)
    docs = [(i, prose(10 + i, 30) + " " + shared[i:i + 180] + " é " + prose(50 + i, 20)) for i in range(12)]
    docs += [(20, docs[3][1]), (21, docs[3][1][:150] + "x" + docs[3][1][151:]), (22, None), (23, ""), (24, "ab" * 300),
             (25, "a" * 99), (26, "a" * 130), (27, shared + shared), (-3, shared[40:]), (28, docs[5][1] * 3)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in byte_dedup.remove_repeats(df).collect()}
    assert got == brute_force(docs)


def test_first_of_repeated_rows_stays(spark, prose):
    text, other = prose(1, 60), prose(2, 60)
    docs = [(1, text), (1, text), (None, other), (None, other), (None, text), (2, "short"), (2, "short"), (None, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = [(r.doc_id, r.n_bytes, r.n_removed) for r in byte_dedup.remove_repeats(df).collect()]
    a, b = len(text), len(other)
    want = [(1, a, 0), (1, a, a), (None, b, 0), (None, b, b), (None, a, a), (2, 5, 0), (2, 5, 0), (None, 0, 0)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert byte_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string, anchor string")).count() == 0
