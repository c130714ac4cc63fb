"""The prefix trie against one built turn by turn, in one shard and in many."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from lodforge.llm import conversation_trie as ct
from lodforge.llm.parentheses import Parentheses

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def trie(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        path = tuple(turns)
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)

    def below(p):
        parts = [below(c) for c in children[p]]
        own = (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        return (sum(x[0] for x in parts) if parts else 1), own + sum(x[1] for x in parts)

    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), *below(p),
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


def rows_of(df):
    return sorted(tuple(-1 if r[c] is None else r[c] for c in COLUMNS) for r in df.collect())


def test_closing_parentheses():
    pick = random.Random(2)
    for length in (1, 2, 40, 3000):
        opens, stack, want, left = [], [], {}, length
        while left or stack:
            if left and (not stack or pick.random() < (0.9 if len(opens) % 500 < 250 else 0.3)):
                stack.append(len(opens))
                opens.append(True)
                left -= 1
            else:
                want[stack.pop()] = len(opens)
                opens.append(False)
        at = np.array(sorted(want))
        assert list(Parentheses(np.array(opens)).find_close(at)) == [want[i] for i in at]


@pytest.mark.parametrize("partitions, merged", [(1, 512), (13, 512), (13, 7)])
def test_trie_equals_brute_force(spark, monkeypatch, partitions, merged):
    """Made-up turns from a few words, so that many conversations begin alike or are equal."""
    monkeypatch.setattr(ct, "MERGED_PATHS", merged)
    monkeypatch.setattr(ct, "JOINED_IDS", 10)
    pick = random.Random(partitions)
    made = {c: [(pick.choice("ua"), pick.choice(["", "hi", "é😀", "yes"])) for _ in range(pick.choice([0, 1, 2, 3, 6]))] for c in range(-5, 300)}
    made |= {c: [("u", "same")] * 40 for c in range(1000, 1100)}
    turns = [(c, None if d == 0 else d, r or None, t or None, "x") for c, m in made.items() for d, (r, t) in enumerate(m)]
    turns.append((None, 1, "u", "nobody's", "x"))
    pick.shuffle(turns)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = ct.prefix_trie(df, spark.createDataFrame([(c,) for c in made], "conv_id long"))
        assert rows_of(got) == trie(made)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_no_conversations(spark):
    assert ct.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
