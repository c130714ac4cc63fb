"""Prefix trie of conversations: what a shared beginning saves when it is stored or computed once.

Conversations become paths of digests, one per turn, and are dealt in their order into shards. Each shard writes
its part of the trie as balanced parentheses: where a node closes delimits its subtree, ranks of childless nodes
count leaves, and running sums give members and savings. Only nodes on a shard's first or last path can go on in
another shard; these spines are merged like conversations, in ever fewer shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodforge.llm.common import text_or_empty, written
from lodforge.llm.parentheses import Parentheses

ROOT = bytes(16)
NO_ID = np.iinfo(np.int64).max
#: Paths that one task merges at most when spines are joined.
MERGED_PATHS = 512
#: Neighbouring conv_ids that are joined as text before their node's digest is computed.
JOINED_IDS = 8192
#: What a path holds for each of its nodes, besides the children that are on a path themselves.
STATE = ("convs", "first", "children", "leaves", "saved")
NODE = ("depth", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens", "parent_conv_id")

_PATHS = "path array<binary>, chars array<long>, " + ", ".join(f"{c} array<long>" for c in STATE)
_SCHEMA = "node binary, parent binary, " + ", ".join(f"{c} long" for c in NODE) + ", " + _PATHS
_ARROW = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *[(c, pa.int64()) for c in NODE], ("path", pa.list_(pa.binary())),
                    *[(c, pa.list_(pa.int64())) for c in ("chars", *STATE)]])


def _roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn digests into digests of all turns so far, from the root on."""
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            path = [ROOT]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
            paths.append(path)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), batch.column("chars"), pa.array([p[-1] for p in paths], pa.binary())],
            names=["conv_id", "path", "chars", "node"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: the digest of each of its beginnings and the length of each turn's text."""
    role, text = text_or_empty("role"), text_or_empty("text")
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id).distinct(), allowMissingColumns=True)
    lines = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return lines.select("conv_id", F.col("t.digest").alias("turns"), F.concat(F.array(F.lit(0).cast("long")), "t.chars").alias("chars")).mapInArrow(
        _roll, "conv_id long, path array<binary>, chars array<long>, node binary")


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def fold_paths(paths: pa.Table, whole: bool) -> Iterator[pa.RecordBatch]:
    """The trie nodes of sorted paths; unless the paths are ``whole``, the first and last path stay paths."""
    lists = paths.column("path").combine_chunks()
    size = lists.value_lengths().to_numpy().astype(np.int64)
    start = np.concatenate([[0], np.cumsum(size)[:-1]])
    digests = lists.flatten()
    keys = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)
    row = np.repeat(np.arange(len(size)), size)
    depth = np.arange(len(keys)) - start[row]

    # An entry continues the path before it where both have the same digest at the same depth.
    has_before = (row > 0) & (depth < size[row - 1])
    above = np.where(has_before, start[row - 1] + depth, 0)
    fresh = ~(has_before & (keys[above] == keys).all(axis=1))
    # Other entries belong to the latest fresh one of their depth; each depth counts in a range of its own.
    by_depth = np.argsort(depth, kind="stable")
    group = depth[by_depth] * (len(keys) + 1)
    node_of = np.empty(len(keys), np.int64)
    node_of[by_depth] = np.maximum.accumulate(np.where(fresh, np.cumsum(fresh) - 1, -1)[by_depth] + group) - group

    entry = np.flatnonzero(fresh)  # where each node first occurs, in depth-first order
    n, node_depth = len(entry), depth[entry]
    parent = np.where(node_depth > 0, node_of[entry - 1], -1)
    chars = _flat(paths, "chars")[entry]
    state = {c: np.zeros(n, np.int64) for c in STATE}
    state["first"][:] = NO_ID
    for c in STATE:
        (np.minimum if c == "first" else np.add).at(state[c], node_of, _flat(paths, c))

    new = np.bincount(row[fresh], minlength=len(size))
    closing = np.append(0, size[:-1]) - (size - new)
    closing[0] = 0
    runs = np.column_stack([closing, new]).ravel()
    tree = Parentheses(np.append(np.repeat(np.tile([False, True], len(size)), runs), np.zeros(size[-1], bool)))
    opens = np.flatnonzero(tree.opens)
    closes = tree.find_close(opens)
    end = np.arange(n) + (closes - opens + 1) // 2  # the first node after each subtree

    spine = np.zeros(n, bool)
    if not whole:
        spine[node_of[row == 0]] = spine[node_of[row == len(size) - 1]] = True

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[:-1]

    convs = below(state["convs"])
    children = np.bincount(parent[1:], minlength=n) + state["children"]
    # A node without children here may have some elsewhere: on a spine, or merged from one.
    unsure = (closes == opens + 1) & (spine | (state["children"] > 0))
    ranks = tree.childless_before()
    leaves = ranks[closes] - ranks[opens] - below(unsure) + below(state["leaves"])
    saved = below(np.where(spine, 0, (convs - 1) * chars) + state["saved"])
    first = state["first"]
    deepest = np.argsort(-node_depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(node_depth[deepest])) + 1)[:-1]:
        np.minimum.at(first, parent[level], first[level])

    names = digests.take(pa.array(entry))
    done = np.flatnonzero(~spine)
    above_known = (parent[done] >= 0) & ~spine[parent[done]]
    columns = [node_depth, convs, first, children, leaves, saved]
    blank = [pa.nulls(len(done), _ARROW.field(c).type) for c in _ARROW.names[9:]]
    yield pa.RecordBatch.from_arrays(
        [names.take(pa.array(done)), names.take(pa.array(parent[done], mask=parent[done] < 0)), *[pa.array(c[done]) for c in columns],
         pa.array(first[parent[done]], mask=~above_known), *blank], schema=_ARROW)
    if whole:
        return
    # What a spine node holds aside from its children on the spine.
    inner = np.flatnonzero(spine & (parent >= 0))
    aside = {"convs": convs, "first": first, "children": children, "leaves": leaves, "saved": saved}
    for c, all_below in (("convs", convs), ("leaves", leaves), ("saved", saved), ("children", np.ones(n, np.int64))):
        aside[c] = aside[c].copy()
        np.subtract.at(aside[c], parent[inner], all_below[inner])
    told, rows = np.zeros(n, bool), []
    for r in dict.fromkeys([0, len(size) - 1]):
        on = node_of[start[r]:start[r] + size[r]]
        again = told[on]
        told[on] = True
        values = [np.where(again, NO_ID if c == "first" else 0, aside[c][on]) for c in STATE]
        rows.append([names.take(pa.array(on)).to_pylist(), chars[on], *values])
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(len(rows), f.type) for f in list(_ARROW)[:9]] + [pa.array(list(c), f.type) for c, f in zip(zip(*rows), list(_ARROW)[9:])], schema=_ARROW)


def _fold(whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            yield from fold_paths(pa.Table.from_batches(rows), whole)

    return run


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over the texts of its sorted rows."""
    node, digest = None, None
    for batch in batches:
        done = []
        for r in batch.select(["node", "ids"]).to_pylist():
            if r["node"] != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = r["node"], hashlib.sha256(r["ids"].encode())
            else:
                digest.update(f",{r['ids']}".encode())
        yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))
    if digest:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]}, pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def member_digests(paths: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, ascending and joined by commas.

    Neighbouring ids are joined first, so that even a node with very many members has few rows; a task reads them
    one by one.
    """
    near = F.floor(F.col("conv_id") / JOINED_IDS)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    joined = paths.groupBy("node", near.alias("near")).agg(ids.alias("ids"))
    return joined.repartition("node").sortWithinPartitions("node", "near").mapInArrow(_hash_members, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one, with its place in the trie.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by number,
    null first, and by a digest where numbers repeat; repeated rows are turns of their own. A null role or text counts as
    empty. Rows without a ``conv_id`` belong to no conversation and are left out. ``conversations`` may name ids that have
    no turns; these only begin with the root. Without any conversation there is no node.

    Result, per node: ``conv_id`` (smallest conversation that begins so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (text lengths in its subtree that
    need no second copy) and ``ends_sha256`` (digest of the ids that end here). A task holds the turn digests of its
    conversations, not their texts.
    """
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    same = paths.groupBy("path").agg(F.first("chars").alias("chars"), F.count("*").alias("n"), F.min("conv_id").alias("id"))

    def at_end(value: str | int, other: int) -> F.Column:
        last = F.lit(value) if isinstance(value, int) else F.col(value)
        return F.concat(F.array_repeat(F.lit(other).cast("long"), F.size("path") - 1), F.array(last.cast("long")))

    level = same.select("path", "chars", at_end("n", 0).alias("convs"), at_end("id", int(NO_ID)).alias("first"),
                        *[at_end(0, 0).alias(c) for c in STATE[2:]])
    shards = level.repartitionByRange("path").sortWithinPartitions("path")
    folded = written(shards.mapInArrow(_fold(False), _SCHEMA), "trie-shards")
    finished, merged = [folded.filter("node is not null")], []
    while True:
        spines = folded.filter("path is not null").select("path", "chars", *STATE)
        n = spines.count()
        whole = n <= MERGED_PATHS
        shards = spines.repartition(1) if whole else spines.repartitionByRange(-(-n // MERGED_PATHS), "path")
        folded = written(shards.sortWithinPartitions("path").mapInArrow(_fold(whole), _SCHEMA), "trie-spines")
        merged.append(folded.filter("node is not null"))
        if whole:
            break
    common = merged[0]
    for more in merged[1:]:
        common = common.union(more)
    nodes = finished[0].union(common).select("node", "parent", *NODE)

    # Parents on a spine may have very many children: each stands under several keys.
    copies = 32
    parents = common.select(F.col("node").alias("parent"), F.col("conv_id").alias("known"), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    placed = nodes.withColumn("copy", F.pmod(F.xxhash64("node"), F.lit(copies)).cast("int")).join(parents, ["parent", "copy"], "left")
    return placed.join(member_digests(paths), "node", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "known").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
