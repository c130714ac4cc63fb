"""Near-duplicate groups from SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodforge.llm.common import map_texts, table, written

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: bytes, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, counted with their repeats.

    Words are what stands between ASCII white space, with A-Z in lower case. A text with fewer words than a
    shingle counts as one shingle; a text without words gives 0. A bit is set if more than half the
    shingles' hashes have it.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(
        starts[:last].tolist(), (ends[min(shingle, len(words)) - 1:] - 1).tolist(), strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, last, 1 << 16):
        part = np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        counts += part.sum(axis=0, dtype=np.int64)
    return int("".join("1" if 2 * c > last else "0" for c in counts.tolist()), 2)


class BKTree:
    """Fingerprints as a tree whose children are keyed by their Hamming distance to the parent.

    ``add`` links a fingerprint with everything within the radius. Linked fingerprints share a group;
    a branch whose members all lie in the group of the fingerprint at hand is not searched again, so a
    dense cluster costs a short walk for each member and not a comparison of all pairs.
    """

    def __init__(self, radius: int):
        self.radius = radius
        self.root: list | None = None
        self.group: dict[int, int] = {}

    def find(self, value: int) -> int:
        group = self.group
        while group[value] != value:
            group[value] = group[group[value]]
            value = group[value]
        return value

    def _single(self, node: list) -> int | None:
        """The one group that the whole branch lies in, as far as is known."""
        if node[2] is not None:
            node[2] = self.find(node[2])
        return node[2]

    def add(self, value: int) -> None:
        if value in self.group:
            return
        self.group[value] = value
        if self.root is None:
            self.root = [value, {}, value]
            return
        pending, radius = [self.root], self.radius
        visited = []
        while pending:
            node = pending.pop()
            if self._single(node) == self.find(value):
                continue
            distance = (node[0] ^ value).bit_count()
            if distance <= radius:
                a, b = self.find(value), self.find(node[0])
                self.group[max(a, b)] = min(a, b)
            visited.append(node)
            children = node[1]
            if len(children) <= 2 * radius:
                pending += [c for d, c in children.items() if abs(d - distance) <= radius]
            else:
                pending += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        for node in reversed(visited):
            if node[2] is None:
                own = self.find(node[0])
                if all(self._single(c) == own for c in node[1].values()):
                    node[2] = own
        node, own = self.root, self.find(value)
        while True:
            if self._single(node) != own:
                node[2] = None
            distance = (node[0] ^ value).bit_count()
            if distance not in node[1]:
                node[1][distance] = [value, {}, value]
                return
            node = node[1][distance]


def _bands(rows: int, radius: int) -> int:
    """Into how many bands to cut fingerprints, so that a shard holds few of them at any size of the corpus."""
    bands = radius + 1
    while bands < 2 * radius + 1 and 64 * (bands - radius) / bands < np.log2(max(2, rows)) + 2:
        bands += 1
    return bands


def _shards(value: Column, bands: int, radius: int) -> Column:
    """The shards of a fingerprint: every choice of ``bands - radius`` bands with the bits in them.

    Two fingerprints that differ in at most ``radius`` bits agree in at least one of these choices.
    """
    edges = [round(64 * i / bands) for i in range(bands + 1)]
    masks = []
    for number, chosen in enumerate(combinations(range(bands), bands - radius)):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        masks.append(F.struct(F.lit(number).alias("choice"), value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*masks)


def _search(radius: int):
    """Links within each shard of a partition sorted by shard: every member with its group's smallest."""
    def links(tree: BKTree) -> Iterator[tuple[int, int]]:
        for value in tree.group:
            if (smallest := tree.find(value)) != value:
                yield value, smallest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree = None, BKTree(radius)

        def batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
            sides = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(sides[:, 0]), pa.array(sides[:, 1])], names=["a", "b"])

        for part in batches:
            found = []
            for choice, bits, value in zip(*(part.column(c).to_pylist() for c in ("choice", "bits", "value")), strict=True):
                if shard != (choice, bits):
                    if len(tree.group) > 1:
                        found += links(tree)
                    shard, tree = (choice, bits), BKTree(radius)
                tree.add(value & 0xFFFFFFFFFFFFFFFF)
            yield batch(found)
        yield batch(list(links(tree)))

    return run


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (column ``value``, distinct) within ``radius`` bits.

    Only members of one shard can be that near; a BK-tree per shard finds them. The links are a spanning
    set: following them reaches everything that direct links would.
    """
    bands = _bands(prints.count(), radius)
    shards = prints.select("value", F.explode(_shards(F.col("value"), bands, radius)).alias("s")).select(
        "s.choice", "s.bits", "value")
    dealt = shards.repartition("choice", "bits").sortWithinPartitions("choice", "bits")
    return dealt.mapInArrow(_search(radius), "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest ``b`` that each linked value reaches: columns ``value`` and ``smallest``.

    Every round first points the larger neighbours of a value to its smallest neighbour, then the smaller
    ones, until nothing changes. Chains shorten by half and no value ever gathers its neighbours' lists.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter(
            "a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            lowest.select("a", F.col("m").alias("b"))).filter("a <> b").distinct()
        new = written(small, "links")
        if new.count() == edges.count() and new.exceptAll(edges).isEmpty():
            return new.select(F.col("a").alias("value"), F.col("b").alias("smallest"))
        edges = new


def simhash_groups(docs: DataFrame, text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, the SimHash ``value`` and ``component_id``, the smallest ``doc_id`` reachable over near texts.

    Equal fingerprints are one node, however many documents share it. Null and empty texts have the value 0
    and group like any other. A null ``doc_id`` keeps its row; a group without any other id has a null id.
    """
    def make():
        return lambda texts: [[v - (1 << 64) if v >> 63 else v for v in (simhash(t, shingle) for t in texts)]]

    prints = written(map_texts(docs, text, ["doc_id"], "value long", make), "simhash")
    nodes = prints.groupBy("value").agg(F.min("doc_id").alias("first_id"))
    nodes = written(nodes, "simhash-nodes")
    linked = written(components(near_links(nodes.select("value"), radius)), "simhash-groups")
    near = nodes.join(linked, "value", "left").select("value", "first_id", F.coalesce("smallest", "value").alias("smallest"))
    groups = near.join(linked.select("smallest").distinct().withColumn("grouped", F.lit(True)), "smallest", "left")
    least = groups.filter("grouped").groupBy("smallest").agg(F.min("first_id").alias("least_id"))
    named = groups.join(least, "smallest", "left").select("value", F.coalesce("least_id", "first_id").alias("component_id"))
    return prints.join(named, "value").select("doc_id", "value", "component_id")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of documents it belongs to."""
    groups = simhash_groups(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
