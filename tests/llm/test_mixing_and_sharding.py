"""Mixing and sharding against their definitions."""

import heapq
import random
from collections import Counter, defaultdict

from lodforge.llm import mixing, sharding


def highest_quotients(votes, seats):
    heap = [(-v, party, 1) for party, v in votes.items() if v > 0]
    heapq.heapify(heap)
    won = Counter()
    for _ in range(seats if heap else 0):
        _, party, k = heapq.heappop(heap)
        won[party] += 1
        heapq.heappush(heap, (-votes[party] / (2 * k + 1), party, k + 1))
    return won


def test_seats_equal_the_highest_quotients(spark):
    pick = random.Random(3)
    rows, want = [], {}
    for group in range(30):
        votes = {p: pick.choice([0, 1, 5, pick.randrange(10_000), pick.randrange(50)]) for p in range(pick.randrange(1, 12))}
        seats = pick.choice([0, 1, 7, 100, 977])
        rows += [(group, p, v, seats) for p, v in votes.items()]
        want |= {(group, p): highest_quotients(votes, seats)[p] for p in votes}
    df = spark.createDataFrame(rows, "g int, p int, v long, s long")
    got = mixing.sainte_lague(df, "v", "s", ["g"], ["p"]).collect()
    assert {(r.g, r.p): r.quota for r in got} == want


def test_mixture_meets_capped_targets(spark):
    pick = random.Random(4)
    rows = [(i, source, pick.randrange(1, 400)) for i, source in enumerate(["a"] * 900 + ["b"] * 40 + ["c"] * 300 + [None] * 200)]
    rows += [(5000, "a", 0), (5001, "z", 0), (5002, "a", 90_000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = mixing.cycling_weights(sizes)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1, "b": 2, "c": 3, "z": 1, None: 2}
    got = mixing.mix_sources(sizes, weights, shard_words=20_000).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)
    total = sum(r.size for r in got)
    taken, goal, size = Counter(), {}, {}
    for r in got:
        taken[r.source] += r.taken
        goal[r.source], size[r.source] = r.target, r.source_size
    assert goal["b"] == 3 * size["b"] and goal["z"] == 0
    assert abs(sum(goal.values()) - total) < 1e-6 * total
    free = {s: g for s, g in goal.items() if g < 3 * size[s] - 1e-6}
    assert len({round(g / {"a": 1, "b": 2, "c": 3, None: 2}[s], 3) for s, g in free.items()}) == 1
    assert all(abs(taken[s] - g) <= 130 for s, g in goal.items())
    assert sorted(map(tuple, mixing.mix_sources(sizes.repartition(7), weights, shard_words=20_000).collect()), key=str) == sorted(map(tuple, got), key=str)


def test_shards_are_stable_and_slots_gapless(spark):
    rows = [(i, f"t{i}", "x") for i in range(3000)] + [(None, None, None), (7, "again", "y")]
    df = spark.createDataFrame(rows, "key long, text string, shard string")
    got = sharding.assign_shards(df, "key", [1, 1, 2]).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0.4 < len(slots[2]) / len(rows) < 0.6
    more = {(r.key, r.text): r.shard for r in sharding.assign_shards(df, "key", [1, 1, 2, 1]).collect()}
    moved = [k for k, r in (((r.key, r.text), r) for r in got) if more[k] != r.shard]
    assert 0.12 < len(moved) / len(rows) < 0.28 and all(more[k] == 3 for k in moved)
    assert sharding.assign_shards(df.limit(0), "key", [1.0]).count() == 0
