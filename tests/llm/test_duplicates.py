"""Fingerprints, SimHash groups and line deduplication against brute force."""

import hashlib
import random

import xxhash

from lodforge.llm import fingerprints, line_dedup, simhash


def test_fingerprints_follow_the_next_document(spark, prose):
    docs = [(i, prose(i, 30 + 40 * i)) for i in range(40)] + [(90, None), (91, ""), (92, "é"), (93, prose(3, 150)), (94, prose(3, 150))]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    got = {r.doc_id: r for r in fingerprints.compare_with_next(df).collect()}
    line = sorted(docs, reverse=True)
    assert len(got) == len(docs)
    for (i, text), (_, following) in zip(line, line[1:] + line[:1], strict=True):
        text, following = text or "", following or ""
        n = len(text) // 3
        edited = (text[:len(text) - n] + following[:n]).encode()
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited).hexdigest())
        assert got[i].fingerprint == fingerprints.fingerprint(text.encode())
        assert got[i].edited_fingerprint == fingerprints.fingerprint(edited)
        assert got[i].near_next == (1 if text == following else got[i].near_next)
        assert len(text) < 300 or got[i].near_edited > 0.5 and (text == following or got[i].near_next < 0.5)
    assert fingerprints.compare_with_next(df.limit(0)).count() == 0
    assert fingerprints.compare_with_next(df.filter("doc_id = 5")).first().near_next == 1


def brute_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, radius):
    near = {a: [b for b in values if (a ^ b).bit_count() <= radius] for a in values}
    out = {}
    for value in values:
        seen, pending = {value}, [value]
        while pending:
            pending += [b for b in near[pending.pop()] if b not in seen and not seen.add(b)]
        out[value] = seen
    return out


def test_simhash_groups_equal_brute_force(spark, prose):
    base = prose(1, 200).split()
    docs = [(i, " ".join(base[:k] + ["new"] + base[k + 1:])) for i, k in enumerate(range(0, 200, 4), 10)]
    docs += [(100 + i, prose(i, 50)) for i in range(30)] + [(5, None), (3, ""), (200, "One"), (201, "one"), (202, "a b\tC"), (203, prose(4, 50))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    prints = {i: brute_simhash(t) for i, t in docs}
    reach = smallest_reachable(set(prints.values()), 4)
    got = {r.doc_id: r for r in simhash.simhash_groups(df).collect()}
    assert len(got) == len(docs)
    for i, value in prints.items():
        assert got[i].value % 2**64 == value
        assert got[i].component_id == min(j for j, v in prints.items() if v in reach[value])


def test_tree_groups_equal_all_pairs():
    pick = random.Random(8)
    for radius in (1, 4):
        values = []
        for _ in range(6):
            centre = pick.getrandbits(64)
            values += [centre ^ sum(1 << pick.randrange(64) for _ in range(pick.randrange(9))) % 2**64 for _ in range(40)]
        tree = simhash.BKTree(radius)
        for v in values:
            tree.add(v)
        reach = smallest_reachable(set(values), radius)
        assert all((tree.find(a) == tree.find(b)) == (b in reach[a]) for a in values for b in values)


def test_repeated_lines_equal_brute_force(spark, prose):
    long = [prose(i, 12) for i in range(20)]
    pick = random.Random(6)
    docs = [(i, "\n".join(pick.choice(long + ["ok", "", "- item"]) for _ in range(pick.randrange(1, 9)))) for i in range(25)]
    docs += [(30, docs[2][1]), (31, None), (32, ""), (33, "\n".join(long) + "\nend"), (34, "start\n" + "\n".join(long))]
    docs += [(40 + i, "\n".join(pick.choice(["", "", "", " ", f"new {i}", "ok", "All rights reserved."]) for _ in range(12))) for i in range(30)]
    seen, want = set(), {}
    for i, text in docs:
        lines = (text or "").split("\n")
        gone = set()
        for k in range(len(lines)):
            runs = [tuple(lines[k:end]) for end in range(k + 1, len(lines) + 1)]
            for run in runs:
                if run in seen and "".join(run).strip():
                    gone |= set(range(k, k + len(run)))
            seen.update(runs)
        want[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(lines), len(gone))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = line_dedup.delete_repeated_lines(df).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in got} == want
    last = next(r for r in got if r.doc_id == 34)
    assert [(s.first_line, s.lines) for s in last.runs] == [(1, 20)]
    assert line_dedup.delete_repeated_lines(df.limit(0)).count() == 0
