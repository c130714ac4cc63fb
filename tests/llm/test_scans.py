"""Decontamination, licence scans, toxicity and chat formatting on small made-up rows."""

import random
import re

import pytest

from lodforge.llm import chat, decontamination, licenses, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.mark.parametrize("window_bytes", [1 << 21, 100])
def test_contamination_equals_brute_force(spark, prose, window_bytes):
    items = [(1, prose(1, 25)), (2, "Short one, É!"), (3, None), (4, "?!"), (10, prose(1, 12)), (11, prose(3, 10))]
    docs = [(1, prose(5, 40) + "; " + items[0][1].upper().replace(" ", " -- ") + " tail"), (2, "x short ONE é y short one É"), (3, None),
            (4, ""), (5, prose(9, 60)), (6, " ".join(items[0][1].split()[3:12])), (7, " ".join(items[0][1].split()[3:13]) * 2)]
    found = decontamination.find_benchmark(spark.createDataFrame(docs, "doc_id long, text string"),
                                           spark.createDataFrame(items, "item_id long, text string"), window_bytes=window_bytes)
    for r in found.collect():
        own, hit, ids = words(r.text), set(), set()
        for item, text in items:
            w = words(text)
            for i in range(max(1, len(w) - 9) if w else 0):
                part = w[i:i + 10]
                for j in range(len(own) - len(part) + 1):
                    if own[j:j + len(part)] == part:
                        hit |= set(range(j, j + len(part)))
                        ids.add(str(item))
        assert (r.n_words, r.n_hit, r.item_ids) == (len(own), len(hit), sorted(ids))
        assert {k for s in r.spans for k in range(s.first_word, s.last_word + 1)} == hit
        for s in r.spans:
            assert words(r.text[s.start:s.end]) == own[s.first_word:s.last_word + 1]


def test_license_phrases_equal_brute_force(spark, prose):
    notice = licenses.NOTICES["bsd"][0].split()
    docs = [(1, "Released under the MIT License. Under the mit license"), (2, None), (3, ""), (4, "cc by"), (5, "CC BY-NC 4.0, cc by nc cc-by-nc"),
            (6, prose(1, 300) + " Apache License, Version 2.0 " + prose(2, 50)), (7, " ".join(notice[:9] + ["also"] + notice[10:])),
            (8, " ".join(notice[:8])), (9, "under the mit\nlicense under the mit")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(got) == len(docs)
    for doc_id, text in docs:
        own = words(text)
        places = [(i, label) for label, phrases in licenses.PHRASES.items() for p in phrases for i in range(len(own))
                  if own[i:i + len(p.split())] == p.split()]
        assert got[doc_id].n_words == len(own)
        assert got[doc_id].phrase_starts == sorted(i for i, _ in places)
        assert got[doc_id].phrase_labels == sorted({label for _, label in places})
    assert got[7].labels == ["bsd"] and 0.7 <= got[7].score < 1 and got[8].labels == []


def test_creative_commons_notices_are_told_apart(spark):
    kinds = {"Attribution": ["cc-by"], "Attribution-ShareAlike": ["cc-by-sa"], "Attribution-NonCommercial": ["cc-by-nc"],
             "Attribution-NonCommercial-ShareAlike": ["cc-by-nc", "cc-by-sa"], "Attribution-Share Alike": ["cc-by-sa"],
             "Attribution-NoDerivatives": []}
    docs = [(i, f"This work is licensed under a Creative Commons {kind} {version}License. Noncommercial use is welcome.")
            for i, (kind, version) in enumerate((k, v) for k in kinds for v in ("4.0 International ", ""))]
    docs.append((99, "this work is " * 5 + "licensed"))
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {i: labels for i, labels in enumerate(v for v in kinds.values() for _ in range(2))} | {99: []}


def test_notices_of_one_family_get_their_own_labels(spark):
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    names = {"gpl": "General Public License", "lgpl": "Lesser General Public License", "agpl": "Affero General Public License"}
    rows = [(k, notice.format(v)) for k, v in names.items()] + [(f"{k}2", f"This work is licensed under the GNU {v}.") for k, v in names.items()]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {k: [k[:-1] if k[-1] == "2" else k] for k, _ in rows}


def test_toxicity_on_held_out_rows(spark, prose):
    # The insults are made up for the test.
    pick = random.Random(2)
    insult = ["blorfhead", "snivelgit", "gronkface"]
    rows = []
    for i in range(900):
        text = prose(i, 120, 3000).split()
        toxic = i % 4 == 0
        for _ in range(3 if toxic else 0):
            text.insert(pick.randrange(len(text)), pick.choice(insult))
        rows.append((" ".join(text), int(toxic)))
    schema = "text string, toxic int"
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:600], schema))
    docs = spark.createDataFrame([(i, t, y, "kept") for i, (t, y) in enumerate(rows[600:] + [(None, 0), ("", 0), ("word " * 50_000, 0)])],
                                 "doc_id long, text string, label int, score string")
    got = toxicity.score_toxicity(docs, model).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.7) == bool(r.label) for r in got) / len(got) > 0.95
    assert toxicity.fit_toxicity(spark.createDataFrame([], schema)).open().score(b"anything") < 0.01


def test_chats_keep_only_maximal_conversations(spark):
    # All chat turns are made up for the test.
    logs = {1: [("user", "hi"), ("assistant", "hello")], 2: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
            3: [("user", "hi")], 4: [("user", "hi"), ("assistant", "hello"), ("user", "bye")], 5: [(None, "hi"), ("user", None)],
            6: [("assistant", "hello"), ("user", "hi")], 7: [("user", "other")], 8: [("user", ""), ("user", "x")], 9: [("user", None)]}
    rows = [(c, t, role, text, "extra") for c, turns in logs.items() for t, (role, text) in enumerate(turns)]
    rows += [rows[0], (7, None, "user", "last", "extra")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chat string").repartition(4)
    logs[7].append(("user", "last"))
    kept = [c for c, turns in logs.items() if not any(
        other[:len(turns)] == turns and (len(other) > len(turns) or d < c) for d, other in logs.items() if d != c)]
    got = {r.conv_id: r for r in chat.format_chats(df).collect()}
    assert sorted(got) == kept and got[2].copies == 2
    assert got[7].chat == "<|im_start|>user\nother<|im_end|>\n<|im_start|>user\nlast<|im_end|>\n"
    assert got[5].chat == "<|im_start|>unknown\nhi<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert chat.format_chats(df.limit(0)).count() == 0
