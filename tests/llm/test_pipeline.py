"""The corpus pipeline on a small made-up corpus."""

import corpus_pipeline


def test_stages_drop_what_they_should(spark, prose, tmp_path):
    # The insults and benchmark items are made up for the test.
    insult = " blorfhead snivelgit blorfhead gronkface"
    docs = [(i, prose(i, 150) + insult * (i % 5 == 0), f"s{i % 3}", "en", 0) for i in range(300)]
    docs += [(1000 + i, docs[1][1], "s1", "en", 0) for i in range(20)]
    docs += [(2000, prose(900, 80) + " " + prose(7, 40, 9000), "s0", "en", 0), (2001, None, None, None, None), (2002, "", "s1", "en", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, shard int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(7, 40, 9000))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        left[name] = {r.doc_id for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "source", "lang", "shard"]
    clean = {i for i in range(300) if i % 5}
    assert len(left["toxicity"] & clean) > 235 and len(left["toxicity"] & set(range(0, 300, 5))) < 5
    assert not left["near duplicates"] & set(range(1000, 1020)) and left["near duplicates"] >= left["toxicity"] & clean
    assert left["benchmark decontamination"] == left["near duplicates"] - {2000}
    final = corpus_pipeline.run(spark, str(tmp_path))
    rows = final.collect()
    assert {r.doc_id for r in rows} <= left["benchmark decontamination"] and len(rows) > 150
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) and all(0 <= r.shard < 40 for r in rows)


def test_rows_that_share_an_id_or_have_none_count_once(spark, prose):
    a, b, c = (prose(i, 64) for i in range(3))
    docs = [(5, a, "s"), (5, a, "s"), (5, b, "s"), (6, b, "s"), (None, a, "s"), (None, c, "s"), (None, c, "s")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, df, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(5, a, "s"), (5, b, "s"), (None, c, "s")], key=str)
    mixed = corpus_pipeline.mix(spark, df, "").collect()
    assert sorted(map(tuple, mixed), key=str) == sorted(docs, key=str)
