"""Finding licence notices by diagonal voting of word-gram matches against templates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodforge.llm.common import table, text_or_empty

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}
#: Longer notices, of which small variations are found too.
NOTICES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"],
    "apache-2": ["you may not use this file except in compliance with the license you may obtain a copy of the "
                 "license at http www apache org licenses license 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"],
    "gpl": ["this work is licensed under the gnu general public license",
            "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"],
    "lgpl": ["this work is licensed under the gnu lesser general public license",
             "this library is free software you can redistribute it and or modify it under the terms of the gnu "
             "lesser general public license as published by the free software foundation"],
    "agpl": ["this work is licensed under the gnu affero general public license",
             "this program is free software you can redistribute it and or modify it under the terms of the gnu "
             "affero general public license as published by the free software foundation"],
    "cc-by": ["this work is licensed under a creative commons attribution license"],
    "cc-by-sa": ["this work is licensed under a creative commons attribution sharealike license"],
    "cc-by-nc": ["this work is licensed under a creative commons attribution noncommercial license"],
}
#: What has to follow the word "attribution" or "gnu" in a notice, for licences whose notices differ in little else.
TERM_WORDS = ("attribution", "gnu")
TERMS = {
    "gpl": r"^general\b",
    "lgpl": r"^(lesser|library)\b",
    "agpl": r"^affero\b",
    "cc-by": r"^(?!non ?commercial|share ?alike|no ?deriv)",
    "cc-by-sa": r"^((non ?commercial|no ?deriv\w*|works) )*share ?alike\b",
    "cc-by-nc": r"^((share ?alike|no ?deriv\w*|works) )*non ?commercial\b",
}
GRAM = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The hash that stands for a document itself, so that documents without matches stay in the result.
_DOCUMENT = 0


def split_words(text: Column) -> Column:
    """A text's words: runs of anything but ASCII characters that are no letters or digits; A-Z lower-cased."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda w: w != "")


def gram_hashes(words: Column) -> Column:
    """The hash of every ``GRAM`` words in a row, by position."""
    last = F.size(words) - GRAM
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(GRAM)]))).otherwise(F.array().cast("array<long>"))


def template_grams(spark: SparkSession, phrases: Mapping[str, Sequence[str]], notices: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per template position: ``gram``, ``template``, ``label``, ``exact``, ``grams`` and ``at``."""
    rows = [(n, label, exact, text) for n, (exact, label, text) in enumerate(
        (exact, label, text) for exact, group in ((True, phrases), (False, notices))
        for label, texts in group.items() for text in texts)]
    if any(len(text.split()) < GRAM for _, _, _, text in rows):
        raise ValueError(f"a template needs at least {GRAM} words")
    literals = [F.struct(F.lit(n).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"),
                         F.lit(text).alias("text")) for n, label, exact, text in rows]
    table = spark.range(1).select(F.inline(F.array(*literals)))
    grams = table.withColumn("hashes", gram_hashes(split_words(F.col("text"))))
    return grams.select("template", "label", "exact", F.size("hashes").alias("grams"),
                        F.posexplode("hashes").alias("at", "gram"))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, Sequence[str]] = PHRASES,
                  notices: Mapping[str, Sequence[str]] = NOTICES, share: float = 0.7, shift: int = 3,
                  terms: Mapping[str, str] = TERMS) -> DataFrame:
    """Licence notices of every document.

    Every word gram of every text is joined to the template positions that hold it. Matches of one
    template at the same offset between text and template vote for that diagonal. A phrase stands
    wherever its diagonal has all votes. For notices, diagonals at most ``shift`` words apart are merged,
    which allows for left-out and added words; a merged span counts if it holds ``share`` of the
    template's different grams within a stretch of at most one and a half times the template, and if the
    words after one of ``TERM_WORDS`` in it fit the label's pattern in ``terms``, if it has one.

    Returns one row per ``doc_id`` (rows that share an id are read as one document): ``n_words``,
    ``phrase_starts`` (word numbers, sorted), ``phrase_labels``, ``labels`` (both sorted, distinct) and
    ``score``, the best share found.
    """
    templates = template_grams(docs.sparkSession, phrases, notices)
    itself = F.struct(F.lit(-1).alias("pos"), F.lit(_DOCUMENT).cast("long").alias("gram"),
                      F.lit(None).cast("string").alias("terms"))

    def terms_at(words: Column, i: Column) -> Column:
        """The words that follow one of ``TERM_WORDS``, if it stands in the gram at ``i``."""
        return F.coalesce(*[F.when(F.get(words, i + k).isin(*TERM_WORDS), F.array_join(F.slice(words, i + k + 2, 6), " "))
                            for k in range(GRAM)])

    def places_of(words: Column) -> Column:
        grams = F.transform(gram_hashes(words), lambda g, i: F.struct(
            i.alias("pos"), g.alias("gram"), terms_at(words, i).alias("terms")))
        return F.struct(F.size(words).alias("n_words"), F.concat(F.array(itself), grams).alias("places"))

    # The one-element array binds a text's words, which are then split once and not for every gram.
    texts = docs.select("doc_id", F.explode(F.transform(F.array(split_words(text_or_empty("text"))), places_of)).alias("t"))
    places = texts.select("doc_id", "t.n_words", F.explode("t.places").alias("p"))
    marker = templates.limit(1).select(
        F.lit(-1).alias("template"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("exact"),
        F.lit(1).alias("grams"), F.lit(0).alias("at"), F.lit(_DOCUMENT).cast("long").alias("gram"))
    votes = places.select("doc_id", "n_words", "p.pos", "p.gram", "p.terms").join(F.broadcast(templates.union(marker)), "gram")
    diagonals = votes.groupBy("doc_id", "template", "label", "exact", "grams", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("held"), F.max("terms").alias("terms"), F.min("pos").alias("first"), F.max("pos").alias("last"), F.max("n_words").alias("n_words"))

    line = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(line) > shift) | F.col("exact")
    merged = diagonals.withColumn("span", F.sum(apart.cast("int")).over(line)).groupBy(
        "doc_id", "template", "label", "exact", "grams", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("votes"), F.max("terms").alias("terms"), F.min("diagonal").alias("diagonal"),
        (F.max("last") - F.min("first") + 1).alias("stretch"), F.max("n_words").alias("n_words"))
    fits = F.lit(True)
    for label, pattern in terms.items():
        fits = F.when(F.col("label") == label, F.coalesce(F.col("terms").rlike(pattern), F.lit(False))).otherwise(fits)
    found = (F.col("template") >= 0) & F.when(F.col("exact"), F.col("votes") == F.col("grams")).otherwise(
        (F.col("votes") >= share * F.col("grams")) & (F.col("stretch") <= 1.5 * (F.col("grams") + GRAM)) & fits)
    phrase = found & F.col("exact")
    return merged.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(phrase, F.col("diagonal").cast("long")))).alias("phrase_starts"),
        F.sort_array(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set(F.when(found, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("votes") / F.col("grams"))), F.lit(0.0)).alias("score"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which licences every document names, how often and where."""
    found = scan_licenses(table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"), F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
