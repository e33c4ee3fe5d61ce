"""Finding license notices in texts by voting of word runs.

Every run of three words in a text is joined with the same runs of known
notices.  A hit votes for a diagonal: the word at which the notice would begin
if the text went on like it.  All runs of a copy vote for one diagonal; where
words were put in or left out, the votes go over to one nearby.  So neighbouring
diagonals are taken together, and how many of the notice's words they cover
tells whether it really stands there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldstats.llm.common import read_table, save

RUN = 3
SHIFT = 8  # words put in or left out at one place
COVERED = 0.8  # of a notice's words

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A word is a run of ASCII letters and digits and of all characters beyond ASCII.
WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]++"
ANY_CASE_WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]++"

# Wordings that name a license by themselves; they count only word for word.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}
MORE_PHRASES = {
    "all-rights-reserved": ["all rights reserved"],
    "bsd-2-clause": ["bsd 2 clause", "simplified bsd license"],
    "bsd-3-clause": ["bsd 3 clause", "modified bsd license"],
    "cc-by": ["creative commons attribution license"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike"],
    "cc0": ["cc0 1 0 universal"],
    "gpl-2": ["gnu general public license version 2"],
    "gpl-3": ["gnu general public license version 3"],
    "lgpl": ["gnu lesser general public license"],
    "mpl-2": ["mozilla public license version 2", "mozilla public license v 2"],
}
# Notices that licenses ask to be put into files; copies may have been edited.
NOTICES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "apache-2": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ],
    "mpl-2": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}


def words_of(text: Column) -> Column:
    """The words of ``text``, with A to Z in lower case and all other characters as they are; none for a null text."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _with_runs(texts: DataFrame) -> DataFrame:
    """``texts`` with a row for each run of words in ``words``: the ``place`` of its first word, the words ``w0, w1, ...`` and their ``hash``.

    The later words are fetched from the array by their places, so a run costs
    no copies.  The outer form keeps Spark from splitting every text a second
    time to see whether it has words at all.
    """
    runs = texts.select("*", F.posexplode_outer("words").alias("place", "w0"))
    for k in range(1, RUN):
        runs = runs.withColumn(f"w{k}", F.get("words", F.col("place") + k))
    return runs.where(F.col(f"w{RUN - 1}").isNotNull()).withColumn("hash", F.xxhash64(*[f"w{k}" for k in range(RUN)])).drop("words")


def template_runs(spark: SparkSession, phrases: Mapping[str, Sequence[str]], notices: Mapping[str, Sequence[str]]) -> DataFrame:
    """``template, label, least, size`` and all runs of the wordings."""
    rows = [(label, text, least) for texts, least in ((phrases, 1.0), (notices, COVERED)) for label, all_of in texts.items() for text in all_of]
    if short := [text for _, text, _ in rows if len(text.split()) < RUN]:
        raise ValueError(f"wordings need {RUN} words or more: {short}")
    values = [F.struct(*map(F.lit, (i, *row))) for i, row in enumerate(rows)]
    templates = spark.range(1).select(F.inline(F.array(*values))).toDF("template", "label", "text", "least")
    words = words_of(F.col("text"))
    return _with_runs(templates.select("template", "label", "least", F.size(words).alias("size"), words.alias("words")))


def vote(keyed: DataFrame, templates: DataFrame) -> DataFrame:
    """One row per text (``_id``, ``_text``), template and diagonal, with the template's places that voted for it."""
    runs = _with_runs(keyed.select("_id", "_text", words_of(F.col("text")).alias("words"))).withColumnRenamed("place", "at")
    same = [F.col(f"d.{c}") == F.col(f"t.{c}") for c in ("hash", *[f"w{k}" for k in range(RUN)])]
    hits = runs.alias("d").join(templates.alias("t"), same)
    hits = hits.repartition("_id", "_text")  # all further steps work within a text
    # A set, since the same row may be in the table several times.
    return hits.groupBy("_id", "_text", "template", "label", "least", "size", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"))


def merge_diagonals(votes: DataFrame) -> DataFrame:
    """``_id, _text, label, first_word, last_word, score``: where a wording stands, and how much of it.

    Neighbouring diagonals are merged, but for wordings that must be there word
    for word.  ``score`` is the share of the wording's words that the span has in
    their place; a span that is longer than the wording counts for less.
    """
    ordered = Window.partitionBy("_id", "_text", "template").orderBy("diagonal")
    apart = (F.col("least") == 1) | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(ordered) > SHIFT)
    first, last = F.array_min("places") + F.col("diagonal"), F.array_max("places") + F.col("diagonal") + RUN - 1
    # Words of the template that a vote covers: its own place and the ones after it.
    covered = F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("places")), lambda p: F.sequence(p, p + RUN - 1))))
    return (
        votes.withColumn("_apart", apart.cast("int")).withColumn("span", F.sum("_apart").over(ordered))
        .groupBy("_id", "_text", "template", "label", "least", "size", "span")
        .agg(F.min(first).alias("first_word"), F.max(last).alias("last_word"), F.size(covered).alias("covered"))
        .withColumn("score", F.col("covered") / F.greatest(F.col("size"), F.col("last_word") - F.col("first_word") + 1))
        .where(F.col("score") >= F.col("least"))
        .select("_id", "_text", "label", "first_word", "last_word", "score", (F.col("least") == 1).alias("exact"))
    )


def with_licenses(
    docs: DataFrame,
    phrases: Mapping[str, Sequence[str]] = {**PHRASES, **MORE_PHRASES},
    notices: Mapping[str, Sequence[str]] = NOTICES,
) -> DataFrame:
    """``docs`` with ``licenses``: the places of ``phrases`` and of copies of ``notices`` in each text, in order.

    Each has ``first_word`` and ``last_word`` (counted from 0), ``label``,
    ``score`` (from 0 to 1) and ``exact`` (whether it is one of the phrases,
    which always have score 1).  Null texts and those without words have an
    empty list.  A column ``licenses`` of ``docs`` is replaced, all others stay.
    """
    keyed = docs.drop("licenses").withColumns({"_id": F.col("doc_id"), "_text": F.xxhash64("text")})
    spans = merge_diagonals(vote(keyed.select("_id", "_text", "text"), template_runs(docs.sparkSession, phrases, notices)))
    found = save(spans.groupBy("_id", "_text").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "last_word", "label", "score", "exact"))).alias("licenses")), "licenses")
    d, f = keyed.alias("d"), found.alias("f")
    same = F.col("d._id").eqNullSafe(F.col("f._id")) & (F.col("d._text") == F.col("f._text"))
    return d.join(f, same, "left").select("d.*", F.coalesce("f.licenses", F.array().cast(found.schema["licenses"].dataType)).alias("licenses")).drop("_id", "_text")


def _labels(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document: how many places name one of ``PHRASES``, and all labels found."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long").alias("n_words"))
    named = F.filter("licenses", lambda s: s["exact"] & s["label"].isin(*PHRASES))
    first = F.transform("named", lambda s: s["first_word"])
    return with_licenses(docs).withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(first).cast("long").alias("first_word"), F.array_max(first).cast("long").alias("last_word"),
        _labels(F.col("named")).alias("base_labels"), _labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["score"])), F.lit(0.0)).alias("score"))
