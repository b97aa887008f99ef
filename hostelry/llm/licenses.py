"""License scans by diagonal voting.

Documents and templates are read as words. Every run of ``GRAM`` document words that also
stands in a template votes for a *diagonal*: the place in the document less the place in the
template. A passage that follows a template gathers its votes on one diagonal, or on
neighbouring ones where words were added or left out. Neighbouring diagonals are merged, and
a merged span counts when it covers enough of the template and has few words of its own.

Phrases are short templates that must be met whole, word for word. A word is a run of digits,
of the letters a to z (capitals count as small) and of any character beyond ASCII. Null and
empty texts have no words and no spans; texts are read whole. Each row gets a result of its
own, repeated rows and rows with equal keys too."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words per vote. A phrase of two words votes with both.
GRAM = 3
#: Diagonals at most this far apart belong to one span.
SLACK = 4
#: The least share of a notice's votes, and the least share of voting places in its span.
COVERAGE, DENSITY = 0.6, 0.5
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands after the last word of each document, so that documents without votes stay.
_END = "."

#: Phrases and the license that each of them names.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: The opening words of well-known license notices.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software",
    "apache": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "gpl": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "cc-by": "licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc": "licensed under CC BY-NC 4.0",
}


def document_words(text: Column) -> Column:
    """The words of a text in order."""
    small = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(small, _SEPARATORS), "")


def _template_rows(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    """(template, label, phrase, votes, place, width, first, second, third) for every run of
    words of every template; ``votes`` is the number of runs and ``width`` their words."""
    rows = [(0, None, True, 1, 0, 1, _END, None, None)]
    texts = [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for label, t in notices.items()]
    for number, (text, label, phrase) in enumerate(texts, 1):
        words = [w for w in re.split(_SEPARATORS, text.lower()) if w]
        if len(words) < 2 or (not phrase and len(words) <= SLACK + 1):
            raise ValueError(f"too few words in the template {text!r}")
        runs = [words[i : i + GRAM] for i in range(max(len(words) - GRAM, 0) + 1)]
        rows += [(number, label, phrase, len(runs), i, len(run), *run, *[None] * (GRAM - len(run))) for i, run in enumerate(runs)]
    return rows


def scan(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """One row per document: ``key``, ``n_words`` and ``spans``, an array of (label, phrase,
    first, last, coverage) with the places of a span's first and last word. ``phrases`` maps
    texts to labels and ``notices`` labels to texts; both are small, as every executor holds
    them whole."""
    templates = docs.sparkSession.createDataFrame(
        _template_rows(phrases, notices),
        "template int, label string, phrase boolean, votes int, place int, width int, t0 string, t1 string, t2 string",
    ).withColumn("gram", F.xxhash64("t0", "t1"))
    # Copies of a document share their spans; only their number is kept.
    words = docs.select(
        F.col(key).alias("key"),
        F.xxhash64(F.col(text)).alias("body"),
        F.concat(document_words(F.col(text)), F.array(F.lit(_END))).alias("w"),
    )
    runs = words.select("key", "body", F.posexplode(F.arrays_zip("w", F.slice("w", 2, F.size("w")), F.slice("w", 3, F.size("w")))))
    runs = runs.select("key", "body", "pos", *[F.col("col").getField(f).alias(f"w{i}") for i, f in enumerate(("w", "1", "2"))])
    # The hash finds the pairs of words; comparing the words removes its rare errors.
    same = F.when(F.col("width") == 1, F.col("w0") == F.col("t0")).otherwise(
        (F.col("w0") == F.col("t0")) & (F.col("w1") == F.col("t1")) & ((F.col("width") == 2) | (F.col("w2") == F.col("t2")))
    )
    hits = runs.withColumn("gram", F.xxhash64("w0", "w1")).join(F.broadcast(templates), "gram").where(same)

    # From here on all work on a document happens where its votes lie.
    document = ["key", "body"]
    template = [*document, "template", "label", "phrase", "votes", "width"]
    diagonals = (
        hits.withColumn("diagonal", F.col("pos") - F.col("place"))
        .repartition(*document)
        .groupBy(*template, "diagonal")
        .agg(F.collect_set("place").alias("places"), F.count("place").alias("rows"))
    )
    along = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(SLACK)
    spans = (
        diagonals.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("begins").over(along))
        .withColumn("place", F.explode("places"))
        .withColumn("at", F.col("diagonal") + F.col("place"))
        .groupBy(*template, "span")
        .agg(
            F.min("at").alias("first"),
            (F.max("at") + F.col("width") - 1).alias("last"),
            (F.size(F.collect_set("place")) / F.col("votes")).alias("coverage"),
            F.size(F.collect_set("at")).alias("voting"),
            F.max("rows").alias("rows"),
        )
    )
    dense = F.col("voting") >= DENSITY * (F.col("last") - F.col("first") + 1)
    right = F.when(F.col("phrase"), F.col("coverage") == 1).otherwise((F.col("coverage") >= COVERAGE) & dense)
    span = F.struct("label", "phrase", "first", "last", "coverage")
    found = spans.groupBy(*document).agg(
        F.max(F.when(F.col("template") == 0, F.col("first"))).cast("bigint").alias("n_words"),
        F.max(F.when(F.col("template") == 0, F.col("rows"))).cast("int").alias("copies"),
        F.collect_list(F.when((F.col("template") > 0) & right, span)).alias("spans"),
    )
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("key").alias(key), "n_words", "spans"
    )
