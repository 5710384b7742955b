"""License scan: a set-similarity join of text blocks with license templates.

Template words are ordered by how many documents hold them, rarest first. A block can
only contain enough of a template if one of its rarest words is among the template's
rarest words (prefix filter), both sets are large enough (length filter) and enough
words follow the shared one (positional filter). What passes is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.common import whole_text
from loadcurve.llm.quality import bound

#: Words are runs of ASCII letters and digits and non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """``text`` of a license notice; ``phrase`` asks for all its words on end instead of most of them in a block.

    Short texts need ``phrase``: a few common words also meet by chance. ``name`` marks
    the phrases whose places are counted.
    """

    label: str
    text: str
    phrase: bool = False
    name: bool = False


#: License names, then short marks, then the usual sentences of common licenses.
TEMPLATES = (
    Template("mit", "mit license", phrase=True, name=True),
    Template("apache", "apache license", phrase=True, name=True),
    Template("gpl", "general public license", phrase=True, name=True),
    Template("cc-by", "Creative Commons Attribution 4.0 International", phrase=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International", phrase=True),
    Template("cc-by-sa", "CC BY-SA", phrase=True),
    Template("cc-by-nc", "CC BY-NC", phrase=True),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the Software without restriction"),
    Template("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                       "with the License"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License as published by the Free Software Foundation"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                    "hereby granted"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
                     "be held liable for any damages arising from the use of this software"),
)


def _words(text: Column) -> Column:
    """Words of a whole text with A-Z in lower case (the Kelvin sign must not become a k)."""
    lowered = F.lower(F.replace(text, F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def find_templates(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8,
                   text: str = "text") -> DataFrame:
    """Every block of every whole text that holds at least ``threshold`` of a template's words.

    Blocks start every ``step`` words and span two steps, where a step is the longest
    template, so a notice always lies within one block. Returns a row per match with
    ``row`` (number of the input row), ``n_words``, ``start`` (the block's first word),
    ``label``, ``phrase``, ``name``, ``containment`` and ``places`` (starts of the phrase, each in one
    block only), plus one row with a NULL label for each document without a match; other
    columns of ``docs`` are kept under ``doc``. NULL text is empty.
    """
    spark = docs.sparkSession
    split = {t: template_words(t.text) for t in templates}
    vocabulary = sorted({w for words in split.values() for w in words})
    # At most one row per template word comes back.
    held = docs.select(F.explode(F.array_intersect(_words(whole_text(text)), _strings(vocabulary))).alias("word"))
    frequency = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    ordered = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    rank = {w: i for i, w in enumerate(ordered)}

    rows = []
    for i, (t, words) in enumerate(split.items()):
        tokens = sorted(set(words), key=rank.__getitem__)
        least = len(tokens) if t.phrase else math.ceil(threshold * len(tokens) - 1e-9)
        rows += [(word, i, at, least, t.label, t.phrase, t.name, tokens, words) for at, word in enumerate(tokens[: len(tokens) - least + 1])]
    prefixes = spark.createDataFrame(rows, "word string, template int, at int, least int, label string, phrase boolean, name boolean, "
                                           "tokens array<string>, phrase_words array<string>")
    rare = _strings(sorted({r[0] for r in rows}))
    step = max(map(len, split.values()))

    def blocks(words: Column) -> Column:
        """First words of the blocks that hold a rare template word."""
        near = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(rare, w), F.floor(i / step))), F.isnotnull)
        starts = F.array_distinct(F.concat(near, F.transform(near, lambda k: F.greatest(k - 1, F.lit(0)))))
        return F.when(F.arrays_overlap(words, rare), F.transform(starts, lambda k: F.struct(
            (k * step).alias("start"), F.slice(words, (k * step + 1).cast("int"), 2 * step).alias("words"))))

    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)) if len(docs.columns) > 1 else F.lit(None)
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), others.alias("doc"),
        bound(_words(whole_text(text)), lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), blocks(w).alias("blocks"))).alias("t"))
    found = found.select("row", "doc", "t.n_words", F.explode_outer("t.blocks").alias("b"))
    found = found.select("row", "doc", "n_words", "b.start", "b.words",
                         F.array_intersect(_strings(ordered), "b.words").alias("held"))
    shared = found.select("*", F.posexplode_outer("held").alias("j", "word"))
    size, n = F.size("held"), F.size("tokens")
    joined = shared.join(prefixes, (shared["word"] == prefixes["word"]) & (size >= F.col("least")) & (F.col("j") <= size - F.col("least"))
                         & (F.least(n - F.col("at"), size - F.col("j")) >= F.col("least")), "left").drop(prefixes["word"])
    # A pair that shares several rare words is compared at the first of them.
    common = F.array_intersect("held", "tokens")
    match = (common[0] == F.col("word")) & (F.size(common) >= F.col("least"))
    length = F.size("phrase_words")
    places = F.filter(F.sequence(F.lit(1), F.least(F.lit(step), F.size("words") - length + 1)),
                      lambda p: F.slice("words", p, length) == F.col("phrase_words"))
    places = F.when(match & F.col("phrase") & (F.size("words") >= length), F.transform(places, lambda p: F.col("start") + p - 1))
    joined = joined.withColumn("places", places)
    match = match & (~F.col("phrase") | (F.size("places") > 0))
    return joined.select("row", "doc", "n_words", "start", F.when(match, F.col("label")).alias("label"), "phrase", "name",
                         F.when(match, F.size(common) / n).alias("containment"), "places")


def template_words(text: str) -> list[str]:
    """Words of a template, split like the documents'."""
    return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text).lower().split()


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """One row per document: n_words, the places of license names, and the labels of all templates found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from the license names,
    ``labels`` and ``score`` (the largest containment, 0 without a match) from all templates.
    Repeated input rows give repeated results.
    """
    found = find_templates(docs, templates, threshold)
    named = F.when(F.col("name") & F.col("label").isNotNull(), F.col("places"))

    def labels(c: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(c)), ",")

    return found.groupBy("row").agg(
        F.first("doc.doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.coalesce(F.sum(F.greatest(F.size(named), F.lit(0))), F.lit(0)).cast("bigint").alias("n_base"),
        F.min(F.array_min(named)).cast("bigint").alias("first_word"),
        F.max(F.array_max(named)).cast("bigint").alias("last_word"),
        labels(F.when(F.col("name"), F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.coalesce(F.max("containment"), F.lit(0.0)).alias("score"),
    ).drop("row")
