"""Licence scans: a trained classifier of paragraphs, confirmed by comparison with templates."""

from __future__ import annotations

import re
from pathlib import Path
from zlib import crc32

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brushwork.session import stored

#: Full licence texts, in files named by family and version.
TEXTS = Path(__file__).parent / "licence_texts"
#: Notices by which texts state their licence or reserve their rights, by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Licensed under the BSD 3-Clause License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GPL, version 2 or any later version.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "cc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "This text is available under the Creative Commons Attribution-ShareAlike License.",
        "CC0 1.0 Universal",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the LGPL, version 2.1 or any later version.",
    ],
    "unlicense": ["Released into the public domain.", "This work is in the public domain under the Unlicense."],
    "reserved": [
        "All rights reserved.",
        "Copyright (c)",
        "No part of this publication may be reproduced, distributed or transmitted in any form or by any means without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "Proprietary and confidential.",
    ],
}
#: Headings and examples have so many words at least, unless a template is shorter.
LEAST_WORDS = 5
#: A shorter line is compared as if it had so many word pairs, unless the template has fewer: "this is the" is in many texts.
LEAST_PAIRS = 5


def _templates() -> dict[str, list[str]]:
    """The notices and every paragraph of the full texts, by family; headings that name no licence are left out."""
    found = {family: [*texts] for family, texts in NOTICES.items()}
    for file in sorted(TEXTS.glob("*.txt")):
        parts = [" ".join(part.split()) for part in re.split(r"\n\s*\n", file.read_text("utf-8"))]
        found.setdefault(file.name.split("-")[0], []).extend(p for p in parts if len(_words(p)) >= LEAST_WORDS or "license" in p.lower())
    return found


def _words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


TEMPLATES = _templates()
FAMILIES = [*TEMPLATES]
#: The class of paragraphs that state no licence.
UNKNOWN = len(FAMILIES)
FEATURES = 1 << 14
#: Documents whose paragraphs serve as examples without a licence.
SAMPLE = 1000
#: Runs of a template's words begin and end at so many places at most.
PLACES = 10
#: All runs of one template weigh as much as so many paragraphs without a licence.
TEMPLATE_WEIGHT = 20.0
#: Held-out paragraphs without a licence may pass the classifier in this share.
FALSE_ALARMS = 0.001
#: A paragraph and its closest template share this part of the shorter one's word pairs.
LEAST_SHARED = 0.5


def paragraph_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """Each word with its successor."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, k: F.concat_ws(" ", w, F.get(words, k + 1)))


def once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column by a generator, which keeps the optimizer from copying a costly expression to each use."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def paragraphs(docs: DataFrame) -> DataFrame:
    """Every line of every whole text with its number from 1; blank ones and null texts have none."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", r"\r\n|[\n\r]")).alias("line", "paragraph"))
    lines = once(lines.withColumn("line", F.col("line") + 1), "words", paragraph_words(F.col("paragraph"))).drop("paragraph")
    lines = once(lines.where(F.size("words") > 0), "pairs", word_pairs(F.col("words")))
    return lines.withColumn("grams", F.concat("words", "pairs"))


def notices(spark) -> DataFrame:
    """The templates: family number and words."""
    rows = [(k, text) for k, family in enumerate(FAMILIES) for text in TEMPLATES[family]]
    values = F.explode(F.array(*(F.struct(F.lit(k).alias("family"), F.lit(t).alias("text")) for k, t in rows)))
    return spark.range(1).select(values.alias("n")).select("n.family", paragraph_words(F.col("n.text")).alias("words"))


def _codes(text: str) -> list[int]:
    words = _words(text)
    return [*dict.fromkeys(crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:]))]


def _constant(codes: list[int]) -> Column:
    """Numbers as one constant, however many there are."""
    return F.split(F.lit(" ".join(map(str, codes))), " ").cast("array<bigint>")


def _one_of(codes: set[int]) -> str:
    """SQL that tells whether `code` is among many numbers, by one look into a hash set."""
    return f"code IN ({', '.join(f'{c}L' for c in sorted(codes))})"


def with_known(lines: DataFrame) -> DataFrame:
    """Add `codes`, those of a line's distinct word pairs, `known`, those that any template has, and `similar`.

    Only a `similar` line can share LEAST_SHARED with a template: it has a pair
    of a template with fewer than LEAST_PAIRS, or half of LEAST_PAIRS known ones.
    """
    templates = [_codes(text) for family in FAMILIES for text in TEMPLATES[family]]
    every = {code for codes in templates for code in codes}
    short = {code for codes in templates if len(codes) < LEAST_PAIRS for code in codes}
    lines = once(lines, "codes", F.array_distinct(F.transform("pairs", lambda p: F.crc32(p.cast("binary")))))
    lines = once(lines, "known", F.expr(f"filter(codes, code -> {_one_of(every)})"))
    enough = F.size("known") >= LEAST_SHARED * LEAST_PAIRS
    return once(lines, "similar", enough | F.expr(f"exists(known, code -> {_one_of(short)})"))


def with_closest(lines: DataFrame) -> DataFrame:
    """Add `shares` to `similar` lines: by family, the largest part of the shorter one's word pairs that a line and a template share."""
    templates = [[codes for text in TEMPLATES[family] if (codes := _codes(text))] for family in FAMILIES]

    def share(template: Column) -> Column:
        size = F.size(template)
        shorter = F.greatest(F.least(F.size("codes"), size), F.least(size, F.lit(LEAST_PAIRS)))
        return F.size(F.array_intersect(template, F.col("known"))) / shorter

    shares = [F.array_max(F.transform(F.array(*map(_constant, family)), share)) for family in templates]
    return once(lines, "shares", F.when(F.col("similar"), F.array(*shares))).drop("codes", "known", "similar")


def train(docs: DataFrame) -> tuple[PipelineModel, float]:
    """Train the classifier; returns it and the least probability at which a family counts.

    Examples of a family are its templates and runs of at least five words in
    them; examples without a licence are the paragraphs of SAMPLE documents
    that resemble no template. Those of every fifth document are held out, and
    the probability is set so that few of them pass.
    """
    size = F.size("words")
    step = F.ceil(size / PLACES).cast("int")
    runs = notices(docs.sparkSession).withColumn("template", F.monotonically_increasing_id())
    runs = runs.select("*", F.explode(F.sequence(F.lit(1), size, step)).alias("start"))
    runs = runs.select("*", F.explode(F.array_distinct(F.concat(F.sequence(F.least(F.lit(LEAST_WORDS), size), size, step), F.array(size)))).alias("length"))
    runs = runs.where("start + length - 1 <= size(words)").withColumn("weight", TEMPLATE_WEIGHT / F.count("*").over(Window.partitionBy("template")))
    runs = runs.select("family", "weight", F.slice("words", F.col("start"), F.col("length")).alias("words"))
    known = runs.select("family", "weight", F.concat("words", word_pairs(F.col("words"))).alias("grams"), F.lit(False).alias("held"))
    # Only ids meet in one task to be chosen; the chosen documents' texts stay where they are read.
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    lines = with_closest(with_known(paragraphs(sample)).select("doc_id", "grams", "codes", "known", "similar"))
    plain = lines.where(F.coalesce(F.array_max("shares"), F.lit(0.0)) < LEAST_SHARED)
    plain = plain.select(F.lit(UNKNOWN).alias("family"), F.lit(1.0).alias("weight"), "grams", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("held"))
    counts = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    rows = stored(counts.transform(known.unionByName(plain)).select("family", "weight", "features", "held"), "licence-examples")
    learner = LogisticRegression(labelCol="family", weightCol="weight", family="multinomial", regParam=1e-3, maxIter=25)
    classifier = learner.fit(rows.where("NOT held")).setRawPredictionCol("").setPredictionCol("")
    model = PipelineModel([counts, classifier])
    held = classifier.transform(rows.where("held")).select(_stated("probability").alias("p"))
    limit = held.agg(F.percentile("p", 1 - FALSE_ALARMS)).first()[0]
    return model, max(limit or 0.0, 0.5)


def _stated(probability: str) -> Column:
    """The probability that a paragraph states any licence, as families share much of their wording."""
    return 1 - F.get(vector_to_array(F.col(probability)), F.lit(UNKNOWN))


def find_licences(docs: DataFrame) -> DataFrame:
    """Every paragraph that states a licence or reserves rights: doc_id, line, family, probability and similarity.

    A paragraph counts if the classifier finds a licence probable enough. It
    belongs to the family that the classifier finds most probable of those that
    a template confirms; without such a template it is left out. Other columns
    of `docs` are not read; without documents there are no findings.
    """
    model, least = train(docs)
    # Lines that no template can confirm need no classifier.
    lines = with_known(paragraphs(docs)).where("similar").select("doc_id", "line", "grams", "codes", "known", "similar")
    found = once(model.transform(lines), "stated", _stated("probability")).where(F.col("stated") >= least)
    found = with_closest(found.select("doc_id", "line", "codes", "known", "similar", "stated", vector_to_array("probability").alias("families")))
    names = F.array(*map(F.lit, FAMILIES))
    ranked = F.transform("shares", lambda s, k: F.struct(F.get("families", k).alias("p"), s.alias("similarity"), F.get(names, k).alias("family")))
    found = once(found, "best", F.array_max(F.filter(ranked, lambda r: r.similarity >= LEAST_SHARED))).where("best IS NOT NULL")
    return found.select("doc_id", "line", "best.family", F.col("stated").alias("probability"), "best.similarity")
