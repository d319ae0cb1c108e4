"""Licence notices in texts, by a trained classifier over word pairs and triples.

A logistic regression learns the licence families from the notices below, ``reserved`` for texts
whose owner keeps all rights and ``unknown`` for licences without a family of their own.  One more
class, ``ordinary``, is learned from all other paragraphs of the corpus, which are no notices.  Every
paragraph of every text is scored, whole also where it is wrapped over several lines: its n-grams meet
the classifier's weights in a join, so that paragraphs without a known n-gram cost nothing more.  A found
family counts as confirmed when enough of the paragraph's n-grams stand in that family's notices.  Training and scoring run as built-in Spark functions.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import read_table, texts, written

UNKNOWN, ORDINARY = "unknown", "ordinary"
#: What all ordinary lines weigh together, at most, so that they do not drown the notices in a large corpus.
BACKGROUND_WEIGHT = 20_000.0
#: Share of background lines that may pass for notices.
FALSE_ALARMS = 0.0005

#: Common notices and clauses of each family, as licensors write them.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "This project is released under the Apache License 2.0."],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD 3-Clause License.", "Released under the BSD License."],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.", "Text is available under the Creative Commons Attribution License."],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC 3.0.", "Available under CC BY-NC-SA 4.0 for non-commercial use only."],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Released under the GNU General Public License, version 2."],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."],
    "mit": [
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "This project is licensed under the terms of the MIT license."],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0."],
    "reserved": [
        "All rights reserved.", "Copyright 2020 by the author. All rights reserved.", "Copyright (c) 2015 The Company, Inc. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher."],
    UNKNOWN: [
        "Licensed under the terms agreed with the seller.", "This work is licensed under a private agreement.",
        "Licensed under the Eclipse Public License, version 2.0.", "Licensed under the Boost Software License, Version 1.0.",
        "Released under the ISC License.", "Released under the zlib License.", "Licensed under the Artistic License 2.0.",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
        "Licensed under the European Union Public Licence, version 1.2.", "This work is licensed under the Open Database License.",
        "This project is licensed under the terms of the Academic Free License.", "This project is released under the Unlicense.",
        "This work is licensed under the GNU Free Documentation License.", "Licensed under the GNU Affero General Public License, version 3."],
    ORDINARY: [
        "Released under the name of the author.", "Her driving license was renewed.", "All rights to the story were sold.",
        "All seats are reserved.", "The general public may obtain a copy of the report.", "This program is free of charge."],
}


def with_grams(lines: DataFrame) -> DataFrame:
    """``lines`` with ``grams``: distinct hashes of each line's word pairs and triples.

    A blank word stands at either end.  Each step is a column of its own, so that none is worked out twice.
    """
    found = F.array_remove(F.split(F.lower("line"), "[^a-z0-9]+"), "")
    part = lambda name, first, drop: F.slice(name, first, F.greatest(F.size("_words") - drop, F.lit(0)))
    return (lines.withColumn("_words", F.transform(F.concat(F.array(F.lit("")), found, F.array(F.lit(""))), lambda w: F.xxhash64(w)))
            .withColumn("_pairs", F.zip_with(part("_words", 1, 1), part("_words", 2, 1), lambda a, b: F.xxhash64(a, b)))
            .withColumn("grams", F.when(F.size("_words") > 2, F.array_distinct(F.concat("_pairs", F.zip_with(
                part("_pairs", 1, 2), part("_words", 3, 2), lambda p, c: F.xxhash64(p, c))))))
            .drop("_words", "_pairs"))


def text_paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, row, line_no, line) of every paragraph with text; ``row`` tells equal ids apart.

    A paragraph is a line and those after it that carry its sentence on: they begin with a small letter, and
    the line before them has text and does not end a sentence.  ``line_no`` is that of its first line.
    """
    lines = F.col("lines")
    goes_on = lambda i: (i > 0) & F.get(lines, i).rlike(r"^\s*\p{Ll}") & F.get(lines, i - 1).rlike(r"[^\s.!?:;]\s*$")
    length = lambda start, k: F.coalesce(F.get("starts", k + 1), F.size(lines)) - start
    paragraph = lambda start, k: F.struct(start.alias("line_no"), F.array_join(F.slice(lines, start + 1, length(start, k)), " ").alias("line"))
    return (docs.select("doc_id", F.xxhash64("text").alias("row"), F.split("text", "\n").alias("lines"))
            .withColumn("starts", F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: ~goes_on(i)))
            .select("doc_id", "row", F.explode(F.transform("starts", paragraph)).alias("p")).select("doc_id", "row", "p.*")
            .where(F.col("line") != ""))


def _json_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from a JSON text."""
    return spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")).alias("r")).select("r.*")


def notice_table(spark: SparkSession) -> DataFrame:
    return _json_table(spark, [{"family": f, "line": n} for f, ns in NOTICES.items() for n in ns], "family: string, line: string")


def _ordinary_lines(docs: DataFrame, vocabulary: list[int]) -> DataFrame:
    """(grams, n): how many different paragraphs hold just these n-grams of the vocabulary and name no licence or copyright.

    To the classifier such paragraphs are equal, so it learns from every paragraph of the corpus at the size of this table.
    """
    lines = with_grams(text_paragraphs(docs).where(~F.lower("line").rlike("licen|copyright|permission|cc by|rights reserved")))
    return (lines.where("grams IS NOT NULL")
            .select(F.xxhash64("line").alias("line"), F.array_sort(F.filter("grams", lambda g: g.isin(vocabulary))).alias("grams"))
            .distinct().groupBy("grams").agg(F.count("*").alias("n")))


def train(docs: DataFrame) -> tuple[DataFrame, dict[str, float], float]:
    """(weights by n-gram and family, intercept by family, least probability of a notice).

    All paragraphs of ``docs`` are background, but for those that name a licence or copyright.
    """
    spark = docs.sparkSession
    strings = F.transform("grams", lambda g: g.cast("string")).alias("grams")
    notices = with_grams(notice_table(spark)).where("grams IS NOT NULL").select("family", strings, F.lit(50.0).alias("weight"))
    # only n-grams of notices can speak for a family
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True, vocabSize=4096).fit(notices.select("grams"))
    ordinary = written(_ordinary_lines(docs, [int(g) for g in vocabulary.vocabulary]), "ordinary")
    lines_seen = ordinary.agg(F.sum("n")).first()[0] or 0
    share = min(1.0, BACKGROUND_WEIGHT / max(1, lines_seen))
    lines = written(notices.unionByName(ordinary.select(F.lit(ORDINARY).alias("family"), strings, (F.col("n") * share).alias("weight")))
                    .withColumn("label", F.array_position(F.array(*map(F.lit, NOTICES)), F.col("family")).cast("double") - 1), "notices")
    model = LogisticRegression(regParam=0.002, weightCol="weight", maxIter=60, family="multinomial").fit(
        vocabulary.transform(lines).select("features", "label", "weight"))
    families = list(NOTICES)
    matrix = model.coefficientMatrix.toArray()
    weights = _json_table(spark, [{"gram": int(g), "weights": [round(float(w), 5) for w in matrix[:, k]]}
                                  for k, g in enumerate(vocabulary.vocabulary)], "gram: long, weights: array<double>")
    intercepts = dict(zip(families, map(float, model.interceptVector)))
    # a set of n-grams takes the place of a line, and its number of paragraphs that of the text
    seen = _scored(ordinary.select(F.xxhash64("grams").alias("doc_id"), F.lit(0).alias("row"), F.lit(0).alias("line_no"),
                                   F.col("n").alias("line"), F.explode_outer("grams").alias("gram")), weights, intercepts)
    steps = (seen.groupBy(F.floor(F.col("notice") * 10_000).alias("step")).agg(F.min("notice").alias("least"), F.sum("line").alias("n"))
             .orderBy(F.desc("step")).collect())
    allowed, passed = int(lines_seen * FALSE_ALARMS), 0
    for step in steps:
        passed += step["n"]
        if passed > allowed:
            return weights, intercepts, max(0.5, step["least"])
    return weights, intercepts, 0.5


def _probabilities(lines: DataFrame, weights: DataFrame, intercepts: dict[str, float]) -> DataFrame:
    """(..., notice, family, probability) of every line with an n-gram of the vocabulary."""
    # explode() would add a filter that works out the n-grams a second time
    return _scored(with_grams(lines).select("doc_id", "row", "line_no", "line", F.explode_outer("grams").alias("gram")), weights, intercepts)


def _scored(grams: DataFrame, weights: DataFrame, intercepts: dict[str, float]) -> DataFrame:
    """The same from one row per line and n-gram.

    ``notice`` is the probability of all families together.  A notice of which no family holds half
    of that is of an unknown licence.
    """
    families = list(intercepts)
    sums = grams.join(F.broadcast(weights), "gram").groupBy("doc_id", "row", "line_no").agg(
        F.first("line").alias("line"), *[F.sum(F.col("weights")[k]).alias(f"s{k}") for k in range(len(families))])
    scores = [F.col(f"s{k}") + F.lit(intercepts[f]) for k, f in enumerate(families)]
    line = ["doc_id", "row", "line_no", "line"]
    odds = sums.withColumn("top", F.greatest(*scores)).select(*line, *[F.exp(s - F.col("top")).alias(f) for f, s in zip(families, scores)])
    named = [f for f in families if f != ORDINARY]
    total = lambda names: sum((F.col(f"`{f}`") for f in names[1:]), F.col(f"`{names[0]}`"))
    best = odds.select(*line, total(named).alias("any"), total(families).alias("all"),
                       F.greatest(*[F.struct(F.col(f"`{f}`").alias("odds"), F.lit(f).alias("family")) for f in named]).alias("best"))
    sure = F.col("best.odds") >= 0.5 * F.col("any")
    return best.select(*line, (F.col("any") / F.col("all")).alias("notice"), F.when(sure, F.col("best.family")).otherwise(UNKNOWN).alias("family"),
                       (F.when(sure, F.col("best.odds")).otherwise(F.col("any")) / F.col("all")).alias("probability"))


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, line_no, line, family, probability, template_share, confirmed) of every licence notice.

    ``line`` is a paragraph, its lines joined by blanks, and ``line_no`` its first line, counted from 0.  Reserved rights have the family ``reserved``, licences without a family
    ``unknown``; there ``probability`` may be that of any notice.  Notices of
    licences that ``NOTICES`` does not hold may still pass for ordinary text.  ``template_share`` is the share of the paragraph's n-grams that stand in one of
    the family's notices; from a half on, the notice is ``confirmed``.  Null, empty and ordinary texts have no
    rows; rows equal in id and text give one set of rows.
    """
    docs = texts(docs, id_col, text_col)
    weights, intercepts, least = train(docs)
    found = _probabilities(text_paragraphs(docs), weights, intercepts).where(F.col("notice") >= least).drop("notice")
    known = with_grams(notice_table(docs.sparkSession)).select("family", F.explode_outer("grams").alias("gram")).distinct()
    grams = with_grams(found).withColumn("gram", F.explode_outer("grams")).drop("grams")
    share = (grams.join(F.broadcast(known.withColumn("hit", F.lit(1))), ["family", "gram"], "left")
             .groupBy("doc_id", "row", "line_no", "line", "family", "probability").agg((F.count("hit") / F.count("gram")).alias("template_share")))
    return share.select("doc_id", "line_no", "line", "family", "probability", "template_share", (F.col("template_share") >= 0.5).alias("confirmed"))


def licensed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its licence family."""
    return licence_notices(read_table(spark, sf_dir, "documents"))
