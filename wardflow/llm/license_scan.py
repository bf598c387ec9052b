"""Licence notices and texts found in documents by the Dice coefficient of word bigrams.

Every line and every paragraph is normalised and compared with the templates. A pair can only reach the
wanted coefficient if its bigram counts are within fixed proportion, so a segment is joined, by its count, with just those templates.
Notices inside other text or across comment lines are found by windows of a template's length over all words. A window is laid where one of the
template's anchors stands: so many of its longest bigrams that no text which is similar enough lacks them all.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read

MIN_DICE = 0.8
# SPDX identifier and wording of common notices and licence paragraphs.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    # Both BSD texts begin alike. The third has a clause of its own; in the second, the disclaimer follows the second clause at once.
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
                     "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; "
                         "either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.0-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; "
                          "either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                          "either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                          "either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                          "either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                         "either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
# Words that tell licences of similar wording apart, or deny one. A match must have the same ones as its template.
TELLING = [*"0123456789", "affero", "apache", "bsd", "isc", "lesser", "library", "mit", "mozilla", "nc", "nd", "never", "noncommercial", "noderivatives", "not", "sa", "sharealike"]
DENIALS = ["not", "never"]


def _template_pairs(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def template_bigrams(text: str) -> list[str]:
    return sorted(set(_template_pairs(text)))


def template_telling(text: str) -> list[str]:
    return sorted({word for pair in _template_pairs(text) for word in pair.split()} & {*TELLING})


def _telling(pairs: Column) -> Column:
    words = F.flatten(F.transform(pairs, lambda pair: F.split(pair, " ")))
    return F.array_sort(F.array_distinct(F.filter(words, lambda word: word.isin(TELLING))))


def _pairs(text: Column) -> Column:
    """The pairs of neighbouring words, letters and digits only, in lower case."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    pairs = lambda w: F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.transform(F.array(words), pairs)[0]


def _embedded(docs: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """Licences in windows over all words: doc_id, license_id, dice and n_segments. Of windows that overlap, the most similar counts."""
    rows = []
    for number, (license_id, text) in enumerate(templates):
        pairs, own = _template_pairs(text), template_bigrams(text)
        spare = len(own) - math.ceil(len(own) * least / (2 - least))
        anchors = sorted(own, key=lambda pair: (-len(pair), pair))[: spare + 1]
        rows += [(pair, number, license_id, own, template_telling(text), place, len(pairs)) for place, pair in enumerate(pairs) if pair in anchors]
    anchors = docs.sparkSession.createDataFrame(rows, "anchor string, template int, license_id string, own array<string>, telling array<string>, place int, length int")
    reach, wanted = max((r[-1] for r in rows), default=0) + 1, sorted({r[0] for r in rows})

    def near_anchors(pairs: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda pair, at: F.struct(pair.alias("anchor"), at.alias("at"))), lambda hit: hit["anchor"].isin(wanted))
        return F.transform(hits, lambda hit: F.struct(hit["anchor"].alias("anchor"), hit["at"].alias("at"), F.slice(pairs, F.greatest(hit["at"] - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("around")))

    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    hits = numbered.select("doc_id", "row", F.explode(F.transform(F.array(_pairs(F.col("text"))), near_anchors)[0]).alias("hit")).select("doc_id", "row", "hit.*")
    laid = hits.join(F.broadcast(anchors), "anchor").withColumn("start", F.greatest(F.col("at") - F.col("place"), F.lit(0))).withColumn("end", F.col("at") - F.col("place") + F.col("length"))
    first = F.col("start") - F.greatest(F.col("at") - reach, F.lit(0))
    window = F.array_distinct(F.slice("around", first + 1, F.col("end") - F.col("start")))
    denied = F.coalesce(F.split(F.get("around", first - 1), " ")[0].isin(DENIALS), F.lit(False))
    found = laid.withColumn("window", window).withColumn("dice", 2 * F.size(F.array_intersect("window", "own")) / (F.size("window") + F.size("own"))).where((F.col("dice") >= least) & ~denied & (_telling(F.col("window")) == F.col("telling")))
    ranked = found.groupBy("row", "doc_id").agg(F.sort_array(F.collect_set(F.struct("dice", "license_id", "start", "end")), asc=False).alias("found"))
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    apart = F.aggregate("found", F.filter("found", lambda _: F.lit(False)), lambda kept, new: F.when(F.exists(kept, lambda old: overlap(old, new)), kept).otherwise(F.concat(kept, F.array(new))))
    return ranked.select("doc_id", F.explode(apart).alias("best")).groupBy("doc_id", F.col("best.license_id").alias("license_id")).agg(F.max("best.dice").alias("dice"), F.count("*").alias("n_segments"))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = MIN_DICE) -> DataFrame:
    """One row per document and licence found: doc_id, license_id, the best coefficient, and how many segments match, or windows if those are more.

    A segment or window counts for its most similar template only, and for none if it has other names or version numbers than the template, or a denial. Null texts match nothing; rows with equal doc_id count together.
    """
    rows = []
    for number, (license_id, text) in enumerate(templates):
        own = template_bigrams(text)
        low, high = math.ceil(len(own) * least / (2 - least)), math.floor(len(own) * (2 - least) / least)
        rows += [(size, number, license_id, own, template_telling(text)) for size in range(low, high + 1)]
    spark = docs.sparkSession
    by_size = spark.createDataFrame(rows, "n int, template int, license_id string, own array<string>, telling array<string>")
    paragraphs = F.filter(F.split("text", r"\n[ \t\r]*\n"), lambda p: F.contains(p, F.lit("\n")))
    segments = docs.select("doc_id", F.posexplode(F.concat(F.split("text", "\n"), paragraphs)).alias("place", "segment")).withColumn("bigrams", F.array_distinct(_pairs(F.col("segment"))))
    sized = segments.select("doc_id", "place", "bigrams", F.coalesce(F.size("bigrams"), F.lit(0)).alias("n"))
    # as many rows as the templates have admissible sizes
    compared = sized.join(F.broadcast(by_size), "n").withColumn("dice", 2 * F.size(F.array_intersect("bigrams", "own")) / (F.col("n") + F.size("own")))
    best = compared.where((F.col("dice") >= least) & (_telling(F.col("bigrams")) == F.col("telling"))).groupBy("doc_id", "place").agg(F.max(F.struct("dice", "license_id")).alias("best"))
    whole = best.groupBy("doc_id", F.col("best.license_id").alias("license_id")).agg(F.max("best.dice").alias("dice"), F.count("*").alias("n_segments"))
    return whole.unionByName(_embedded(docs, templates, least)).groupBy("doc_id", "license_id").agg(F.max("dice").alias("dice"), F.max("n_segments").alias("n_segments"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all documents for licences."""
    return find_licenses(read(spark, folder, "documents"))
