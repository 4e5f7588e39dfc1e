"""Find licence notices by comparing passages with licence templates.

Passages (single lines, and paragraphs of several lines) and templates
are lower-cased and reduced to words.  Their likeness is the Dice coefficient
over word bigrams counted with repetition: twice the shared bigrams divided
by the bigrams of both.  A passage of n bigrams can reach a score s only with
templates of s/(2-s)*n to (2-s)/s*n bigrams, and it then shares at least
s/(2-s) of the template's bigrams.  So it holds one of the template's rarest
ones, as many as it may lack and one more; all other pairs are left out unseen.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.texts import UPPER, document_key, stored, words
from logsift.sources.lines import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(UPPER, UPPER.lower())
#: Names by which short notices call a licence.
NAMES = {
    "0BSD": ("Zero-Clause BSD License",),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "EPL-1.0": ("Eclipse Public License, Version 1.0",),
    "EPL-2.0": ("Eclipse Public License, Version 2.0",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "Zlib": ("zlib License",),
}
#: GNU licences with their versions; an id stands for "this version only" and "or any later version" alike.
GNU = (
    ("GPL-1.0", "General Public License", "1"),
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
GNU_NOTICES = (
    "This work is licensed under the GNU {name}, version {version}.",
    "Licensed under the GNU {name} v{long}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version {version} as published by the Free Software Foundation.",
)
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-{none}",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-{none}",
}
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_CONDITIONS = "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"

#: Licence id and the wording of a usual notice or of its permission text.  The
#: BSD licences open alike, so the opening alone is reported as ``BSD``.
TEMPLATES = (
    *[(i, f"{verb} under the {name}.") for i, names in NAMES.items() for name in names for verb in ("Licensed", "Released")],
    *[(i, notice.format(name=name, version=v, long=v if "." in v else f"{v}.0")) for i, name, v in GNU for notice in GNU_NOTICES],
    *[
        (f"CC-{short}-{v}", wording)
        for v, scope in CREATIVE_COMMONS_VERSIONS.items()
        for short, name in CREATIVE_COMMONS.items()
        for wording in (
            f"Licensed under CC {short} {v}.",
            f"This work is licensed under a Creative Commons {name.format(none='NoDerivatives' if v == '4.0' else 'NoDerivs')} {v} {scope} License.",
        )
    ],
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", BSD_OPENING),
    ("BSD-2-Clause", f"{BSD_OPENING} {BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", f"{BSD_OPENING} {BSD_CONDITIONS} {BSD_NAMES} {BSD_DISCLAIMER}"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", f"{MIT_GRANT}, subject to the following conditions:"),
    ("MIT-0", f"{MIT_GRANT}."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
)


def bigrams(tokens: Column) -> Column:
    """Adjacent word pairs in order, repeated ones included."""
    count = F.greatest(F.size(tokens) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(tokens, F.lit(1), count), F.slice(tokens, F.lit(2), count), lambda a, b: F.concat_ws(" ", a, b))
    return F.when(F.size(tokens) > 1, pairs).otherwise(F.array().cast("array<string>"))


def rare_bigrams(wordings: Sequence[str], min_score: float) -> list[tuple[int, str, int, int]]:
    """``(template, bigram, place, size)`` of bigrams of which a passage has at least one if it scores ``min_score``.

    Any choice of enough bigrams is right; long ones that few templates have
    are rare in other texts too, which keeps the comparisons few.
    """
    pairs = [[f"{a} {b}" for a, b in zip(w, w[1:])] for w in (WORD.findall(x.translate(LOWER)) for x in wordings)]
    holding = Counter(p for own in pairs for p in set(own))
    found = []
    for template, own in enumerate(pairs):
        # The small surplus keeps rounding from taking one bigram too few.
        lacking = int(len(own) * (1 - min_score / (2 - min_score)) + 1e-9)
        places = sorted(range(len(own)), key=lambda i: (-(len(own[i]) ** 2) / holding[own[i]], own[i], i))
        found += [(template, own[i], i, len(own)) for i in places[: lacking + 1]]
    return found


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Passages whose best template scores at least ``min_score``.

    Returns ``id_col``, ``kind`` (line or paragraph), ``number`` (its place among
    the text's lines or several-line paragraphs, from 0), ``license``, ``score`` and ``passage``.  Ties go to the licence id that
    sorts first.  NULL and empty texts have no passages; wholly repeated rows
    are reported once.  ``templates`` is a list held by the caller, so its
    bigrams are a small table that is sent to every executor.  Notices inside
    longer passages are found by ``find_embedded_licenses``.
    """
    rare = rare_bigrams([wording for _, wording in templates], min_score)

    def numbered(kind: str, parts: Column) -> Column:
        return F.transform(parts, lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("number"), x.alias("passage"), words(x).alias("words")))

    lines = numbered("line", F.split("text", "\n"))
    several = F.filter(F.split("text", r"\n[ \t\r]*\n"), lambda p: p.contains("\n"))
    passages = with_rare_bigrams(docs, id_col, text_col, rare).select("doc", F.inline(F.concat(lines, numbered("paragraph", several))))
    low, high, length = min_score / (2 - min_score), (2 - min_score) / min_score, F.size("words") - 1
    longest = max((size for *_, size in rare), default=0)
    hits = passages.filter(length <= longest * high + 1e-9).withColumn("hit", F.explode(rare_places(F.col("words"), rare)))
    pairs = hits.join(F.broadcast(rare_table(docs.sparkSession, rare)), F.col("hit.bigram") == F.col("bigram"))
    pairs = pairs.filter(length.between(F.col("size") * low - 1e-9, F.col("size") * high + 1e-9)).drop("size")
    scored = with_scores(pairs.dropDuplicates(["doc", "kind", "number", "template"]), templates, min_score)
    best = scored.groupBy("doc", "kind", "number", "passage").agg(F.min(F.struct((-F.col("score")).alias("rank"), "license")).alias("best"))
    return best.select(F.col("doc.id").alias(id_col), "kind", "number", F.col("best.license").alias("license"), (-F.col("best.rank")).alias("score"), "passage")


def find_embedded_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Notices anywhere in a text, whatever its lines, comment signs and blank lines.

    Each rare bigram of a template sets a window of the template's length
    where the template would stand.  Of overlapping windows that score
    ``min_score`` the one with most shared bigrams, weighed by its score, stays.
    Columns as in ``find_licenses``: ``kind`` is window, ``number`` the place
    of its first word in the text, ``passage`` its words.
    """
    rare = rare_bigrams([wording for _, wording in templates], min_score)
    hits = with_rare_bigrams(docs, id_col, text_col, rare).select("doc", "words", F.explode(rare_places(F.col("words"), rare)).alias("hit"))
    start = F.col("hit.at") - F.col("place")
    windows = hits.join(F.broadcast(rare_table(docs.sparkSession, rare)), F.col("hit.bigram") == F.col("bigram")).select(
        "doc", "template", F.greatest(start, F.lit(0)).alias("start"),
        F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size") + 1 + F.least(start, F.lit(0))).alias("words"),
    )
    scored = with_scores(windows.dropDuplicates(["doc", "template", "start"]), templates, min_score)
    found = F.struct(
        (-F.col("common") * F.col("score")).alias("rank"), (-F.col("score")).alias("less"), "license", "start",
        (F.col("start") + F.size("words")).alias("end"), F.array_join("words", " ").alias("passage"),
    )

    def added(kept: Column, new: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["start"] < new["end"]) & (new["start"] < k["end"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(new)))

    ranked = scored.groupBy("doc").agg(F.array_sort(F.collect_set(found)).alias("found"))
    kept = ranked.select("doc", F.explode(F.aggregate("found", F.slice("found", 1, 0), added)).alias("w"))
    return kept.select(
        F.col("doc.id").alias(id_col), F.lit("window").alias("kind"), F.col("w.start").alias("number"), "w.license", (-F.col("w.less")).alias("score"), "w.passage",
    )


def with_rare_bigrams(docs: DataFrame, id_col: str, text_col: str, rare: list[tuple[int, str, int, int]]) -> DataFrame:
    """``doc, text, words`` of the texts that hold any rare bigram; only these can have a notice."""
    # A one-row explode keeps Spark from splitting the text again for each use of its words.
    texts = docs.select(document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"), F.explode(F.array(words(F.col(text_col)))).alias("words"))
    return texts.filter(F.exists(bigrams(F.col("words")), lambda b: b.isin(sorted({b for _, b, *_ in rare}))))


def rare_places(tokens: Column, rare: list[tuple[int, str, int, int]]) -> Column:
    """The rare bigrams among ``tokens`` as ``bigram, at``."""
    placed = F.transform(bigrams(tokens), lambda b, i: F.struct(b.alias("bigram"), i.alias("at")))
    return F.filter(placed, lambda p: p["bigram"].isin(sorted({b for _, b, *_ in rare})))


def rare_table(spark: SparkSession, rare: list[tuple[int, str, int, int]]) -> DataFrame:
    rows = F.from_json(F.lit(json.dumps([{"template": t, "bigram": b, "place": i, "size": n} for t, b, i, n in rare])), "array<struct<template:int,bigram:string,place:int,size:int>>")
    return spark.range(1).select(F.inline(rows))


def with_scores(pairs: DataFrame, templates: Sequence[tuple[str, str]], min_score: float) -> DataFrame:
    """``pairs`` of ``words`` and ``template`` that score ``min_score``, with ``license``, ``common`` bigrams and ``score``."""
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(n).alias("license"), F.lit(t).alias("wording")) for i, (n, t) in enumerate(templates)])
    wanted = pairs.sparkSession.range(1).select(F.inline(rows)).withColumn("parts", bigrams(words(F.col("wording")))).select(
        "template", "license", F.size("parts").alias("size"), F.explode("parts").alias("bigram")
    ).groupBy("template", "license", "size", "bigram").agg(F.count("*").cast("int").alias("times"))
    wanted = wanted.groupBy("template", "license", "size").agg(F.collect_list(F.struct("bigram", "times")).alias("parts"))
    own = pairs.join(F.broadcast(wanted), "template").withColumn("own", F.explode(F.array(bigrams(F.col("words")))))
    common = F.aggregate("parts", F.lit(0), lambda n, p: n + F.least(p["times"], F.size(F.filter("own", lambda b: b == p["bigram"]))))
    return own.withColumn("common", F.explode(F.array(common))).withColumn("score", 2 * F.col("common") / (F.size("words") - 1 + F.col("size"))).filter(F.col("score") >= min_score)


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the whole texts of all documents.

    A notice that fills a line or paragraph is reported as such and as a window.
    """
    rare = rare_bigrams([wording for _, wording in TEMPLATES], 0.8)
    # Few texts can have a notice; these are kept, so that all texts are split into words once.
    docs = with_rare_bigrams(read_table(spark, data_dir, "documents"), "doc_id", "text", rare)
    docs = stored(docs.select(F.col("doc.id").alias("doc_id"), "text"), "license-texts")
    return find_licenses(docs).unionByName(find_embedded_licenses(docs))
