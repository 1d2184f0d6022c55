"""License notices in documents, by MinHash bands over overlapping windows of words.

A notice can stand anywhere in a text, so the text is read in short windows
that overlap, and each window is compared with the windows of the license
templates by MinHash.  Windows that agree with a template in a whole band are
candidates.  There the notice counts as found when the surrounding words hold
enough of the template's word shingles exactly.  Related licenses share most
of their notice; of all templates with a shingle of the text, the one that the
text around it fits best names the license.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Version by version, because the notices of one family differ in few words.
_GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Notices as license authors publish them, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("MIT", "Licensed under the MIT License"),
    *((spdx, notice) for spdx, name, version in _GNU for notice in (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License",
        f"GNU {name} Public License, version {version}",
        f"GNU {name} Public License v{version}")),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    *((f"CC-{code}-{version}", notice) for code, name in _CREATIVE_COMMONS.items()
      for version, area in (("3.0", "Unported"), ("4.0", "International")) for notice in (
          f"licensed under a Creative Commons {name} {version} {area} License",
          f"licensed under Creative Commons {name} {version} {area}",
          f"Licensed under CC {code} {version}")),
)

# Windows of 6 words begin at every second word, so any 5 words in a row lie inside one.
WINDOW, STEP = 6, 2
# Six bands of two hashes find a window that shares 5 of its 6 words with a chance above 0.999.
BANDS, ROWS = 6, 2
SHINGLE = 5
CONTAINMENT = 0.8


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _windows(texts: DataFrame, step: int) -> DataFrame:
    """The rows of ``texts`` (with ``words``) once per window: ``at``, its first word, one hash per band and one per shingle."""
    rows = texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    last = F.greatest(F.size("words") - SHINGLE, F.lit(0))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), last, F.lit(step))).alias("at"))
    # Behind the end the last word repeats, which changes no minimum.
    rows = rows.select("*", *[F.get("hashes", F.least(F.col("at") + i, F.size("hashes") - 1)).alias(f"w{i}") for i in range(WINDOW)])
    head, tail = (F.xxhash64(*[f"w{i + j}" for j in range(SHINGLE)]) for i in (0, WINDOW - SHINGLE))
    rows = rows.select(*texts.columns, "at", head.alias("head"), tail.alias("tail"), *[
        F.least(*[F.xxhash64(F.lit(seed), f"w{i}") for i in range(WINDOW)]).alias(f"m{seed}") for seed in range(BANDS * ROWS)])
    rows = rows.select(*texts.columns, "at", "head", "tail", *[
        F.xxhash64(*[f"m{b * ROWS + r}" for r in range(ROWS)]).alias(f"band{b}") for b in range(BANDS)])
    # As generated columns, the bands are computed once; filters on them would else repeat all of the above.
    return rows.select(*texts.columns, F.inline(F.array(F.struct("at", "head", "tail", *[f"band{b}" for b in range(BANDS)]))))


def _shingles(words: Column) -> Column:
    """Every run of ``SHINGLE`` words, in order; fewer words are one shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " "))


def find_licenses(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and license named in it: ``id_col``, license, first_word and containment.

    ``first_word`` numbers the word (from 0) where the first window that led
    to the notice begins; ``containment`` is the greatest share of a notice's
    word shingles found there.  Words that fit several templates count for the
    best one only.  Case and punctuation do not count.  Null and empty texts
    hold no license.  Rows that share an id, or have none, are documents of
    their own.  A template has at least five words.
    """
    notices = documents.sparkSession.createDataFrame(list(templates), "license string, notice string").select(
        "license", _words(F.col("notice")).alias("words"))
    known = _windows(notices.withColumn("shingles", F.array_distinct(_shingles(F.col("words")))), step=1)
    bands = [f"band{b}" for b in range(BANDS)]
    rivals = known.groupBy("head").agg(F.collect_list(F.struct("license", "shingles", F.col("at").alias("offset"))).alias("rivals"))
    values = known.agg(*[F.collect_set(b).alias(b) for b in [*bands, "head"]]).first()  # a few hundred hashes
    reach = max(len(notice.split()) for _, notice in templates) * 2

    texts = documents.where(F.length(text_col) > 0).select(
        F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")).alias("id"), _words(F.col(text_col)).alias("words"))
    # Common words alone can fill a band; a notice also has a shingle in common with its template.
    hits = (_windows(texts, STEP).where(reduce(or_, [F.col(b).isin(values[b]) for b in bands]))
            .where(F.col("head").isin(values["head"]) | F.col("tail").isin(values["head"])))
    start = F.greatest(F.col("at") - reach, F.lit(0))
    # Windows begin at every second word: each shingle of the text is the head or the tail of one window.
    near = hits.select("id", "at", start.alias("start"), _shingles(F.slice("words", start + 1, F.lit(2 * reach + WINDOW))).alias("near"),
                       F.posexplode(F.array("head", "tail")).alias("step", "head"))

    def fit(rival: Column) -> Column:
        """How well the text fits a template: first where the template would lie, then in all words around."""
        n = F.size(rival["shingles"])
        slack = F.floor(n / 2).cast("int")
        begin = F.greatest(F.col("at") + F.col("step") - rival["offset"] - F.col("start") - slack, F.lit(0))
        share = lambda found: F.size(F.array_intersect(rival["shingles"], found)) / n
        return F.struct(share(F.slice("near", begin + 1, n + 2 * slack)).alias("in_place"), share(F.col("near")).alias("share"),
                        n.alias("n"), rival["license"].alias("license"))

    best = F.array_max(F.filter(F.transform("rivals", fit), lambda f: f["share"] >= containment))
    return (near.join(F.broadcast(rivals), "head").select("id", "at", best.alias("best")).where(F.col("best").isNotNull())
            .groupBy("id", F.col("best.license").alias("license"))
            .agg(F.min("at").alias("first_word"), F.max("best.share").alias("containment"))
            .select(F.col("id.id").alias(id_col), "license", "first_word", "containment"))
