"""License notices inside documents, in SQL functions only.

Texts are cut into overlapping windows twice as long as the notice, so that every occurrence
lies whole in one. Windows and notices that agree in a MinHash band are candidates, and a
candidate counts if the window holds enough of the notice's five-word shingles. Related licenses
share much of their wording, so one whose shingles another license explains as well is left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flakewatch.llm.fingerprints import shingles_of

CONTAINMENT = 0.75
# A window that holds a notice shares a band with it at least this likely.
MIN_RETRIEVAL = 0.999

# How texts name the common licenses, by SPDX identifier.
NAMES = (
    ("AGPL-3.0", "GNU Affero General Public License v3.0"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("GPL-2.0", "GNU General Public License v2.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License v3.0"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("ISC", "ISC License"),
    ("LGPL-2.1", "GNU Lesser General Public License v2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License v3.0"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
)
PHRASES = ("Licensed under the", "Released under the", "Distributed under the")

_GNU = (
    "you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, "
    "either version {version} of the License, or (at your option) any later version."
)
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_2 = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
    " in the documentation and/or other materials provided with the distribution."
)
_BSD_3 = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
)

# Notices that licenses ask to be put into files, or with which they begin, by SPDX identifier.
NOTICES = (
    ("AGPL-3.0", "This program is free software: " + _GNU.format(name="Affero General Public License", version="3")),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_2),
    ("BSD-3-Clause", _BSD + _BSD_2 + _BSD_3),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-2.0", "This program is free software; " + _GNU.format(name="General Public License", version="2")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: " + _GNU.format(name="General Public License", version="3")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This library is free software; " + _GNU.format(name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0", "This library is free software: " + _GNU.format(name="Lesser General Public License", version="3")),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((license, f"{phrase} {name}") for license, name in NAMES for phrase in PHRASES),
)


def bands_needed(containment: float = CONTAINMENT, retrieval: float = MIN_RETRIEVAL) -> int:
    """Bands of one hash each that retrieve a window with the given share of a notice.

    Of a notice of n shingles the window holds ``containment * n`` among 2 n, the least similar case.
    """
    similarity = containment / (2 + 1 - containment)
    return math.ceil(math.log(1 - retrieval) / math.log(1 - similarity))


def _bands(shingles: Column, count: int) -> Column:
    """The smallest value of each of ``count`` hash functions over the shingles."""
    seeds = F.sequence(F.lit(1), F.lit(count))
    return F.transform(seeds, lambda seed: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, seed))))


def _plain(text: str) -> Column:
    """The text's letters and digits, with a space for every run of ASCII punctuation."""
    return F.regexp_replace(text, r"[!-/:-@\[-`{-~]+", " ")


def scan_licenses(documents: DataFrame, notices: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The license notices that each document holds: ``doc_id``, ``license``, ``containment``, ``first_word``.

    ``documents`` has ``doc_id`` and ``text``; ``notices`` is a small table of ``license`` and ``notice``
    (at most some thousands). One result per row and license with the largest share of one of its
    notices' shingles found in a window, and the number of the word where the first such window begins.
    Words are runs of characters between white space and ASCII punctuation. A license is left out if all
    that was found of it, and more, was found of another one: the notice of one GNU license holds most of another's.
    Notices and documents without words match nothing; repeated rows are scanned each on their own.
    """
    count = bands_needed(containment)
    known = shingles_of(notices.select("license", "notice"), _plain("notice"), "wanted").where("size(wanted) > 0")
    known = known.select("license", "notice", F.array_distinct("wanted").alias("wanted"), F.size("wanted").alias("span"))
    rows = known.select("wanted", "span").collect()
    if not rows:
        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit("").alias("license"), F.lit(0.0).alias("containment"), F.lit(0).alias("first_word")).limit(0)
    shingles = F.array(*(F.lit(s) for s in sorted({s for row in rows for s in row["wanted"]})))
    spans = F.array(*(F.lit(n) for n in sorted({row["span"] for row in rows})))

    texts = shingles_of(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), _plain("text"), "held").drop("text")
    # The row number also keeps the optimizer from moving the filters below, and computing the shingles again for each.
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    # A document that shares no shingle with any notice cannot hold one.
    texts = texts.where(F.arrays_overlap("held", shingles)).withColumn("span", F.explode(spans))
    starts = F.sequence(F.lit(0), F.size("held") - 1, F.col("span"))
    windows = texts.withColumn("start", F.explode(starts)).select(
        "row", "doc_id", "span", "start", F.slice("held", F.col("start") + 1, 2 * F.col("span")).alias("window")
    )
    windows = windows.where(F.arrays_overlap("window", shingles))
    own = windows.select("*", F.posexplode(_bands(F.col("window"), count)).alias("band", "value"))
    templates = known.select("*", F.posexplode(_bands(F.col("wanted"), count)).alias("band", "value"))
    met = own.join(F.broadcast(templates), ["span", "band", "value"])
    met = met.withColumn("found", F.array_intersect("wanted", "window"))
    found = met.withColumn("share", F.size("found") / F.size("wanted")).where(F.col("share") >= containment)
    best = found.groupBy("row", "doc_id", "license").agg(
        F.max("share").alias("containment"), F.min("start").alias("first_word"), F.max_by("found", F.size("found")).alias("found")
    )
    # One entry per license, so a row's list is no longer than the list of licenses.
    rows = best.groupBy("row", "doc_id").agg(F.collect_list(F.struct("license", "containment", "first_word", "found")).alias("all"))

    def explained(one: Column, other: Column) -> Column:
        return (F.size(other["found"]) > F.size(one["found"])) & (F.size(F.array_except(one["found"], other["found"])) == 0)

    own = F.filter("all", lambda one: ~F.exists("all", lambda other: explained(one, other)))
    return rows.select("doc_id", F.inline(own)).drop("found")


def license_notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(NOTICES), "license string, notice string")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in the folder's documents."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"), license_notices(spark))
