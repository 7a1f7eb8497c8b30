"""Licence notices in documents, retrieved by MinHash bands and verified word by word."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.common import let, numbered

SHINGLE = 5
# Each band is one minimum.  A window has up to twice the shingles of a notice that it holds,
# so at a containment of 0.8 their similarity is at least 0.8 / 2.2, and one of 24 bands
# agrees with a probability above 0.9999.
BANDS = 24

# Names by which works state their licence, by SPDX name.  A name without a version stands for
# wordings that give none.
NAMES = {
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache Software License 2.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0"],
}
GNU = {"GPL": ("General", ["2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
VERBS = ["licensed", "released", "distributed", "available", "published", "provided"]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def usual_notices() -> list[tuple[str, str]]:
    """SPDX names and wordings; the words between asterisks tell a licence from similar ones."""
    names = {k: list(v) for k, v in NAMES.items()}
    notices = [
        ("MIT", "Released under the MIT License."),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
        *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short in CREATIVE_COMMONS),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
        ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
        ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ]
    for short, (kind, versions) in GNU.items():
        full = f"GNU {kind} Public License"
        names[short] = [full, f"GNU {short}"]
        for v in versions:
            spdx = f"{short}-{v if '.' in v else v + '.0'}"
            names[spdx] = [f"{name} {sign}{v}" for name in (full, f"{full} ({short})", f"GNU {short}", short) for sign in ("version ", "v")]
            names[spdx] += [f"{short}v{v} License", f"GNU {short}v{v}", f"version {v} of the {full}"]
            notices.append((spdx, f"*{full}* as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version"))
    for short, full in CREATIVE_COMMONS.items():
        for v in ("2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{short}-{v}"] = [f"CC {short} {v}", f"Creative Commons {full} {v}"]
    for spdx, wordings in names.items():
        if any(c.isdigit() for c in spdx):
            notices.append((spdx, f"SPDX-License-Identifier: {spdx}"))
        for name in wordings:
            for start in ("under the", "under", "under a", "terms of the"):
                text = f"{start} {name}"
                notices += [(spdx, text)] if len(_words(text)) >= SHINGLE else [(spdx, f"{verb} {text}") for verb in VERBS]
    return [n for n in dict.fromkeys(notices) if len(_words(n[1])) >= SHINGLE]


NOTICES = usual_notices()


def deciding_shingles(notice: str) -> list[list[str]]:
    """For the version of a notice and its words between asterisks, the shingles that hold each as a whole."""
    words = _words(notice)
    numbers = [i for i, w in enumerate(words) if any(c.isdigit() for c in w)]
    parts = [(numbers[0], next(i for i in numbers if i + 1 not in numbers) + 1)] if numbers else []
    before, *marked = notice.split("*")
    for nth, part in enumerate(marked):
        if nth % 2 == 0:
            parts.append((len(_words(before)), len(_words(before)) + len(_words(part))))
        before += " " + part
    shingles = range(len(words) - SHINGLE + 1)
    return [[" ".join(words[i : i + SHINGLE]) for i in shingles if i <= start and end <= i + SHINGLE] for start, end in parts]


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """``row, doc_id, license, containment, word`` for each licence that a document states.

    A notice counts if the text holds at least ``containment`` of its five-word shingles in
    one place, its version number and its words between asterisks among them; ``word`` is the
    number of the first word there.  A licence without a version is left out where the text also
    states one of its versions.  Case and punctuation do not matter.  Null, empty and shorter texts state none.  ``notices`` is a short list.  Other
    columns of ``docs`` are ignored.

    Windows of a text overlap by half.  A window meets a notice only if it holds the notice's
    minimum in some band, so windows without any such shingle are not built.
    """
    spark = docs.sparkSession
    templates = (
        spark.createDataFrame([(*n, deciding_shingles(n[1])) for n in notices], "license string, notice string, deciding array<array<string>>")
        .select(
            "license",
            shingle_hashes(F.col("notice")).alias("wanted"),
            F.transform("deciding", lambda part: F.flatten(F.transform(part, shingle_hashes))).alias("deciding"),
        )
        .where(F.size("wanted") > 0)
        .withColumn("span", F.size("wanted"))
        .withColumn("band", F.explode(bands("wanted")))
    ).collect()
    spans = sorted({t["span"] for t in templates})
    minima = sorted({t["band"]["low"] for t in templates})
    wanted = spark.createDataFrame(templates, "license string, wanted array<long>, deciding array<array<long>>, span int, band struct<nth:int,low:long>")

    texts = numbered(docs.select("doc_id", "text")).select("row", "doc_id", shingle_hashes(F.col("text")).alias("found"))
    marked = F.filter(F.transform("found", lambda h, i: F.when(h.isin(minima), i)), lambda i: i.isNotNull())
    # Window number n of a span begins at its n-th multiple and is two spans long.
    windows = F.array_distinct(
        F.flatten(
            F.transform(
                "marks",
                lambda i: F.array(*[
                    F.struct(F.lit(s).alias("span"), (F.greatest(F.floor(i / s) - back, F.lit(0)) * s).cast("int").alias("start"))
                    for s in spans for back in (0, 1)
                ]),
            )
        )
    )
    built = (
        texts.withColumn("marks", marked)
        .where(F.size("marks") > 0)
        .select("row", "doc_id", "found", F.inline(windows))
        .select("row", "doc_id", "span", "start", F.slice("found", F.col("start") + 1, 2 * F.col("span")).alias("window"))
        .withColumn("band", F.explode(bands("window")))
    )
    held = F.size(F.array_intersect("wanted", "window")) / F.size(F.array_distinct("wanted"))
    stated = (
        built.join(F.broadcast(wanted), ["span", "band"])
        .withColumn("containment", held)
        .where(F.col("containment") >= containment)
        .where(F.forall("deciding", lambda part: F.arrays_overlap(part, "window")))
        .withColumn("start", F.col("start") + F.array_position("window", F.array_intersect("window", "wanted")[0]).cast("int") - 1)
        .groupBy("row", "doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("start").alias("word"))
    )
    each = stated.groupBy("row", "doc_id").agg(F.collect_list(F.struct("license", "containment", "word")).alias("all"))
    exact = F.filter("all", lambda x: ~F.exists("all", lambda y: F.regexp(y["license"], F.concat(F.lit("^"), x["license"], F.lit("-[0-9]")))))
    return each.select("row", "doc_id", F.inline(exact))


def shingle_hashes(text: Column) -> Column:
    """A hash for every run of five words, in order."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: F.when(F.size(hashes) < SHINGLE, F.array().cast("array<long>")).otherwise(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE, F.lit(0))),
                lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(SHINGLE)]),
            )
        ),
    )


def bands(hashes: str) -> Column:
    """The shingle of ``hashes`` that comes first in each of several random orders.

    Hashes are spread evenly, so flipping fixed bits of all of them gives another order.
    """
    flips = [F.lit((0x9E3779B97F4A7C15 * (n + 1)) % 2**64 - 2**63) for n in range(BANDS)]

    def lowest(flip: Column) -> Column:
        return F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(flip))).bitwiseXOR(flip)

    return F.array(*[F.struct(F.lit(n).alias("nth"), lowest(flip).alias("low")) for n, flip in enumerate(flips)])
