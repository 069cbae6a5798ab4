"""Find known licences in texts of any length: whole licence texts and short notices.

Templates and texts are compared by hashes of their word shingles. Each hash of
a text that a template has is counted towards it, in overlapping windows of at
least twice the template's length, so a copy lies whole in one of them. The
share of the template's shingles in a window is exact.

Some licences are nearly the same text, such as GPL-3.0 and AGPL-3.0. A template
that largely stands in another licence also needs half of what the other lacks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signet.llm.expressions import let, window_hashes, words

#: As many words as the shortest notices have: "under the MIT License".
SHINGLE = 4
LEAST_CONTAINED = 0.75
#: The least share of the shingles that tell a template from a near twin.
LEAST_OWN = 0.5
SMALLEST_WINDOW = 16

#: Notices as their licences ask for them or as they are commonly written.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction"
    ),
    "Apache-2.0 text": (
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
}

#: What comes before a licence's name in notices, and what they call each licence.
LEADS = ("under the", "of the", "licensed under", "released under", "distributed under")
NAMES = {
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License"),
    "AGPL-3.0": ("GNU Affero General Public License version 3", "GNU Affero General Public License v3",
                 "GNU AGPL v3", "AGPL version 3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"),
    "Artistic-1.0": ("Artistic License 1.0",),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD license", "New BSD License", "Modified BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License",),
    "CC-BY-NC-SA-4.0": ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",),
    "CC-BY-NC-ND-4.0": ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International License",),
    "CC-BY-SA-3.0": ("Creative Commons Attribution-ShareAlike 3.0 Unported License",
                     "Creative Commons Attribution-ShareAlike 3.0 License"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License",),
    "CC0-1.0": ("Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0"),
    "EUPL-1.2": ("European Union Public Licence v. 1.2", "EUPL, Version 1.2"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-2.0": ("GNU General Public License version 2", "GNU General Public License v2", "GNU GPL v2", "GPL version 2"),
    "GPL-3.0": ("GNU General Public License version 3", "GNU General Public License v3", "GNU GPL v3", "GPL version 3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1",
                 "GNU LGPL v2.1", "LGPL version 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License version 3", "GNU Lesser General Public License v3",
                 "GNU LGPL v3", "LGPL version 3"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": ("The Unlicense",),
    "Zlib": ("zlib License", "zlib/libpng License"),
}
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General "
    "Public License as published by the Free Software Foundation, either version {1} of the License, or (at your "
    "option) any later version."
)
#: Further notices that licences ask for.
WORDINGS = [
    ("MIT", "The MIT License (MIT)"),
    ("AGPL-3.0", _GNU.format("Affero ", "3")),
    ("GPL-2.0", _GNU.format("", "2")),
    ("GPL-3.0", _GNU.format("", "3")),
    ("LGPL-2.1", _GNU.format("Lesser ", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser ", "3")),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License v1.0 which accompanies this distribution, and is available at "
                "http://www.eclipse.org/legal/epl-v10.html"),
]


def _shingles(text: Column) -> Column:
    """Hashes of four consecutive words, lower-cased and without punctuation."""
    return let(words(F.lower(text), "[^a-z0-9]+"), lambda w: window_hashes(w, SHINGLE))


def known_texts() -> list[tuple[str, str]]:
    """Every built-in template: whole licence texts, notices and short identifiers."""
    whole = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8"))
             for f in files("signet.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    named = [(license, f"{lead} {name}") for license, names in NAMES.items() for name in names
             for lead in LEADS]
    tags = [(license, f"SPDX-License-Identifier: {license}") for license in {*NAMES, *(name for name, _ in whole)}]
    return sorted({*whole, *NOTICES.items(), *WORDINGS, *named, *tags})


def notice_templates(spark: SparkSession, notices: dict[str, str] | None = None) -> DataFrame:
    """Notices as ``license, text``; without any, all built-in templates."""
    return spark.createDataFrame(
        known_texts() if notices is None else list(notices.items()), "license STRING, text STRING")


def _sought(templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shingles of each template, and what tells it from its near twins.

    A near twin is a template of another licence that holds ``LEAST_CONTAINED``
    of this one; ``lacking`` has the shingles that each of them lacks.
    """
    shingles = _shingles(F.col("text"))
    rows = templates.select(
        "license", F.array_distinct(shingles).alias("sought"), F.size(shingles).alias("length")
    ).where("length > 0").distinct().collect()
    sets = [set(r["sought"]) for r in rows]
    holders = defaultdict(list)
    for i, sought in enumerate(sets):
        for h in sought:
            holders[h].append(i)
    pieces, twins = [], []
    for i, (license, sought, length) in enumerate(rows):
        shared = Counter(j for h in sought for j in holders[h] if rows[j]["license"] != license)
        lacking = {frozenset(sets[i] - sets[j]) for j, n in shared.items() if n >= LEAST_CONTAINED * len(sought)}
        twins.append((i, [list(one) for one in lacking if one]))
        window = SMALLEST_WINDOW
        while window < 2 * (length + SHINGLE - 1):
            window *= 4
        pieces += [(h, license, i, len(sought), window // 2) for h in sought]
    spark = templates.sparkSession
    return (
        spark.createDataFrame(pieces, "h BIGINT, license STRING, template INT, n INT, step INT", verifySchema=False),
        spark.createDataFrame(twins, "template INT, lacking ARRAY<ARRAY<BIGINT>>", verifySchema=False),
    )


def scan_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Licences in each text: ``doc_id, license, contained, word_at``.

    ``contained`` is the largest share of a template's shingles found in one
    window, at least 0.75, and ``word_at`` the first place where it was found.
    A licence may have several templates. Repeated rows count as one document;
    null and empty texts match nothing, and neither do templates of fewer than
    four words. The driver and every executor hold the templates' hashes.
    """
    pieces, twins = _sought(templates)
    places = docs.select("doc_id", F.posexplode(_shingles(F.col("text"))).alias("at", "h"))
    half = F.floor(F.col("at") / F.col("step"))
    windows = places.join(F.broadcast(pieces), "h").select(
        "*", F.explode(F.array(half, half - 1)).alias("window")
    ).groupBy("doc_id", "license", "template", "n", "window").agg(
        F.collect_set("h").alias("found"), F.min("at").cast("bigint").alias("word_at"))
    matches = windows.where(F.size("found") >= LEAST_CONTAINED * F.col("n")).join(F.broadcast(twins), "template")
    return matches.where(F.forall(
        "lacking", lambda one: F.size(F.array_intersect(one, "found")) >= LEAST_OWN * F.size(one)
    )).groupBy("doc_id", "license").agg(
        F.max(F.size("found") / F.col("n")).alias("contained"), F.min("word_at").alias("word_at"))
