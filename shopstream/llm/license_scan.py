"""Finding licence notices in text by MinHash over short overlapping windows.

Words are lower-cased runs of ASCII letters and digits. Each text is cut into windows of
``WINDOW`` three-word shingles, each beginning half a window after the last. A window keeps the
smallest shingle hash under each of ``BANDS`` orders, one to a band. It is compared with notices
that share one of these values. A window that holds a notice of three shingles has a similarity
of at least 3/8 with it and is found with probability 1 - (5/8)^16 > 0.999; for the few notices of two
shingles this is 0.99, and parts of longer ones are found more surely. The shingles found are then
compared with the whole notice, which must be contained to at least ``MIN_CONTAINED``. One with a
number must be there in full, since often only the number tells versions apart.

Everything runs on built-in functions. The notices are broadcast; their number of words
is checked. Only shingles of notices are shuffled, counted once for each text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import read

WINDOW = 8
BANDS = 16
MIN_CONTAINED = 0.9
MAX_NOTICE_WORDS = 20_000  # in all notices together, about 5 MB to broadcast

# The names by which texts usually call a licence, by its SPDX identifier.
NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "MPL-2.0": ("the Mozilla Public License, v. 2.0", "the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0"),
    **{
        f"{short}-{number}": tuple(f"the {name}{version}" for name in (f"GNU {long}", f"GNU {short}", short) for version in (f", version {number.removesuffix('.0')}", f" v{number.removesuffix('.0')}"))
        for short, long, number in (
            ("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"), ("AGPL", "Affero General Public License", "3.0"),
            ("LGPL", "Lesser General Public License", "2.1"), ("LGPL", "Lesser General Public License", "3.0"),
        )
    },
    **{
        f"CC-{short}-4.0": (f"CC {short} 4.0", f"a Creative Commons {long} 4.0 International License", f"the Creative Commons {long} 4.0")
        for short, long in (
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
    },
}
NAMED = ("licensed under", "released under", "distributed under", "available under", "published under", "provided under", "terms of")
FOUNDATION = "as published by the Free Software Foundation"
EITHER_BSD = "BSD-2-Clause OR BSD-3-Clause"  # told apart by what follows the conditions; left out where that is found

# Licences, and the notices by which texts name them: usual wordings, standard headers, and what only the licence's own text has.
NOTICES = (
    *((license, f"{before} {name}") for license, names in NAMES.items() for name in names for before in NAMED),
    *((license, f"SPDX-License-Identifier: {license}") for license in NAMES),
    *(
        (license, f"GNU {name} {FOUNDATION}{version}")
        for license, name, number in (
            ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
            ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        )
        for version in (f", either version {number}", f"; version {number}")
    ),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "for any purpose with or without fee is hereby granted, provided that the above copyright notice"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    (EITHER_BSD, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    *(("BSD-3-Clause", f"materials provided with the distribution. {mark}{clause}") for mark in ("", "3. ") for clause in ("Neither the name of", "The name of the author may not")),
)


def with_shingles(texts: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``texts`` and ``shingles``, the hashes of the text's runs of three words in order.

    Words and hashes are columns of their own: inside a lambda, their expressions would be computed for every element.
    So don't filter on them, or explode them other than by ``explode_outer``: a filter is pushed down with its expressions.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " ")), " ")
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    return (
        texts.select(*columns, words.alias("words"))
        .select(*columns, hashes.alias("hashes"))
        .select(*columns, F.expr("slice(hashes, 1, greatest(size(hashes) - 2, 0))").alias("shingles"))
    )


def _orders() -> Column:
    """A constant for each band; exclusive-or with it puts hashes in another order."""
    return F.array(*(F.xxhash64(F.lit(band)) for band in range(BANDS)))


def smallest(window: Column) -> Column:
    """The window's smallest hash in each order."""
    return F.transform(_orders(), lambda order: F.array_min(F.transform(window, lambda h: h.bitwiseXOR(order))))


def scan(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, min_contained: float = MIN_CONTAINED) -> DataFrame:
    """(doc_id, license, contained) for each licence that a row of ``docs`` (doc_id, text) names.

    ``contained`` is the share of the best notice's shingles that the text has. Null, empty and
    other texts without a notice give no row, nor do notices under three words. Repeated rows count once.
    """
    if sum(len(text.split()) for _, text in notices) > MAX_NOTICE_WORDS:
        raise ValueError(f"the notices have more than {MAX_NOTICE_WORDS} words")
    rows = docs.sparkSession.createDataFrame(
        [(n, license, text, 1.0 if re.search("[0-9]", text) else min_contained) for n, (license, text) in enumerate(notices)], "notice int, license string, text string, least double"
    )
    known = with_shingles(rows, "notice", "license", "least").withColumn("notice_shingles", F.array_distinct("shingles"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("notice_shingles") - WINDOW + 1, F.lit(1)))
    bands = (
        known.withColumn("start", F.explode_outer(starts))
        .withColumn("band", F.explode_outer(smallest(F.slice("notice_shingles", F.col("start"), WINDOW))))
        .select("band", "notice", "license", "least", "notice_shingles")
        .distinct()
    )
    windows = (
        with_shingles(docs, "doc_id")
        .select("doc_id", "shingles", F.explode_outer(F.sequence(F.lit(1), F.greatest(F.size("shingles"), F.lit(1)), F.lit(WINDOW // 2))).alias("start"))
        .select("doc_id", F.slice("shingles", F.col("start"), WINDOW).alias("window"))
        .select("doc_id", "window", F.explode_outer(smallest(F.col("window"))).alias("band"))
    )
    found = (
        windows.join(F.broadcast(bands), "band")
        .select("doc_id", "license", "notice", "least", F.size("notice_shingles").alias("size"), F.explode(F.array_intersect("window", "notice_shingles")).alias("shingle"))
        .distinct()
        .groupBy("doc_id", "license", "notice", "least", "size")
        .count()
        .where(F.col("count") / F.col("size") >= F.col("least"))
        .groupBy("doc_id", "license")
        .agg(F.max(F.col("count") / F.col("size")).alias("contained"))
    )
    told_apart = F.max(F.col("license").isin("BSD-2-Clause", "BSD-3-Clause")).over(Window.partitionBy("doc_id"))
    return found.withColumn("told_apart", told_apart).where((F.col("license") != EITHER_BSD) | ~F.col("told_apart")).drop("told_apart")


def documents_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name."""
    return scan(read(spark, folder, "documents"))
