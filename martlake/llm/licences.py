"""Recognise licences in documents by the order of their known sentences.

Known sentences are found however their lines are wrapped, normalised to
lower-case words and looked up in a licence table.  What remains of a document is a short sequence
of sentence identifiers; a licence is found where the identifiers of one of
its rules follow each other in that sequence.
"""

from __future__ import annotations

import functools
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import read_table, text_or_empty

def _gnu(licence: str, name: str, version: str, date: str) -> dict[str, list[list[str]]]:
    """The sentences of file headers, of the licence text and of short notices of a GNU licence."""
    redistribute = f"... under the terms of the {name} as published by the Free Software Foundation"
    return {
        licence: [
            [f"{redistribute}, either version {version} of the License ..."],
            [f"{redistribute}, version {version} ..."],
            [f"... under the terms of the {name} version {version} as published by the Free Software Foundation ..."],
            [f"{name} Version {version}, {date} ..."],
            [f"This work is licensed under the {name}, version {version}"],
            [f"Licensed under the {name}, version {version}"],
            *([f"SPDX-License-Identifier: {licence}{kind}"] for kind in ("", "-only", "-or-later", "+")),
        ]
    }


def _creative_commons(terms: str, name: str) -> dict[str, list[list[str]]]:
    """The sentences of notices and of the licence text of a Creative Commons licence."""
    return {
        f"CC-{terms}-4.0": [
            [f"Licensed under CC {terms} 4.0"],
            [f"This work is licensed under CC {terms} 4.0"],
            [f"This work is licensed under a Creative Commons {name} 4.0 International License"],
            [f"This work is licensed under the Creative Commons {name} 4.0 International License"],
            [f"Creative Commons {name} 4.0 International Public License"],
            [f"SPDX-License-Identifier: CC-{terms}-4.0"],
        ]
    }


# Licence identifiers with the sentences that grant them, in order.  A sentence may be wrapped over lines.  Where the
# table has "..." before or after it, the text may have other words there.  BSD stands for all its numbers of clauses.
RULES: dict[str, list[list[str]]] = {
    "Apache-2.0": [
        ["Licensed under the Apache License, Version 2.0"],
        ['Licensed under the Apache License, Version 2.0 (the "License") ...', "You may obtain a copy of the License at ..."],
        ["Apache License Version 2.0, January 2004 ..."],
        ["SPDX-License-Identifier: Apache-2.0"],
    ],
    "MIT": [
        ["Released under the MIT License"],
        ["Licensed under the MIT License"],
        [
            "... Permission is hereby granted, free of charge, to any person obtaining a copy of this software ...",
            "The above copyright notice and this permission notice shall be included in all copies ...",
        ],
        ["SPDX-License-Identifier: MIT"],
    ],
    "BSD": [
        ["Released under the BSD License"],
        ["Licensed under the BSD License"],
        [
            "... Redistribution and use in source and binary forms, with or without modification, are permitted ...",
            "... Redistributions of source code must retain the above copyright notice ...",
            "... Redistributions in binary form must reproduce the above copyright notice ...",
        ],
        ["SPDX-License-Identifier: BSD-2-Clause"],
        ["SPDX-License-Identifier: BSD-3-Clause"],
    ],
    "ISC": [
        ["Released under the ISC License"],
        ["Licensed under the ISC License"],
        [
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted ...",
            "... provided that the above copyright notice and this permission notice appear in all copies",
        ],
        [
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted ...",
            "... provided that the above copyright notice and this permission notice appear in all copies",
        ],
        ["SPDX-License-Identifier: ISC"],
    ],
    "MPL-1.1": [
        ["The contents of this file are subject to the Mozilla Public License Version 1.1 ..."],
        ["Mozilla Public License Version 1.1"],
        ["SPDX-License-Identifier: MPL-1.1"],
    ],
    "MPL-2.0": [
        ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
        ["Licensed under the Mozilla Public License, version 2.0"],
        ["Mozilla Public License Version 2.0"],
        ["SPDX-License-Identifier: MPL-2.0"],
    ],
    **_gnu("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    **_gnu("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    **_gnu("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    **_gnu("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    **_gnu("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
    "Unlicense": [
        ["This is free and unencumbered software released into the public domain ..."],
        ["SPDX-License-Identifier: Unlicense"],
    ],
    "EPL-1.0": [
        ["... made available under the terms of the Eclipse Public License v1.0 ..."],
        ["Eclipse Public License v 1.0"],
        ["SPDX-License-Identifier: EPL-1.0"],
    ],
    "EPL-2.0": [
        ["... made available under the terms of the Eclipse Public License 2.0 ..."],
        ["... made available under the terms of the Eclipse Public License v. 2.0 ..."],
        ["Eclipse Public License v 2.0"],
        ["SPDX-License-Identifier: EPL-2.0"],
    ],
    "0BSD": [["BSD Zero Clause License"], ["Zero-Clause BSD"], ["SPDX-License-Identifier: 0BSD"]],
    "Zlib": [
        ["This software is provided 'as-is', without any express or implied warranty", "... The origin of this software must not be misrepresented ..."],
        ["SPDX-License-Identifier: Zlib"],
    ],
    "BSL-1.0": [
        ["Distributed under the Boost Software License, Version 1.0 ..."],
        ["Boost Software License Version 1.0 ..."],
        ["SPDX-License-Identifier: BSL-1.0"],
    ],
    "CC0-1.0": [
        ["Licensed under CC0 1.0"],
        ["... has waived all copyright and related or neighboring rights to ..."],
        ["... CC0 1.0 Universal"],
        ["SPDX-License-Identifier: CC0-1.0"],
    ],
    **_creative_commons("BY", "Attribution"),
    **_creative_commons("BY-SA", "Attribution-ShareAlike"),
    **_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    **_creative_commons("BY-NC", "Attribution-NonCommercial"),
    **_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "all-rights-reserved": [["All rights reserved"]],
}
BETWEEN = r"[^\p{L}\p{N}]"
MARKS = r"[^\p{L}\p{N}\n]"
# A sentence begins a line or follows another one or an item's number; it ends where a line or sentence does.  Any number
# of blanks and marks may stand between; each row of them is looked at once, from the word before it.
BEFORE = rf"(?:(?m:^)|(?<=[\p{{L}}\p{{N}}])(?={MARKS}*[.!?;:]\s)){MARKS}*+"
AFTER = rf"(?={MARKS}*(?:(?m:$)|[.!?;:]\s))"


def normalised_sentence(sentence: Column) -> Column:
    """Lower-case letters, digits and inner dots of version numbers; anything else is one space."""
    words = F.regexp_replace(F.lower(sentence), r"(?<!\d)\.|\.(?!\d)|[^\p{L}\p{N}.]+", " ")
    return F.trim(F.regexp_replace(words, " +", " "))


def sentence_pattern(sentences: list[str]) -> str:
    """A regular expression whose first group is any of ``sentences``, with any line breaks and marks between the words."""
    whole, begun = {}, set()
    for sentence in sentences:
        words = re.findall(r"\d+(?:\.\d+)+|[^\W_]+", sentence)
        pattern = f"{BETWEEN}++".join(map(re.escape, words))
        whole[pattern + (r"(?![\p{L}\p{N}]|\.\d)" if sentence.endswith("...") else AFTER)] = len(words)
        if sentence.startswith("..."):
            begun.add(pattern)
    anywhere = rf"|(?<![\p{{L}}\p{{N}}])(?={'|'.join(sorted(begun))})" if begun else ""
    # Of sentences that begin alike, the longest is tried first.
    return f"(?iu)(?:{BEFORE}{anywhere})({'|'.join(sorted(whole, key=lambda p: (-whole[p], p)))})"


def sentence_table(spark: SparkSession, rules: dict[str, list[list[str]]]) -> DataFrame:
    """Each known ``sentence`` with its identifier and the rules that begin with it, as lists of identifiers."""
    rows = [
        (licence, f"{licence}/{i}", at, text)
        for licence, own in rules.items()
        for i, rule in enumerate(own)
        for at, text in enumerate(rule)
    ]
    given = spark.createDataFrame(rows, "licence string, rule string, at int, text string")
    parts = given.withColumn("sentence", normalised_sentence(F.col("text"))).where("sentence != ''")
    ordered = F.sort_array(F.collect_list(F.struct("at", "sentence")))["sentence"]
    orders = parts.groupBy("licence", "rule").agg(ordered.alias("order"))
    begun = orders.select(
        F.col("order")[0].alias("sentence"),
        F.struct("licence", F.transform("order", lambda s: F.xxhash64(s)).alias("wanted")).alias("rule"),
    )
    return (
        parts.select("sentence", F.lit(None).cast(begun.schema["rule"].dataType).alias("rule"))
        .unionByName(begun)
        .groupBy("sentence")
        .agg(F.collect_set("rule").alias("rules"))
        .withColumn("sentence_id", F.xxhash64("sentence"))
    )


def _times(said: Column, wanted: Column) -> Column:
    """How often the identifiers ``wanted`` follow each other in ``said``."""
    start = F.struct(F.lit(0).alias("matched"), F.lit(0).alias("times"))

    def step(seen: Column, sentence: Column) -> Column:
        matched = seen["matched"] + 1
        complete = matched == F.size(wanted)
        after = F.struct(
            F.when(complete, 0).otherwise(matched).alias("matched"),
            F.when(complete, seen["times"] + 1).otherwise(seen["times"]).alias("times"),
        )
        return F.when(F.element_at(wanted, matched) == sentence["sentence_id"], after).otherwise(seen)

    return F.aggregate(said, start, step)["times"]


def find_licences(docs: DataFrame, rules: dict[str, list[list[str]]] = RULES) -> DataFrame:
    """Each licence that a document states: ``doc_id``, ``licence``, ``times`` and the matched sentences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A rule
    of several sentences matches where they follow each other, with any other
    text between them.  Documents without a known sentence have no row, nor
    have null and empty texts.  Repeated rows are each reported.
    """
    # The table is as small as ``rules``, so it is read here and sent to every task.
    known = sentence_table(docs.sparkSession, rules)
    # A known sentence holds its longest word, so texts without any of these words need no search.
    longest = {max(re.findall(r"[^\W\d_]+", row.sentence) or [""], key=len) for row in known.select("sentence").collect()}

    pattern = sentence_pattern([sentence for own in rules.values() for rule in own for sentence in rule])

    def may_hold_one(text: Column) -> Column:
        return functools.reduce(Column.__or__, (F.contains(F.lower(text), F.lit(w)) for w in sorted(longest)), F.lit(False))

    found = (
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_or_empty("text").alias("text"))
        .where(may_hold_one(F.col("text")))
        .select("doc_id", "row", F.posexplode(F.regexp_extract_all("text", F.lit(pattern), F.lit(1))).alias("at", "said"))
        .withColumn("sentence", normalised_sentence(F.col("said")))
        .join(F.broadcast(known), "sentence")
    )
    own = F.filter("said", lambda s: F.array_contains("rule.wanted", s["sentence_id"]))
    return (
        found.groupBy("row", "doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "sentence_id", F.trim("said").alias("text")))).alias("said"),
            F.array_distinct(F.flatten(F.collect_list("rules"))).alias("rules"),
        )
        .select("row", "doc_id", "said", F.explode("rules").alias("rule"))
        .select("row", "doc_id", "rule.licence", _times(F.col("said"), F.col("rule.wanted")).alias("times"), own["text"].alias("own"))
        .where("times > 0")
        .groupBy("row", "doc_id", "licence")
        .agg(F.sum("times").alias("times"), F.array_distinct(F.flatten(F.collect_list("own"))).alias("sentences"))
        .drop("row")
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that documents state."""
    return find_licences(read_table(spark, source_dir, "documents"))
