"""Finds the licence of every file: by a notice in the file, or from the nearest licence file above it.

Each line of a file, each sentence of a line and each block of lines between blank ones is compared by the cosine of their
TF-IDF vectors with templates: one-line notices, the usual headers of source files, and the paragraphs by which
the full licence texts are known. The weight of every word comes from counts over all files. A line can only reach the least cosine
if it has one of the few telling words of a notice (the others together weigh too little), so only such lines are
scored, and equal ones once.

A licence file gives its licence to its folder. Files without a notice of their own inherit from the nearest
folder above them that has one: the distinct folders are joined with all their ancestors, not the files.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices by SPDX identifier: one line, then headers of source files and telling paragraphs of the full text.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license",
        "BSD 3-Clause License",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:""",
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.""",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution 4.0 International Public License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3",
        """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "MIT": (
        "Released under the MIT License",
        "The MIT License (MIT)",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
        is furnished to do so, subject to the following conditions:""",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
}
#: File names, without ending and in lower case, that give a folder its licence.
LICENCE_FILES = ("license", "licence", "copying", "notice")
_NOT_WORD = r"[^\p{L}\p{N}]+"


def _words(text: str) -> list[str]:
    return sorted({w for w in re.split(r"[\W_]+", text.lower()) if w})


def _file_counts(files: DataFrame) -> DataFrame:
    """In how many files each word is."""
    return files.select(F.explode(F.array_distinct(F.split(F.lower("text"), _NOT_WORD))).alias("word")).groupBy("word").count().checkpoint()


def _telling(notices: list[tuple[str, list[str]]], idf: dict[str, float], least: float) -> list[str]:
    """Words without which no line reaches the cosine ``least`` with any notice."""
    out = set()
    for _, words in notices:
        rest = least**2 * sum(idf[w] ** 2 for w in words)
        for word in sorted(words, key=lambda w: (idf[w], w)):
            rest -= idf[word] ** 2
            if rest <= 0:
                out.add(word)
    return sorted(out)


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words in a lower-case text; words are tried by their first letter."""
    by_letter: dict[str, list[str]] = {}
    for word in words:
        by_letter.setdefault(word[0], []).append(re.escape(word[1:]))
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(f'{letter}(?:{"|".join(ends)})' for letter, ends in by_letter.items())})(?![\p{{L}}\p{{N}}])"


def _best_notice(words: Column, notices: list[tuple[str, list[str]]], idf: dict[str, float], others: Column) -> Column:
    """The best notice for a line's distinct words, as a struct of score and licence.

    ``others`` is the sum of the squared weights of the words that are in no notice.
    """
    square = F.from_json(F.lit("{" + ",".join(f'"{w}":{v * v}' for w, v in idf.items()) + "}"), "map<string,double>")

    def weight(some: Column) -> Column:
        return F.aggregate(some, F.lit(0.0), lambda done, w: done + F.coalesce(square[w], F.lit(0.0)))

    length = F.sqrt(weight(words) + others)
    scores = [
        F.struct((weight(F.array_intersect(words, F.array(*map(F.lit, own)))) / length / math.sqrt(sum(idf[w] ** 2 for w in own))).alias("score"), F.lit(name).alias("licence"))
        for name, own in notices
    ]
    return F.greatest(*scores)


def scan_licences(files: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, least: float = 0.75) -> DataFrame:
    """The licence of each row of ``files`` (path, text).

    Returns path, licence, score (cosine of the best notice, null if none reaches ``least``), inherited and
    licence_folder (where an inherited licence comes from). Whole texts are read, not just their first lines.

    A file without notice and without licensed folder above it has a null licence, and so have null and
    empty texts outside licensed folders. A null path inherits nothing. If notices are equally close, the
    last by name counts; so it does for several licence files of one folder. Repeated rows each get a row.
    """
    files = files.select(F.col("path").cast("string").alias("path"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    templates = [(name, _words(text)) for name, texts in notices.items() for text in texts]
    known = sorted({w for _, own in templates for w in own})
    total, counts = files.count(), _file_counts(files)
    used = {row["word"]: row["count"] for row in counts.where(F.col("word").isin(known)).collect()}
    idf = {w: math.log((1 + total) / (1 + used.get(w, 0))) + 1 for w in known}
    telling = _any_of(_telling(templates, idf, least))

    def with_telling(parts: Column) -> Column:
        return F.filter(parts, lambda part: F.lower(part).rlike(telling))

    notice_words = F.array(*map(F.lit, known))
    # Most files have no telling word at all, so one look decides on them. Each step keeps what the next ones use twice.
    parts = (
        files.withColumn("text", F.when(F.lower("text").rlike(telling), F.col("text")))
        .withColumn("lines", with_telling(F.split("text", r"[\r\n]+")))
        # Lines of comment signs alone separate blocks like blank ones.
        .withColumn("blocks", with_telling(F.split("text", r"(?:\r?\n[^\p{L}\p{N}\n]*+){2,}")))
        .withColumn("sentences", with_telling(F.flatten(F.transform("lines", lambda line: F.split(line, r"(?<=[.!?;])\s+")))))
        .withColumn("parts", F.array_distinct(F.concat("lines", "blocks", "sentences")))
    )
    words = F.array_distinct(F.transform("parts", lambda part: F.array_sort(F.array_remove(F.array_distinct(F.split(F.lower(part), _NOT_WORD)), ""))))
    # No word weighs less than 1, so lines that miss the least cosine even at that weight are left out.
    near = F.filter("words", lambda own: _best_notice(own, templates, idf, F.size(F.array_except(own, notice_words)))["score"] >= least)
    folder = F.regexp_replace("path", r"/?[^/]*$", "").alias("folder")
    rows = parts.withColumn("words", words).select(F.monotonically_increasing_id().alias("row"), "path", folder, near.alias("near")).checkpoint()
    found = rows.select("row", F.explode("near").alias("words"))
    lines = found.select("words").distinct()
    weight = F.log((1 + total) / (1 + F.col("count"))) + 1
    others = lines.select("words", F.explode(F.array_except("words", notice_words)).alias("word")).join(counts, "word").groupBy("words").agg(F.sum(weight * weight).alias("others"))
    scored = lines.join(others, "words", "left").select("words", _best_notice(F.col("words"), templates, idf, F.coalesce("others", F.lit(0.0))).alias("best"))
    best = found.join(scored.where(F.col("best.score") >= least), "words").groupBy("row").agg(F.max("best").alias("best"))
    own = rows.join(best, "row", "left").select("path", "folder", F.col("best.licence").alias("own"), "best.score").checkpoint()
    name = F.lower(F.regexp_extract("path", r"([^/.]*)[^/]*$", 1))
    licensed = own.where(name.isin(*LICENCE_FILES) & F.col("own").isNotNull()).groupBy(F.col("folder").alias("above")).agg(F.max("own").alias("given"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = own.where("own is null and folder is not null").select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(licensed, "above").groupBy("folder").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("from"))
    inherited = F.col("own").isNull() & F.col("from").isNotNull()
    return own.join(nearest, "folder", "left").select(
        "path",
        F.coalesce("own", "from.given").alias("licence"),
        "score",
        inherited.alias("inherited"),
        F.when(inherited, F.col("from.above")).alias("licence_folder"),
    )
