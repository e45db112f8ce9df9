"""Find license names and notices in documents, changed or incomplete ones included.

Every run of words (two for names, five for notices) is hashed and joined with the places where the
license texts have it. The difference of both places is a diagonal: runs of one quotation share it, and
words added or left out only move it a little. So runs vote for their diagonal, neighbouring diagonals of
a notice are merged, and a span counts once the runs on it cover enough of the license text.

All steps are Spark expressions. Only hits are shuffled, never texts, and equal texts share their hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.workspace import read_table

#: Between words stand ASCII characters other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

NAME_RUN, NOTICE_RUN = 2, 5
#: Diagonals of one notice may differ by so many words.
MAX_SHIFT = 4
MIN_SHARE = 0.5
#: What a license's name alone says, on the scale of the share of a notice.
NAME_SCORE = 0.5

#: Names whose places are counted, and their labels.
BASE_NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further names, which add labels only.
NAMES = {
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc",
    "cc by 4": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
}
#: The notices by which works declare these licenses.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


def _words(text: Column) -> Column:
    """Lower-case words. No letter outside A-Z becomes one of a license's letters by this."""
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def _runs(hashes: str, size: int) -> Column:
    """The hash of every run of ``size`` words, by its place."""
    items = ", ".join(f"{hashes}[i + {k}]" for k in range(size))
    return F.expr(f"CASE WHEN size({hashes}) >= {size} THEN transform(sequence(0, size({hashes}) - {size}), i -> xxhash64({items})) ELSE array() END")


def _with_runs(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its words and the hashes of its short and long runs."""
    others = [c for c in texts.columns if c != "text"]
    words = texts.select(*others, _words(F.col("text")).alias("words"))
    hashed = words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.select(*others, "words", _runs("hashes", NAME_RUN).alias("short"), _runs("hashes", NOTICE_RUN).alias("long"))


def license_runs(spark: SparkSession) -> DataFrame:
    """One row for each run of a license text: where it stands, its words, and what text it belongs to."""
    texts = [(label, name, True, True) for name, label in BASE_NAMES.items()]
    texts += [(label, name, True, False) for name, label in NAMES.items()]
    texts += [(label, text, False, False) for label, text in NOTICES.items()]
    fields = ("label", "text", "is_name", "is_base")
    listed = F.array(*(F.struct(*(F.lit(v).alias(f) for f, v in zip(fields, row, strict=True))) for row in texts))
    texts = _with_runs(spark.range(1).select(F.inline(listed)).withColumn("license", F.monotonically_increasing_id()))
    size = F.when(F.col("is_name"), NAME_RUN).otherwise(NOTICE_RUN)
    placed = texts.select(
        "license", "label", "is_name", "is_base", "words", size.alias("run"), F.size("words").alias("length"),
        F.posexplode(F.when(F.col("is_name"), F.col("short")).otherwise(F.col("long"))).alias("license_place", "hash"),
    )
    return placed.withColumn("words", F.slice("words", F.col("license_place") + 1, F.col("run")))


def license_spans(texts: DataFrame) -> DataFrame:
    """Where license names and notices stand, for each distinct ``key`` of a ``text``.

    Returns key, label, is_name, is_base, start (in words) and share (of the license text's words). A
    name counts only as a whole. Of a notice, at least half the words must be found in runs of five.
    """
    runs = F.broadcast(license_runs(texts.sparkSession).withColumnRenamed("words", "license_words"))
    own = _with_runs(texts.select("key", "text")).select("key", "words", F.size("short").alias("n"), F.posexplode(F.concat("short", "long")).alias("place", "hash"))
    hits = own.join(runs, "hash")
    is_short = F.col("place") < F.col("n")
    place = F.when(is_short, F.col("place")).otherwise(F.col("place") - F.col("n"))
    hits = hits.where((F.col("is_name") == is_short) & (F.slice("words", place + 1, F.col("run")) == F.col("license_words")))
    about = ["key", "license", "label", "is_name", "is_base", "length", "run"]
    votes = hits.groupBy(*about, (place - F.col("license_place")).alias("diagonal")).agg(F.collect_set("license_place").alias("places"))

    by_diagonal = Window.partitionBy("key", "license").orderBy("diagonal")
    begins = F.col("is_name") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > MAX_SHIFT, F.lit(True))
    spans = votes.withColumn("begins", begins.cast("int")).withColumn("span", F.sum("begins").over(by_diagonal))
    spans = spans.groupBy(*about, "span").agg(
        F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"),
    )
    covered = F.expr("aggregate(zip_with(places, slice(places, 2, size(places)), (a, b) -> least(run, b - a)), 0, (n, k) -> n + coalesce(k, run))")
    found = spans.withColumn("share", covered / F.col("length"))
    return found.where(F.col("share") >= F.when(F.col("is_name"), 1).otherwise(MIN_SHARE)).select("key", "label", "is_name", "is_base", "start", "share")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return the licenses of every document: one row for each row of ``docs`` (doc_id, text).

    n_words counts words; n_base, first_word and last_word say how many places name one of the three
    base licenses, and where the first and last begin. base_labels are theirs, labels all that were found,
    both sorted and joined by commas. score is the largest share of a notice, at least 0.5 where a name
    stands, else 0. Null and empty texts have no words. Further columns are left out.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.unhex(F.md5("text")))
    base = F.col("is_base")
    found = license_spans(keyed).groupBy("key").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max(F.when(F.col("is_name"), NAME_SCORE).otherwise(F.col("share"))).alias("score"),
    )
    counted = keyed.select("doc_id", "key", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return counted.join(found, "key", "left").select("doc_id", "n_words", *found.columns[1:]).fillna(none)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
