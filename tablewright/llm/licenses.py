"""Licence notices in texts, found by diagonal voting.

Every pair of neighbouring words in a text is joined, by its hash, to the places where licence
templates have it. Word place minus template place is a diagonal, and a notice shows as many
votes on one. Neighbouring diagonals are merged, since an added or missing word moves the rest
of a notice by one. Enough of the template's pairs must then lie close together. Where notices
of several licences or versions overlap, the best covered one counts. It all runs as column
expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablewright.runtime import materialize

#: Short names that count only where all their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The GNU licences' names, labels and versions. They are named and granted in the same words.
GNU = {
    "gnu general public license": ("gpl", {"2": "2.0", "3": "3.0"}),
    "gnu library general public license": ("lgpl", {"2": "2.0"}),
    "gnu lesser general public license": ("lgpl", {"2 1": "2.1", "3": "3.0"}),
    "gnu affero general public license": ("agpl", {"3": "3.0"}),
}
GNU_WORDINGS = [
    "{name} version {number}",
    "{name} v{number}",
    "{name} as published by the free software foundation either version {number} of the license",
]

#: Longer notices, which may deviate a little, and names with a version.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "licensed under the apache license version 2 0": "apache-2.0",
    "apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "mozilla public license version 2 0": "mpl-2.0",
    "eclipse public license version 2 0": "epl-2.0",
    "eclipse public license v 2 0": "epl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
} | {wording.format(name=name, number=number): f"{label}-{version}"
     for name, (label, versions) in GNU.items() for number, version in versions.items() for wording in GNU_WORDINGS}

#: Characters between words: all of ASCII but digits and lower-case letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Shorter notices than this many words are names, whose every word counts.
NOTICE_WORDS = 10

#: Diagonals this close belong to one notice.
NEAR = 2


def words(text: str) -> Column:
    """Words of a text in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN), "")


def scan_licenses(docs: DataFrame, min_coverage: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of every text.

    Returns per input row the id, ``n_words``, ``phrases`` and ``notices``. Both are arrays of
    ``label``, ``first`` and ``last`` (words from 0, last included) and ``coverage``, the part of
    the template's word pairs found. Both are empty for null, empty and unlicensed texts. Words that
    fit two licences or versions equally well, such as a version not known here, are no notice of either.
    """
    spark = docs.sparkSession
    templates = [(text, label, text in PHRASES, len(text.split()), place, *pair) for text, label in (PHRASES | NOTICES).items()
                 for place, pair in enumerate(zip(text.split(), text.split()[1:]))]
    templates = F.broadcast(spark.createDataFrame(  # as many rows as the lists above have words
        templates, "template string, label string, exact boolean, size int, place int, one string, two string")
        .withColumn("hash", F.xxhash64("one", "two")))
    key = (F.xxhash64(text_col).alias("text_hash"), F.length(text_col).alias("text_length"))
    pairs = (docs.select(*key, words(text_col).alias("w")).where(F.size("w") > 1)
             .select("text_hash", "text_length", F.posexplode(F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.size("w")).alias("b"))).alias("at", "pair"))
             .select("text_hash", "text_length", "at", "pair.*").withColumn("hash", F.xxhash64("a", "b")))
    votes = (pairs.join(templates, "hash").where((F.col("a") == F.col("one")) & (F.col("b") == F.col("two")))
             .groupBy("text_hash", "text_length", "template", "label", "exact", "size", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places")))

    same = Window.partitionBy("text_hash", "text_length", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(same) > NEAR, F.lit(True)) | F.col("exact")
    merged = (votes.withColumn("apart", apart.cast("int")).withColumn("notice", F.sum("apart").over(same))
              .groupBy("text_hash", "text_length", "template", "label", "exact", "size", "notice")
              .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                   F.min(F.col("diagonal") + F.array_min("places")).alias("first"), F.max(F.col("diagonal") + F.array_max("places") + 1).alias("last")))
    coverage = F.size("places") / (F.col("size") - 1)
    spans = (merged.where(F.when(F.col("exact"), coverage == 1).otherwise(
                 (coverage >= F.when(F.col("size") < NOTICE_WORDS, 1.0).otherwise(min_coverage)) & (F.col("last") - F.col("first") < F.col("size") + 2 * NEAR)))
             .select("text_hash", "text_length", "exact", F.struct("label", "first", "last", coverage.alias("coverage")).alias("span"),
                     F.struct(coverage.alias("coverage"), "size").alias("fit")))
    reach = max(len(text.split()) for text in NOTICES) + 2 * NEAR
    around = Window.partitionBy("text_hash", "text_length").orderBy("span.first").rangeBetween(-reach, reach)
    better = F.exists("others", lambda o: (o["span"]["first"] <= F.col("span.last")) & (o["span"]["last"] >= F.col("span.first")) & (
        (o["fit"] > F.col("fit")) | ((o["fit"] == F.col("fit")) & (o["span"]["label"] != F.col("span.label")))))
    found = (spans.withColumn("others", F.collect_list(F.when(~F.col("exact"), F.struct("span", "fit"))).over(around))
             .where(F.col("exact") | ~better).groupBy("text_hash", "text_length")
             .agg(F.collect_list(F.when(F.col("exact"), F.col("span"))).alias("phrases"),
                  F.collect_list(F.when(~F.col("exact"), F.col("span"))).alias("notices")))
    found = materialize(found)  # so that Spark can split the rows of a text with many copies
    rows = docs.select(id_col, F.size(words(text_col)).alias("n_words"), *key)
    none = F.expr("cast(array() as array<struct<label:string,first:int,last:int,coverage:double>>)")
    return (rows.join(found, ["text_hash", "text_length"], "left")
            .select(id_col, "n_words", *(F.coalesce(F.array_sort(c), none).alias(c) for c in ("phrases", "notices"))))
