"""License scan by diagonal voting: where texts run parallel to known license texts.

Every run of k words of a document that also occurs in a template is one vote for a diagonal, the
difference of the two places. A template that stands in the text whole gathers all its votes on one
diagonal; where words were put in or left out, the votes go on a few diagonals further. So votes are
counted by diagonal, neighbouring diagonals are merged, and a span is reported if enough of the
template is on them. The templates are few and fixed, so they are broadcast, and documents are
reduced to their votes before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrogrid.llm.expressions import NOT_ALPHANUMERIC, let, lower_ascii, words

#: Phrases that name a license. They count only where they stand whole.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Openings of license texts, which may be changed in places.
NOTICES = (
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
            " public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files the software to deal in the software without restriction"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
)
#: Words in a run. Runs of two find phrases; in notices, the third word must agree as well.
PHRASE_RUN, NOTICE_RUN = 2, 3
#: Diagonals this close belong together, and the share of a notice's runs that a span needs.
NEAR, LEAST_SHARE = 4, 0.6


def _run_hash(found: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(found, start + k) for k in range(length)])


def _runs(found: Column) -> Column:
    """Place, hash of two words and hash of three at every place of ``found`` but the last."""

    def at(i: Column) -> Column:
        return F.struct(i.alias("at"), _run_hash(found, i, PHRASE_RUN).alias("two"), _run_hash(found, i, NOTICE_RUN).alias("three"))

    return F.when(F.size(found) >= 2, F.transform(F.sequence(F.lit(0), F.size(found) - 2), at))


def template_runs(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """(template, label, phrase, n_runs, place, two, three): every run of every template."""
    rows = [(k, label, text, k < len(phrases)) for k, (label, text) in enumerate([*phrases, *notices])]
    table = spark.createDataFrame(rows, "template int, label string, text string, phrase boolean")
    table = table.withColumn("words", F.split("text", " ")).withColumn("run", F.explode(_runs(F.col("words"))))
    n_runs = F.size("words") - F.when(F.col("phrase"), PHRASE_RUN).otherwise(NOTICE_RUN) + 1
    table = table.select("template", "label", "phrase", n_runs.alias("n_runs"), F.col("run.at").alias("place"), "run.two", "run.three")
    return table.filter("place < n_runs")


def find_licenses(
    docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES
) -> DataFrame:
    """(doc_id, n_words, spans) for each row of ``docs`` (doc_id, text).

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    lower-cased. ``spans`` are label, phrase (whether a phrase or a notice was found), the first
    word's place from 0, and the share of the template's runs. Null and empty texts have no words.
    Repeated rows each get their spans. Phrases need two words and notices three.
    """
    found = words(lower_ascii(F.col("text")), NOT_ALPHANUMERIC)
    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    runs = docs.select("doc_id", "version", F.explode(let(found, _runs)).alias("run")).select("doc_id", "version", "run.*")
    templates = F.broadcast(template_runs(docs.sparkSession, phrases, notices))  # a few hundred rows
    votes = runs.join(templates, "two").filter(F.col("phrase") | (runs["three"] == templates["three"]))
    diagonals = votes.groupBy("doc_id", "version", "template", "label", "phrase", "n_runs", (F.col("at") - F.col("place")).alias("diagonal"))
    # A phrase's runs are distinct places of the text, also where rows repeat.
    diagonals = diagonals.agg(F.collect_set("place").alias("places"))
    whole = diagonals.filter(F.col("phrase") & (F.size("places") == F.col("n_runs")))
    whole = whole.select("doc_id", "version", "label", "phrase", F.col("diagonal").alias("first"), F.lit(1.0).alias("share"))

    parts = diagonals.filter(~F.col("phrase")).withColumn(
        "gap", F.expr("diagonal - lag(diagonal) over (partition by doc_id, version, template order by diagonal)"))
    parts = parts.withColumn("stretch", F.expr(
        f"sum(if(gap > {NEAR}, 1, 0)) over (partition by doc_id, version, template order by diagonal)"))
    merged = parts.groupBy("doc_id", "version", "template", "label", "phrase", "n_runs", "stretch").agg(
        F.min("diagonal").alias("first"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"))
    merged = merged.withColumn("share", F.col("n") / F.col("n_runs")).filter(F.col("share") >= LEAST_SHARE)
    merged = merged.select("doc_id", "version", "label", "phrase", F.greatest("first", F.lit(0)).alias("first"), "share")

    spans = whole.unionByName(merged).groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list(F.struct("first", "label", "phrase", "share"))).alias("spans"))
    sizes = docs.select("doc_id", "version", F.size(found).cast("long").alias("n_words"))
    none = F.expr("cast(array() as array<struct<first: int, label: string, phrase: boolean, share: double>>)")
    spans = spans.select(F.col("doc_id").alias("__doc"), F.col("version").alias("__version"), "spans")
    same = F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("version") == F.col("__version"))
    return sizes.join(spans, same, "left").select("doc_id", "n_words", F.coalesce("spans", none).alias("spans"))
