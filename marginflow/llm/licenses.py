"""License scan: find license phrases and near-complete license notices by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined to the same pairs of the
license templates. A hit at text word ``p`` and template word ``q`` votes for the diagonal
``p - q``, the place where the template would start. A template whose pairs all vote for one
diagonal stands there word for word. Words added or left out move later votes to a nearby
diagonal, so neighbouring diagonals are merged and the merged span is verified by how much
of the template it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marginflow.llm.text import ascii_lower, bind, split_words

# Characters that separate words: all of ASCII but digits and a-z (texts are lower-cased).
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

# Phrases that name a license, found word for word.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# Opening words of common license notices, found even if some words differ.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)

# Pairs made of these words only are everywhere; notices are not matched by them.
FUNCTION_WORDS = frozenset("a and any are as for in is it may not of or that the this to under use with you".split())


def template_pairs(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per matched word pair of each template, with its position, text and hash."""
    rows = []
    templates = [(True, *x) for x in phrases] + [(False, *x) for x in notices]
    for number, (exact, label, text) in enumerate(templates):
        words = text.split()
        if not 2 <= len(words) <= 64:
            raise ValueError(f"a license template needs 2 to 64 words: {text!r}")
        pairs = [(q, f"{a} {b}") for q, (a, b) in enumerate(zip(words, words[1:])) if exact or not {a, b} <= FUNCTION_WORDS]
        rows += [(label, number, exact, len(pairs), q, pair) for q, pair in pairs]
    schema = "label string, template int, exact boolean, n_pairs int, q int, phrase string"
    return spark.createDataFrame(rows, schema).withColumn("hash", F.xxhash64("phrase"))


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases=PHRASES,
    notices=NOTICES,
    slack: int = 3,
    min_cover: float = 0.7,
) -> DataFrame:
    """One row per value of ``doc_id`` with its word count and the license spans found.

    Returns ``doc_id``, ``n_words`` and ``spans``, an array ordered by place of ``(first, last,
    label, exact, cover)``: first and last matched word (from 0), whether a phrase stands there
    word for word, and the share of the template's pairs found. Diagonals at most ``slack`` words
    apart are merged; a merged notice counts from ``min_cover`` on.

    NULL and empty texts have no words and no spans. Rows that repeat a ``doc_id`` and its text
    count once. Other columns of ``docs`` are not read.
    """

    def pairs(w: Column) -> Column:
        rolling = F.transform(w, lambda first, i: F.concat_ws(" ", first, F.get(w, i + 1)))
        # A closing NULL at the position n_words keeps a row for texts without any hit.
        return F.concat(rolling, F.array(F.lit(None).cast("string")))

    rolled = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.posexplode(bind(split_words(ascii_lower(F.col(text)), SEPARATORS), pairs)).alias("p", "pair"),
    )
    # The templates are a small constant table. The hash finds the pair, the text confirms it.
    templates = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))
    same = (F.xxhash64("pair") == F.col("hash")) & (F.col("pair") == F.col("phrase"))
    hits = rolled.join(templates, same, "left").where(F.col("phrase").isNotNull() | F.col("pair").isNull())

    # Everything below groups within a document, so one shuffle of the hits serves all steps.
    votes = (
        hits.repartition("doc_id")
        .groupBy("doc_id", "template", "label", "exact", "n_pairs", (F.col("p") - F.col("q")).alias("start"))
        .agg(
            F.bit_or(F.expr("shiftleft(1L, q)")).alias("found"),
            F.min("p").alias("first"),
            F.max("p").alias("last"),
        )
    )
    along = Window.partitionBy("doc_id", "template").orderBy("start")
    apart = (F.col("start") - F.lag("start").over(along) > slack) | F.col("exact")
    merged = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("doc_id", "template", "label", "exact", "n_pairs", "span")
        .agg(F.bit_or("found").alias("found"), F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("cover", F.bit_count("found") / F.col("n_pairs"))
    )
    verified = F.when(F.col("exact"), F.col("cover") == 1).otherwise(F.col("cover") >= min_cover)
    span = F.struct("first", (F.col("last") + 1).alias("last"), "label", "exact", "cover")
    return merged.groupBy("doc_id").agg(
        F.max(F.when(F.col("template").isNull(), F.col("last"))).cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(verified, span))).alias("spans"),
    )
