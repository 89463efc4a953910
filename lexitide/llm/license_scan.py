"""Find license phrases, and passages that contain most of a license notice.

The second part is an exact set-similarity join. A passage that has a share of a
notice's words must have one of the notice's rarest words, so only blocks with
such a word are compared. Blocks are overlapping runs of words, so line breaks
don't matter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.session import stash, table_path

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, the words in a row that tell the notice from those of other licenses, and the notice as it stands in files and below texts.
NOTICES = [
    ("gpl", "gnu general public", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "gnu general public", "This work is licensed under the GNU General Public License, version 3."),
    ("apache", "apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("apache", "apache", "Licensed under the Apache License, Version 2.0."),
    ("mit", "this software", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "mit", "Released under the MIT License."),
    ("cc-by", "creative commons attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "cc by", "Licensed under CC BY-NC 4.0."),
    ("bsd", "", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
]

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT = 0.8  # share of a notice's distinct words that a passage must have


def spaced_words(text: Column) -> Column:
    """The words in lower case (A-Z only), with one space around and between them; a space if there is none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), SEPARATORS, " ")


def _spaces(spaced: Column) -> Column:
    return F.char_length(spaced) - F.char_length(F.replace(spaced, F.lit(" "), F.lit("")))


def phrase_places(spaced: Column, phrase: str) -> Column:
    """``n, first, last`` of the places where the phrase's words stand, counted in words from 0; null if nowhere."""
    around = F.split(spaced, f"(?<= ){phrase}(?= )", -1)
    last = _spaces(spaced) - _spaces(F.element_at(around, -1)) - len(phrase.split())
    place = F.struct(
        (F.size(around) - 1).cast("long").alias("n"),
        (_spaces(F.element_at(around, 1)) - 1).cast("long").alias("first"),
        last.cast("long").alias("last"),
    )
    return F.when(spaced.contains(f" {phrase} "), place)


def word_blocks(spaced: Column, rare: list[str], span: int) -> Column:
    """Runs of ``2 * span`` words that have a rare one. They start every ``span`` words, so one holds any passage of ``span`` words."""
    block = lambda words, start: F.slice(words, start, 2 * span)
    wanted = F.array(*map(F.lit, rare))

    def blocks(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - span), F.lit(span))
        return F.transform(F.filter(starts, lambda i: F.arrays_overlap(wanted, block(words, i))), lambda i: block(words, i))

    return F.flatten(F.transform(F.array(F.split(spaced, " ")), blocks))  # an array of one, so that the text is split only once


def ordered_notices(
    rows: DataFrame, text: Column, notices: list[tuple[str, str, str]], containment: float
) -> tuple[list[str], list[tuple[str, str, list[str], int]]]:
    """The notices' vocabulary and each notice's label, name and words, rarest in the corpus first, with the length of its passages.

    A passage may be longer than the notice by as much as the notice may be incomplete.

    All occurrences of a word count. The driver gets the vocabulary's counts only,
    which are as few as the notices' words.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame([(i, words) for i, (*_, words) in enumerate(notices)], "i int, words string")
    words = {r["i"]: r["w"].split() for r in table.select("i", spaced_words(F.col("words")).alias("w")).collect()}
    vocabulary = sorted({w for own in words.values() for w in own})
    every = rows.select(F.explode_outer(F.split(spaced_words(text), " ")).alias("w"))
    counts = {r["w"]: r["count"] for r in every.where(F.col("w").isin(vocabulary)).groupBy("w").count().collect()}
    rarity = lambda w: (counts.get(w, 0), w)
    return sorted(vocabulary, key=rarity), [
        (label, name, sorted(set(words[i]), key=rarity), math.ceil(len(words[i]) / containment))
        for i, (label, name, _) in enumerate(notices)
    ]


def prefix_words(words: list[str], containment: float) -> tuple[list[str], int]:
    """The words by which a notice is looked up, and how many of its words a block needs.

    Of ``n`` words, ``k`` needed, a block must have one of any ``n - k + 1``.
    """
    needed = max(1, math.ceil(containment * len(words) - 1e-9))
    return words[: len(words) - needed + 1], needed


def matching_blocks(
    blocks: DataFrame, vocabulary: list[str], notices: list[tuple[str, str, list[str], int]], containment: float
) -> DataFrame:
    """Join ``blocks`` (``_row, block``) with the notices they contain. Returns ``_row, label, score``.

    A block's words out of the notices' vocabulary are put in the same order as
    each notice's: rarest first. A notice is looked up by its rarest words only,
    and a pair is taken at the first word that both have. So what they share lies at
    and behind that word, and a block with too few words there is passed over, short
    blocks among them. Of a block with enough of the notice's words, every passage of the notice's length is compared. It
    must have the notice's name too, for short notices differ in little else.
    """
    prefixes = []
    for label, name, words, span in notices:
        prefix, needed = prefix_words(words, containment)
        prefixes += [(w, label, f" {name} " if name else "", words, needed, span) for w in prefix]
    table = blocks.sparkSession.createDataFrame(
        prefixes, "word string, label string, name string, notice array<string>, needed int, span int"
    )
    known = F.array_intersect(F.array(*map(F.lit, vocabulary)), "block")
    common = F.array_intersect("notice", "words")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("block") - F.col("span") + 1))
    passages = F.transform(starts, lambda i: F.slice("block", i, F.col("span")))
    named = F.filter(passages, lambda words: F.contains(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), F.col("name")))
    most = F.array_max(F.transform(named, lambda words: F.size(F.array_intersect("notice", words))))
    return (
        blocks.select("_row", "block", F.explode(F.array(known)).alias("words"))
        .select("_row", "block", "words", F.posexplode("words").alias("place", "word"))
        .join(F.broadcast(table), "word")  # as many rows as the notices have words, at most
        .where(F.size("words") - F.col("place") >= F.col("needed"))
        .where((F.size(common) >= F.col("needed")) & (F.element_at(common, 1) == F.col("word")))
        .select("_row", "label", "notice", "needed", F.explode(F.array(most)).alias("most"))
        .where("most >= needed")
        .groupBy("_row", "label")
        .agg(F.max(F.col("most") / F.size("notice")).alias("score"))
    )


def scan_licenses(
    rows: DataFrame,
    key: str,
    text: Column,
    notices: list[tuple[str, str, str]] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """License labels of every text.

    Returns ``key, n_words, n_base, first_word, last_word`` (places of the
    phrases), ``base_labels`` (of the phrases), ``labels`` (of notices too) and
    ``score``: 1 with a phrase, else the largest share of a notice found, else 0.
    Notices may be wrapped over lines. Null texts count as empty; repeated rows are scanned one by one.
    """
    vocabulary, ordered = ordered_notices(rows, text, notices, containment)
    rare = sorted({w for _, _, words, _ in ordered for w in prefix_words(words, containment)[0]})
    places = F.array(*(F.struct(F.lit(label).alias("label"), phrase_places(F.col("_w"), p).alias("at")) for p, label in PHRASES.items()))
    span = max(span for *_, span in ordered)
    blocks = F.when(F.col("_w").rlike(f" ({'|'.join(rare)}) "), word_blocks(F.col("_w"), rare, span))
    scanned = stash(
        rows.select(F.monotonically_increasing_id().alias("_row"), F.col(key), text.alias("_text"))
        .select("*", F.explode(F.array(spaced_words(F.col("_text")))).alias("_w"))  # so that it is made only once
        .withColumn("blocks", blocks)
        .withColumn("found", F.filter(places, lambda p: p["at"].isNotNull()))
        .select("_row", key, F.greatest(F.lit(0), _spaces(F.col("_w")) - 1).cast("long").alias("n_words"), "found", "blocks"),
        "license-places",
    )
    blocks = scanned.select("_row", F.explode("blocks").alias("block"))
    matched = (
        matching_blocks(blocks, vocabulary, ordered, containment)
        .groupBy("_row")
        .agg(F.collect_set("label").alias("more"), F.max("score").alias("share"))
    )
    base = F.array_distinct(F.col("found.label"))
    total = F.aggregate("found", F.lit(0).cast("long"), lambda n, p: n + p["at"]["n"])
    return scanned.join(matched, "_row", "left").select(
        key,
        "n_words",
        total.alias("n_base"),
        F.array_min(F.transform("found", lambda p: p["at"]["first"])).alias("first_word"),
        F.array_max(F.transform("found", lambda p: p["at"]["last"])).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of all documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return scan_licenses(docs, "doc_id", F.col("text"))
