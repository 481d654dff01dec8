"""Licence notices in text, found by an exact set-similarity join.

Known notices are templates: small sets of words. The corpus is cut into
overlapping blocks of words, and a block matches a template when it holds at
least ``CONTAINMENT`` of the template's words. The template words are ordered by
how rarely the corpus uses them. A block that matches must hold one of the first
few in that order (the prefix), so only such blocks are looked at; length and
positional bounds drop most of the rest before sets are compared.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import count_words, read_table, row_key, split_words

#: Label and wording of common licence notices.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Released under the BSD License"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
]
#: Phrases that name a licence by themselves, with their labels.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]
CONTAINMENT = 0.9
#: A block has twice this many words and starts this many after the one before, so every notice of up to as many words lies whole in a block.
STEP = 20


def _array(values: list, kind: str) -> Column:
    return F.array(*map(F.lit, values)).cast(f"array<{kind}>")


def _phrase_starts(words: Column, phrase: list[str]) -> Column:
    """Positions in ``words`` at which ``phrase`` starts."""
    last = F.size(words) - len(phrase)
    return F.when(last >= 0, F.filter(
        F.sequence(F.lit(0), last),
        lambda i: reduce(Column.__and__, [F.get(words, i + k) == word for k, word in enumerate(phrase)]),
    )).otherwise(_array([], "int"))


def template_sets(docs: DataFrame, notices: list[tuple[str, str]], containment: float) -> tuple[list[str], list[dict]]:
    """The words of all notices from rare to common in ``docs``, and the notices as sets of places in that order."""
    spark = docs.sparkSession
    rows = spark.createDataFrame(notices, "label string, notice string").select(
        "label", F.array_distinct(F.filter(split_words(F.col("notice")), lambda w: w != "")).alias("words")
    ).collect()
    known = spark.createDataFrame([(w,) for w in sorted({w for row in rows for w in row.words})], "known string")
    used = docs.select(F.explode(split_words(F.col("text"))).alias("word"))
    counts = dict(map(tuple, used.join(F.broadcast(known), F.col("word") == F.col("known")).groupBy("word").count().collect()))
    order = sorted((row.known for row in known.collect()), key=lambda w: (counts.get(w, 0), w))
    templates = []
    for k, row in enumerate(rows):
        places = sorted(order.index(w) for w in row.words)
        templates.append({"template": k, "label": row.label, "places": places, "need": math.ceil(containment * len(places) - 1e-9)})
    return order, templates


def matching_blocks(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Blocks of text that hold a licence notice: ``doc, start, label, share``.

    ``doc`` is the row's key, ``start`` the block's first word and ``share`` the part of
    the notice's words that it holds. Of several notices in one block the one with
    the most words in common counts, so the closest wording gives the label.
    """
    order, templates = template_sets(docs, notices, containment)
    prefixes = [
        (t["template"], t["label"], t["places"], t["need"], i, place)
        for t in templates
        for i, place in enumerate(t["places"][: len(t["places"]) - t["need"] + 1])
    ]
    telling = _array([order[place] for place in sorted({p[-1] for p in prefixes})], "string")
    prefix_table = docs.sparkSession.createDataFrame(
        prefixes, "template int, label string, places array<int>, need int, i int, place int"
    )
    ranks = F.map_from_arrays(_array(order, "string"), _array(list(range(len(order))), "int"))
    blocks = (
        docs.select(row_key().alias("doc"), split_words(F.col("text")).alias("words"))
        .filter(F.arrays_overlap("words", telling))
        .select("doc", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.lit(STEP))).alias("start"))
        .select("doc", "start", F.slice("words", F.col("start") + 1, F.lit(2 * STEP)).alias("block"))
        .filter(F.arrays_overlap("block", telling))
        .select("doc", "start", F.array_sort(F.transform(F.array_intersect("block", _array(order, "string")), lambda w: ranks[w])).alias("held"))
    )
    shared = F.size(F.array_intersect("held", "places"))
    return (
        blocks.select("doc", "start", "held", F.posexplode("held").alias("j", "at"))
        .join(F.broadcast(prefix_table), F.col("at") == F.col("place"))
        .filter(F.size("held") >= F.col("need"))
        .filter(F.least(F.size("places") - F.col("i"), F.size("held") - F.col("j")) >= F.col("need"))
        .filter(shared >= F.col("need"))
        .groupBy("doc", "start")
        .agg(F.max(F.struct(shared.alias("shared"), (shared / F.size("places")).alias("share"), "label")).alias("best"))
        .select("doc", "start", "best.label", "best.share")
    )


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: list[tuple[str, str]] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """Licences that each document's text names.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places where a
    phrase's words follow each other), ``first_word`` and ``last_word`` (the smallest
    and largest such place, else null), ``base_labels`` (of these phrases),
    ``labels`` (those and the labels of notices found) and ``score``: 1 with a
    phrase, else the largest share of a notice's words in one block, else 0.
    Labels are sorted and joined by commas. Null and empty texts have no words;
    repeated rows get equal results; an empty table gives no rows; other columns
    are not read.
    """
    found = matching_blocks(docs, notices, containment).groupBy("doc").agg(
        F.collect_set("label").alias("notice_labels"), F.max("share").alias("share")
    )
    lists = [phrase.split(" ") for phrase, _ in phrases]
    words = F.col("words")
    all_words = F.filter(words, lambda w: w != "")
    last_words = _array(sorted({p[-1] for p in lists}), "string")
    no_places = _array([], "int")
    starts = F.when(
        F.arrays_overlap(words, last_words), F.array(*[_phrase_starts(F.col("all_words"), p) for p in lists])
    ).otherwise(F.array(*[no_places] * len(lists)))
    base = (
        docs.select("doc_id", row_key().alias("doc"), split_words(F.col("text")).alias("words"))
        .select("doc_id", "doc", "words", count_words(words).alias("n_words"), F.when(F.arrays_overlap(words, last_words), all_words).alias("all_words"))
        .select("doc_id", "doc", "n_words", starts.alias("starts"))
        .select(
            "doc_id", "doc", "n_words", F.flatten("starts").alias("places"),
            F.filter(F.array(*[F.when(F.size(F.col("starts")[k]) > 0, F.lit(label)) for k, (_, label) in enumerate(phrases)]), lambda x: x.isNotNull()).alias("base"),
        )
    )
    labels = F.array_union("base", F.coalesce("notice_labels", _array([], "string")))
    joined = lambda array: F.concat_ws(",", F.array_sort(F.array_distinct(array)))
    return base.join(found, "doc", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(labels).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
