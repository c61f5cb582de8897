"""License texts in documents, by an exact set-similarity join of text blocks with templates.

A block matches a template if it has at least ``THRESHOLD`` of the template's
words. Words are ordered by how many documents have them, rarest first; a block
that matches must share one of the template's first few words in that order
(prefix filter), have enough words (length filter), and enough words must remain
after the shared one on both sides (positional filter). Only what passes is
compared in full, and nothing that matches is missed.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.tables import with_small, written

THRESHOLD = 0.8

#: Sentences by which licenses are granted or named, as label and text. Word order doesn't count, so each needs
#: several telling words; "all rights reserved" stands in free licenses too.
TEMPLATES = (
    ("apache", "licensed under the apache license version 2.0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "you can redistribute it under the terms of the gnu lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("cc-by", "licensed under cc by 4.0"),
    ("cc-by-sa", "licensed under cc by sa 4.0"),
    ("cc-by-nc", "licensed under cc by nc 4.0"),
    ("cc0", "dedicated to the public domain under cc0 1.0"),
    ("proprietary", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "this software is the confidential and proprietary information of"),
)
#: Phrases that name a license wherever their words stand together.
PHRASES = (("mit", ("mit", "license")), ("apache", ("apache", "license")), ("gpl", ("general", "public", "license")))

#: What separates words: ASCII characters other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text):
    """Lower-case words of a text column, in order."""
    return F.array_remove(F.split(F.lower(text), GAP), "")


def word_order(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """The vocabulary by number of documents that have a word, rarest first, then longest first."""
    present = F.array_intersect(F.split(F.lower("text"), GAP), F.lit(vocabulary))
    found = docs.select(F.explode(present).alias("word")).groupBy("word").count().collect()
    counts = {r["word"]: r["count"] for r in found}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), -len(w), w))


def matching_templates(docs: DataFrame, templates: tuple = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Per document with a matching block: ``method_labels`` and the highest ``containment``.

    A block is a sentence, which may run over several lines, or what blank lines
    enclose. Every license that a block names counts. ``docs`` has ``row`` and ``text``.
    """
    sets = [(label, {w for w in text.replace(".", " ").split()}) for label, text in templates]
    order = word_order(docs, sorted(set().union(*(s for _, s in sets))))
    rank = {w: i for i, w in enumerate(order)}
    rows = []
    for label, tokens in sets:
        ranked = sorted(tokens, key=rank.get)
        need = ceil(threshold * len(ranked) - 1e-9)
        # One row for each word of the prefix: a block with none of them has fewer than ``need`` of the words.
        rows += [(label, [rank[w] for w in ranked], need, rank[w], i) for i, w in enumerate(ranked[: len(ranked) - need + 1])]
    prefixes = docs.sparkSession.createDataFrame(rows, "label string, template array<int>, need int, word int, place int")
    first_words = sorted({order[r[3]] for r in rows})

    # A document without any prefix word is passed over before it is split.
    def has_any(text):
        return reduce(or_, (text.contains(w) for w in first_words))

    likely = docs.where(F.exists(F.array(F.lower("text")), has_any))
    blocks = likely.select("row", F.posexplode(F.split("text", r"\n\s*\n|(?<=[.!?])\s+")).alias("nth", "block"))
    blocks = blocks.select("row", "nth", F.array_distinct(words(F.col("block"))).alias("words"))
    numbers = F.lit(order)
    known = F.array_intersect("words", numbers)
    blocks = blocks.select("row", "nth", F.size("words").alias("n"), F.array_sort(F.transform(known, lambda w: F.array_position(numbers, w).cast("int") - 1)).alias("known"))
    own = blocks.select("*", F.posexplode("known").alias("at", "word"))
    joined = own.join(F.broadcast(prefixes), "word")  # as many rows as the templates have prefix words
    left = 1 + F.least(F.size("known") - F.col("at") - 1, F.size("template") - F.col("place") - 1)
    joined = joined.where((F.col("n") >= F.col("need")) & (left + F.least("at", "place") >= F.col("need")))
    shared = F.size(F.array_intersect("known", "template"))
    found = joined.withColumn("shared", shared).where("shared >= need")
    found = found.withColumn("containment", F.col("shared") / F.size("template"))
    match = F.struct("label", F.array_intersect("known", "template").alias("own"), "containment")
    found = found.groupBy("row", "nth").agg(F.collect_set(match).alias("matches"))

    # Similar licenses share most words; a match gives way to one that explains all its words and more, or the same by a fuller match.
    def explained(m):
        def by(o):
            more = F.size(o["own"]) > F.size(m["own"])
            return (F.size(F.array_except(m["own"], o["own"])) == 0) & (more | (o["containment"] > m["containment"]))
        return F.exists("matches", by)

    best = found.select("row", F.explode(F.filter("matches", lambda m: ~explained(m))).alias("best"))
    return best.groupBy("row").agg(F.collect_set("best.label").alias("method_labels"), F.max("best.containment").alias("containment"))


def _stands(phrase: tuple[str, ...]):
    """Whether the words of a phrase stand at a place of the column ``words``."""
    def at(i):
        hit = F.lit(True)
        for k, word in enumerate(phrase):
            hit &= F.get("words", i + k).eqNullSafe(word)
        return hit
    return at


def scan(docs: DataFrame) -> DataFrame:
    """Licenses named or granted in every document, one row per input row.

    Returns ``doc_id``, ``n_words``; ``n_base`` places of a phrase with
    ``first_word`` and ``last_word`` (null if none) and ``base_labels``; ``labels``
    of phrases and templates; and ``score``, the highest share of a template that
    a block holds, 1 for a phrase and 0 for nothing. Null texts count as empty.
    Rows are told apart by id and text, so repeated rows get equal results.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    matched = written(matching_templates(texts.select("row", "text")), "license-blocks")

    named = F.when(F.lower("text").contains("license"), words(F.col("text")))
    counted = texts.select("doc_id", "row", F.size(F.array_remove(F.split("text", GAP), "")).cast("long").alias("n_words"), named.alias("words"))
    at = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    columns = {}
    for label, phrase in PHRASES:
        columns[label] = F.coalesce(F.filter(at, _stands(phrase)), F.lit([]).cast("array<int>"))
    counted = counted.select("doc_id", "row", "n_words", *(c.alias(label) for label, c in columns.items()))
    places = F.concat(*columns)
    labels = F.array_compact(F.array(*(F.when(F.size(label) > 0, F.lit(label)) for label in columns)))
    counted = counted.select("doc_id", "row", "n_words", places.alias("places"), labels.alias("base"))
    joined = counted.join(with_small(matched, matched.count()), "row", "left")
    both = F.array_union("base", F.coalesce("method_labels", F.lit([]).cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
