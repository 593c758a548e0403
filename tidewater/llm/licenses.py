"""License notices in documents by an exact set-similarity join with notice templates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, saved

#: Most rows (three numbers each) that are sent to every executor; larger tables are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: A word is a run of digits, letters a-z and characters outside ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences from notices in common use, with the label that each stands for.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc", "this work is licensed under a creative commons attribution license"),
    ("reserved", "all rights reserved"),
]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), NO_WORD), "")


def _always(value: str):
    return lambda _: F.lit(value)


def matching_blocks(blocks: DataFrame, templates: DataFrame, containment: float = 0.8) -> DataFrame:
    """Every pair of a block and a template of whose words the block has a share of ``containment``.

    ``blocks`` has ``words`` (an array) beside its key columns, ``templates`` has ``template`` and
    ``words``; both are stored tables.  Words are ranked by the number of blocks that have them,
    rare ones first.  A pair that shares enough words must share one among the first words of
    each side in that order, so only those are joined (prefix filter).  Blocks with too few
    words are left out before (length filter), and a pair goes on only if enough words remain
    on both sides behind the shared one (positional filter).  The words of the pairs left are
    then counted.  Words that no template has cannot be shared and are dropped first.
    """
    keys = [c for c in blocks.columns if c != "words"]
    wanted = templates.select(F.explode("words").alias("word")).distinct()
    known = F.array(*(F.lit(r["word"]) for r in wanted.orderBy("word").collect()))
    least = F.greatest(F.lit(1), F.ceil(F.size("words") * F.lit(containment)).cast("int"))
    shortest = templates.agg(F.min(least)).first()[0] or 1
    rows = saved(
        blocks.select(*keys, F.array_intersect("words", known).alias("words")).where(F.size("words") >= shortest), "blocks")
    frequency = {r["word"]: r["n"] for r in rows.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    ranked = sorted((r["word"] for r in wanted.collect()), key=lambda w: (frequency.get(w, 0), w))
    order = F.array(*map(F.lit, ranked))

    def by_rank(df: DataFrame) -> DataFrame:
        return df.withColumn("words", F.array_intersect(order, "words"))

    left = by_rank(templates).withColumn("least", least)
    heads = left.select("template", "least", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    heads = heads.where("place <= size - least").withColumnRenamed("place", "template_place")
    right = by_rank(rows).withColumn("rest", F.expr(f"slice(words, 1, size(words) - {shortest} + 1)"))
    tails = right.select(*keys, "words", F.posexplode("rest").alias("place", "word"))
    pairs = tails.join(F.broadcast(heads), "word").where(
        "1 + least(size(words) - place - 1, size - template_place - 1) >= least")
    pairs = pairs.select(*keys, "words", "template").distinct()
    full = F.broadcast(left.select("template", "least", F.col("words").alias("pattern")))
    checked = pairs.join(full, "template").withColumn("shared", F.size(F.array_intersect("words", "pattern")))
    return checked.where("shared >= least").select(*keys, "template", (F.col("shared") / F.size("pattern")).alias("containment"))


def notice_shares(documents: DataFrame, templates: DataFrame, containment: float) -> DataFrame:
    """The templates found in rows of (doc_id, text), with the largest share of their words in one place.

    A place is a line, or a run of words over any line breaks that is at most a quarter and one
    word longer than the template.  No place has more of a template than its whole text, so only
    texts that the join pairs with a template are searched.
    """
    key = ["doc_id", "text_hash"]
    hashed = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    whole = hashed.select(*key, F.array_distinct(_words(F.col("text"))).alias("words"))
    pairs = saved(matching_blocks(whole, templates.select("template", "words"), containment).select(*key, "template").distinct(), "notices")
    few = F.broadcast(pairs) if pairs.count() <= BROADCAST_ROWS else pairs
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("d.text_hash") == F.col("p.text_hash"))
    found = hashed.alias("d").join(few.alias("p"), same).select("d.*", "p.template")
    found = found.join(F.broadcast(templates.withColumnRenamed("words", "pattern")), "template")

    lines = F.transform(F.split("text", "\n"), lambda line: F.size(F.array_intersect(_words(line), "pattern")))

    def in_run(words: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.array_contains("pattern", F.get(words, i)))
        return F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect(F.slice(words, i + 1, F.col("longest")), F.col("pattern")))))

    # An array of one, so that a text is split once and not for each of its words.
    runs = F.transform(F.array(_words(F.col("text"))), in_run)
    shared = found.select(*key, "template", F.size("pattern").alias("size"), F.greatest(F.array_max(lines), F.get(runs, F.lit(0))).alias("shared"))
    return shared.where(F.col("shared") >= F.ceil(F.col("size") * F.lit(containment))).select(
        *key, "template", (F.col("shared") / F.col("size")).alias("containment"))


def find_licenses(documents: DataFrame, containment: float = 0.8) -> DataFrame:
    """License labels of every row of (doc_id, text).

    ``n_base`` counts the places where a phrase of ``PHRASES`` stands, ``first_word`` and
    ``last_word`` are the first and last of them in words from 0 (null without any) and
    ``base_labels`` their labels.  ``labels`` adds those of the templates of which some line, or
    a run of words over line breaks, has a share of ``containment`` of the words; ``score`` is the largest such share, 1 where a
    phrase stands.  Labels are distinct, sorted and joined by commas.  Null and empty texts
    have no words and no labels; repeated rows stay.
    """
    key = ["doc_id", "text_hash"]
    places = []
    for phrase, label in PHRASES.items():
        parts = phrase.split(" ")
        same = " and ".join(f"words[i + {n}] = '{w}'" for n, w in enumerate(parts))
        starts = F.expr(f"filter(sequence(0, greatest(size(words) - {len(parts)}, 0)), i -> size(words) >= {len(parts)} and {same})")
        places.append(F.arrays_zip(starts.alias("at"), F.transform(starts, _always(label)).alias("label")))
    worded = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.coalesce("text", F.lit(""))).alias("words"))
    # Every phrase ends with this word, so other texts need no search.
    found = F.when(F.array_contains("words", "license"), F.concat(*places))
    based = saved(worded.select(*key, F.size("words").cast("long").alias("n_words"), found.alias("found")), "phrases")

    notices = [
        F.struct(F.lit(n).alias("template"), F.array_distinct(F.split(F.lit(words), " ")).alias("words"), F.lit(len(words.split()) * 5 // 4 + 1).alias("longest"))
        for n, (_, words) in enumerate(TEMPLATES)]
    templates = documents.sparkSession.range(1).select(F.inline(F.array(*notices)))
    label = F.element_at(F.array(*(F.lit(name) for name, _ in TEMPLATES)), F.col("template") + 1)
    matched = notice_shares(documents, templates, containment).groupBy(*key).agg(
        F.collect_set(label).alias("more"), F.max("containment").alias("containment")).alias("m")

    same = F.col("b.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("b.text_hash") == F.col("m.text_hash"))
    base = F.coalesce(F.array_distinct("found.label"), F.array().cast("array<string>"))
    more = F.coalesce("more", F.array().cast("array<string>"))
    n_base = F.coalesce(F.size("found"), F.lit(0))
    return based.alias("b").join(matched, same, "left").select(
        "b.doc_id", "n_words", F.greatest(n_base, F.lit(0)).cast("long").alias("n_base"),
        F.array_min("found.at").cast("long").alias("first_word"), F.array_max("found.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return find_licenses(read_table(spark, sf_dir, "documents"))
