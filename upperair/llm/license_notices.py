r"""License notices in documents: fixed phrases, and a set-similarity join with whole notices.

Words are runs of digits, letters (upper case counts as lower) and other non-ASCII characters. A notice is
found where a text block holds at least nine tenths of its distinct words, in any order.
Blocks are a text's lines and its sentences, as a notice may fill a line or be wrapped.

The join is exact. The notices' words are ordered by how many documents hold them, rarest
first. A block that reaches a notice must hold one of the notice's first words in that
order (its prefix), must hold enough of the notices' words at all, and must have
enough of them left from the first shared word on. Only what passes is compared in full.
Everything is built from Spark's own functions, row by row: only the words' document
counts, one for each word of the notices, are gathered, and no text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upperair.llm.quality_rules import let
from upperair.llm.tables import read_corpus

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Usual wordings of license notices, each with its label.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by", "Licensed under a Creative Commons Attribution International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files, to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
MIN_PERCENT = 90
# The two characters outside ASCII whose lower case lies in it, and one that stays as it is in their place.
KELVIN, DOTTED_I, OTHER = "\u212a", "\u0130", "\u0138"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_ENDS = r"[.!?][ \t\r\n]+|\n[ \t\r]*\n"


def spaced_words(text: Column) -> Column:
    """The text's words with one space before, between and behind them."""
    for letter in (KELVIN, DOTTED_I):
        text = F.replace(text, F.lit(letter), F.lit(OTHER))
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), NOT_WORD, " ")


def word_set(text: str) -> set[str]:
    """Distinct words of a notice, by the same rule as :func:`spaced_words`."""
    return set(re.sub(NOT_WORD, " ", text.replace(KELVIN, OTHER).replace(DOTTED_I, OTHER).lower()).split(" ")) - {""}


def _spaces(text: Column) -> Column:
    return F.size(F.split(text, " ")) - 1


def _phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """How often the phrases occur, where first and last, and the labels of those that do."""
    starts = " (?=(?:" + "|".join(map(re.escape, phrases)) + ") )"
    labels = [F.when(F.contains(words, F.lit(f" {p} ")), F.lit(label)) for p, label in phrases.items()]
    n_words = _spaces(words) - 1
    # Splitting at the blank before each phrase leaves as many blanks in a piece as it has words.
    cut_there = F.when(F.array_size(F.array_compact(F.array(*labels))) > 0, F.split(words, starts)).otherwise(F.array(words))
    return let(cut_there, lambda cut: F.struct(
        n_words.cast("long").alias("n_words"),
        (F.size(cut) - 1).cast("long").alias("n_base"),
        F.when(F.size(cut) > 1, _spaces(cut[0])).cast("long").alias("first_word"),
        F.when(F.size(cut) > 1, n_words - _spaces(F.element_at(cut, -1))).cast("long").alias("last_word"),
        F.array_compact(F.array(*labels)).alias("labels"),
    ))


def rarest_first(docs: DataFrame, words: set[str]) -> list[str]:
    """``words`` in order of how many documents hold them; one row a word reaches the driver."""
    wanted = F.array(*[F.lit(w) for w in sorted(words)])
    held = docs.select(F.explode(F.array_intersect(F.split(spaced_words(F.col("text")), " "), wanted)).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def _notices_found(text: Column, words: Column, notices: Sequence[tuple[str, str]], order: list[str]) -> Column:
    """``(label, share)`` of the notices that some block of the text holds."""
    rank = {w: i for i, w in enumerate(order, 1)}
    sets = [(label, sorted(rank[w] for w in word_set(notice))) for label, notice in notices]
    need = [ceil(len(ranks) * MIN_PERCENT / 100) for _, ranks in sets]
    prefix = {order[r - 1] for (_, ranks), n in zip(sets, need) for r in ranks[: len(ranks) - n + 1]}
    candidate = F.arrays_overlap(F.split(words, " "), F.array(*map(F.lit, sorted(prefix))))
    table = F.array(*[
        F.struct(F.lit(label).alias("label"), F.array(*map(F.lit, ranks)).alias("ranks"), F.lit(n).alias("need"))
        for (label, ranks), n in zip(sets, need)
    ])
    known = F.array(*map(F.lit, order))

    def ranked(block: Column) -> Column:
        """Ranks of the notices' words in the block, rarest first."""
        held = F.array_intersect(F.split(block, " "), known)
        return F.array_sort(F.transform(held, lambda w: F.array_position(known, w).cast("int")))

    def share(notice: Column, block: Column) -> Column:
        """Which part of the notice the block holds; 0 below the threshold."""
        size, enough = F.size(notice["ranks"]), notice["need"]
        start = F.slice(notice["ranks"], 1, size - enough + 1)
        first = F.array_min(F.array_intersect(start, block))
        left = F.least(size - F.array_position(notice["ranks"], first), F.size(block) - F.array_position(block, first)) + 1
        both = F.size(F.array_intersect(notice["ranks"], block))
        near = (F.size(block) >= enough) & F.arrays_overlap(start, block)
        return F.when(near, F.when(left >= enough, F.when(both >= enough, both / size))).otherwise(F.lit(None))

    parts = F.concat(F.split(text, "\n"), F.split(text, BLOCK_ENDS))
    blocks = F.transform(parts, lambda part: ranked(spaced_words(part)))
    found = let(F.array_distinct(blocks), lambda all_blocks: F.filter(
        F.transform(table, lambda notice: F.struct(
            notice["label"].alias("label"),
            F.array_max(F.transform(all_blocks, lambda block: share(notice, block))).alias("share"),
        )),
        lambda hit: hit["share"].isNotNull(),
    ))
    none = F.array().cast("array<struct<label:string,share:double>>")
    return F.when(candidate, found).otherwise(none)


def find_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """License phrases and notices of each document.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``phrases`` maps lower-case
    phrases to labels and ``notices`` lists labels with wordings. Returns for every row
    ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands), ``first_word`` and
    ``last_word`` (where the first and last of them start, in words from 0, or null),
    ``base_labels`` (of the phrases), ``labels`` (of phrases and notices), both sorted and
    joined by commas, and ``score``: 1 if a phrase occurs, else the largest part of a notice
    found, else 0. A null or empty text has no words and no labels. Repeated rows are each judged.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = rarest_first(docs, {w for _, notice in notices for w in word_set(notice)})
    found = docs.select("doc_id", "text", spaced_words(F.col("text")).alias("words")).select(
        "doc_id",
        _phrase_places(F.col("words"), phrases).alias("base"),
        _notices_found(F.col("text"), F.col("words"), notices, order).alias("more"),
    )
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "base.n_words", "base.n_base", "base.first_word", "base.last_word",
        joined(F.col("base.labels")).alias("base_labels"),
        joined(F.concat("base.labels", "more.label")).alias("labels"),
        F.when(F.col("base.n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("more.share"), F.lit(0.0))).alias("score"),
    )


def license_notices_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of the whole ``documents`` table."""
    return find_notices(read_corpus(spark, folder, "documents"))
