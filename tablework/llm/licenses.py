"""Find licence notices in documents: exact phrases, and blocks of text that hold most of a notice's words.

Notices wrap over lines and are quoted with small changes, so documents are joined with the notices by set similarity. A
block is any run of words somewhat longer than the notice, wherever its lines break, and matches when it holds the
threshold's share of the notice's distinct words. The join is exact and compares few blocks:

* All words of the notices are ordered by the number of documents that hold them, rarest first.
* Prefix filter: a notice of n words of which k must be shared is looked up by its n - k + 1 rarest words only.
* Length and positional filters: where such a word stands, the words around it must be enough, and must hold k - 1 of
  those that follow it in the order.

Some notices differ in a licence's name or version only. The name's words must therefore be in the block, and a name that
is part of a longer one found there ("CC BY-NC" in "CC BY-NC-SA") gives way to it. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.common import text_rows

#: What separates words: every ASCII character that is neither a digit nor a letter (texts are lower-cased).
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Label, name and text of common notices, headers and openings of licences. The name has the words that tell the licence
#: from others with a like notice, in any order; it is empty where the text alone does.
NOTICES = [
    ("apache-2.0", "apache 2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "apache 2",
     "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ Terms and conditions for use, reproduction, and distribution"),
    ("bsd", "", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "bsd", "Released under the BSD License"),
    ("bsd", "bsd", "Licensed under the BSD License"),
    *((f"cc-{name.lower().replace(' ', '-')}", f"cc {name.lower()}", f"Licensed under CC {name} 4.0")
      for name in ("BY SA", "BY ND", "BY NC", "BY NC SA", "BY NC ND")),
    *((label, name.lower().replace("-", " "), f"This work is licensed under a Creative Commons {name} 4.0 International License")
      for label, name in (
          ("cc-by", "Attribution"), ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-nd", "Attribution-NoDerivatives"),
          ("cc-by-nc", "Attribution-NonCommercial"), ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
          ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"))),
    ("epl-2.0", "eclipse 2", "Licensed under the Eclipse Public License, Version 2.0"),
    ("epl-2.0", "eclipse 2",
     "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    *((f"{label}-{number}", f"{name.lower()} {number[0]}", text.format(name, number.removesuffix(".0")))
      for label, name, number in (
          ("gpl", "GNU", "2.0"), ("gpl", "GNU", "3.0"), ("agpl", "GNU Affero", "3.0"), ("lgpl", "GNU Lesser", "2.1"),
          ("lgpl", "GNU Lesser", "3.0"))
      for text in (
          "This work is licensed under the {} General Public License, version {}",
          "you can redistribute it and/or modify it under the terms of the {} General Public License as published by the Free "
          "Software Foundation, either version {} of the License, or (at your option) any later version",
          "{} General Public License Version {} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and "
          "distribute verbatim copies of this license document, but changing it is not allowed")),
    ("isc", "", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "mit", "Released under the MIT License"),
    ("mit", "mit", "Licensed under the MIT License"),
    ("mit-text", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "mozilla 2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "", "This is free and unencumbered software released into the public domain"),
]
#: Words of a document that are searched as one row, so that no row grows with the document.
PIECE = 4096


def _lower(text: Column) -> Column:
    """The text with A-Z lower-cased. What ``lower`` does to other letters never yields an ASCII one, except for
    the dotted capital I and the kelvin sign; texts with those take the slower exact way."""
    exact = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.contains(text, F.lit("\u0130")) | F.contains(text, F.lit("\u212a")), exact).otherwise(F.lower(text))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out a single time, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _spaced(text: Column) -> Column:
    """The words of a text with one space before, between and after them; a text without words is one space."""
    return F.regexp_replace(F.concat(F.lit(" "), _lower(text), F.lit(" ")), SEPARATORS, " ")


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Per document: its number of words, the places where a phrase stands, their first and last word, the labels."""
    count = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))

    def scan(spaced: Column) -> Column:
        """The number of words, and for each phrase the word counts before its first place and after its last."""
        around = lambda parts: F.struct(
            (F.size(parts) - 1).alias("places"), (count(F.get(parts, F.lit(0))) - 1).alias("before"),
            (count(F.element_at(parts, -1)) - 1).alias("after"))
        return F.struct((count(spaced) - 1).alias("n"), *(
            F.when(F.contains(spaced, F.lit(f" {p} ")), _once(F.split(spaced, f"(?<= ){p}(?= )", -1), around)).alias(f"p{i}")
            for i, p in enumerate(phrases)))

    rows = docs.select("doc_id", _once(_spaced(F.col("text")), scan).alias("at"))
    found = [(F.col(f"at.p{i}"), len(p.split()), label) for i, (p, label) in enumerate(phrases.items())]
    return rows.select(
        "doc_id", F.col("at.n").cast("long").alias("n_words"),
        reduce(Column.__add__, (F.coalesce(at["places"], F.lit(0)) for at, _, _ in found)).cast("long").alias("n_base"),
        F.array_min(F.array(*(at["before"] for at, _, _ in found))).cast("long").alias("first_word"),
        F.array_max(F.array(*(F.col("at.n") - size - at["after"] for at, size, _ in found))).cast("long").alias("last_word"),
        F.array_compact(F.array(*(F.when(at.isNotNull(), F.lit(label)) for at, _, label in found))).alias("base"))


def notice_words(notice: str) -> list[str]:
    """The words of a notice, split as those of documents are."""
    return [w for w in re.split(SEPARATORS, notice.lower()) if w]


def word_order(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """The words of the notices by the number of documents that hold them, rarest first. Only their counts are collected."""
    known = F.array(*map(F.lit, sorted(vocabulary))).cast("array<string>")
    held = docs.select(F.explode(F.array_intersect(F.split(_spaced(F.col("text")), " "), known)).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _prefixes(notices: Sequence[tuple[str, str, str]], order: list[str], threshold: float) -> Iterator[tuple]:
    """For each notice one row per word by which it is looked up (see ``PREFIXES``)."""
    ranks = {word: rank for rank, word in enumerate(order)}
    names = {frozenset(name.split()) for _, name, _ in notices}
    for label, name, text in notices:
        words, own = notice_words(text), frozenset(name.split())
        notice = sorted(set(words), key=ranks.__getitem__)
        need = max(1, math.ceil(threshold * len(notice) - 1e-9))
        longer = [sorted(other - own) for other in names if own and own < other]
        for place, word in enumerate(notice[:len(notice) - need + 1]):
            yield word, label, notice, notice[place + 1:], sorted(own), longer, math.ceil(len(words) / threshold - 1e-9), need


#: A word of a notice's prefix; the notice's words, and those after this one, in the common order; the words of its name;
#: what longer names have besides; the words in a block; how many distinct ones it must share.
PREFIXES = ("word string, label string, notice array<string>, after array<string>, name array<string>, "
            "longer array<array<string>>, block int, need int")


def notice_blocks(docs: DataFrame, notices: Sequence[tuple[str, str, str]], threshold: float) -> DataFrame:
    """Every (doc_id, label, containment) where a block of the document holds enough of a notice's words, and its name.

    A block has the notice's number of words divided by the threshold; a shorter document is one block.
    """
    order = word_order(docs, {word for _, _, text in notices for word in notice_words(text)})
    prefixes = list(_prefixes(notices, order, threshold))
    rare, reach = sorted({p[0] for p in prefixes}), max((p[6] for p in prefixes), default=1)
    has_all = lambda words, wanted: F.size(F.array_except(wanted, words)) == 0

    def pieces(words: Column) -> Column:
        """The stretches of a document that hold a rare word. They overlap, so each block lies wholly in one, and only a
        whole document may be shorter than a block."""
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - reach, F.lit(0)), F.lit(PIECE))
        cut = F.transform(starts, lambda at: F.slice(words, at + 1, PIECE + reach))
        return F.filter(cut, lambda piece: F.exists(piece, lambda word: word.isin(rare)))

    def places(words: Column) -> Column:
        """Every place of a rare word with the words that can share a block with it; ``at`` are before it."""
        found = F.array_compact(F.transform(words, lambda word, i: F.when(word.isin(rare), i)))
        return F.transform(found, lambda i: F.struct(
            F.get(words, i).alias("word"), F.least(i, F.lit(reach - 1)).alias("at"),
            F.slice(words, F.greatest(i - reach + 1, F.lit(0)) + 1, F.least(i, F.lit(reach - 1)) + reach).alias("around")))

    def containment(near: Column) -> Column:
        """The largest share of the notice in a block that names the licence."""
        blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size(near) - F.col("block"), F.lit(0))),
                             lambda at: F.slice(near, at + 1, F.col("block")))
        named = F.filter(blocks, lambda b: has_all(b, F.col("name")) & ~F.exists("longer", lambda more: has_all(b, more)))
        return F.array_max(F.transform(named, lambda b: F.size(F.array_intersect(b, F.col("notice"))) / F.size("notice")))

    before = F.least("at", F.col("block") - 1)
    return (docs.select("doc_id", F.explode(_once(F.split(F.trim(_spaced(F.col("text"))), " "), pieces)).alias("words"))
            .select("doc_id", F.explode(places(F.col("words"))).alias("place")).select("doc_id", "place.*")
            .join(F.broadcast(docs.sparkSession.createDataFrame(prefixes, PREFIXES)), "word")
            .withColumn("near", F.slice("around", F.col("at") - before + 1, before + F.col("block")))
            .where((F.size("near") >= F.col("need")) & (F.size(F.array_intersect("near", "after")) >= F.col("need") - 1))
            .groupBy("doc_id", "label").agg(F.max(containment(F.col("near"))).alias("containment"))
            .where(F.col("containment") >= threshold - 1e-9))


def license_scan(docs: DataFrame, phrases: dict[str, str] | None = None, notices: Sequence[tuple[str, str, str]] | None = None,
                 threshold: float = 0.8) -> DataFrame:
    """Licence labels of every document (``doc_id``, ``text``).

    ``phrases`` maps text to label; ``notices`` has label, name and text (see ``NOTICES``). Both are short lists. Phrases
    must not overlap themselves. Returns per row: n_words, n_base (places of phrases), first_word and last_word (their
    smallest and largest start, null without one), base_labels, labels (with the notices'), score: 1 where a phrase
    stands, else the largest share of a notice found in one block, else 0.
    A null text counts as empty; repeated ids are scanned row by row and share their notices' labels.
    """
    docs = text_rows(docs)
    base = phrase_places(docs, PHRASES if phrases is None else phrases)
    found = (notice_blocks(docs, NOTICES if notices is None else notices, threshold)
             .groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("containment").alias("share")))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return base.join(found, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
