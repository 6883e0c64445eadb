"""Phrases against plain counting. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tablework.llm import collocations
from tablework.llm.collocations import frequent_suffixes

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _expected(docs, least, top):
    counts, words = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            counts.update((lang, tuple(own[i:i + k])) for k in range(1, 6) for i in range(len(own) - k + 1))
    often = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and a >= counts[lang, p[i:j]]}
    found = {}
    for (lang, p), a in often.items():
        if (lang, p) not in inside:
            n = words[lang]
            score, _, l, r = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]])
                                 for k in range(1, len(p)))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r, n))
    return {(lang, i, p.decode(), -a, l, r, n, -score) for lang, rows in found.items()
            for i, (score, a, p, l, r, n) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("hot", [False, True])
def test_phrases_equal_plain_counts(spark, hot, monkeypatch):
    rng = random.Random(5)
    words = ["Uno", "dos", "é", "TRES", "中文", "x-y", "A", "it's", "\x00"]
    docs = [(" ".join(rng.choices(words, [9, 7, 5, 4, 3, 2, 1, 1, 1], k=rng.randint(0, 60))).replace("x-y ", rng.choice(["x-y. ", "x-y\t ", "x-y\n"])),
             rng.choice(["en", "fr", None])) for _ in range(150)]
    docs += [(None, "en"), ("", None), ("  \n.,", "de"), ("uno dos", "de")] + [("One very common passage", "en")] * 40
    if hot:  # so small that nearly every phrase is spread over several tasks, and texts are cut
        monkeypatch.setattr(collocations, "SHARD", 300)
        monkeypatch.setattr(collocations, "SAMPLE", 40)
        monkeypatch.setattr(collocations, "SLICE", 64)
        monkeypatch.setattr(collocations, "PACK", 50)
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "text string, lang string, n long, phrase int").repartition(3)
    found = collocations.collocations(table, least=8, top=60)
    assert {tuple(r) for r in found.collect()} == _expected(docs, 8, 60)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_sorting_gives_up_rare_parts():
    rng = np.random.default_rng(3)
    suffixes = rng.integers(0, 4, (5, 3000)).astype(np.uint64)
    for depth in range(1, 5):
        suffixes[depth][suffixes[depth - 1] == 0] = 0
    counts = Counter(tuple(column[:k]) for column in suffixes.T.tolist() for k in range(2, 6) if all(column[:k]))
    found = {tuple(suffixes[:k, i].tolist()): n for i, k, n in frequent_suffixes(suffixes, 20)}
    assert found == {p: n for p, n in counts.items() if n >= 20}


def test_words_beyond_the_common_ones_are_packed_in_full():
    rng = np.random.default_rng(7)
    suffixes = rng.integers(0, 50, (5, 400)).astype(np.uint64)
    common = np.arange(1, 50, 3, dtype=np.uint64)
    assert (collocations._unpacked(collocations._packed(suffixes, common), common) == suffixes).all()
