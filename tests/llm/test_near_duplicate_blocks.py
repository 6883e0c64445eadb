"""Near duplicates where every group is large: many nodes around a hub, compared in several blocks. All texts are made up."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tablework.llm import jaccard
from tablework.llm.jaccard import shingles


def _groups(texts, size=5, percent=80):
    sets = {i: set(shingles(t, size).tolist()) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_large_hubs_in_blocks_equal_brute_force(documents, monkeypatch, seed):
    for name, value in {"FEW": 3, "MANY": 8, "MEMBERS": 5, "BLOCK": 400, "NEEDED_BITS": 8}.items():
        monkeypatch.setattr(jaccard, name, value)
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choices(words, k=60) for _ in range(3)]
    texts = []
    for i in range(150):  # near copies that drift apart from their base, so that groups hang together by chains only
        own = list(base[i % 3])
        for _ in range(rng.randint(0, 4)):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append((i, " ".join(own[:rng.randint(48, 60)])))
    found = {r["doc_id"]: r["component_id"] for r in jaccard.near_duplicates(documents(texts)).collect()}
    assert found == _groups(texts)


def _feeds_python_from_python(plan, inside=False):
    """Whether one task of the plan would run a Python step on the rows of another, with a process for each."""
    name = plan.nodeName()
    if inside and name == "MapInArrow":
        return True
    inside = name == "MapInArrow" or inside and name in ("Project", "Filter")
    return any(_feeds_python_from_python(plan.children().apply(i), inside) for i in range(plan.children().size()))


def test_shared_shingles_need_one_python_process_a_task(spark, documents):
    docs = jaccard.text_rows(documents([(i, f"a b c d e f g {i % 3}") for i in range(12)])).withColumn("text_hash", F.xxhash64("text"))
    frequent = jaccard._frequent_shingles(docs, 5)
    stars = jaccard._stars(jaccard.written(jaccard._nodes(docs, 5, 80, frequent), "jaccard"), frequent, 2)
    assert not _feeds_python_from_python(stars._jdf.queryExecution().sparkPlan())


def test_frequent_shingles_are_counted_over_many_slices(documents, monkeypatch):
    monkeypatch.setattr(jaccard, "SLICE", 2)
    docs = documents([(i, "a b c d e") for i in range(8)]).coalesce(1)
    keys, counts = jaccard._frequent_shingles(docs, 5).value
    assert (keys.tolist(), counts.tolist()) == (shingles("a b c d e", 5).tolist(), [8])
