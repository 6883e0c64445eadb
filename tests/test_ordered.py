"""Blocked running sums, successors and the stock fold against plain Python loops.

Tiny block sizes make one key span many blocks, with empty blocks between
them, so every block edge is crossed; a hot key holds most of the rows.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablework.functions.ordered import next_seq, running_sum


def _rows(n=400, seed=7):
    rng = random.Random(seed)
    seqs = rng.sample(range(1, 5 * n), n)
    # key 1 is hot; value None checks that a null adds nothing to the sum
    return [(s, 1 if rng.random() < 0.6 else rng.randint(2, 9), rng.choice([None, *range(-3, 10)]))
            for s in seqs]


def _by_key(rows):
    groups = defaultdict(list)
    for seq, key, value in sorted(rows):
        groups[key].append((seq, value))
    return groups


@pytest.mark.parametrize("block_rows", [1, 3, 50, 1 << 20])
def test_running_sum_matches_loop(spark, block_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k long, v long")
    got = {r["seq"]: r["total"] for r in running_sum(df, "k", F.col("v"), "total", block_rows=block_rows).collect()}
    want = {}
    for group in _by_key(rows).values():
        total, seen = 0, False
        for seq, value in group:
            if value is not None:
                total, seen = total + value, True
            want[seq] = total if seen else None
    assert got == want


@pytest.mark.parametrize("block_rows", [1, 3, 50, 1 << 20])
def test_next_seq_matches_loop(spark, block_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k long, v long")
    got = {r["seq"]: r["nxt"] for r in next_seq(df, "k", "nxt", block_rows=block_rows).collect()}
    want = {}
    for group in _by_key(rows).values():
        for (seq, _), following in zip(group, group[1:] + [(None, None)]):
            want[seq] = following[0]
    assert got == want


def _fold(requests, stock):
    remaining, accepted = dict(stock), {}
    for seq, product, quantity in sorted(requests):
        accepted[seq] = quantity <= remaining[product]
        if accepted[seq]:
            remaining[product] -= quantity
    return accepted
