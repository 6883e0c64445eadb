"""The tree of shared beginnings against one built node by node. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tablework.llm import prefix_trie


def _expected(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(list), {}, {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found = set()
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(own) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        found.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node],
                   saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("block", [1, 3, 4])
def test_tree_equals_one_built_node_by_node(spark, block, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    monkeypatch.setattr(prefix_trie, "IDS", 7)
    rng = random.Random(block)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a", "bé", "a long answer"]))
    conversations = {i: [turn() for _ in range(rng.randint(0, 5))] for i in range(-3, 60)}
    conversations |= {i: [("user", "hello"), ("assistant", "hi"), ("user", "go on")] * 3 for i in range(100, 140)}  # a large group of copies
    conversations[200] = conversations[100] + [("user", "")] * 40
    rows = [(c, 10 * k if k else None, role or None, text or None, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "x", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _expected(conversations)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
