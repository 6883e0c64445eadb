"""The join of documents with licence notices, against a plain search of every block. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from tablework.llm import licenses

ADDED = ["the", "of", "kolo", "mira", "license", "under", "2", "gnu"]


def _changed(seed: int) -> str:
    """One of the notices between other words, with words left out, added and swapped."""
    rng = random.Random(seed)
    words = licenses.notice_words(rng.choice(licenses.NOTICES)[2])
    for _ in range(rng.randint(0, 5)):
        at = rng.randrange(len(words))
        change = rng.randrange(3)
        if change == 0 and len(words) > 1:
            del words[at]
        elif change == 1:
            words.insert(at, rng.choice(ADDED))
        else:
            other = rng.randrange(len(words))
            words[at], words[other] = words[other], words[at]
    around = [rng.choices(ADDED, k=rng.choice([0, 3, 60])) for _ in range(2)]
    return "".join(w + rng.choice([" ", "\n", ", "]) for w in around[0] + words + around[1])


def _plain(text: str, threshold: float) -> dict[str, float]:
    """Every label with the largest share of its notice in any block."""
    words, found = licenses.notice_words(text), {}
    names = [set(name.split()) for _, name, _ in licenses.NOTICES]
    for label, name, notice in licenses.NOTICES:
        wanted, own = licenses.notice_words(notice), set(name.split())
        size = -int(-len(wanted) / threshold // 1)
        for at in range(max(len(words) - size, 0) + 1):
            block = set(words[at:at + size])
            share = len(block & set(wanted)) / len(set(wanted))
            if share >= threshold and own <= block and not any(own and own < n and n <= block for n in names):
                found[label] = max(found.get(label, 0), share)
    return found


@pytest.mark.parametrize("piece", [7, 4096])
def test_blocks_equal_a_plain_search(documents, monkeypatch, piece):
    monkeypatch.setattr(licenses, "PIECE", piece)
    texts = {i: _changed(i) for i in range(300)}
    found = {i: {} for i in texts}
    for r in licenses.notice_blocks(licenses.text_rows(documents(list(texts.items()))), licenses.NOTICES, 0.8).collect():
        found[r["doc_id"]][r["label"]] = r["containment"]
    wanted = {i: _plain(text, 0.8) for i, text in texts.items()}
    assert {i: {k: round(v, 9) for k, v in f.items()} for i, f in found.items()} == \
        {i: {k: round(v, 9) for k, v in f.items()} for i, f in wanted.items()}
    assert sum(map(bool, wanted.values())) > 150


def test_reordered_and_extended_notices(documents):
    texts = {
        "Permission hereby is granted, free of charge, to any person obtaining a copy of this software": "mit-text",
        "Redistribution, copying and use in source and binary forms, with or without modification, are permitted": "bsd",
        "This is free and fully unencumbered software, released into the public domain": "unlicense",
        "Licensed under the Some Other License, Version 2.0": "", "": "", "license " * 9000: ""}
    found = licenses.license_scan(documents(list(enumerate(texts)))).collect()
    assert {list(texts)[r["doc_id"]]: r["labels"] for r in found} == texts


def test_without_notices(documents):
    assert [r["labels"] for r in licenses.license_scan(documents([(1, "CC BY")]), notices=[]).collect()] == ["cc-by"]
