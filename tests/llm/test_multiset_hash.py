"""Fingerprints of documents made from their paragraphs. All texts are made up."""

from __future__ import annotations

import hashlib
import random

from tablework.llm import multiset_hash
from tablework.llm.multiset_hash import changed, combined, compare_texts, fingerprint, likeness, likeness_of, text_sum


def _text(seed, lines):
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices("abcdeé中", k=rng.randint(2, 8))) for _ in range(8)) for _ in range(lines))


def test_order_does_not_matter_but_numbers_do():
    assert text_sum("a\nb\n\nc") == text_sum("c\n\nb\na")
    assert len({text_sum(t) for t in ("a\nb", "a\nb\nb", "ab", "a b", "", "\n", "a\nB")}) == 7
    assert text_sum(None) == text_sum("")


def test_changes_equal_a_new_fingerprint():
    text, more = _text(1, 30), _text(2, 5)
    assert combined(text_sum(text), text_sum(more)) == text_sum(text + "\n" + more)
    assert combined(text_sum(text + "\n" + more), text_sum(more), -1) == text_sum(text)


def test_likeness_follows_the_shared_text():
    text, other = _text(3, 40).split("\n"), _text(4, 40).split("\n")
    for share in (0, 10, 20, 30, 40):
        found = likeness_of(text_sum("\n".join(text)), text_sum("\n".join(text[:share] + other[share:])))
        assert abs(found - share / 40) < 0.15
    assert likeness_of(text_sum(""), text_sum("\n")) == 1 and likeness_of(text_sum(""), text_sum("x")) == 0


def test_long_texts_in_slices(monkeypatch):
    text = _text(5, 50)
    whole = text_sum(text)
    monkeypatch.setattr(multiset_hash, "SLICE", 100)
    monkeypatch.setattr(multiset_hash, "PARAGRAPHS", 3)
    assert text_sum(text) == whole


def test_columns(spark):
    rows = spark.createDataFrame([(1, "a\nb", "b\na", "c"), (1, "a\nb", "b\na", "c"), (None, None, "", None)], "id long, text string, b string, c string")
    found = rows.select(fingerprint("text").alias("f"), "b", "c").select(changed("f", "c", "b").alias("g"), "f", "c")
    after = lambda text, deleted, added: combined(combined(text_sum(text), text_sum(added)) if added else text_sum(text), text_sum(deleted), -1)
    assert [r["g"] for r in found.collect()] == [after("a\nb", "b\na", "c"), after("a\nb", "b\na", "c"), after("", "", None)]
    assert [r[0] for r in found.select(likeness("f", "f")).collect()] == [1, 1, 1]
    found = compare_texts(rows, "text", ["b", "c"], carry=["id"])
    digest = lambda t: hashlib.sha256(text_sum(t)).hexdigest()
    assert [tuple(r) for r in found.select("id", "text_fingerprint", "b_likeness").collect()] == [
        (1, digest("a\nb"), 1), (1, digest("a\nb"), 1), (None, digest(""), 1)]
    assert compare_texts(rows.limit(0), "text", ["b"]).count() == 0
