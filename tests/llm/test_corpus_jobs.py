"""Corpus jobs on small tables with nulls, empty and long texts, ties, repeated rows and no rows. All rows are made up."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.functions.components import connected_components
from tablework.llm import decontamination, html_text, jaccard, language, licenses, line_dedup, packing, quality, topk, warc

WORDS = [f"{a}{b}" for a in ("lo", "mi", "ra", "tu", "ke") for b in ("", "n", "s", "ter", "do", "wi", "fa")]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


BASE = _text(1, 60)
ODD = [(1, BASE), (2, BASE), (3, BASE.replace(" ", "\n", 3)), (4, None), (5, ""), (6, " \n\t"), (7, "lo"), (8, "LO"), (8, "LO"),
       (None, BASE), (9, _text(2, 30000)), (10, BASE + " end"), (11, "aé中 \U0001f600 x"), (-4, "All rights\nreserved. CC-BY cc by")]


@pytest.fixture(params=["odd", "empty"])
def rows(request):
    return ODD if request.param == "odd" else []


def test_packing_is_gapless_and_whole(documents, rows):
    found = packing.pack_documents(documents(rows), capacity=64).collect()
    assert len(found) == len({(r["doc_id"], r["piece"]) for r in found}) + bool(rows)  # one row repeats
    places = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == places.get(r["sequence_id"], 0)
        places[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 64 for n in places.values())
    assert {r["doc_id"] for r in found} == {i for i, _ in rows}


def test_plan_places_every_piece_once():
    counts = {int(n): random.Random(int(n)).randint(1, 40) for n in np.random.default_rng(3).integers(1, 101, 60)}
    plan = packing.best_plan(counts, 100)
    seen, filled = {n: set() for n in counts}, {}
    for length, first, count, sequence, per, offset in plan:
        for i in range(count):
            assert first + i not in seen[length]
            seen[length].add(first + i)
            filled.setdefault(sequence + i // per, []).append((offset + i % per * length, length))
    assert all(seen[n] == set(range(counts[n])) for n in counts)
    for pieces in filled.values():
        ends = [0] + [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 100
    assert len(filled) <= -(-sum(n * c for n, c in counts.items()) // 100) * 1.05 + 1


def test_quality_learns_and_scores_every_row(spark, documents, rows):
    train = documents([(i, _text(i, 40) if i % 2 else _text(i, 40).replace(" ", "## ")) for i in range(100, 180)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(100, 180)] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(train, labels)
    docs = documents(rows)
    scores = [r[0] for r in docs.select(quality.scorer(model)("text")).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    held = documents([(1, _text(500, 50)), (2, _text(501, 50).replace(" ", "## "))])
    good, bad = (r[1] for r in held.select("doc_id", quality.scorer(model)("text")).orderBy("doc_id").collect())
    assert good > 0.8 and bad < 0.2
    assert quality.fit_quality(docs.limit(0), labels).sum() == 0


def test_language(spark):
    texts = {"aa": "kolo mira tavo selu ", "bb": "xyr quv zzot pfiq "}
    docs = spark.createDataFrame([(i, " ".join(random.Random(i).choices(texts[lang].split(), k=80)), lang)
                                  for i in range(40) for lang in texts] + [(99, None, "aa"), (98, "x", None)],
                                 "doc_id long, text string, lang string")
    samples = language.language_samples(docs)
    asked = spark.createDataFrame([("mira selu kolo tavo mira",), ("quv xyr pfiq quv",), (None,), ("12 ..",), ("",)], "text string")
    assert [r[0]["lang"] for r in asked.select(language.identifier(samples)("text")).collect()] == ["aa", "bb", "und", "und", "und"]
    assert asked.select(language.identifier({})("text").alias("r")).where("r.lang = 'und'").count() == 5


def test_license_scan(documents, rows):
    docs = documents(rows + [(50, "x. Licensed under the Apache License,\nReleased under the MIT License!")] if rows else rows)
    found = {r["doc_id"]: r for r in licenses.license_scan(docs).collect()}
    assert len(found) == len({i for i, _ in rows}) + bool(rows)
    if rows:
        r = found[-4]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (7, 3, 0, 5, "cc-by,reserved")
        assert found[50]["labels"] == "mit" and found[4]["n_words"] == 0 and found[4]["first_word"] is None


def test_license_notices_wrap_and_are_told_apart(documents):
    texts = {
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
        "Released under the BSD License": "bsd", "Released under the MIT License": "mit", "Licensed under CC BY 4.0": "cc-by",
        "Licensed under the Eclipse Public License, Version 2.0": "epl-2.0", "Licensed under the Apache License 2.0": "apache-2.0",
        "x\n# Licensed under the Apache\n# License, Version 2.0 (the \"License\");\n# you may not use this file": "apache-2.0",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa", "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        " * it under the terms of the GNU Lesser General Public License as published by\n * the Free Software Foundation, either "
        "version 3 of the License, or\n * (at your option) any later version. You can redistribute it and/or modify": "gpl,lgpl-3.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Released under the terms of a treaty": ""}
    found = licenses.license_scan(documents([(i, f"{_text(i, 40)}\n{t}\n{_text(i, 30)}") for i, t in enumerate(texts)])).collect()
    assert {list(texts)[r["doc_id"]]: r["labels"] for r in found} == texts


def test_top_k_with_ties_and_unusable_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [1.0, 0.5]), (3, [-1.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [None, 1.0]), (7, [0.01, -0.01])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = topk.top_k(table, F.col("id") == 0, k=3).collect()
    # 64 * 64 + 32 * 32; then floor(0.64) = 0 and floor(-0.64) = -1
    assert sorted((r["rank"], r["id"], r["score"]) for r in found) == [(1, 1, 5120), (2, 2, 5120), (3, 7, -32)]
    assert topk.top_k(table.limit(0), F.col("id") == 0).count() == 0


def test_top_k_of_repeated_rows(spark):
    rng = np.random.default_rng(6)
    vectors = {i: (rng.integers(-64, 64, 8) / 64).tolist() for i in range(60)}
    other = [-x for x in vectors[0]]
    rows = [*vectors.items(), (0, vectors[0]), (7, vectors[7]), (0, other)]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("id") == 0, k=20).collect()
    best = lambda query: sorted((-round(4096 * np.dot(query, v)), i) for i, v in vectors.items() if i)[:20]
    expected = [(at + 1, i, -minus) for query in (vectors[0], other) for at, (minus, i) in enumerate(best(query))]
    assert sorted((r["rank"], r["id"], r["score"]) for r in found) == sorted(expected)


def test_passages_with_replaced_words(spark, documents):
    item = _text(7, 30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "lo")], "item_id long, text string")
    docs = documents(ODD + [(20, _text(8, 50) + " " + " ".join(changed).upper() + " " + _text(9, 9)), (21, _text(10, 300))])
    found = decontamination.find_passages(docs, items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(20, 1)]
    assert found[0]["first_word"] in (50, 51) and found[0]["n_words"] >= 25
    assert decontamination.find_passages(docs, items.limit(0)).count() == 0


def test_passages_with_every_allowed_set_of_replaced_words(spark, documents):
    """Items of 5 to 23 words; longer passages always hold a shorter one that counts too."""
    docs, expected = [], {}
    for size in range(5, 24):
        allowed = size // 5
        for count in (allowed, allowed + 1) if size <= 12 else (allowed,):  # one more is too many
            for replaced in itertools.combinations(range(size), count):
                words = ["new" if i in replaced else f"w{size}x{i}" for i in range(size)]
                if count == allowed:
                    expected[len(docs)] = (size, 2, size)
                docs.append((len(docs), " ".join(["before", "it", *words, "after", "it"])))
    items = spark.createDataFrame([(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(5, 24)], "item_id long, text string")
    found = decontamination.find_passages(documents(docs), items).collect()
    assert {r["doc_id"]: (r["item_id"], r["first_word"], r["n_words"]) for r in found} == expected


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "x" * 200
    pages = spark.createDataFrame([(3, "http://a.test/ 1", long), (1, None, long), (2, "u", None), (4, "u", "kurz ü"), (5, "u", "kurz ü"),
                                   (None, "u", long), (3, "http://a.test/ 1", long)], "page_id long, url string, html string")
    found = warc.archive_round_trip(pages, f"file://{tmp_path}/w").collect()
    kinds = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"], r["payload_bytes"]) for r in found)
    assert kinds == [(0, "response", None, 203), (1, "response", None, 203), (2, "response", None, 0), (3, "revisit", 1, 203),
                     (3, "revisit", 1, 203), (4, "response", None, 7), (5, "response", None, 7)]
    assert {r["payload_digest"] for r in found if r["payload_bytes"] == 203} == {hashlib.sha256(long.encode()).hexdigest()}
    assert warc.archive_round_trip(pages.limit(0), f"file://{tmp_path}/e").count() == 0


@pytest.mark.parametrize("page, text", [
    (None, ""), ("plain &lt;b>", "plain <b>"), ("<p>a<p>b<br>c", "a\n\nb\nc"), ("<ol><li>a<li>b<ul><li>c</ul></ol>d", "1. a\n2. b\n   - c\n\nd"),
    ("<table><tr><th>Name<th>N<tr><td>long name<td>1</table>", "Name      | N\nlong name | 1"),
    ("a<div hidden>no</div><script>if (a<b) x('</p>')</script><p style='display: none'>no</p>b", "ab"),
    ("<pre>\n x\n  y</pre>", " x\n  y"), ("<div>" * 3000 + "deep", "deep")])
def test_visible_text(page, text):
    assert html_text.render(page) == text


@pytest.mark.parametrize("page, text", [
    ('<a href="x"">one</a> two <b class="y">three</b>', "one two three"), ("<a title=don't>one</a> it's two", "one it's two"),
    ('<p title="the hidden garden">a', "a"), ('<p class="row hidden lg:flex">a', "a"), ('a<b aria-hidden="true">b</b>', "ab"),
    ('<p data-note="display:none">a', "a"), ('a<b title="x > y">b</b>', "ab"), ("a<b title = 'x > y'>b</b>", "ab"),
    ("a<b HIDDEN>no</b><b hidden=''>no</b><b class=x hidden>no</b>b", "ab"), ('a<b style="color:red; Display : None">no</b>b', "ab"),
    ("<ol data-start=7 start='3'><li>a</ol>", "3. a"), ("a<b x=\"open>b", "a"), ('<a href=/x?q="y>a</a> "b', 'a "b'), ("a<br/>b<a href=/x/>c</a>", "a\nbc")])
def test_attributes_of_malformed_pages(page, text):
    """The pages are malformed on purpose."""
    assert html_text.render(page) == text


def test_repeated_lines(documents, rows):
    shared = "a line that many documents share"
    docs = documents(rows + [(30, f"{shared}\nown"), (31, f"x\n  {shared.upper()}\t\n{shared}"), (32, "short\nshort")] if rows else rows)
    found = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in line_dedup.dedup_lines(docs).collect()}
    assert len(found) == (len({i for i, _ in rows}) + 3 if rows else 0)
    if rows:
        assert found[30] == (2, 0, f"{shared}\nown") and found[31] == (3, 2, "x") and found[32][1] == 0
        assert found[2] == (1, 1, "") and found[None][1] == 0 and found[4] == (1, 0, "")


def test_repeated_lines_carry_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a shared line\nown", "x", 1), (2, "A shared line", None, 2), (2, "A shared line", "y", 3),
                                  (None, "a shared line", "z", 4)], "doc_id long, text string, row string, chunk int")
    found = line_dedup.dedup_lines(docs, carry=["row", "chunk"]).select("doc_id", "text", "row.row", "row.chunk").collect()
    assert sorted(map(tuple, found), key=lambda r: r[3]) == [
        (1, "a shared line\nown", "x", 1), (2, "", None, 2), (2, "", "y", 3), (None, "a shared line", "z", 4)]


def test_likely_pairs_hold_every_similar_pair():
    rng = np.random.default_rng(3)
    whole = np.unique(rng.integers(1 << 63, size=400, dtype=np.uint64))
    sets = [np.sort(rng.permutation(whole)[:n]) for n in (60, 130, 330, 350, 370, 400)] + [whole[:n] for n in (50, 60, 128, 150)]
    for percent in (30, 80):
        left, right = jaccard._likely(np.array([len(s) for s in sets]), [jaccard._outline(s) for s in sets], percent)
        likely = {frozenset(p) for p in zip(left.tolist(), right.tolist())}
        for i, j in itertools.combinations(range(len(sets)), 2):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                assert frozenset((i, j)) in likely


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(5).integers(-2**63, 2**63 - 1, 5000))
    assert sorted(line_dedup.PerfectHash(keys).slots(keys)) == list(range(len(keys)))


def test_near_duplicates(documents, rows):
    found = jaccard.near_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    groups = {r["doc_id"]: r["component_id"] for r in found}
    if rows:
        assert [groups[i] for i in (1, 2, 3, 10)] == [1] * 4 and groups[7] == groups[8] == 7
        assert all(groups[i] == i for i in (4, 5, 6, 9, 11, -4)) and groups[None] is None


def test_large_group_of_near_copies(documents):
    """Variants with 1 to 12 replaced words: some link only through others, all pairs are checked against brute force."""
    pick, texts = random.Random(4), []
    for i in range(60):
        words = BASE.split()
        for at in pick.sample(range(60), 1 + i % 4):
            words[at] = f"new{i}x{at}"
        texts.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(56)} for i, t in texts}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = jaccard.near_duplicates(documents(texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == root


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (40, 40), (60, 60)], "a long, b long")
    assert {r["node"]: r["root"] for r in connected_components(links).collect()} == {**{i: 0 for i in range(21)}, 40: 40, 50: 40}
