"""The corpus pipeline's stages on rows that repeat or lack an id. All rows are made up."""

from __future__ import annotations

import corpus_pipeline


def test_line_stage_keeps_rows_and_columns(spark, documents):
    docs = documents([(1, "a line that two documents share\nfirst"), (2, "a line that two documents share\nsecond"),
                      (2, "a line that two documents share\nsecond"), (None, "no id"), (None, "no id either"), (3, None),
                      (4, "a line that two documents share")])
    found = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"], r["n_chars"]) for r in found.collect()) == [
        (0, "no id", 5), (0, "no id either", 12), (1, "a line that two documents share\nfirst", 37), (2, "second", 6), (2, "second", 6)]


def test_line_stage_compares_rows_without_an_id(spark, documents):
    docs = documents([(None, "a line that two documents share\nmy own"), (2, "a line that two documents share"),
                      (None, "a line without any id"), (None, "a line without any id")])
    found = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found) == [
        (0, "a line without any id"), (0, "my own"), (2, "a line that two documents share")]


def test_copies_and_passages_go_row_by_row(spark, documents, tmp_path):
    text = lambda name, n=30: " ".join(f"{name}{i}" for i in range(n))
    docs = documents([(5, text("a")), (3, text("a")), (3, text("b")), (None, text("a")), (None, text("c")), (None, text("c")),
                      (7, text("d")), (7, text("d")), (8, None), (None, None)])
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in found.collect()) == [
        (0, ""), (0, text("c")), (3, text("a")), (3, text("b")), (7, text("d")), (8, "")]
    spark.createDataFrame([(1, text("a", 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in found.collect()) == [
        (0, ""), (0, text("c")), (0, text("c")), (3, text("b")), (7, text("d")), (7, text("d")), (8, "")]
