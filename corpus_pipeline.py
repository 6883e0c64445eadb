"""Prepare a training corpus: from raw documents to packed sequences, stage by stage.

Every stage takes the documents that the stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.llm import decontamination, jaccard, line_dedup, packing, quality
from tablework.llm.common import table, written


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose quality score is below 0.3."""
    score = quality.scorer(quality.fit_quality(docs, table(spark, root, "labels")))
    return docs.where(score("text") >= 0.3)


def _with_ids(rows: DataFrame) -> DataFrame:
    """``rows`` with numbers above all others in place of missing ids."""
    missing = written(rows.where("doc_id IS NULL").withColumn("n", F.monotonically_increasing_id()), "ids")
    missing = missing.withColumns({"part": F.shiftright("n", 33), "n": F.col("n").bitwiseAND((1 << 33) - 1)})
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = missing.groupBy("part").agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    highest = rows.agg(F.max("doc_id").alias("id")).first()["id"] or 0
    numbered = missing.join(F.broadcast(before), "part").withColumn("doc_id", F.lit(highest) + 1 + F.col("before") + F.col("n"))
    return rows.where("doc_id IS NOT NULL").union(numbered.select(rows.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that an earlier document holds. Documents left without any text go; ``n_chars`` follows the text.

    Rows that repeat an id are one document and stay repeated. Each row without an id is a document after all others.
    """
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*others).alias("others"))
    kept = line_dedup.dedup_lines(_with_ids(rows), carry=["others"]).where(F.trim("text") != "")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return kept.select(*(changed[c] if c in changed else F.col("row.others")[c].alias(c) for c in docs.columns))


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row under a number of its own (``key``, ``row``), and the same as documents with that number as their id.

    Ids may be missing or stand on several rows, so they can't tell which row to drop.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "numbered")
    return rows, rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates, keep one row: that with the smallest id, or any if none has an id."""
    rows, numbered = _numbered(docs)
    groups = jaccard.near_duplicates(numbered).select(F.col("doc_id").alias("key"), "component_id")
    members = written(groups.join(rows.select("key", F.col("row.doc_id").alias("doc_id")), "key"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("first")
    kept = members.groupBy("component_id").agg(first, F.count("*").alias("n")).where("n > 1")
    others = members.join(kept, "component_id").where("key <> first").select("key")
    return rows.join(others, "key", "left_anti").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    rows, numbered = _numbered(docs)
    leaks = decontamination.find_passages(numbered, table(spark, root, "benchmark")).select(F.col("doc_id").alias("key"))
    return rows.join(leaks, "key", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the remaining documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table below ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
