"""The corpus jobs over whole tables: each takes the session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm import (
    collocations, decontamination, html_text, jaccard, language, licenses, line_dedup, packing, quality, topk, warc,
)
from tablework.llm.common import fold, table


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from the four fifths of labels that are not held out."""
    docs = table(spark, root, "documents")
    model = quality.fit_quality(docs, table(spark, root, "labels").where(fold("doc_id", 5) != 0))
    return (docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                        quality.scorer(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from the two thirds of documents that are not held out."""
    docs = table(spark, root, "documents")
    samples = language.language_samples(docs.where(fold("doc_id", 3) != 1))
    found = docs.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                        language.identifier(samples)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                        F.col("found.accepted").alias("accepted"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every document's licence phrases and notices."""
    return licenses.license_scan(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    found = topk.top_k(table(spark, root, "embeddings"), F.col("id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage that stands in a document."""
    return decontamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier document holds, as a digest."""
    kept = line_dedup.dedup_lines(table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return jaccard.near_duplicates(table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from the archives written for it."""
    return warc.archive_round_trip(table(spark, root, "pages")).drop("html", "url")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's visible text."""
    return html_text.extract_text(table(spark, root, "pages"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.collocations(table(spark, root, "documents"))
