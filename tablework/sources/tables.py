"""Typed readers for the raw extracts.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Readers apply the
declared schema, so a file that drifts from it fails loudly instead of being
re-inferred, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablework.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of one extract under its declared schema (repeats included)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_distinct(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The extract with exact repeated rows collapsed, optionally projected first.

    Projecting before ``distinct`` keeps the shuffle to the columns a job needs;
    rows equal on those columns collapse, which is what a set-based read wants.
    """
    df = read_table(spark, root, name)
    if columns:
        df = df.select(*columns)
    return df.distinct()


def read_shared(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """A table without a declared schema here: read with ``schema`` (a DDL string of the columns
    wanted), which skips schema inference, or else with its stored schema."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(root, name))
