"""Integrity rules evaluated over whole tables.

Parquet tables do not enforce keys, references or checks, so these jobs find
the rows that break a table's declared rules (``TableSpec``) and name the rule.
Rule names: ``repeated_row`` (an id has exact copies), ``primary_key`` (an id
carries two or more different rows), ``<col>_null``, ``<col>_too_long``,
``<col>_unique``, ``<stem>_fk`` and each check's own name. A null value passes a
check and a null reference passes its foreign key, as in SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.joins import dealt_anew
from tablework.functions.text import too_long
from tablework.sources.schemas import Check, TableSpec


def check_violation(check: Check, today: dt.date) -> Column:
    """True when the row breaks ``check``; null when the value is null (passes)."""
    c = F.col(check.column)
    if check.kind == "not_after_today":
        return c > F.lit(today)
    if check.kind == "positive":
        return c <= F.lit(0)
    if check.kind == "in_set":
        return ~c.isin(list(check.values))
    raise ValueError(f"unknown check kind {check.kind!r}")


def row_rules(spec: TableSpec, today: dt.date, for_quality: bool = False) -> list[tuple[str, Column]]:
    """Rules decided by one row alone, in the order a loader applies them."""
    rules = [(f"{c}_null", F.col(c).isNull()) for c in spec.required]
    rules += [(f"{c}_too_long", too_long(c, n)) for c, n in spec.length_rules(for_quality)]
    return rules


def check_rules(spec: TableSpec, today: dt.date) -> list[tuple[str, Column]]:
    return [(ch.rule, check_violation(ch, today)) for ch in spec.checks]


def _flagged(df: DataFrame, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """(key, rule) for every rule a row breaks, in one pass over ``df``."""
    if not rules:
        return df.sparkSession.createDataFrame([], f"{key} long, rule string")
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return (df.select(key, F.explode(F.array_compact(names)).alias("rule")))


def _key_rules(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Distinct rows, plus (key, rule) for repeated rows and keys with different rows.

    Both counts are partial aggregates: copies collapse on the map side before
    any shuffle, so an id repeated across a large share of the rows never
    lands in one task.
    """
    cols = rows.columns
    counted = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = (counted.groupBy(key)
               .agg(F.count(F.lit(1)).alias("_variants"), F.max("_copies").alias("_copies")))
    key_flags = _flagged(per_key, key, [("repeated_row", F.col("_copies") > 1),
                                        ("primary_key", F.col("_variants") > 1)])
    return counted.drop("_copies"), key_flags


def unique_violations(distinct_rows: DataFrame, key: str, column: str) -> DataFrame:
    """Rows whose non-null ``column`` value a lower key already has; the lowest key keeps it.

    The lowest key per value is a partial aggregate, so a value shared by a
    huge number of rows never gathers them in one task; the join back splits a
    hot value across tasks through adaptive skew handling.
    """
    holders = (distinct_rows.filter(F.col(column).isNotNull())
               .groupBy(column).agg(F.min(key).alias("_holder")))
    return (distinct_rows.join(dealt_anew(holders), column)
            .filter(F.col(key) > F.col("_holder"))
            .select(key, F.lit(f"{column}_unique").alias("rule")))


def reference_violations(distinct_rows: DataFrame, key: str, column: str, parent_keys: DataFrame,
                         rule: str) -> DataFrame:
    """Rows whose non-null ``column`` names no key in ``parent_keys`` (one column).

    The keys may repeat: an anti join does not mind, and without an aggregate before it, Spark can split a hot key.
    """
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias(column))
    return (distinct_rows.filter(F.col(column).isNotNull())
            .join(parents, column, "left_anti")
            .select(key, F.lit(rule).alias("rule")))


def table_violations(rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame],
                     today: dt.date) -> DataFrame:
    """One (key, rule) row per rule broken by some row of the key; clean rows give nothing.

    ``parents`` maps a parent table name to a DataFrame whose first column holds
    that table's keys.
    """
    key = spec.key
    distinct_rows, key_flags = _key_rules(rows, key)
    parts = [key_flags,
             _flagged(distinct_rows, key, row_rules(spec, today, for_quality=True) + check_rules(spec, today))]
    parts += [unique_violations(distinct_rows, key, c) for c in spec.unique]
    parts += [reference_violations(distinct_rows, key, ref.column, parents[ref.parent], ref.rule)
              for ref in spec.references]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def orphan_counts(child: DataFrame, column: str, parent_keys: DataFrame, reference: str) -> DataFrame:
    """One row: distinct child rows, how many have a null ``column``, how many dangle."""
    parents = (dealt_anew(parent_keys.select(F.col(parent_keys.columns[0]).alias(column)).distinct())
               .withColumn("_found", F.lit(True)))
    return (child.distinct()
            .join(parents, column, "left")
            .agg(F.count(F.lit(1)).alias("child_rows"),
                 F.count_if(F.col(column).isNull()).alias("null_rows"),
                 F.count_if(F.col(column).isNotNull() & F.col("_found").isNull()).alias("orphan_rows"))
            .select(F.lit(reference).alias("reference"), "child_rows", "null_rows", "orphan_rows"))


# Allowed values of a change record's table and operation.
CHANGE_TABLES = ("order_items", "orders")
CHANGE_OPS = ("INSERT", "UPDATE", "DELETE")


def change_feed_violations(changes: DataFrame) -> DataFrame:
    """(seq, rule) for malformed change records; well-formed records give nothing.

    Rules: bad_table, bad_op, image_missing, image_extra, key_null (a present
    image without its table's key) and seq_conflict (one seq, different rows).
    """
    op, table = F.col("op"), F.col("table_name")
    before, after = F.col("before"), F.col("after")
    image_key = F.when(table == "order_items", F.lit("order_item_id")).when(table == "orders", F.lit("order_id"))

    def key_missing(image: Column) -> Column:
        return image.isNotNull() & (
            ((table == "order_items") & image.getField("order_item_id").isNull())
            | ((table == "orders") & image.getField("order_id").isNull()))

    rules = [
        ("bad_table", ~table.isin(list(CHANGE_TABLES))),
        ("bad_op", ~op.isin(list(CHANGE_OPS))),
        ("image_missing", ((op == "INSERT") & after.isNull())
         | ((op == "UPDATE") & (before.isNull() | after.isNull()))
         | ((op == "DELETE") & before.isNull())),
        ("image_extra", ((op == "INSERT") & before.isNotNull()) | ((op == "DELETE") & after.isNotNull())),
        ("key_null", image_key.isNotNull() & (key_missing(before) | key_missing(after))),
    ]
    distinct_rows, key_flags = _key_rules(changes, "seq")
    conflicts = key_flags.filter(F.col("rule") == "primary_key").select("seq", F.lit("seq_conflict").alias("rule"))
    return _flagged(distinct_rows, "seq", rules).unionByName(conflicts).distinct()
