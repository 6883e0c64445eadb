"""Loading raw extracts into typed tables under their declared rules.

A row is loaded only if it passes every rule; otherwise it goes to quarantine
with the first rule it breaks, in this order: required column null, string too
long, key carrying another different row, unique value already held by a lower
loaded key, reference to no loaded parent, failed check. Exact repeated rows
collapse to one first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.joins import dealt_anew
from tablework.operators.quality import check_rules, row_rules
from tablework.sources.schemas import TableSpec


def _first(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule that is true, else null."""
    return F.coalesce(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules], F.lit(None))


def keys_with_variants(distinct_rows: DataFrame, key: str) -> DataFrame:
    """(key, _variants) for the keys that carry two or more different rows."""
    return (distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_variants"))
            .filter(F.col("_variants") > 1))


def decide_rows(rows: DataFrame, spec: TableSpec, loaded_parents: dict[str, DataFrame],
                today: dt.date) -> DataFrame:
    """Every distinct row with ``rule``: the first rule it breaks, null if it loads.

    ``loaded_parents`` maps each referenced table to its loaded keys (first
    column). Copies collapse on the map side; the keys carrying two or more
    different rows come from a partial aggregate and are joined back. That set
    is normally tiny, so adaptive execution broadcasts it once its size is
    measured and the rows are not shuffled by key; if it is large, the join is
    a skew-split sort-merge join. No id is gathered in one task or window.
    """
    key, cols = spec.key, rows.columns
    distinct_rows = rows.distinct()
    flagged = distinct_rows.join(keys_with_variants(distinct_rows, key), key, "left")
    for ref in spec.references:
        parent = loaded_parents[ref.parent]
        # a loaded table holds each key once, so its keys join as they are and a hot parent can be split
        found = parent.select(F.col(parent.columns[0]).alias(ref.column)).withColumn(f"_has_{ref.column}", F.lit(True))
        flagged = flagged.join(found, ref.column, "left")
    local = row_rules(spec, today) + [("primary_key", F.col("_variants").isNotNull())]
    later = [(ref.rule, F.col(ref.column).isNotNull() & F.col(f"_has_{ref.column}").isNull())
             for ref in spec.references] + check_rules(spec, today)
    flagged = flagged.withColumn("_local", _first(local)).withColumn("_later", _first(later))
    unique_rules = []
    for col in spec.unique:
        holders = (flagged.filter(F.col("_local").isNull() & F.col("_later").isNull() & F.col(col).isNotNull())
                   .groupBy(col).agg(F.min(key).alias(f"_holder_{col}")))
        flagged = flagged.join(dealt_anew(holders), col, "left")
        unique_rules.append((f"{col}_unique", F.col(f"_holder_{col}") < F.col(key)))
    return (flagged.withColumn("rule", F.coalesce(F.col("_local"), _first(unique_rules), F.col("_later")))
            .select(*cols, "rule"))


def split_decided(decided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded rows without ``rule``, quarantined rows with it) from ``decide_rows`` output."""
    cols = [c for c in decided.columns if c != "rule"]
    return (decided.filter(F.col("rule").isNull()).select(*cols),
            decided.filter(F.col("rule").isNotNull()))



def load_summary(table_name: str, raw: DataFrame, loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """rows_read, rows_loaded, rows_quarantined for one table, as one aggregate over tagged rows."""
    tagged = (raw.select(F.lit("read").alias("_kind"))
              .unionByName(loaded.select(F.lit("loaded").alias("_kind")))
              .unionByName(quarantined.select(F.lit("quarantined").alias("_kind"))))
    return tagged.agg(
        F.lit(table_name).alias("table_name"),
        F.count_if(F.col("_kind") == "read").alias("rows_read"),
        F.count_if(F.col("_kind") == "loaded").alias("rows_loaded"),
        F.count_if(F.col("_kind") == "quarantined").alias("rows_quarantined"))
