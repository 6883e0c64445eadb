"""Keyed lookups: the rows of a table whose key is one of a given set of keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.joins import dealt_anew


def lookup(df: DataFrame, column: str, keys: DataFrame | Iterable, columns: list[str]) -> DataFrame:
    """Distinct rows of ``df`` whose ``column`` equals one of ``keys``.

    A literal key list becomes an ``IN`` filter that reaches the Parquet scan
    (row groups whose min/max exclude every key are skipped); a key table is a
    semi join, so a long list never passes through the driver. Null never
    matches.
    """
    rows = df.select(*columns)
    if isinstance(keys, DataFrame):
        key_col = keys.columns[0]
        asked = keys.select(F.col(key_col).alias(column)).filter(F.col(column).isNotNull())
        matched = dealt_anew(rows.join(asked, column, "left_semi"))
    else:
        matched = rows.filter(F.col(column).isin(list(keys)))
    return matched.distinct()
