"""String rules of declared varchar columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stored_length(column: Column | str) -> Column:
    """Character length ignoring trailing blanks, as a padded varchar counts it."""
    c = F.col(column) if isinstance(column, str) else column
    return F.char_length(F.rtrim(c))


def too_long(column: Column | str, limit: int) -> Column:
    """True when a non-null value exceeds ``limit`` characters."""
    return stored_length(column) > F.lit(limit)
