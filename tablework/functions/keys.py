"""Surrogate keys assigned in a given order without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the (unique) order, sorted within partitions and
checkpointed so the partitioning is fixed; each row's position inside its
partition comes from ``monotonically_increasing_id`` and each partition's offset
from a per-partition count. The offsets table has one row per partition, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.session import checkpoint_root

_POSITION_BITS = 33


def number_rows(df: DataFrame, order_by: list[str], name: str, after: int = 0) -> DataFrame:
    """Add ``name`` = after + 1, after + 2, ... following ``order_by`` (unique, non-null).

    ``after`` is the stored high-water mark, so keys are never reused even if
    the highest key was deleted.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    tagged = (ordered
              .withColumn("_row_id", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_row_id", _POSITION_BITS))
              .withColumn("_pos", F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return (numbered
            .withColumn(name, F.lit(after).cast("long") + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
            .drop("_row_id", "_part", "_pos", "_offset"))


def high_water_mark(df: DataFrame, column: str) -> int:
    """The largest stored key (0 for an empty table); new keys start above it.

    One aggregate value comes back to the driver.
    """
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
