"""Per-key running sums and successors in ``seq`` order, in bounded blocks.

A window partitioned by a key alone puts every row of that key into one task,
so a key holding a large share of the rows becomes one huge task. Here a key's
rows are cut into blocks of consecutive ``seq`` values (``seq div block_rows``):
each window runs inside one (key, block), and small per-block summary rows
carry what crosses block edges. With ``seq`` unique per key, no task holds more
than ``block_rows`` rows of one key in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 20


def _block(seq: str, block_rows: int) -> Column:
    return F.expr(f"`{seq}` div {int(block_rows)}")


def running_sum(df: DataFrame, key: str, value: Column, out: str, seq: str = "seq",
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the same key with seq up to this row's.

    Block totals are a partial aggregate; the offset of a block is the sum of
    the key's earlier block totals (one row per block), and the running sum
    inside a block adds to it. Nulls add nothing; the result is null only
    while every value so far is null, as with a ``sum`` window.
    """
    blocked = df.withColumn("_block", _block(seq, block_rows)).withColumn("_value", value)
    totals = blocked.groupBy(key, "_block").agg(F.sum("_value").alias("_block_sum"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_block", F.sum("_block_sum").over(earlier).alias("_offset"))
    in_block = Window.partitionBy(key, "_block").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    here = F.sum("_value").over(in_block)
    total = (F.when(F.col("_offset").isNull() & here.isNull(), F.lit(None))
             .otherwise(F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(here, F.lit(0))))
    return (blocked.join(offsets, [key, "_block"])
            .withColumn(out, total)
            .drop("_block", "_value", "_offset"))


def next_seq(df: DataFrame, key: str, out: str, seq: str = "seq",
             block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Adds ``out``: the next higher seq among the rows of the same key, null for the key's last row.

    Inside a block it is the next row's seq; the last row of a block takes the
    first seq of the key's next non-empty block.
    """
    blocked = df.withColumn("_block", _block(seq, block_rows))
    firsts = blocked.groupBy(key, "_block").agg(F.min(seq).alias("_first"))
    following = Window.partitionBy(key).orderBy("_block")
    edges = firsts.select(key, "_block", F.lead("_first").over(following).alias("_next_block_first"))
    in_block = Window.partitionBy(key, "_block").orderBy(seq)
    return (blocked.join(edges, [key, "_block"])
            .withColumn(out, F.coalesce(F.lead(seq).over(in_block), F.col("_next_block_first")))
            .drop("_block", "_next_block_first"))
