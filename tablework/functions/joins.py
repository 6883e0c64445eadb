"""Join shapes that adaptive execution can split when one key holds very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt_anew(side: DataFrame) -> DataFrame:
    """``side`` dealt out afresh between an aggregate and a join, so that the join may split a hot key.

    An aggregate leaves its rows where the join wants them, so Spark joins them without another shuffle. Without one, it
    cannot split a partition by size, and a key with a third of all rows stays in one task. Dealing out the aggregated
    side (unique keys, sums per key) costs one small shuffle and lets the join split the other side. The same holds for
    the result of a join that is aggregated afterwards.
    """
    return side.hint("rebalance")
