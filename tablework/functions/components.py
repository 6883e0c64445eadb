"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.session import new_run_dir


def _written(links: DataFrame) -> DataFrame:
    """``links`` written to a fresh folder and read back, so that a step never repeats those before it."""
    path = f"{new_run_dir(links.sparkSession, 'components')}/links"
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, over any number of links ``a`` - ``b``.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its smallest one, then
    itself to the smallest of its smaller ones. Both keep what is connected, and long chains halve each time.
    Nodes without a link to another node are left out.
    """
    rows = _written(links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                    .distinct())
    state = None
    while True:
        both = rows.unionByName(rows.select(F.col("high").alias("low"), F.col("low").alias("high")))
        smallest = both.groupBy(F.col("low").alias("node")).agg(F.least(F.min("high"), F.first("low")).alias("root"))
        large = (both.where("high > low").join(smallest, F.col("low") == F.col("node"))
                 .select(F.col("root").alias("low"), "high").union(smallest.where("root < node").select("root", "node"))
                 .where("low < high").distinct())
        least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        small = (large.join(least, F.col("high") == F.col("node")).where("low > root")
                 .select(F.col("root").alias("low"), F.col("low").alias("high"))
                 .union(least.select("root", "node")).distinct())
        rows = _written(small)
        now = rows.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            return rows.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                rows.select("low", "low").distinct())
        state = now
