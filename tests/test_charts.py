"""Daily charts over a small table of plays. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablework.plans.reports import daily_charts
from tablework.sources.schemas import SCHEMAS


def _write(rows, root, name):
    have = set(rows.columns)
    rows.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]]).write.parquet(f"{root}/{name}.parquet")


def test_plays_are_counted_once(spark, tmp_path):
    plays = spark.range(60).select("id", (F.col("id") % 3).alias("track_id"), F.lit("2024-05-01 10:00:00").alias("listened_at"))
    _write(plays.where("id <> 3").union(plays.where("id < 2")), tmp_path, "listen_history")
    _write(spark.range(2).withColumn("title", F.concat(F.lit("t"), "id")), tmp_path, "tracks")
    found = daily_charts(spark, str(tmp_path))
    assert [tuple(r)[1:] for r in found.orderBy("place").collect()] == [(1, 1, "t1", 20), (2, 0, "t0", 19)]
    assert "sum(plays" not in found._jdf.queryExecution().optimizedPlan().toString()
