"""A key that holds half of all rows is split over several tasks in every join on it. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablework.operators import loading, quality
from tablework.operators.lookup import lookup
from tablework.sources.schemas import SPECS

ROWS = 400_000
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_parts(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _items(spark):
    hot = lambda n: F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % n).cast("long")
    return spark.range(ROWS, numPartitions=8).select(
        F.col("id").alias("order_item_id"), hot(5000).alias("order_id"), hot(3000).alias("product_id"),
        F.lit(1).alias("quantity"), F.lit(2).cast("decimal(10,2)").alias("price"))


def _violations(spark):
    return quality.reference_violations(_items(spark), "order_item_id", "order_id", spark.range(100, 9000), "order_fk")


def _orphans(spark):
    return quality.orphan_counts(_items(spark), "order_id", spark.range(100, 9000), "items")


def _loader(spark):
    parents = {"shop_orders": spark.range(9000), "shop_products": spark.range(9000)}
    return loading.decide_rows(_items(spark), SPECS["order_items"], parents, dt.date(2025, 1, 1))


def _lookup(spark):
    return lookup(_items(spark), "order_id", spark.range(9000), ["order_item_id", "order_id"])


@pytest.mark.parametrize("job", [_violations, _orphans, _loader, _lookup])
def test_a_hot_key_is_split(spark, small_parts, job):
    found = job(spark)
    found.collect()
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
