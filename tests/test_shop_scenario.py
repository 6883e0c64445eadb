"""One run of the add-product chain feeds the next job. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tablework.plans import changes as change_jobs
from tablework.sources.schemas import SCHEMAS

NOW = dt.datetime(2025, 3, 9, 8, 30)


def _write(spark, root, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{root}/{table}.parquet")


def test_second_append_to_the_audit_log_keeps_ids_unique(spark, tmp_path):
    root = f"{tmp_path}/given"
    image = lambda order: (None, order, 21, None, None, None, NOW, Decimal("0.00"))
    _write(spark, root, "shop_changes", [(s, "orders", "INSERT", NOW, None, image(300 + s)) for s in (4, 7)])
    for _ in range(2):
        log = change_jobs.order_audit_log(spark, root, out=f"{tmp_path}/log")
    assert sorted((r["log_id"], r["order_id"]) for r in log.collect()) == [(1, 304), (2, 307), (3, 304), (4, 307)]
