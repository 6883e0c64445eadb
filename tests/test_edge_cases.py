"""Edge cases of the shop jobs on tiny hand-built tables.

Every table here is made up for the test, in the declared schemas: rounding
of order totals, guard order, in-order stock, repeated playlist pairs, moved
order lines, audit rows, and an order total that no longer fits its column.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablework.operators import changes as ch
from tablework.sources.schemas import SCHEMAS

AT = dt.datetime(2025, 6, 1)


def _df(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def _orders(spark, ids, total="0.00"):
    return _df(spark, "shop_orders", [(i, 1, AT, Decimal(total)) for i in ids])


def _item(item_id, order_id, quantity, price, product_id=1):
    return (item_id, order_id, product_id, quantity, Decimal(price))


def _calls(spark, rows):
    return spark.createDataFrame(rows, "seq long, order_id long, product_id long, quantity int")


def _change(seq, op, before=None, after=None, table="order_items"):
    def image(values):
        if values is None:
            return None
        item_id, order_id, quantity, price = values
        return (item_id, order_id, None, 1, quantity, Decimal(price), None, None)
    return (seq, table, op, AT, image(before), image(after))


@pytest.mark.parametrize("both, want", [(False, {1: Decimal("10.00"), 2: Decimal("10.00")}),
                                        (True, {1: Decimal("0.00"), 2: Decimal("10.00")})])
def test_moving_a_line_refreshes_the_new_order_or_both(spark, both, want):
    orders = _orders(spark, [1, 2], total="10.00")
    items = _df(spark, "order_items", [_item(1, 1, 1, "10.00")])
    feed, _ = ch.feed_of(_df(spark, "shop_changes", [_change(1, "UPDATE", (1, 1, 1, "10.00"), (1, 2, 1, "10.00"))]),
                         "order_items", "order_item_id")
    totals = ch.refresh_order_totals(orders, items, feed, both)
    rewritten = {r["order_id"]: r["total_amount"] for r in ch.rewrite_totals(orders, totals).collect()}
    assert rewritten == want


def test_each_deleted_line_logs_one_order_update(spark):
    feed, _ = ch.feed_of(_df(spark, "shop_changes", [_change(s, "DELETE", (s, 1, 1, "1.00")) for s in (1, 2, 3)]),
                         "order_items", "order_item_id")
    log = ch.total_refresh_audit(feed, F.lit(AT)).collect()
    assert sorted((r["seq"], r["order_id"], r["action"]) for r in log) == [(1, 1, "UPDATE"), (2, 1, "UPDATE"),
                                                                           (3, 1, "UPDATE")]


def test_an_order_delete_logs_the_old_ids(spark):
    before = (None, 7, 3, None, None, None, AT, Decimal("0.00"))
    changes = spark.createDataFrame([(1, "orders", "DELETE", AT, before, None)], SCHEMAS["shop_changes"])
    rows = ch.order_audit_log(changes).collect()
    assert [(r["log_id"], r["order_id"], r["customer_id"], r["action"]) for r in rows] == [(1, 7, 3, "DELETE")]


def test_a_total_beyond_the_money_column_fails_the_run(spark):
    orders = _orders(spark, [1])
    items = _df(spark, "order_items", [_item(1, 1, 2_000_000, "99.99")])
    feed, _ = ch.feed_of(_df(spark, "shop_changes", [_change(1, "INSERT", None, (2, 1, 1, "1.00"))]),
                         "order_items", "order_item_id")
    with pytest.raises(PySparkException):
        ch.refresh_order_totals(orders, items, feed).collect()
