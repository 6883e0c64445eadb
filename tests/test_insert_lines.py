"""The all-or-nothing order-line insert on hand-built batches.

The given tables are the sf0.001 extracts; each batch is made up for the test
with ids above every stored one, so only the rule under test can fail it.
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tablework.plans import changes as change_jobs

BATCH_SCHEMA = "seq long, order_item_id long, order_id long, product_id long, quantity int, price decimal(10,2)"


@pytest.fixture(scope="module")
def shop(data_root):
    root = f"{data_root}/sf0.001"
    items = pq.read_table(f"{root}/order_items.parquet").to_pylist()
    orders = pq.read_table(f"{root}/shop_orders.parquet").to_pylist()
    products = pq.read_table(f"{root}/shop_products.parquet").to_pylist()
    return root, items, orders[0]["order_id"], products[0]["product_id"], max(i["order_item_id"] for i in items)


def _given(items):
    return {tuple(i[c] for c in ("order_item_id", "order_id", "product_id", "quantity", "price")) for i in items}


def test_passing_batch_is_appended_with_one_change_per_row(spark, shop, tmp_path):
    root, items, order_id, product_id, top = shop
    rows = [(1, top + 1, order_id, product_id, 2, Decimal("9.99")),
            (2, top + 2, None, None, 1, Decimal("0.50"))]  # null references pass
    out = str(tmp_path / "run")
    result = change_jobs.insert_order_lines(spark, root, spark.createDataFrame(rows, BATCH_SCHEMA), out=out)
    got = {tuple(r) for r in result.collect()}
    assert got == _given(items) | {r[1:] for r in rows}
    assert spark.read.parquet(f"{out}/violations").isEmpty()
    logged = spark.read.parquet(f"{out}/changes").collect()
    assert sorted((r["seq"], r["op"], r["before"], r["after"]["order_item_id"]) for r in logged) == [
        (1, "INSERT", None, top + 1), (2, "INSERT", None, top + 2)]


@pytest.mark.parametrize("bad, rule", [
    ("null_key", "order_item_id_null"),
    ("null_quantity", "quantity_null"),
    ("null_price", "price_null"),
    ("stored_key", "primary_key"),
    ("twice", "primary_key"),
    ("unknown_order", "order_fk"),
    ("unknown_product", "product_fk"),
])
def test_one_bad_row_fails_the_whole_batch(spark, shop, tmp_path, bad, rule):
    root, items, order_id, product_id, top = shop
    good = (1, top + 1, order_id, product_id, 1, Decimal("1.00"))
    row = {
        "null_key": (2, None, order_id, product_id, 1, Decimal("1.00")),
        "null_quantity": (2, top + 2, order_id, product_id, None, Decimal("1.00")),
        "null_price": (2, top + 2, order_id, product_id, 1, None),
        "stored_key": (2, top, order_id, product_id, 1, Decimal("1.00")),
        "twice": (2, top + 1, order_id, product_id, 3, Decimal("1.00")),
        "unknown_order": (2, top + 2, -5, product_id, 1, Decimal("1.00")),
        "unknown_product": (2, top + 2, order_id, -5, 1, Decimal("1.00")),
    }[bad]
    out = str(tmp_path / "run")
    result = change_jobs.insert_order_lines(spark, root, spark.createDataFrame([good, row], BATCH_SCHEMA), out=out)
    assert {tuple(r) for r in result.collect()} == _given(items)
    rules = {r["rule"] for r in spark.read.parquet(f"{out}/violations").collect()}
    assert rule in rules
