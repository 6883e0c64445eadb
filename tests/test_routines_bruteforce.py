"""Bulk routine and change-feed jobs against one-call-at-a-time Python models.

The models read the sf0.01 extracts and the small odd-row tables with pyarrow and replay calls and changes
in seq order exactly as the stored procedures and triggers would, row by row.
"""

from __future__ import annotations
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tablework.plans import changes as change_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_root, request):
    return f"{data_root}/{request.param}"


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct(records):
    seen, out = set(), []
    for r in records:
        key = tuple(sorted((k, repr(v)) for k, v in r.items()))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def calls_of(root, routine):
    by_seq = {}
    for r in rows(root, "routine_calls"):
        if r["routine"] == routine:
            by_seq.setdefault(r["seq"], r)
    return [by_seq[s] for s in sorted(by_seq)]


def model_item_calls(root):
    products = {}
    for p in rows(root, "shop_products"):
        if p["price"] is not None and p["stock_quantity"] is not None:
            products[p["product_id"]] = (p["price"], p["stock_quantity"])
    orders = {o["order_id"] for o in rows(root, "shop_orders")}
    stock = {pid: s for pid, (_, s) in products.items()}
    out = {}
    for c in calls_of(root, "add_product_to_order"):
        q, pid, oid = c["quantity"], c["product_id"], c["order_id"]
        if q is not None and q <= 0:
            reason = "non_positive_quantity"
        elif pid not in products:
            reason = "unknown_product"
        elif oid not in orders:
            reason = "unknown_order"
        elif q is not None and stock[pid] - q < 0:
            reason = "insufficient_stock"
        elif q is None:
            reason = "null_quantity"
        else:
            reason = None
            stock[pid] -= q
        out[c["seq"]] = reason
    return out, stock, products


def whole(amount):
    return Decimal(amount).quantize(Decimal("1"), rounding=ROUND_HALF_UP).quantize(Decimal("0.01"))


def replay_totals(root, both):
    items = {}
    for r in distinct(rows(root, "order_items")):
        items[r["order_item_id"]] = r
    orders = {o["order_id"] for o in rows(root, "shop_orders")}
    feed = {}
    for c in rows(root, "shop_changes"):
        if c["table_name"] == "order_items":
            feed.setdefault(c["seq"], c)
    totals = {}
    for seq in sorted(feed):
        c = feed[seq]
        if c["op"] not in ("INSERT", "UPDATE", "DELETE"):
            continue
        image = c["before"] if c["op"] == "DELETE" else c["after"]
        if image is None or image["order_item_id"] is None:
            continue
        if c["op"] == "DELETE":
            items.pop(image["order_item_id"], None)
        else:
            items[image["order_item_id"]] = {k: image[k] for k in ("order_item_id", "order_id", "quantity", "price")}
        touched = [image["order_id"]]
        if both and c["op"] == "UPDATE" and c["before"] is not None:
            touched.append(c["before"]["order_id"])
        for oid in touched:
            if oid is None or oid not in orders:
                continue
            amount = sum((Decimal(i["quantity"]) * i["price"] for i in items.values()
                          if i["order_id"] == oid and i["quantity"] is not None and i["price"] is not None),
                         Decimal(0))
            totals[oid] = whole(amount)
    return totals


@pytest.mark.parametrize("both", [False, True])
def test_refresh_order_totals_matches_replay(spark, root, both):
    got = {r["order_id"]: r["total_amount"] for r in change_jobs.refresh_order_totals(spark, root, both=both).collect()}
    assert got == replay_totals(root, both)


def model_create_calls(root):
    customers = {c["customer_id"] for c in rows(root, "shop_customers")}
    return {c["seq"]: None if c["customer_id"] in customers else "unknown_customer"
            for c in calls_of(root, "create_order")}


def model_playlist_calls(root):
    tracks = {t["id"] for t in rows(root, "tracks")}
    playlists = {p["id"] for p in rows(root, "playlists")}
    stored, out = set(), {}
    for c in calls_of(root, "add_track_to_playlist"):
        pair = (c["playlist_id"], c["track_id"])
        if c["track_id"] not in tracks:
            out[c["seq"]] = "unknown_track"
        elif c["playlist_id"] not in playlists:
            out[c["seq"]] = "unknown_playlist"
        elif pair in stored:
            out[c["seq"]] = "duplicate_pair"
        else:
            stored.add(pair)
            out[c["seq"]] = None
    return out
