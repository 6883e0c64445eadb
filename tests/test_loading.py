"""Rule-based loading against a row-at-a-time Python loader.

The model reads the extracts with pyarrow and applies the load rules table by
table, parents first: exact repeats collapse, and a row is quarantined with the
first rule it breaks (required, length, key with another row, unique value
held by a lower loaded id, reference to no loaded parent, check).
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tablework.plans import quality as quality_jobs

TODAY = dt.date(2026, 1, 1)

# Per table: key, required columns, length limits, unique columns,
# references (column, parent, rule) and checks (rule, predicate that fails).
SHOP_RULES = {
    "shop_customers": ("customer_id", ["full_name", "email"], {"full_name": 100, "email": 100}, ["email"], [], []),
    "shop_products": ("product_id", ["product_name", "price", "stock_quantity"], {"product_name": 100}, [], [], []),
    "shop_orders": ("order_id", [], {}, [], [("customer_id", "shop_customers", "customer_fk")], []),
    "order_items": ("order_item_id", ["quantity", "price"], {}, [],
                    [("order_id", "shop_orders", "order_fk"), ("product_id", "shop_products", "product_fk")], []),
}
MUSIC_RULES = {
    "listeners": ("id", ["user_name", "created_at", "subscription_type"],
                  {"user_name": 255, "email": 255, "subscription_type": 255}, ["user_name"], [],
                  [("created_at_future", lambda r: r["created_at"] is not None and r["created_at"] > TODAY),
                   ("subscription_type_invalid", lambda r: r["subscription_type"] is not None
                    and r["subscription_type"] not in ("standard", "premium", "vip"))]),
    "artists": ("id", ["artist_name"], {"artist_name": 255, "country": 255}, ["artist_name"], [], []),
    "albums": ("id", ["title", "release_date"], {"title": 255, "genre": 255}, [],
               [("artist_id", "artists", "artist_fk")],
               [("release_date_future", lambda r: r["release_date"] is not None and r["release_date"] > TODAY)]),
    "tracks": ("id", ["title", "duration"], {"title": 255}, [], [("album_id", "albums", "album_fk")],
               [("duration_not_positive", lambda r: r["duration"] is not None and r["duration"] <= 0)]),
    "playlists": ("id", ["title"], {"title": 255}, [], [("user_id", "listeners", "user_fk")], []),
    "listen_history": ("id", ["listened_at"], {}, [],
                       [("user_id", "listeners", "user_fk"), ("track_id", "tracks", "track_fk")], []),
}


def model_load(tables_dir, rules):
    """{table: (rows_read, loaded ids, {quarantined id: [rules broken, first rule first]})}."""
    loaded_keys, out = {}, {}
    for table, (key, required, limits, unique, refs, checks) in rules.items():
        raw = pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()
        rows = list({tuple(sorted(r.items(), key=lambda kv: kv[0])): r for r in raw}.values())
        variants = defaultdict(int)
        for r in rows:
            variants[r[key]] += 1
        local, later = [], []
        for r in rows:
            broken = [f"{c}_null" for c in required if r[c] is None]
            broken += [f"{c}_too_long" for c, n in limits.items()
                       if r[c] is not None and len(r[c].rstrip(" ")) > n]
            broken += ["primary_key"] if variants[r[key]] > 1 else []
            late = [rule for col, parent, rule in refs
                    if r[col] is not None and r[col] not in loaded_keys[parent]]
            late += [rule for rule, fails in checks if fails(r)]
            local.append(broken)
            later.append(late)
        holders = {}
        for r, a, b in zip(rows, local, later):
            for c in unique:
                if not a and not b and r[c] is not None:
                    holders[c] = holders.get(c, {})
                    holders[c][r[c]] = min(holders[c].get(r[c], r[key]), r[key])
        loaded, quarantined = set(), {}
        for r, a, b in zip(rows, local, later):
            mid = [f"{c}_unique" for c in unique
                   if r[c] is not None and holders.get(c, {}).get(r[c], r[key]) < r[key]]
            broken = a + mid + b
            if broken:
                quarantined.setdefault(r[key], []).append(broken)
            else:
                loaded.add(r[key])
        loaded_keys[table] = loaded
        out[table] = (len(raw), len(rows) - sum(len(v) for v in quarantined.values()), quarantined)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("service", ["shop", "music"])
def test_load_matches_model(spark, data_root, tmp_path, tables, service):
    rules = SHOP_RULES if service == "shop" else MUSIC_RULES
    tables_dir = f"{data_root}/{tables}"
    out = str(tmp_path / "load")
    summary = {r["table_name"]: r for r in
               quality_jobs.load_tables(spark, tables_dir, tuple(rules), out).collect()}
    want = model_load(tables_dir, rules)
    assert set(summary) == set(want)
    for table, (read, loaded, quarantined) in want.items():
        got = summary[table]
        assert (got["rows_read"], got["rows_loaded"]) == (read, loaded), table
        assert got["rows_quarantined"] == sum(len(v) for v in quarantined.values()), table
        key = rules[table][0]
        rejected = spark.read.parquet(f"{out}/quarantine/{table}").select(key, "rule").collect()
        got_rules = defaultdict(list)
        for r in rejected:
            got_rules[r[key]].append(r["rule"])
        assert set(got_rules) == set(quarantined), table
        for k, broken in quarantined.items():
            # the category order is fixed; within one category any broken rule may come first
            for rule in got_rules[k]:
                assert any(rule in b and _category(rule) == _category(b[0]) for b in broken), (table, k)


def _category(rule):
    for suffix in ("_null", "_too_long", "primary_key", "_unique", "_fk"):
        if rule.endswith(suffix):
            return suffix
    return "check"
