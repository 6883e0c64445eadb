"""Data-quality and loading jobs over the shop and music extracts."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators import loading, quality
from tablework.plans.defaults import TODAY
from tablework.session import new_run_dir
from tablework.sources.schemas import MUSIC_LOAD_ORDER, SHOP_LOAD_ORDER, SPECS
from tablework.sources.tables import read_table


def _keys(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_table(spark, root, table).select(SPECS[table].key)


def table_quality(spark: SparkSession, root: str, table: str, today: dt.date = TODAY) -> DataFrame:
    """(key, rule) violations of one table; references are checked against the raw parent keys."""
    spec = SPECS[table]
    parents = {ref.parent: _keys(spark, root, ref.parent) for ref in spec.references}
    return quality.table_violations(read_table(spark, root, table), spec, parents, today)


def customers_quality(spark: SparkSession, root: str) -> DataFrame:
    return table_quality(spark, root, "shop_customers")


def products_quality(spark: SparkSession, root: str) -> DataFrame:
    return table_quality(spark, root, "shop_products")


def orders_quality(spark: SparkSession, root: str) -> DataFrame:
    return table_quality(spark, root, "shop_orders")


def order_items_quality(spark: SparkSession, root: str) -> DataFrame:
    return table_quality(spark, root, "order_items")


def listeners_quality(spark: SparkSession, root: str) -> DataFrame:
    return table_quality(spark, root, "listeners")


def playlists_quality(spark: SparkSession, root: str) -> DataFrame:
    return table_quality(spark, root, "playlists")


def listen_history_quality(spark: SparkSession, root: str) -> DataFrame:
    return table_quality(spark, root, "listen_history")


def catalog_quality(spark: SparkSession, root: str) -> DataFrame:
    """Artists, albums and tracks together, each violation tagged with its table."""
    parts = [table_quality(spark, root, t).select(F.lit(t).alias("table_name"), F.col("id"), "rule")
             for t in ("artists", "albums", "tracks")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Every declared reference: (child table, column, parent table).
REFERENCES = (
    ("shop_orders", "customer_id", "shop_customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "shop_products"),
    ("albums", "artist_id", "artists"),
    ("tracks", "album_id", "albums"),
    ("playlists", "user_id", "listeners"),
    ("listen_history", "user_id", "listeners"),
    ("listen_history", "track_id", "tracks"),
)


def orphan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Null and dangling counts of every declared reference across both services."""
    parts = [quality.orphan_counts(read_table(spark, root, child), column, _keys(spark, root, parent),
                                   f"{child}.{column}")
             for child, column, parent in REFERENCES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def shop_changes_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Malformed change records as (seq, rule), also written to a quarantine folder."""
    violations = quality.change_feed_violations(read_table(spark, root, "shop_changes"))
    out = out or new_run_dir(spark, "shop_changes_quarantine")
    violations.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def order_delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    """Order deletions in the feed that referencing order lines forbid (no key cascades)."""
    deletes = (read_table(spark, root, "shop_changes")
               .filter((F.col("table_name") == "orders") & (F.col("op") == "DELETE"))
               .select("seq", F.col("before.order_id").alias("order_id"))
               .filter(F.col("order_id").isNotNull())
               .distinct())
    lines = (read_table(spark, root, "order_items").filter(F.col("order_id").isNotNull()).distinct()
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("blocking_lines")))
    return deletes.join(lines, "order_id").select("seq", "order_id", "blocking_lines")


def load_tables(spark: SparkSession, root: str, tables: tuple[str, ...], out: str,
                today: dt.date = TODAY) -> DataFrame:
    """Load ``tables`` (parents first) into ``out/<table>``, quarantine into ``out/quarantine/<table>``.

    Each table's rows are decided once and kept persisted while the loaded
    and quarantined tables are split from them, so the checks never run
    twice (a lost executor's share is recomputed from the lineage). Each
    loaded table is written before its children are checked against it,
    which also cuts the lineage between tables. Returns the per-table counts.
    """
    summaries = []
    loaded_keys: dict[str, DataFrame] = {}
    for table in tables:
        spec = SPECS[table]
        raw = read_table(spark, root, table)
        parents = {ref.parent: loaded_keys[ref.parent] for ref in spec.references}
        decided = loading.decide_rows(raw, spec, parents, today).persist(StorageLevel.MEMORY_AND_DISK)
        loaded, rejected = loading.split_decided(decided)
        loaded.write.mode("errorifexists").parquet(f"{out}/{table}")
        rejected.write.mode("errorifexists").parquet(f"{out}/quarantine/{table}")
        decided.unpersist()
        loaded_back = spark.read.schema(spec.schema).parquet(f"{out}/{table}")
        rejected_back = spark.read.parquet(f"{out}/quarantine/{table}")
        loaded_keys[table] = loaded_back.select(spec.key)
        summaries.append(loading.load_summary(table, raw, loaded_back, rejected_back))
    result = summaries[0]
    for part in summaries[1:]:
        result = result.unionByName(part)
    return result


def load_shop_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return load_tables(spark, root, SHOP_LOAD_ORDER, out or new_run_dir(spark, "shop_load"))


def load_music_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return load_tables(spark, root, MUSIC_LOAD_ORDER, out or new_run_dir(spark, "music_load"))


CUSTOMERS_QUALITY_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM shop_customers GROUP BY ALL),
k AS (SELECT customer_id, count(*) AS variants, max(copies) AS copies FROM r GROUP BY customer_id),
h AS (SELECT email, min(customer_id) AS holder FROM r WHERE email IS NOT NULL GROUP BY email)
SELECT DISTINCT * FROM (
  SELECT customer_id, 'repeated_row' AS rule FROM k WHERE copies > 1
  UNION ALL SELECT customer_id, 'primary_key' FROM k WHERE variants > 1
  UNION ALL SELECT customer_id, 'full_name_null' FROM r WHERE full_name IS NULL
  UNION ALL SELECT customer_id, 'email_null' FROM r WHERE email IS NULL
  UNION ALL SELECT customer_id, 'full_name_too_long' FROM r WHERE length(rtrim(full_name, ' ')) > 100
  UNION ALL SELECT customer_id, 'email_too_long' FROM r WHERE length(rtrim(email, ' ')) > 100
  UNION ALL SELECT r.customer_id, 'email_unique' FROM r JOIN h ON r.email = h.email WHERE r.customer_id > h.holder)
"""

ORDER_ITEMS_QUALITY_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM order_items GROUP BY ALL),
k AS (SELECT order_item_id, count(*) AS variants, max(copies) AS copies FROM r GROUP BY order_item_id)
SELECT DISTINCT * FROM (
  SELECT order_item_id, 'repeated_row' AS rule FROM k WHERE copies > 1
  UNION ALL SELECT order_item_id, 'primary_key' FROM k WHERE variants > 1
  UNION ALL SELECT order_item_id, 'quantity_null' FROM r WHERE quantity IS NULL
  UNION ALL SELECT order_item_id, 'price_null' FROM r WHERE price IS NULL
  UNION ALL SELECT order_item_id, 'order_fk' FROM r
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
  UNION ALL SELECT order_item_id, 'product_fk' FROM r
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products))
"""

LISTENERS_QUALITY_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM listeners GROUP BY ALL),
k AS (SELECT id, count(*) AS variants, max(copies) AS copies FROM r GROUP BY id),
h AS (SELECT user_name, min(id) AS holder FROM r WHERE user_name IS NOT NULL GROUP BY user_name)
SELECT DISTINCT * FROM (
  SELECT id, 'repeated_row' AS rule FROM k WHERE copies > 1
  UNION ALL SELECT id, 'primary_key' FROM k WHERE variants > 1
  UNION ALL SELECT id, 'user_name_null' FROM r WHERE user_name IS NULL
  UNION ALL SELECT id, 'created_at_null' FROM r WHERE created_at IS NULL
  UNION ALL SELECT id, 'subscription_type_null' FROM r WHERE subscription_type IS NULL
  UNION ALL SELECT id, 'user_name_too_long' FROM r WHERE length(rtrim(user_name, ' ')) > 255
  UNION ALL SELECT id, 'email_too_long' FROM r WHERE length(rtrim(email, ' ')) > 255
  UNION ALL SELECT r.id, 'user_name_unique' FROM r JOIN h ON r.user_name = h.user_name WHERE r.id > h.holder
  UNION ALL SELECT id, 'created_at_future' FROM r WHERE created_at > DATE '2026-01-01'
  UNION ALL SELECT id, 'subscription_type_invalid' FROM r
    WHERE subscription_type NOT IN ('standard', 'premium', 'vip'))
"""

ORPHAN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{column}' AS reference, count(*) AS child_rows,
       count(*) FILTER (WHERE c.{column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {pkey} FROM {parent})) AS orphan_rows
FROM (SELECT DISTINCT * FROM {child}) c"""
    for child, column, parent, pkey in (
        (c, col, p, SPECS[p].key) for c, col, p in REFERENCES))

SHOP_CHANGES_VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM shop_changes),
k AS (SELECT seq FROM r GROUP BY seq HAVING count(*) > 1)
SELECT DISTINCT * FROM (
  SELECT seq, 'bad_table' AS rule FROM r WHERE table_name NOT IN ('order_items', 'orders')
  UNION ALL SELECT seq, 'bad_op' FROM r WHERE op NOT IN ('INSERT', 'UPDATE', 'DELETE')
  UNION ALL SELECT seq, 'image_missing' FROM r
    WHERE (op = 'INSERT' AND after IS NULL) OR (op = 'UPDATE' AND (before IS NULL OR after IS NULL))
       OR (op = 'DELETE' AND before IS NULL)
  UNION ALL SELECT seq, 'image_extra' FROM r
    WHERE (op = 'INSERT' AND before IS NOT NULL) OR (op = 'DELETE' AND after IS NOT NULL)
  UNION ALL SELECT seq, 'key_null' FROM r
    WHERE (table_name = 'order_items' AND ((before IS NOT NULL AND before.order_item_id IS NULL)
                                        OR (after IS NOT NULL AND after.order_item_id IS NULL)))
       OR (table_name = 'orders' AND ((before IS NOT NULL AND before.order_id IS NULL)
                                   OR (after IS NOT NULL AND after.order_id IS NULL)))
  UNION ALL SELECT seq, 'seq_conflict' FROM k)
"""

ORDER_DELETE_RESTRICT_SQL = """
WITH d AS (SELECT DISTINCT seq, before.order_id AS order_id FROM shop_changes
           WHERE table_name = 'orders' AND op = 'DELETE' AND before.order_id IS NOT NULL),
l AS (SELECT order_id, count(*) AS blocking_lines FROM (SELECT DISTINCT * FROM order_items)
      WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT d.seq, d.order_id, l.blocking_lines FROM d JOIN l ON d.order_id = l.order_id
"""

PRODUCTS_QUALITY_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM shop_products GROUP BY ALL),
k AS (SELECT product_id, count(*) AS variants, max(copies) AS copies FROM r GROUP BY product_id)
SELECT DISTINCT * FROM (
  SELECT product_id, 'repeated_row' AS rule FROM k WHERE copies > 1
  UNION ALL SELECT product_id, 'primary_key' FROM k WHERE variants > 1
  UNION ALL SELECT product_id, 'product_name_null' FROM r WHERE product_name IS NULL
  UNION ALL SELECT product_id, 'price_null' FROM r WHERE price IS NULL
  UNION ALL SELECT product_id, 'stock_quantity_null' FROM r WHERE stock_quantity IS NULL
  UNION ALL SELECT product_id, 'product_name_too_long' FROM r WHERE length(rtrim(product_name, ' ')) > 100)
"""

ORDERS_QUALITY_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM shop_orders GROUP BY ALL),
k AS (SELECT order_id, count(*) AS variants, max(copies) AS copies FROM r GROUP BY order_id)
SELECT DISTINCT * FROM (
  SELECT order_id, 'repeated_row' AS rule FROM k WHERE copies > 1
  UNION ALL SELECT order_id, 'primary_key' FROM k WHERE variants > 1
  UNION ALL SELECT order_id, 'customer_fk' FROM r
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers))
"""

PLAYLISTS_QUALITY_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM playlists GROUP BY ALL),
k AS (SELECT id, count(*) AS variants, max(copies) AS copies FROM r GROUP BY id)
SELECT DISTINCT * FROM (
  SELECT id, 'repeated_row' AS rule FROM k WHERE copies > 1
  UNION ALL SELECT id, 'primary_key' FROM k WHERE variants > 1
  UNION ALL SELECT id, 'title_null' FROM r WHERE title IS NULL
  UNION ALL SELECT id, 'title_too_long' FROM r WHERE length(rtrim(title, ' ')) > 255
  UNION ALL SELECT id, 'user_fk' FROM r WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM listeners))
"""

LISTEN_HISTORY_QUALITY_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM listen_history GROUP BY ALL),
k AS (SELECT id, count(*) AS variants, max(copies) AS copies FROM r GROUP BY id)
SELECT DISTINCT * FROM (
  SELECT id, 'repeated_row' AS rule FROM k WHERE copies > 1
  UNION ALL SELECT id, 'primary_key' FROM k WHERE variants > 1
  UNION ALL SELECT id, 'user_fk' FROM r WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM listeners)
  UNION ALL SELECT id, 'track_fk' FROM r WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM tracks))
"""

CATALOG_QUALITY_SQL = """
WITH ar AS (SELECT *, count(*) AS copies FROM artists GROUP BY ALL),
ark AS (SELECT id, count(*) AS variants, max(copies) AS copies FROM ar GROUP BY id),
arh AS (SELECT artist_name, min(id) AS holder FROM ar WHERE artist_name IS NOT NULL GROUP BY artist_name),
al AS (SELECT *, count(*) AS copies FROM albums GROUP BY ALL),
alk AS (SELECT id, count(*) AS variants, max(copies) AS copies FROM al GROUP BY id),
tr AS (SELECT *, count(*) AS copies FROM tracks GROUP BY ALL),
trk AS (SELECT id, count(*) AS variants, max(copies) AS copies FROM tr GROUP BY id)
SELECT DISTINCT * FROM (
  SELECT 'artists' AS table_name, id, 'repeated_row' AS rule FROM ark WHERE copies > 1
  UNION ALL SELECT 'artists', id, 'primary_key' FROM ark WHERE variants > 1
  UNION ALL SELECT 'artists', id, 'artist_name_null' FROM ar WHERE artist_name IS NULL
  UNION ALL SELECT 'artists', id, 'artist_name_too_long' FROM ar WHERE length(rtrim(artist_name, ' ')) > 255
  UNION ALL SELECT 'artists', ar.id, 'artist_name_unique' FROM ar JOIN arh ON ar.artist_name = arh.artist_name
    WHERE ar.id > arh.holder
  UNION ALL SELECT 'albums', id, 'repeated_row' FROM alk WHERE copies > 1
  UNION ALL SELECT 'albums', id, 'primary_key' FROM alk WHERE variants > 1
  UNION ALL SELECT 'albums', id, 'title_null' FROM al WHERE title IS NULL
  UNION ALL SELECT 'albums', id, 'title_too_long' FROM al WHERE length(rtrim(title, ' ')) > 255
  UNION ALL SELECT 'albums', id, 'release_date_null' FROM al WHERE release_date IS NULL
  UNION ALL SELECT 'albums', id, 'release_date_future' FROM al WHERE release_date > DATE '2026-01-01'
  UNION ALL SELECT 'albums', id, 'artist_fk' FROM al
    WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artists)
  UNION ALL SELECT 'tracks', id, 'repeated_row' FROM trk WHERE copies > 1
  UNION ALL SELECT 'tracks', id, 'primary_key' FROM trk WHERE variants > 1
  UNION ALL SELECT 'tracks', id, 'title_null' FROM tr WHERE title IS NULL
  UNION ALL SELECT 'tracks', id, 'title_too_long' FROM tr WHERE length(rtrim(title, ' ')) > 255
  UNION ALL SELECT 'tracks', id, 'duration_null' FROM tr WHERE duration IS NULL
  UNION ALL SELECT 'tracks', id, 'duration_not_positive' FROM tr WHERE duration <= 0
  UNION ALL SELECT 'tracks', id, 'album_fk' FROM tr
    WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT id FROM albums))
"""
