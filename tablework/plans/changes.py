"""Change-feed jobs: merge feeds into tables, refresh totals, write the audit log.

Inputs are never overwritten: each run writes its new table versions under a
fresh folder, and readers switch to it once the job has finished.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.keys import high_water_mark
from tablework.operators import changes as ch
from tablework.plans.defaults import AS_OF
from tablework.session import new_run_dir
from tablework.sources.schemas import SCHEMAS
from tablework.sources.tables import read_table


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_item_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the order-line feed into order_items; skipped records are written beside it."""
    out = out or new_run_dir(spark, "order_items_merge")
    feed, skipped = ch.feed_of(read_table(spark, root, "shop_changes"), "order_items", "order_item_id")
    merged = ch.merge_latest(read_table(spark, root, "order_items"), feed, "order_item_id", ch.ITEM_COLUMNS)
    skipped.select("seq", "op", "reason").write.mode("errorifexists").parquet(f"{out}/skipped_changes")
    return _write(merged, f"{out}/order_items")


def apply_order_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the order feed into shop_orders, refusing deletes of orders that still have lines."""
    out = out or new_run_dir(spark, "orders_merge")
    feed, skipped = ch.feed_of(read_table(spark, root, "shop_changes"), "orders", "order_id")
    merged, refused = ch.apply_order_changes(read_table(spark, root, "shop_orders"), feed,
                                             read_table(spark, root, "order_items"))
    refused.select("seq", "order_id").write.mode("errorifexists").parquet(f"{out}/refused_deletes")
    skipped.select("seq", "op", "reason").write.mode("errorifexists").parquet(f"{out}/skipped_changes")
    return _write(merged, f"{out}/shop_orders")


def refresh_order_totals(spark: SparkSession, root: str, both: bool = False, now: dt.datetime = AS_OF,
                         out: str | None = None) -> DataFrame:
    """Totals of the orders the order-line feed touches; the orders table and audit rows are rewritten.

    With ``both`` an UPDATE also refreshes the order an item moved away from.
    """
    out = out or new_run_dir(spark, "order_totals_refresh")
    feed, _ = ch.feed_of(read_table(spark, root, "shop_changes"), "order_items", "order_item_id")
    orders = read_table(spark, root, "shop_orders")
    totals = _write(ch.refresh_order_totals(orders, read_table(spark, root, "order_items"), feed, both),
                    f"{out}/refreshed_totals")
    ch.rewrite_totals(orders, totals).write.mode("errorifexists").parquet(f"{out}/shop_orders")
    ch.total_refresh_audit(feed, F.lit(now), orders).write.mode("errorifexists").parquet(f"{out}/order_log")
    return totals


def refresh_order_totals_both(spark: SparkSession, root: str) -> DataFrame:
    return refresh_order_totals(spark, root, both=True)


def order_audit_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The order audit log built from the order change feed, appended to the log table.

    New rows are numbered above the highest ``log_id`` that the log holds.
    """
    out = out or new_run_dir(spark, "order_log")
    try:
        after = high_water_mark(spark.read.parquet(f"{out}/order_log"), "log_id")
    except AnalysisException:  # no log yet
        after = 0
    log = ch.order_audit_log(read_table(spark, root, "shop_changes"), after)
    log.write.mode("append").parquet(f"{out}/order_log")
    return spark.read.parquet(f"{out}/order_log")


def insert_order_lines(spark: SparkSession, root: str, batch: DataFrame, now: dt.datetime = AS_OF,
                       out: str | None = None) -> DataFrame:
    """All-or-nothing insert of ``batch`` (``seq`` plus the order-line columns) into order_items.

    Violations are written with their rule; if there are none the batch is
    appended and an INSERT change (after image set, before null, in the shape
    of the change feed) is written per appended row. Returns the resulting table.
    """
    out = out or new_run_dir(spark, "order_items_insert")
    items = read_table(spark, root, "order_items")
    violations = ch.insert_batch_violations(batch, items, read_table(spark, root, "shop_orders"),
                                            read_table(spark, root, "shop_products"))
    violations.write.mode("errorifexists").parquet(f"{out}/violations")
    passes = spark.read.parquet(f"{out}/violations").isEmpty()
    given = items.select(*ch.ITEM_COLUMNS).distinct()
    if passes:
        appended = batch.select(*ch.ITEM_COLUMNS)
        feed_schema = SCHEMAS["shop_changes"]
        image_type = feed_schema["after"].dataType
        after = F.struct(*[(F.col(f.name) if f.name in ch.ITEM_COLUMNS else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in image_type.fields])
        (batch.select("seq", F.lit("order_items").alias("table_name"), F.lit("INSERT").alias("op"),
                      F.lit(now).cast(feed_schema["changed_at"].dataType).alias("changed_at"),
                      F.lit(None).cast(image_type).alias("before"), after.alias("after"))
         .write.mode("errorifexists").parquet(f"{out}/changes"))
        result = given.unionByName(appended)
    else:
        result = given
    return _write(result.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["order_items"].fields]),
                  f"{out}/order_items")


APPLY_ITEM_CHANGES_SQL = """
WITH f AS (SELECT DISTINCT ON (seq) seq, op, after,
                  CASE WHEN op = 'DELETE' THEN before.order_item_id ELSE after.order_item_id END AS k
           FROM shop_changes WHERE table_name = 'order_items'),
u AS (SELECT * FROM f WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND k IS NOT NULL),
l AS (SELECT DISTINCT ON (k) k, op, after FROM u ORDER BY k, seq DESC)
SELECT * FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items) i
WHERE order_item_id NOT IN (SELECT k FROM l)
UNION ALL
SELECT after.order_item_id, after.order_id, after.product_id, after.quantity, after.price FROM l WHERE op <> 'DELETE'
"""

APPLY_ORDER_CHANGES_SQL = """
WITH f AS (SELECT DISTINCT ON (seq) seq, op, after,
                  CASE WHEN op = 'DELETE' THEN before.order_id ELSE after.order_id END AS k
           FROM shop_changes WHERE table_name = 'orders'),
u AS (SELECT * FROM f WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND k IS NOT NULL
      AND NOT (op = 'DELETE' AND k IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL))),
l AS (SELECT DISTINCT ON (k) k, op, after FROM u ORDER BY k, seq DESC)
SELECT * FROM (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM shop_orders) o
WHERE order_id NOT IN (SELECT k FROM l)
UNION ALL
SELECT after.order_id, after.customer_id, after.order_date, after.total_amount FROM l WHERE op <> 'DELETE'
"""

ORDER_AUDIT_LOG_SQL = """
WITH f AS (SELECT DISTINCT ON (seq) * FROM shop_changes
           WHERE table_name = 'orders' AND op IN ('INSERT', 'UPDATE', 'DELETE'))
SELECT row_number() OVER (ORDER BY seq) AS log_id,
       CASE WHEN op = 'DELETE' THEN before.order_id ELSE after.order_id END AS order_id,
       CASE WHEN op = 'DELETE' THEN before.customer_id ELSE after.customer_id END AS customer_id,
       op AS action, changed_at AS log_date
FROM f
"""


def _refresh_totals_sql(both: bool) -> str:
    """Touched existing orders with their lines as they stood right after each order's last touching change."""
    moved_from = ("UNION ALL SELECT seq, before.order_id FROM v WHERE op = 'UPDATE' AND before IS NOT NULL"
                  if both else "")
    return f"""
WITH v AS (
  SELECT * FROM (
    SELECT seq, op, before, after,
           CASE WHEN op = 'DELETE' THEN before.order_item_id ELSE after.order_item_id END AS k,
           CASE WHEN op = 'DELETE' THEN before.order_id ELSE after.order_id END AS touched
    FROM (SELECT DISTINCT * FROM shop_changes WHERE table_name = 'order_items')
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE'))
  WHERE k IS NOT NULL),
iv AS (SELECT *, lead(seq) OVER (PARTITION BY k ORDER BY seq) AS valid_to FROM v),
touches AS (SELECT seq, touched AS order_id FROM v {moved_from}),
t AS (SELECT order_id, max(seq) AS touch_seq FROM touches
      WHERE order_id IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders) GROUP BY order_id),
fc AS (SELECT k, min(seq) AS first_seq FROM v GROUP BY k),
g AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items),
amounts AS (
  SELECT t.order_id, g.quantity * g.price AS amount
  FROM g JOIN t ON g.order_id = t.order_id LEFT JOIN fc ON fc.k = g.order_item_id
  WHERE fc.first_seq IS NULL OR t.touch_seq < fc.first_seq
  UNION ALL
  SELECT t.order_id, iv.after.quantity * iv.after.price
  FROM iv JOIN t ON iv.after.order_id = t.order_id
  WHERE iv.op <> 'DELETE' AND iv.seq <= t.touch_seq AND (iv.valid_to IS NULL OR t.touch_seq < iv.valid_to))
SELECT t.order_id, CAST(round(coalesce(sum(a.amount), 0), 0) AS DECIMAL(10,2)) AS total_amount
FROM t LEFT JOIN amounts a ON a.order_id = t.order_id
GROUP BY t.order_id
"""


REFRESH_ORDER_TOTALS_SQL = _refresh_totals_sql(both=False)
REFRESH_ORDER_TOTALS_BOTH_SQL = _refresh_totals_sql(both=True)


def order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every state each order had, from the given table through the change feed; rows without ``to_seq`` are current."""
    return ch.order_versions(*(read_table(spark, root, name) for name in ("shop_orders", "shop_changes", "order_items")))


ORDER_VERSIONS_SQL = """
WITH f AS (
    SELECT seq, op, CASE WHEN op = 'DELETE' THEN before.order_id ELSE after.order_id END AS order_id,
           after.customer_id AS customer_id, after.order_date AS order_date, after.total_amount AS total_amount
    FROM (SELECT DISTINCT * FROM shop_changes)
    WHERE table_name = 'orders' AND op IN ('INSERT', 'UPDATE', 'DELETE')),
a AS (
    SELECT * FROM f WHERE order_id IS NOT NULL
      AND (op <> 'DELETE' OR NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = f.order_id))
    UNION ALL
    SELECT DISTINCT CAST(NULL AS BIGINT), 'given', order_id, customer_id, order_date, total_amount FROM shop_orders),
v AS (
    SELECT *, count(*) FILTER (op <> 'DELETE') OVER (PARTITION BY order_id ORDER BY seq NULLS FIRST) AS version,
           lead(seq) OVER (PARTITION BY order_id ORDER BY seq NULLS FIRST) AS to_seq
    FROM a)
SELECT order_id, version, customer_id, order_date, total_amount, seq AS from_seq, to_seq FROM v WHERE op <> 'DELETE'
"""
