"""Jobs on the accounts of listeners and customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators import erasure, people, wallets
from tablework.plans.defaults import TODAY
from tablework.session import new_run_dir
from tablework.sources.schemas import WALLET_SCHEMA
from tablework.sources.tables import read_table, table_path
from tablework.sources.versions import commit


def provision_wallets(spark: SparkSession, root: str, today: dt.date = TODAY, out: str | None = None) -> DataFrame:
    """Give each account whose insert succeeds a wallet with balance 0.00; write and return the whole wallet table."""
    path = f"{out or new_run_dir(spark, 'provision_wallets')}/user_wallet"
    (wallets.provision_wallets(read_table(spark, root, "listeners"), today, read_table(spark, root, "user_wallet"))
     .write.parquet(path))
    return spark.read.schema(WALLET_SCHEMA).parquet(path)


PROVISION_WALLETS_SQL = """
WITH fits AS (
    SELECT user_name, min(id) AS user_id FROM listeners
    WHERE length(rtrim(user_name, ' ')) <= 255 AND coalesce(length(rtrim(email, ' ')), 0) <= 255
      AND created_at <= DATE '2026-01-01' AND subscription_type IN ('standard', 'premium', 'vip')
    GROUP BY user_name)
SELECT DISTINCT user_id, current_balance FROM user_wallet
UNION ALL
SELECT user_id, CAST(0 AS DECIMAL(10, 2)) FROM fits WHERE user_id NOT IN (SELECT user_id FROM user_wallet)
"""


def erase_listeners(spark: SparkSession, root: str, requests: DataFrame, out: str | None = None, store: str | None = None) -> DataFrame:
    """Erase the accounts that ``requests`` names (``user_id``) from all five tables that hold or refer to them.

    Writes the tables anew under ``out``, laid out like ``root``, checks that nothing there refers to an erased account
    or playlist, and commits them to ``store`` as one version. Unknown and null ids in the requests are ignored.
    Returns one receipt per erased account with the number of distinct rows removed.
    """
    out = out or new_run_dir(spark, "erase_listeners")
    names = (*erasure.OWNERS, "playlist_tracks")
    tables = {name: read_table(spark, root, name) for name in names}
    erasure.accounts_to_erase(tables["listeners"], requests).write.parquet(f"{out}/erased")
    erased = spark.read.schema("user_id long").parquet(f"{out}/erased")
    erasure.receipts(tables, erased).write.parquet(f"{out}/receipts")
    for name, rows in erasure.remaining_rows(tables, erased).items():
        rows.write.parquet(table_path(out, name))
    written = {name: read_table(spark, out, name) for name in names}
    missed = erasure.left_behind(written, erased, erasure.erased_playlists(tables["playlists"], erased)).first()
    if missed:
        raise RuntimeError(f"{missed['table_name']} still refers to an erased account; nothing was committed")
    commit(spark, store or out, {name: table_path(out, name) for name in names})
    return spark.read.parquet(f"{out}/receipts")


def merge_customers(spark: SparkSession, root: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """Find customers registered more than once and bring each person's orders together under the smallest of their ids.

    Writes the orders anew with person_id as their customer and commits them. Returns customer_id, person_id and
    person_orders, the number of orders of all ids of that person.
    """
    out = out or new_run_dir(spark, "merge_customers")
    orders = read_table(spark, root, "shop_orders")
    people.people(read_table(spark, root, "shop_customers")).write.parquet(f"{out}/people")
    persons = spark.read.schema("customer_id long, person_id long").parquet(f"{out}/people")
    people.orders_by_person(orders, persons).write.parquet(table_path(out, "shop_orders"))
    commit(spark, store or out, {"shop_orders": table_path(out, "shop_orders")})
    counts = (read_table(spark, out, "shop_orders").groupBy(F.col("customer_id").alias("person_id"))
              .agg(F.count("*").alias("person_orders")))
    return persons.join(counts, "person_id", "left").select("customer_id", "person_id", F.coalesce("person_orders", F.lit(0)).alias("person_orders"))


MERGE_CUSTOMERS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS email FROM shop_customers),
links AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM c x JOIN c y ON x.email = y.email WHERE x.email <> ''),
reached(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
persons AS (
    SELECT customer_id, coalesce(min(b), customer_id) AS person_id
    FROM (SELECT DISTINCT customer_id FROM c) LEFT JOIN reached ON customer_id = a GROUP BY customer_id)
SELECT p.customer_id, p.person_id, coalesce(n.orders, 0) AS person_orders
FROM persons p LEFT JOIN (
    SELECT q.person_id, count(*) AS orders FROM (SELECT DISTINCT * FROM shop_orders) o JOIN persons q USING (customer_id)
    GROUP BY q.person_id) n ON p.person_id = n.person_id
"""
