"""Wallet provisioning for listener accounts.

Every successfully inserted account gets one wallet with balance 0.00. An
insert succeeds when the account has user name, creation date and tier; the
name is at most 255 characters (trailing blanks ignored) and no lower id has
exactly that name; the creation date is not after ``today``; the tier is one of
the allowed ones; and the id carries no second, different row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.text import too_long
from tablework.operators.loading import keys_with_variants
from tablework.sources.schemas import MONEY, SUBSCRIPTION_TYPES

LISTENER_COLUMNS = ("id", "user_name", "email", "created_at", "subscription_type")


def successful_inserts(accounts: DataFrame, today: dt.date) -> DataFrame:
    """Ids of the account inserts that succeed (one row per id)."""
    rows = accounts.select(*LISTENER_COLUMNS).distinct()
    checked = rows.join(keys_with_variants(rows, "id"), "id", "left")
    holders = (rows.filter(F.col("user_name").isNotNull())
               .groupBy("user_name").agg(F.min("id").alias("_holder")))
    ok = (F.col("user_name").isNotNull() & F.col("created_at").isNotNull() & F.col("subscription_type").isNotNull()
          & ~too_long("user_name", 255)
          & (F.col("created_at") <= F.lit(today))
          & F.col("subscription_type").isin(list(SUBSCRIPTION_TYPES))
          & F.col("_variants").isNull()
          & (F.col("_holder") == F.col("id")))
    return checked.join(holders, "user_name", "left").filter(ok).select(F.col("id").alias("user_id"))


def inserts_in_id_order(accounts: DataFrame, today: dt.date) -> DataFrame:
    """Ids of the inserts that succeed when they run one at a time in id order.

    Here a failed insert leaves its name free, so of the accounts that break no other rule the lowest id gets the
    name. E-mails are held to 255 characters as well.
    """
    fits = (F.col("user_name").isNotNull() & ~too_long("user_name", 255)
            & (F.col("email").isNull() | ~too_long("email", 255))
            & (F.col("created_at") <= F.lit(today))
            & F.col("subscription_type").isin(list(SUBSCRIPTION_TYPES)))
    return accounts.filter(fits).groupBy("user_name").agg(F.min("id").alias("user_id")).select("user_id")


def provision_wallets(accounts: DataFrame, today: dt.date, existing: DataFrame) -> DataFrame:
    """The wallet table after every account insert: wallets made before stay as they are, exact repeats once.

    An account that has a wallet gets no second one, so running this again changes nothing.
    """
    new = inserts_in_id_order(accounts, today).join(existing.select("user_id"), "user_id", "left_anti")
    return (existing.select("user_id", "current_balance").distinct()
            .unionByName(new.select("user_id", F.lit(0).cast(MONEY).alias("current_balance"))))
