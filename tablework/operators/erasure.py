"""Erase listener accounts with every row that refers to them, as cascading references would."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The column by which a table's rows belong to an account, for each table that refers to accounts itself.
OWNERS = {"listeners": "id", "user_wallet": "user_id", "playlists": "user_id", "listen_history": "user_id"}


def accounts_to_erase(listeners: DataFrame, requests: DataFrame) -> DataFrame:
    """The requested accounts (``user_id``) that exist, once each."""
    wanted = requests.select("user_id")
    return listeners.select(F.col("id").alias("user_id")).join(wanted, "user_id", "left_semi").distinct()


def _owned(table: DataFrame, owner: str, erased: DataFrame, how: str) -> DataFrame:
    """The rows of ``table`` that belong to an erased account (``left_semi``) or do not (``left_anti``)."""
    gone = erased.select(F.col("user_id").alias("_gone"))
    return table.join(gone, table[owner] == gone["_gone"], how)


def remaining_rows(tables: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """Each table without the rows of erased accounts and without the links of their playlists.

    Rows whose account or playlist is null or unknown stay, and so do repeated rows of others.
    """
    kept = {name: _owned(tables[name], owner, erased, "left_anti") for name, owner in OWNERS.items()}
    playlists = erased_playlists(tables["playlists"], erased)
    return kept | {"playlist_tracks": tables["playlist_tracks"].join(playlists, "playlist_id", "left_anti")}


def erased_playlists(playlists: DataFrame, erased: DataFrame) -> DataFrame:
    return _owned(playlists, "user_id", erased, "left_semi").select(F.col("id").alias("playlist_id"), "user_id")


def receipts(tables: dict[str, DataFrame], erased: DataFrame) -> DataFrame:
    """For each erased account the number of distinct rows removed: wallets, playlists, playlist_links, plays."""
    playlists = erased_playlists(tables["playlists"], erased).distinct()
    removed = {
        "wallets": _owned(tables["user_wallet"], "user_id", erased, "left_semi").distinct(),
        "playlists": _owned(tables["playlists"], "user_id", erased, "left_semi").distinct(),
        "playlist_links": tables["playlist_tracks"].join(playlists, "playlist_id").distinct(),
        "plays": _owned(tables["listen_history"], "user_id", erased, "left_semi").distinct(),
    }
    found = erased
    for name, rows in removed.items():
        found = found.join(rows.groupBy("user_id").agg(F.count("*").alias(name)), "user_id", "left")
    return found.select("user_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in removed))


def left_behind(tables: dict[str, DataFrame], erased: DataFrame, playlists: DataFrame) -> DataFrame:
    """Names of tables with a row that still refers to an erased account or playlist; no rows if all are gone."""
    found = tables["playlist_tracks"].join(playlists, "playlist_id", "left_semi").select(F.lit("playlist_tracks").alias("table_name"))
    for name, owner in OWNERS.items():
        found = found.union(_owned(tables[name], owner, erased, "left_semi").select(F.lit(name)))
    return found
