"""Table-access audit of the music service's roles against their grants.

It reports; it enforces nothing. An access is allowed only if a grant names the
role, the table and the privilege, or ALL privileges on that table; anything
else is denied by default. Routines run with the caller's rights, so a routine
call is allowed only if the caller's grants cover every table access the
routine (and any trigger it fires) makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Privileges that a grant of ALL on a table covers.
TABLE_PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER")

# Grants of the music service's roles: (role, table, privilege); ALL means every table privilege.
GRANTS = (
    ("recommendation_creator", "listen_history", "SELECT"),
    ("recommendation_creator", "playlist_tracks", "INSERT"),
    ("finance_manager", "user_wallet", "SELECT"),
    ("support_manager", "users", "ALL"),
    ("support_manager", "user_wallet", "SELECT"),
)


def grant_table(spark: SparkSession, grants=GRANTS) -> DataFrame:
    """One row per (role, table_name, privilege) granted, with ALL expanded."""
    rows = spark.createDataFrame(list(grants), "role string, table_name string, privilege string")
    return (rows.withColumn("privilege",
                            F.explode(F.when(F.col("privilege") == "ALL",
                                             F.array(*[F.lit(p) for p in TABLE_PRIVILEGES]))
                                      .otherwise(F.array(F.col("privilege")))))
            .distinct())


def access_audit(accesses: DataFrame, grants: DataFrame) -> DataFrame:
    """Accesses per (role, table_name, privilege) occurring, and whether a grant allows them.

    Accesses are counted first (a partial aggregate), so only one row per
    distinct access kind meets the grants; the grant table is a short literal
    list, so broadcasting it is bounded.
    """
    counted = accesses.groupBy("role", "table_name", "privilege").agg(F.count(F.lit(1)).alias("accesses"))
    allowed = grants.select("role", "table_name", "privilege").distinct().withColumn("allowed", F.lit(True))
    return (counted.join(F.broadcast(allowed), ["role", "table_name", "privilege"], "left")
            .select("role", "table_name", "privilege", "accesses",
                    F.coalesce(F.col("allowed"), F.lit(False)).alias("allowed")))


# Table accesses each music-service routine makes, all with the caller's rights:
# the playlist procedure reads tracks and playlists and inserts the link; a user
# insert fires the wallet trigger, which inserts into user_wallet.
ROUTINE_ACCESSES = (
    ("add_track_to_playlist", "tracks", "SELECT"),
    ("add_track_to_playlist", "playlists", "SELECT"),
    ("add_track_to_playlist", "playlist_tracks", "INSERT"),
    ("insert_user", "users", "INSERT"),
    ("insert_user", "user_wallet", "INSERT"),
)


def routine_access_table(spark: SparkSession, accesses=ROUTINE_ACCESSES) -> DataFrame:
    return spark.createDataFrame(list(accesses), "routine string, table_name string, privilege string").distinct()


def routine_access_audit(calls: DataFrame, needs: DataFrame, grants: DataFrame) -> DataFrame:
    """Calls per (role, routine), whether the role's grants cover every access the routine makes, and what is missing.

    ``calls`` holds (role, routine) per call. A routine with no declared
    accesses is denied by default. Calls are counted first (a partial
    aggregate), so only one row per (role, routine) meets the short literal
    tables of needs and grants, whose broadcast is bounded.
    """
    counted = calls.groupBy("role", "routine").agg(F.count(F.lit(1)).alias("calls"))
    granted = grants.select("role", "table_name", "privilege").distinct().withColumn("_granted", F.lit(True))
    lack = F.when(F.col("table_name").isNotNull() & F.col("_granted").isNull(),
                  F.concat_ws(" on ", F.col("privilege"), F.col("table_name")))
    return (counted.join(F.broadcast(needs.withColumn("_declared", F.lit(True))), "routine", "left")
            .join(F.broadcast(granted), ["role", "table_name", "privilege"], "left")
            .groupBy("role", "routine", "calls")
            .agg(F.max("_declared").alias("_declared"), F.sort_array(F.collect_set(lack)).alias("missing"))
            .select("role", "routine", "calls",
                    (F.coalesce(F.col("_declared"), F.lit(False)) & (F.size("missing") == 0)).alias("allowed"),
                    "missing"))
