"""Gaming-club spend reports.

The club keeps players, game zones (with an hourly price), computers in zones,
gaming sessions on computers, and the games played in each session. A session's
full price (zone price x hours) is counted once for every game played in it, so
a session with two games counts twice and one with none counts nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Genres of the flagship spend report.
REPORT_GENRES = ("ECONOMY", "PROMO", "STANDARD")


def priced_sessions(players: DataFrame, sessions: DataFrame, computers: DataFrame,
                    zones: DataFrame) -> DataFrame:
    """Sessions whose player, computer and zone exist, with the session price.

    The two small dimensions (computers, zones) are joined to each other first so
    the large session table meets them once.
    """
    placed = (computers.select("computer_id", "cpu", "zone_id")
              .join(zones.select("zone_id", "zone_name", "price"), "zone_id"))
    return (sessions.select("session_id", "player_id", "computer_id", "duration_hours")
            .join(placed, "computer_id")
            .join(players.select("player_id", "profile_name"), "player_id")
            .withColumn("total_spent", (F.col("price") * F.col("duration_hours")).cast("int")))


def session_spend(players: DataFrame, sessions: DataFrame, computers: DataFrame,
                  zones: DataFrame, games: DataFrame) -> DataFrame:
    """One priced row per game played (repeated game rows each give a row)."""
    return (games.select("session_id", "game_name", "genre")
            .join(priced_sessions(players, sessions, computers, zones), "session_id")
            .select("profile_name", "game_name", "genre",
                    F.col("duration_hours").cast("int").alias("duration_hours"), "cpu", "zone_name",
                    F.col("price").cast("int").alias("price"), "total_spent"))


def genre_spend(players: DataFrame, sessions: DataFrame, computers: DataFrame,
                zones: DataFrame, games: DataFrame,
                genres: Iterable[str] = REPORT_GENRES) -> DataFrame:
    """Money spent per profile name and genre for ``genres``, largest first.

    Games are filtered to the genres at the scan and counted per session, one
    count per genre, before the join: the join then carries one row per
    session instead of one per game, and multiplying the session price by a
    genre's count gives the same sum. The count is a partial aggregate, so a
    session with a huge number of games collapses on the map side, and its
    shuffle by session also serves the join. Players sharing a profile name
    merge, as the report groups by name. Ties break by name, then genre.
    """
    genres = list(dict.fromkeys(genres))
    played = (games.filter(F.col("genre").isin(genres))
              .groupBy("session_id")
              .agg(*[F.count_if(F.col("genre") == F.lit(g)).alias(f"_games{i}") for i, g in enumerate(genres)]))
    per_genre = F.inline(F.array(*[F.struct(F.lit(g).alias("genre"), F.col(f"_games{i}").alias("games"))
                                   for i, g in enumerate(genres)]))
    spend = (played.join(priced_sessions(players, sessions, computers, zones)
                         .select("session_id", "profile_name", "total_spent"), "session_id")
             .select("profile_name", "total_spent", per_genre)
             .filter(F.col("games") > 0)
             .groupBy("profile_name", "genre")
             .agg(F.sum(F.col("total_spent").cast("long") * F.col("games")).alias("total_spent_sum")))
    return spend.orderBy(F.col("total_spent_sum").desc(), F.col("profile_name").asc(), F.col("genre").asc())
