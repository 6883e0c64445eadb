"""What listeners play: daily charts, tracks to recommend for a playlist, and the audience of each artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.joins import dealt_anew
from tablework.functions.keys import number_rows


def daily_counts(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """day, track_id, plays for each known track and each day it was played; ``plays`` has one row a play."""
    counts = (plays.filter(F.col("track_id").isNotNull())
              .groupBy(F.to_date("listened_at").alias("day"), "track_id").agg(F.count("*").alias("plays")))
    return counts.join(tracks.select(F.col("id").alias("track_id")), "track_id", "left_semi").select("day", "track_id", "plays")


def daily_charts(counts: DataFrame, tracks: DataFrame, places: int = 10, is_total: bool = False) -> DataFrame:
    """The ``places`` most-played tracks of each day, ties to the lower track_id, with their stored titles.

    ``counts`` may hold several rows for a day and track; they add up. With ``is_total`` it holds one row for each, which
    spares a task from keeping all of them in memory once more. The rank keeps ``places`` rows a day before the shuffle
    already.
    """
    totals = counts if is_total else counts.groupBy("day", "track_id").agg(F.sum("plays").alias("plays"))
    order = Window.partitionBy("day").orderBy(F.desc("plays"), "track_id")
    best = totals.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= places)
    titles = tracks.select(F.col("id").alias("track_id"), "title").distinct()
    return best.join(titles, "track_id", "left").select("day", "place", "track_id", "title", "plays")


def recommend_tracks(playlists: DataFrame, links: DataFrame, plays: DataFrame, tracks: DataFrame, albums: DataFrame,
                     places: int = 10) -> DataFrame:
    """For each playlist, the most-played tracks of its owner's favourite genre that are new to owner and playlist.

    The tracks of each genre are ranked once. A playlist then walks down that ranking: with e excluded tracks among
    those it passes, it needs the first ``places`` + e ranks, and no more of the genre is ever paired with it. An excluded
    track is passed only if fewer than ``places`` others stand above it, which its rank and its number among the
    excluded ones tell. Returns playlist_id, track_id, place, plays.
    """
    genres = (tracks.select("id", "album_id").distinct()
              .join(albums.filter(F.col("genre").isNotNull()).select(F.col("id").alias("album_id"), "genre").distinct(), "album_id")
              .select(F.col("id").alias("track_id"), "genre"))
    heard = (plays.distinct().filter(F.col("user_id").isNotNull()).groupBy("user_id", "track_id").agg(F.count("*").alias("plays"))
             .join(genres, "track_id"))
    favourite = (heard.groupBy("user_id", "genre").agg(F.sum("plays").alias("plays")).groupBy("user_id")
                 .agg(F.min(F.struct((-F.col("plays")).alias("n"), "genre"))["genre"].alias("genre")))
    totals = heard.groupBy("genre", "track_id").agg(F.sum("plays").alias("plays")).withColumn("_less", -F.col("plays"))
    numbered = number_rows(totals, ["genre", "_less", "track_id"], "_number")
    firsts = numbered.groupBy("genre").agg(F.min("_number").alias("_first"))
    ranking = numbered.join(firsts, "genre").select("genre", "track_id", "plays", (F.col("_number") - F.col("_first") + 1).alias("rank"))

    owned = (playlists.select(F.col("id").alias("playlist_id"), "user_id").distinct()
             .join(dealt_anew(favourite), "user_id"))
    known = heard.select("user_id", "track_id", "genre").join(ranking.select("track_id", "rank"), "track_id")
    passed = (owned.join(known, ["user_id", "genre"]).select("playlist_id", "rank")
              .union(links.select("playlist_id", "track_id").join(ranking.select("track_id", "genre", "rank"), "track_id")
                     .join(owned.select("playlist_id", "genre"), ["playlist_id", "genre"]).select("playlist_id", "rank")).distinct())
    nth = F.row_number().over(Window.partitionBy("playlist_id").orderBy("rank"))
    passed = passed.withColumn("_nth", nth).filter(F.col("rank") - F.col("_nth") < places).select("playlist_id", "rank")
    needed = passed.groupBy("playlist_id").agg(F.count("*").alias("_passed"))
    walked = (owned.join(needed, "playlist_id", "left")
              .select("playlist_id", "genre", F.explode(F.sequence(F.lit(1), F.lit(places) + F.coalesce("_passed", F.lit(0)))).alias("rank"))
              .join(passed, ["playlist_id", "rank"], "left_anti"))
    place = F.row_number().over(Window.partitionBy("playlist_id").orderBy("rank"))
    return (walked.join(ranking, ["genre", "rank"]).withColumn("place", place).select("playlist_id", "track_id", "place", "plays"))


def artist_audience(plays: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """artist_id, month, artist_name, plays, listeners, new_listeners for each artist and month with a play.

    ``plays`` has one row a play. They are counted per track, listener and month before they meet the catalog, so neither
    a hit nor a busy listener brings all its plays to one task. A listener is new in the first month with a play of the
    artist; plays without a user_id count as plays only.
    """
    by = (albums.select(F.col("id").alias("album_id"), "artist_id").distinct()
          .join(artists.select(F.col("id").alias("artist_id"), "artist_name"), "artist_id"))
    catalog = tracks.select(F.col("id").alias("track_id"), "album_id").distinct().join(by, "album_id")
    month = F.trunc("listened_at", "month").alias("month")
    counts = (plays.filter(F.col("track_id").isNotNull()).groupBy("track_id", "user_id", month).agg(F.count("*").alias("plays"))
              .join(dealt_anew(catalog.select("track_id", "artist_id", "artist_name")), "track_id")
              .groupBy("artist_id", "artist_name", "user_id", "month").agg(F.sum("plays").alias("plays")))
    first = F.min("month").over(Window.partitionBy("artist_id", "artist_name", "user_id"))
    is_new = F.col("user_id").isNotNull() & (F.col("month") == F.col("_first"))
    return (counts.withColumn("_first", first).groupBy("artist_id", "month", "artist_name")
            .agg(F.sum("plays").alias("plays"), F.count("user_id").alias("listeners"), F.count_if(is_new).alias("new_listeners")))
