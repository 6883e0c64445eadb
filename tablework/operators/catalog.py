"""Music catalog queries: the album-duration view and keyed lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.lookup import lookup

ALBUM_DURATIONS_VIEW = "all_albums_duration"


def album_durations(albums: DataFrame, artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each album with a known artist and at least one track: title, genre, artist, total duration.

    Tracks are summed per album before the join (one row per album instead of
    one per track). Albums with equal titles stay separate because the album id
    is the grouping key; rows come in album id order, the id itself not output.
    A null duration is skipped, and an album whose durations are all null sums
    to null.
    """
    per_album = (tracks.select("id", "title", "duration", "album_id").distinct()
                 .filter(F.col("album_id").isNotNull())
                 .groupBy("album_id")
                 .agg(F.sum("duration").alias("album_duration")))
    named = (albums.select("id", "title", "genre", "artist_id").distinct()
             .join(artists.select(F.col("id").alias("artist_id"), "artist_name").distinct(), "artist_id"))
    return (named.join(per_album, F.col("id") == F.col("album_id"))
            .orderBy(F.col("id").asc())
            .select(F.col("title").alias("album_title"), "genre", "artist_name", "album_duration"))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name (or replace) a query as a temporary view and read it back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def plays_by_user(history: DataFrame, user_ids: DataFrame | Iterable) -> DataFrame:
    return lookup(history, "user_id", user_ids, ["id", "user_id", "track_id", "listened_at"])


def tracks_by_album(tracks: DataFrame, album_ids: DataFrame | Iterable) -> DataFrame:
    return lookup(tracks, "album_id", album_ids, ["id", "title", "duration", "album_id"])


def albums_by_artist(albums: DataFrame, artist_ids: DataFrame | Iterable) -> DataFrame:
    return lookup(albums, "artist_id", artist_ids, ["id", "title", "release_date", "genre", "artist_id"])


def tracks_by_title(tracks: DataFrame, titles: DataFrame | Iterable) -> DataFrame:
    """Exact title match: case, accents and surrounding blanks all count."""
    return lookup(tracks, "title", titles, ["id", "title", "duration", "album_id"])
