"""Club spend reports on a club small enough to add up by hand. All rows are made up for the test."""

from __future__ import annotations

import pytest

from tablework.operators import club


@pytest.fixture
def tables(spark):
    """Two namesakes and a third player; the lounge costs 7 an hour, the hall 10."""
    return dict(
        players=spark.createDataFrame([(1, "Ida"), (2, "Ida"), (3, "Otto")], "player_id long, profile_name string"),
        zones=spark.createDataFrame([(1, "lounge", 7), (2, "hall", 10)], "zone_id long, zone_name string, price int"),
        computers=spark.createDataFrame([(1, "c1", 1), (2, "c2", 2), (3, "c3", None)], "computer_id long, cpu string, zone_id long"),
        # session 13 has no game, 14 no known player, 15 a computer without a zone
        sessions=spark.createDataFrame([(10, 1, 1, 2), (11, 2, 2, 1), (12, 3, 2, 3), (13, 3, 1, 9), (14, 8, 1, 1), (15, 1, 3, 1)],
                                       "session_id long, player_id long, computer_id long, duration_hours int"),
        games=spark.createDataFrame([(10, "Boats", "race"), (10, "Karts", "race"), (11, "Boats", "race"), (12, "Maze", "puzzle"),
                                     (12, "Boats", "race"), (12, "Farm", "idle"), (14, "Maze", "puzzle"), (15, "Maze", "puzzle"),
                                     (99, "Maze", "puzzle")], "session_id long, game_name string, genre string"))


def test_genre_spend(tables):
    rows = [tuple(r) for r in club.genre_spend(**tables, genres=("race", "puzzle")).collect()]
    # Ida: 2 h x 7 for two games, and 1 h x 10 of the namesake; Otto: 3 h x 10 in each genre, ordered by genre
    assert rows == [("Ida", "race", 38), ("Otto", "puzzle", 30), ("Otto", "race", 30)]


def test_session_spend(tables):
    rows = {(r["profile_name"], r["game_name"], r["zone_name"], r["total_spent"]) for r in club.session_spend(**tables).collect()}
    assert rows == {("Ida", "Boats", "lounge", 14), ("Ida", "Karts", "lounge", 14), ("Ida", "Boats", "hall", 10),
                    ("Otto", "Maze", "hall", 30), ("Otto", "Boats", "hall", 30), ("Otto", "Farm", "hall", 30)}
