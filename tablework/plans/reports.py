"""Report jobs over the shop and music extracts under a root folder.

Each job takes ``(spark, root)`` (plus its parameters) and returns the result
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their file names; the tests compare the two.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tablework.operators import catalog, charts, shop_reports
from tablework.session import new_run_dir
from tablework.sources import layouts
from tablework.sources.tables import read_table, table_path
from tablework.sources.versions import commit, committed


def _shop(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "customers": read_table(spark, root, "shop_customers"),
        "orders": read_table(spark, root, "shop_orders"),
        "items": read_table(spark, root, "order_items"),
        "products": read_table(spark, root, "shop_products"),
    }


def client_category_counts(spark: SparkSession, root: str, join_hint: str | None = None) -> DataFrame:
    return shop_reports.client_category_counts(**_shop(spark, root), join_hint=join_hint)


def client_category_extremes(spark: SparkSession, root: str, join_hint: str | None = None) -> DataFrame:
    """Per active client, the most and fewest purchases in one category.

    ``join_hint="merge"`` runs the joins without hashing, as a session that
    turns hash joins off would; the result is the same.
    """
    return shop_reports.client_category_extremes(client_category_counts(spark, root, join_hint))


def client_category_extremes_correlated(spark: SparkSession, root: str) -> DataFrame:
    return shop_reports.client_category_extremes_correlated(client_category_counts(spark, root))


def client_category_extremes_first5(spark: SparkSession, root: str) -> DataFrame:
    return shop_reports.first_clients(client_category_extremes(spark, root), 5)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return shop_reports.order_totals(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_items"))


def order_totals_exact(spark: SparkSession, root: str) -> DataFrame:
    return shop_reports.order_totals(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_items"),
                                     exact=True)


def items_with_order_total(spark: SparkSession, root: str) -> DataFrame:
    return shop_reports.items_with_order_total(read_table(spark, root, "order_items"))


def order_lines_with_products(spark: SparkSession, root: str) -> DataFrame:
    return shop_reports.order_lines_with_products(read_table(spark, root, "order_items"),
                                                  read_table(spark, root, "shop_products"))


def order_lines_of_orders(spark: SparkSession, root: str, order_ids: DataFrame | Iterable[int]) -> DataFrame:
    """The lines of the given orders with their products' names and current prices."""
    return shop_reports.order_lines_of_orders(read_table(spark, root, "order_items"),
                                              read_table(spark, root, "shop_products"), order_ids)


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    return shop_reports.orders_without_items(read_table(spark, root, "shop_orders"),
                                             read_table(spark, root, "order_items"))


def album_durations(spark: SparkSession, root: str) -> DataFrame:
    """The album-duration report, registered as the replaceable view ``all_albums_duration``."""
    view = catalog.album_durations(read_table(spark, root, "albums"), read_table(spark, root, "artists"),
                                   read_table(spark, root, "tracks"))
    return catalog.register_view(view, catalog.ALBUM_DURATIONS_VIEW)


def plays_by_user(spark: SparkSession, root: str, user_ids: DataFrame | Iterable[int]) -> DataFrame:
    return catalog.plays_by_user(read_table(spark, root, "listen_history"), user_ids)


def tracks_by_album(spark: SparkSession, root: str, album_ids: DataFrame | Iterable[int]) -> DataFrame:
    return catalog.tracks_by_album(read_table(spark, root, "tracks"), album_ids)


def albums_by_artist(spark: SparkSession, root: str, artist_ids: DataFrame | Iterable[int]) -> DataFrame:
    return catalog.albums_by_artist(read_table(spark, root, "albums"), artist_ids)


def tracks_by_title(spark: SparkSession, root: str, titles: DataFrame | Iterable[str]) -> DataFrame:
    return catalog.tracks_by_title(read_table(spark, root, "tracks"), titles)


def _layout_slices(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def history_user_layout(spark: SparkSession, root: str, out: str | None = None,
                        buckets: int | None = None, table: str | None = None) -> DataFrame:
    """Distinct plays written bucketed and sorted by user; returns the written table.

    The catalog name defaults to one of its own per run, so runs in one
    session never collide.
    """
    out = out or new_run_dir(spark, "history_by_user")
    table = table or f"history_by_user_{uuid.uuid4().hex[:12]}"
    history = read_table(spark, root, "listen_history").distinct()
    return layouts.write_bucketed(history, "user_id", buckets or _layout_slices(spark), table, out)


def tracks_title_layout(spark: SparkSession, root: str, out: str | None = None,
                        files: int | None = None) -> DataFrame:
    """Distinct tracks written as title-ordered files; returns the written table."""
    out = out or new_run_dir(spark, "tracks_by_title")
    tracks = read_table(spark, root, "tracks").distinct()
    return layouts.write_range_sorted(tracks, "title", files or _layout_slices(spark), out, tiebreak="id")


def customers_status_layout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct customers written one directory per exact status value; returns the written table."""
    out = out or new_run_dir(spark, "customers_by_status")
    customers = read_table(spark, root, "shop_customers").distinct()
    return layouts.write_partitioned(customers, "status", out)


_CLIENT_PURCHASES = """
WITH c AS (SELECT DISTINCT customer_id FROM shop_customers WHERE status = 'active'),
     o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     p AS (SELECT DISTINCT product_id, product_category FROM shop_products),
     join_count AS (
       SELECT c.customer_id AS client_id, p.product_category, count(*) AS counted_per_category
       FROM i JOIN o ON i.order_id = o.order_id
              JOIN c ON o.customer_id = c.customer_id
              JOIN p ON i.product_id = p.product_id
       GROUP BY c.customer_id, p.product_category)
"""

CLIENT_CATEGORY_COUNTS_SQL = _CLIENT_PURCHASES + "SELECT * FROM join_count"

CLIENT_CATEGORY_EXTREMES_SQL = _CLIENT_PURCHASES + """
SELECT client_id, max(counted_per_category) AS maximum, min(counted_per_category) AS minimum
FROM join_count GROUP BY client_id
"""

CLIENT_CATEGORY_EXTREMES_FIRST5_SQL = CLIENT_CATEGORY_EXTREMES_SQL + " ORDER BY client_id LIMIT 5"

_ORDER_SUMS = """
WITH i AS (SELECT DISTINCT * FROM order_items),
     s AS (SELECT order_id, sum(quantity * price) AS amount FROM i WHERE order_id IS NOT NULL GROUP BY order_id)
"""

ORDER_TOTALS_SQL = _ORDER_SUMS + """
SELECT o.order_id, CAST(round(coalesce(s.amount, 0)) AS INTEGER) AS total
FROM (SELECT DISTINCT order_id FROM shop_orders) o LEFT JOIN s ON o.order_id = s.order_id
"""

ORDER_TOTALS_EXACT_SQL = _ORDER_SUMS + """
SELECT o.order_id, CAST(coalesce(s.amount, 0) AS DECIMAL(38, 2)) AS total
FROM (SELECT DISTINCT order_id FROM shop_orders) o LEFT JOIN s ON o.order_id = s.order_id
"""

ITEMS_WITH_ORDER_TOTAL_SQL = _ORDER_SUMS + """
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.price,
       CAST(round(coalesce(s.amount, 0)) AS INTEGER) AS order_total
FROM i LEFT JOIN s ON i.order_id = s.order_id
"""

ORDER_LINES_WITH_PRODUCTS_SQL = """
SELECT i.order_item_id, i.order_id, i.quantity, i.price, i.product_id, p.product_name, p.price AS current_price
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT product_id, product_name, price FROM shop_products) p ON i.product_id = p.product_id
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""

ALBUM_DURATIONS_SQL = """
SELECT a.title AS album_title, a.genre, ar.artist_name, CAST(sum(t.duration) AS BIGINT) AS album_duration
FROM (SELECT DISTINCT * FROM albums) a
JOIN (SELECT DISTINCT * FROM artists) ar ON a.artist_id = ar.id
JOIN (SELECT DISTINCT * FROM tracks) t ON a.id = t.album_id
GROUP BY a.id, a.title, a.genre, ar.artist_name
ORDER BY a.id
"""

HISTORY_USER_LAYOUT_SQL = "SELECT DISTINCT id, user_id, track_id, listened_at FROM listen_history"
TRACKS_TITLE_LAYOUT_SQL = "SELECT DISTINCT id, title, duration, album_id FROM tracks"
CUSTOMERS_STATUS_LAYOUT_SQL = "SELECT DISTINCT customer_id, full_name, email, balance, status FROM shop_customers"


def order_totals_control(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Control totals of the shop; the orders with a stale total are written with their stored and computed totals."""
    out = out or new_run_dir(spark, "order_totals_control")
    shop_reports.check_order_totals(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_items")) \
        .write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.filter("is_stale").select("order_id", "total_amount", "computed_total").write.parquet(f"{out}/stale_orders")
    return shop_reports.order_totals_control(checked)


ORDER_TOTALS_CONTROL_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT order_id, coalesce(quantity * price, 0) AS worth FROM (SELECT DISTINCT * FROM order_items)),
s AS (SELECT order_id, sum(worth) AS worth FROM l GROUP BY order_id)
SELECT (SELECT count(*) FROM o),
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38, 2)) FROM o),
       (SELECT CAST(coalesce(sum(worth), 0) AS DECIMAL(38, 2)) FROM l),
       (SELECT CAST(coalesce(sum(worth), 0) AS DECIMAL(38, 2)) FROM l
        WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = l.order_id)),
       (SELECT count(*) FROM o LEFT JOIN s ON o.order_id = s.order_id
        WHERE total_amount IS NULL OR total_amount <> round(coalesce(s.worth, 0), 0))
"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For every product, the five others that most often share an order with it."""
    return shop_reports.products_bought_together(*(read_table(spark, root, name)
                                                   for name in ("order_items", "shop_orders", "shop_products")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE order_id IN (SELECT order_id FROM shop_orders) AND product_id IN (SELECT product_id FROM shop_products)),
p AS (
    SELECT x.product_id, y.product_id AS partner_id, count(*) AS shared_orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, partner_id) AS place,
       partner_id, shared_orders
FROM p QUALIFY place <= 5
"""


def daily_charts(spark: SparkSession, root: str) -> DataFrame:
    """Each day's ten most-played tracks."""
    plays = read_table(spark, root, "listen_history").dropDuplicates(["id"])
    tracks = read_table(spark, root, "tracks")
    return charts.daily_charts(charts.daily_counts(plays, tracks), tracks, is_total=True)


def recommend_playlist_tracks(spark: SparkSession, root: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """Ten new tracks for every playlist from its owner's favourite genre; the pairs are appended to the playlist links."""
    out = out or new_run_dir(spark, "recommendations")
    names = ("playlists", "playlist_tracks", "listen_history", "tracks", "albums")
    charts.recommend_tracks(*(read_table(spark, root, t) for t in names)).write.mode("errorifexists").parquet(f"{out}/recommendations")
    found = spark.read.parquet(f"{out}/recommendations")
    found.select("playlist_id", "track_id").write.mode("errorifexists").parquet(f"{out}/playlist_tracks")
    store = store or out
    tables = {} if "playlist_tracks" in committed(spark, store)[1] else {"playlist_tracks": table_path(root, "playlist_tracks")}
    commit(spark, store, tables, {"playlist_tracks": f"{out}/playlist_tracks"})
    return found


def artist_audience(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's plays, listeners and first-time listeners by month."""
    plays = read_table(spark, root, "listen_history").dropDuplicates(["id"])
    return charts.artist_audience(plays, *(read_table(spark, root, t) for t in ("tracks", "albums", "artists")))


ARTIST_AUDIENCE_SQL = """
WITH p AS (
  SELECT r.id AS artist_id, r.artist_name, h.user_id, CAST(date_trunc('month', h.listened_at) AS DATE) AS month
  FROM (SELECT DISTINCT * FROM listen_history) h
  JOIN (SELECT DISTINCT id, album_id FROM tracks) t ON h.track_id = t.id
  JOIN (SELECT DISTINCT id, artist_id FROM albums) a ON t.album_id = a.id
  JOIN (SELECT DISTINCT id, artist_name FROM artists) r ON a.artist_id = r.id)
SELECT artist_id, month, artist_name, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT user_id) FILTER (NOT EXISTS (
         SELECT 1 FROM p e WHERE e.artist_id = p.artist_id AND e.user_id = p.user_id AND e.month < p.month)) AS new_listeners
FROM p GROUP BY ALL
"""

DAILY_CHARTS_SQL = """
WITH counts AS (
  SELECT CAST(p.listened_at AS DATE) AS day, p.track_id, t.title, count(*) AS plays
  FROM (SELECT DISTINCT id, track_id, listened_at FROM listen_history) p
  JOIN (SELECT DISTINCT id, title FROM tracks) t ON p.track_id = t.id
  GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, track_id) AS place FROM counts)
SELECT day, CAST(place AS INTEGER) AS place, track_id, title, plays FROM ranked WHERE place <= 10
"""

# Every playlist is paired with every track of the genre, then the excluded ones are left out.
RECOMMEND_PLAYLIST_TRACKS_SQL = """
WITH plays AS (
  SELECT h.user_id, h.track_id, a.genre
  FROM (SELECT DISTINCT * FROM listen_history) h
  JOIN (SELECT DISTINCT id, album_id FROM tracks) t ON h.track_id = t.id
  JOIN (SELECT DISTINCT id, genre FROM albums) a ON t.album_id = a.id
  WHERE h.user_id IS NOT NULL AND a.genre IS NOT NULL),
favourite AS (
  SELECT user_id, genre FROM (
    SELECT user_id, genre, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) AS n FROM plays GROUP BY user_id, genre)
  WHERE n = 1),
totals AS (SELECT genre, track_id, count(*) AS plays FROM plays GROUP BY genre, track_id),
ranked AS (
  SELECT p.id AS playlist_id, t.track_id, t.plays,
         row_number() OVER (PARTITION BY p.id ORDER BY t.plays DESC, t.track_id) AS place
  FROM (SELECT DISTINCT id, user_id FROM playlists) p JOIN favourite f ON p.user_id = f.user_id JOIN totals t ON f.genre = t.genre
  WHERE NOT EXISTS (SELECT 1 FROM plays h WHERE h.user_id = p.user_id AND h.track_id = t.track_id)
    AND NOT EXISTS (SELECT 1 FROM playlist_tracks l WHERE l.playlist_id = p.id AND l.track_id = t.track_id))
SELECT playlist_id, track_id, CAST(place AS INTEGER) AS place, plays FROM ranked WHERE place <= 10
"""
