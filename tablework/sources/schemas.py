"""Declared schemas and integrity rules of the shop and music-service tables.

A Spark ``StructType`` cannot carry keys, references or checks, so each table is
described by a ``TableSpec``: its schema plus the rules its rows must obey. The
quality and loading jobs evaluate these rules over whole tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

_IMAGE = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", MONEY),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("total_amount", MONEY),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": _schema(
        ("customer_id", T.LongType()), ("full_name", T.StringType()), ("email", T.StringType()),
        ("balance", MONEY), ("status", T.StringType())),
    "shop_products": _schema(
        ("product_id", T.LongType()), ("product_name", T.StringType()), ("price", MONEY),
        ("stock_quantity", T.IntegerType()), ("product_category", T.StringType())),
    "shop_orders": _schema(
        ("order_id", T.LongType()), ("customer_id", T.LongType()),
        ("order_date", T.TimestampNTZType()), ("total_amount", MONEY)),
    "order_items": _schema(
        ("order_item_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("price", MONEY)),
    "routine_calls": _schema(
        ("seq", T.LongType()), ("called_at", T.TimestampNTZType()), ("routine", T.StringType()),
        ("customer_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("track_id", T.LongType()), ("playlist_id", T.LongType())),
    "shop_changes": _schema(
        ("seq", T.LongType()), ("table_name", T.StringType()), ("op", T.StringType()),
        ("changed_at", T.TimestampNTZType()), ("before", _IMAGE), ("after", _IMAGE)),
    "listeners": _schema(
        ("id", T.LongType()), ("user_name", T.StringType()), ("email", T.StringType()),
        ("created_at", T.DateType()), ("subscription_type", T.StringType())),
    "artists": _schema(
        ("id", T.LongType()), ("artist_name", T.StringType()), ("country", T.StringType())),
    "albums": _schema(
        ("id", T.LongType()), ("title", T.StringType()), ("release_date", T.DateType()),
        ("genre", T.StringType()), ("artist_id", T.LongType())),
    "tracks": _schema(
        ("id", T.LongType()), ("title", T.StringType()), ("duration", T.IntegerType()),
        ("album_id", T.LongType())),
    "playlists": _schema(
        ("id", T.LongType()), ("title", T.StringType()), ("user_id", T.LongType())),
    "listen_history": _schema(
        ("id", T.LongType()), ("user_id", T.LongType()), ("track_id", T.LongType()),
        ("listened_at", T.TimestampNTZType())),
    "user_wallet": _schema(("user_id", T.LongType()), ("current_balance", MONEY)),
    "playlist_tracks": _schema(("playlist_id", T.LongType()), ("track_id", T.LongType())),
    "order_imports": _schema(
        ("seq", T.LongType()), ("customer_id", T.LongType()),
        ("field_names", T.ArrayType(T.StringType())), ("field_values", T.ArrayType(T.StringType()))),
}

# Shapes written by the jobs themselves.
ORDER_LOG_SCHEMA = _schema(
    ("log_id", T.LongType()), ("order_id", T.LongType()), ("customer_id", T.LongType()),
    ("action", T.StringType()), ("log_date", T.TimestampNTZType()))
WALLET_SCHEMA = SCHEMAS["user_wallet"]
PLAYLIST_TRACKS_SCHEMA = SCHEMAS["playlist_tracks"]


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` must name a ``parent_key`` of ``parent`` or be null."""

    column: str
    parent: str
    parent_key: str

    @property
    def rule(self) -> str:
        stem = self.column[:-3] if self.column.endswith("_id") else self.column
        return f"{stem}_fk"


@dataclass(frozen=True)
class Check:
    """A row rule; a null value passes, as a SQL CHECK does.

    ``kind`` is one of ``not_after_today``, ``positive``, ``in_set``; ``values``
    holds the allowed set for ``in_set``.
    """

    rule: str
    column: str
    kind: str
    values: tuple[str, ...] = ()


#: Default of a column that takes the moment its row is written.
NOW = "now"


@dataclass(frozen=True)
class TableSpec:
    """A table's key, rules and defaults; ``defaults`` lists the columns that a new row may leave out, with their values."""

    name: str
    key: str
    required: tuple[str, ...] = ()
    max_length: tuple[tuple[str, int], ...] = ()
    unique: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    checks: tuple[Check, ...] = ()
    quality_lengths: tuple[str, ...] | None = field(default=None)
    defaults: tuple[tuple[str, object], ...] = ()

    @property
    def schema(self) -> T.StructType:
        return SCHEMAS[self.name]

    def length_rules(self, for_quality: bool = False) -> tuple[tuple[str, int], ...]:
        """Length limits; the quality report may cover fewer columns than loading."""
        if for_quality and self.quality_lengths is not None:
            return tuple((c, n) for c, n in self.max_length if c in self.quality_lengths)
        return self.max_length


# Allowed subscription tiers of a music-service account.
SUBSCRIPTION_TYPES = ("standard", "premium", "vip")

SPECS: dict[str, TableSpec] = {
    "shop_customers": TableSpec(
        "shop_customers", "customer_id",
        required=("full_name", "email"),
        max_length=(("full_name", 100), ("email", 100)),
        unique=("email",)),
    "shop_products": TableSpec(
        "shop_products", "product_id",
        required=("product_name", "price", "stock_quantity"),
        max_length=(("product_name", 100),)),
    "shop_orders": TableSpec(
        "shop_orders", "order_id",
        references=(Reference("customer_id", "shop_customers", "customer_id"),),
        defaults=(("order_date", NOW), ("total_amount", 0))),
    "order_items": TableSpec(
        "order_items", "order_item_id",
        required=("quantity", "price"),
        references=(Reference("order_id", "shop_orders", "order_id"),
                    Reference("product_id", "shop_products", "product_id"))),
    "listeners": TableSpec(
        "listeners", "id",
        required=("user_name", "created_at", "subscription_type"),
        max_length=(("user_name", 255), ("email", 255), ("subscription_type", 255)),
        unique=("user_name",),
        checks=(Check("created_at_future", "created_at", "not_after_today"),
                Check("subscription_type_invalid", "subscription_type", "in_set", SUBSCRIPTION_TYPES)),
        quality_lengths=("user_name", "email")),
    "artists": TableSpec(
        "artists", "id",
        required=("artist_name",),
        max_length=(("artist_name", 255), ("country", 255)),
        unique=("artist_name",),
        quality_lengths=("artist_name",)),
    "albums": TableSpec(
        "albums", "id",
        required=("title", "release_date"),
        max_length=(("title", 255), ("genre", 255)),
        references=(Reference("artist_id", "artists", "id"),),
        checks=(Check("release_date_future", "release_date", "not_after_today"),),
        quality_lengths=("title",)),
    "tracks": TableSpec(
        "tracks", "id",
        required=("title", "duration"),
        max_length=(("title", 255),),
        references=(Reference("album_id", "albums", "id"),),
        checks=(Check("duration_not_positive", "duration", "positive"),)),
    "playlists": TableSpec(
        "playlists", "id",
        required=("title",),
        max_length=(("title", 255),),
        references=(Reference("user_id", "listeners", "id"),)),
    "listen_history": TableSpec(
        "listen_history", "id",
        required=("listened_at",),
        references=(Reference("user_id", "listeners", "id"),
                    Reference("track_id", "tracks", "id"))),
}

SHOP_LOAD_ORDER = ("shop_customers", "shop_products", "shop_orders", "order_items")
MUSIC_LOAD_ORDER = ("listeners", "artists", "albums", "tracks", "playlists", "listen_history")
