"""Change feeds of order lines and orders: merge, total refresh and audit.

A change record is ``seq, table_name, op, changed_at, before, after``; ``before``
is null on inserts and ``after`` on deletes. Records are applied in ``seq``
order. Only the exact ops INSERT, UPDATE and DELETE count; a record whose key is
null is skipped. The key of a change is taken from ``before`` for a DELETE and
from ``after`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.keys import number_rows
from tablework.functions.money import line_amount, whole_total_money
from tablework.functions.ordered import next_seq, running_sum

VALID_OPS = ("INSERT", "UPDATE", "DELETE")
ITEM_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "price")
ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount")


def image_field(field: str) -> Column:
    """The field of the image that names the changed row: ``before`` for DELETE, else ``after``."""
    return F.when(F.col("op") == "DELETE", F.col("before").getField(field)).otherwise(F.col("after").getField(field))


def feed_of(changes: DataFrame, table: str, key: str) -> tuple[DataFrame, DataFrame]:
    """(usable changes with a ``key`` column, skipped changes with a ``reason``).

    Repeated deliveries of a seq collapse to one record.
    """
    records = (changes.filter(F.col("table_name") == table).dropDuplicates(["seq"])
               .withColumn(key, image_field(key)))
    reason = (F.when(~F.col("op").isin(list(VALID_OPS)), F.lit("bad_op"))
              .when(F.col(key).isNull(), F.lit("key_null")))
    marked = records.withColumn("reason", reason)
    usable = marked.filter(F.col("reason").isNull()).drop("reason")
    skipped = marked.filter(F.col("reason").isNotNull())
    return usable, skipped


def latest_per_key(feed: DataFrame, key: str) -> DataFrame:
    """The highest-seq change of each key: (key, op, after).

    ``max_by`` is a partial aggregate, so a key changed very often is reduced
    map-side before the shuffle.
    """
    return (feed.groupBy(key)
            .agg(F.max_by(F.struct("op", "after"), "seq").alias("_last"))
            .select(key, F.col("_last.op").alias("op"), F.col("_last.after").alias("after")))


def merge_latest(base: DataFrame, feed: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Apply the latest change per key: DELETE removes the row, INSERT/UPDATE upserts the after image.

    Keys without changes keep their given rows (exact repeats once). Applying the
    same feed twice gives the same table.
    """
    last = latest_per_key(feed, key)
    kept = base.select(*columns).distinct().join(last.select(key), key, "left_anti")
    upserts = last.filter(F.col("op") != "DELETE").select(*[F.col("after").getField(c).alias(c) for c in columns])
    return kept.unionByName(upserts)


def refused_order_deletes(feed: DataFrame, items: DataFrame) -> DataFrame:
    """Order DELETE changes whose order some given order line still references."""
    referenced = items.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return feed.filter(F.col("op") == "DELETE").join(referenced, "order_id", "left_semi")


def apply_order_changes(orders: DataFrame, feed: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the order feed, ignoring deletes that referencing lines forbid.

    A refused delete is dropped before the latest change is chosen, so the next
    highest change of that key decides. Returns (new orders table, refused deletes).
    """
    refused = refused_order_deletes(feed, items)
    allowed = feed.join(refused.select("seq"), "seq", "left_anti")
    return merge_latest(orders, allowed, "order_id", ORDER_COLUMNS), refused


def touched_orders(feed: DataFrame, both: bool = False) -> DataFrame:
    """(order_id, touch_seq): each order a change touches, at its last touching change.

    A change touches ``before.order_id`` for DELETE and ``after.order_id``
    otherwise; with ``both`` an UPDATE also touches the order an item left.
    """
    touches = feed.select(F.col("seq"), image_field("order_id").alias("order_id"))
    if both:
        touches = touches.unionByName(
            feed.filter(F.col("op") == "UPDATE").select("seq", F.col("before.order_id").alias("order_id")))
    return (touches.filter(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.max("seq").alias("touch_seq")))


def refresh_order_totals(orders: DataFrame, items: DataFrame, feed: DataFrame, both: bool = False) -> DataFrame:
    """Total of every touched existing order, as its lines stood right after its last touching change.

    Instead of replaying the feed row by row, every line version gets a validity
    interval: a given line is valid until its key's first change, a changed
    image from its change until the key's next change. An order's total at
    ``touch_seq`` sums the versions in that order valid at that seq. The result
    is rounded to a whole number (halves away from zero) and stored as money;
    an order left without lines gets 0.
    """
    key = "order_item_id"
    existing = orders.select("order_id").distinct()
    touched = touched_orders(feed, both).join(existing, "order_id", "left_semi")
    changed = next_seq(feed.select(key, "seq", "op", "after"), key, "valid_to")
    first_change = feed.groupBy(key).agg(F.min("seq").alias("valid_to"))
    given = (items.select(*ITEM_COLUMNS).distinct()
             .join(touched, "order_id")
             .join(first_change, key, "left")
             .filter(F.col("valid_to").isNull() | (F.col("touch_seq") < F.col("valid_to")))
             .select("order_id", line_amount("quantity", "price").alias("amount")))
    images = (changed.filter(F.col("op") != "DELETE")
              .select("seq", "valid_to", F.col("after.order_id").alias("order_id"),
                      line_amount(F.col("after.quantity"), F.col("after.price")).alias("amount"))
              .join(touched, "order_id")
              .filter((F.col("seq") <= F.col("touch_seq"))
                      & (F.col("valid_to").isNull() | (F.col("touch_seq") < F.col("valid_to"))))
              .select("order_id", "amount"))
    sums = given.unionByName(images).groupBy("order_id").agg(F.sum("amount").alias("amount"))
    return (touched.join(sums, "order_id", "left")
            .select("order_id", whole_total_money(F.col("amount")).alias("total_amount")))


def rewrite_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """The orders table with ``total_amount`` replaced for the orders in ``totals``."""
    return (orders.select(*ORDER_COLUMNS).distinct()
            .join(totals.withColumnRenamed("total_amount", "_new_total"), "order_id", "left")
            .withColumn("total_amount", F.coalesce(F.col("_new_total"), F.col("total_amount")))
            .select(*ORDER_COLUMNS))


def total_refresh_audit(feed: DataFrame, now: Column, orders: DataFrame | None = None) -> DataFrame:
    """One UPDATE audit entry per item change that names an order (a refresh updates the order).

    With ``orders`` the entry carries the order's customer, as the order's own
    update would log it (the smallest one if a key has several rows; null for
    an order not in the table). One entry per change either way.
    """
    entries = (feed.select("seq", image_field("order_id").alias("order_id"))
               .filter(F.col("order_id").isNotNull()))
    if orders is None:
        entries = entries.withColumn("customer_id", F.lit(None).cast("long"))
    else:
        owners = orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
        entries = entries.join(owners, "order_id", "left")
    return entries.select("seq", "order_id", "customer_id", F.lit("UPDATE").alias("action"), now.alias("log_date"))


def order_audit_entries(feed: DataFrame) -> DataFrame:
    """One entry per order change: ids from ``before`` for DELETE, else ``after``; action = op."""
    return feed.select("seq", image_field("order_id").alias("order_id"),
                       image_field("customer_id").alias("customer_id"),
                       F.col("op").alias("action"), F.col("changed_at").alias("log_date"))


def order_audit_log(order_changes: DataFrame, after: int = 0) -> DataFrame:
    """The audit log of order changes with ``log_id`` = ``after`` + 1-based rank by seq.

    Changes with a malformed op are not logged; a null key is logged as it is.
    """
    feed = (order_changes.filter((F.col("table_name") == "orders") & F.col("op").isin(list(VALID_OPS)))
            .dropDuplicates(["seq"]))
    entries = order_audit_entries(feed)
    return number_rows(entries, ["seq"], "log_id", after).select("log_id", "order_id", "customer_id", "action", "log_date")


def insert_batch_violations(batch: DataFrame, items: DataFrame, orders: DataFrame,
                            products: DataFrame) -> DataFrame:
    """(seq, order_item_id, rule) for every batch row that would make the insert fail."""
    existing = items.select("order_item_id").distinct().withColumn("_exists", F.lit(True))
    order_ids = orders.select("order_id").distinct().withColumn("_order", F.lit(True))
    product_ids = products.select("product_id").distinct().withColumn("_product", F.lit(True))
    in_batch = (batch.filter(F.col("order_item_id").isNotNull())
                .groupBy("order_item_id").agg(F.count(F.lit(1)).alias("_in_batch")))
    checked = (batch
               .join(in_batch, "order_item_id", "left")
               .join(existing, "order_item_id", "left")
               .join(order_ids, "order_id", "left")
               .join(product_ids, "product_id", "left"))
    rules = [
        ("order_item_id_null", F.col("order_item_id").isNull()),
        ("quantity_null", F.col("quantity").isNull()),
        ("price_null", F.col("price").isNull()),
        ("primary_key", F.col("order_item_id").isNotNull()
         & (F.col("_exists").isNotNull() | (F.col("_in_batch") > 1))),
        ("order_fk", F.col("order_id").isNotNull() & F.col("_order").isNull()),
        ("product_fk", F.col("product_id").isNotNull() & F.col("_product").isNull()),
    ]
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return checked.select("seq", "order_item_id", F.explode(names).alias("rule"))


def inserted_item_batch(changes: DataFrame) -> DataFrame:
    """After images of order-line INSERT changes, one per seq: the rows of one insert statement."""
    return (changes.filter((F.col("table_name") == "order_items") & (F.col("op") == "INSERT"))
            .dropDuplicates(["seq"])
            .select("seq", *[F.col("after").getField(c).alias(c) for c in ITEM_COLUMNS]))


def order_versions(orders: DataFrame, changes: DataFrame, items: DataFrame) -> DataFrame:
    """Every state that each order had: the given row, then one version per insert or update, until its next change.

    Deletes of orders that ``items`` names are refused and change nothing; other deletes end a version and open none.
    """
    feed, _ = feed_of(changes, "orders", "order_id")
    refused = feed.filter(F.col("op") == "DELETE").join(items.select("order_id"), "order_id", "left_semi").select("seq")
    values = ("customer_id", "order_date", "total_amount")
    applied = (feed.join(refused, "seq", "left_anti")
               .select("order_id", "seq", (F.col("op") != "DELETE").alias("opens"), *[F.col("after")[c].alias(c) for c in values]))
    first = -(1 << 62)  # before every change
    given = orders.distinct().select("order_id", F.lit(first).alias("seq"), F.lit(True).alias("opens"), *values)
    states = next_seq(given.unionByName(applied), "order_id", "to_seq")
    return (running_sum(states, "order_id", F.col("opens").cast("long"), "version").filter("opens")
            .select("order_id", "version", *values, F.when(F.col("seq") != first, F.col("seq")).alias("from_seq"), "to_seq"))
