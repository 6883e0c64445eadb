"""Customers who are one person because they share an e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.components import connected_components
from tablework.functions.joins import dealt_anew


def people(customers: DataFrame) -> DataFrame:
    """customer_id, person_id: each distinct customer with the smallest id it is linked with by shared e-mails.

    E-mails are equal without their outer spaces and the case of A to Z; null and blank ones link nobody. Each customer is
    linked with the first holder of an e-mail only, so one that very many share gives as many links, not all pairs.
    """
    plain = F.translate(F.trim("email"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders = customers.select("customer_id", plain.alias("email")).where("email <> ''").distinct()
    first = holders.groupBy("email").agg(F.min("customer_id").alias("first"))
    links = holders.join(dealt_anew(first), "email").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links)
    return (customers.select("customer_id").distinct().join(found, F.col("customer_id") == F.col("node"), "left")
            .select("customer_id", F.coalesce("root", "customer_id").alias("person_id")))


def orders_by_person(orders: DataFrame, persons: DataFrame) -> DataFrame:
    """The distinct orders, each naming its person as the customer; null and unknown customers stay as they are."""
    return (orders.distinct().join(dealt_anew(persons), "customer_id", "left")
            .withColumn("customer_id", F.coalesce("person_id", "customer_id")).select(*orders.columns))
