"""Customers who share e-mails. The rows are made up for the test."""

from __future__ import annotations

from tablework.operators.people import orders_by_person, people


def test_people_follow_chains_of_shared_emails(spark):
    chain = [(i, f"c{j}@example.test") for i in range(100, 140) for j in (i, i + 1)]
    rows = [(1, " A@example.test "), (2, "a@EXAMPLE.test"), (2, "b@example.test"), (3, "b@example.test"), (4, None), (5, ""),
            (6, "  "), (7, "\ta@example.test"), (8, "É@example.test"), (9, "é@example.test"), *chain]
    found = dict(map(tuple, people(spark.createDataFrame(rows, "customer_id long, email string")).collect()))
    assert found == {i: i for i in range(1, 10)} | {1: 1, 2: 1, 3: 1} | {i: 100 for i in range(100, 140)}


def test_orders_name_the_person(spark):
    orders = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (3, None), (4, 77)], "order_id long, customer_id long")
    persons = spark.createDataFrame([(1, 1), (2, 1)], "customer_id long, person_id long")
    assert sorted(map(tuple, orders_by_person(orders, persons).collect())) == [(1, 1), (2, 1), (3, None), (4, 77)]
