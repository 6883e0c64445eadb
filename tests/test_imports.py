"""Imported orders against a plain one-record-at-a-time model, on the given tables and on odd records made up here."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from tablework.operators.imports import import_orders
from tablework.plans.defaults import AS_OF
from tablework.sources.schemas import SCHEMAS
from tablework.sources.tables import read_table

LIMIT = Decimal("99999999.99")


def _date(text):
    text = text.strip(" ")
    form = "%Y-%m-%d %H:%M:%S" if re.fullmatch(r"[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}", text) else "%Y-%m-%d"
    if form == "%Y-%m-%d" and not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(text)
    return dt.datetime.strptime(text, form)


def _amount(text):
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text.strip(" ")):
        raise ValueError(text)
    return Decimal(text.strip(" "))


def _decide(names, values, customer, customers):
    names, values = names or [], values or []
    if len(names) != len(values) or len(set(names)) < len(names) or not {*names} <= {"order_date", "total_amount"}:
        return "bad_fields"
    found = {"order_date": AS_OF, "total_amount": Decimal("0.00")}
    try:
        for name, value in zip(names, values):
            found[name] = None if value is None else (_date if name == "order_date" else _amount)(value)
    except ValueError:
        return "bad_value"
    if found["total_amount"] is not None:
        found["total_amount"] = found["total_amount"].quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=100)) + 0
        if abs(found["total_amount"]) > LIMIT:
            return "amount_out_of_range"
    if customer is not None and customer not in customers:
        return "unknown_customer"
    return found["order_date"], found["total_amount"]


def _expected(records, customers, after):
    rows = {}
    for seq, customer, names, values in sorted({r[0]: r for r in records}.values()):
        found = _decide(names, values, customer, customers)
        after += not isinstance(found, str)
        rows[seq] = (customer, None, None, None, found) if isinstance(found, str) else (customer, after, *found, None)
    return rows


ODD = [
    (["order_date"], ["2025-02-29"]), (["order_date"], ["2024-02-29"]), (["order_date"], ["2024-02-28 24:00:00"]),
    (["order_date"], [" 2024-02-28 23:59:59 "]), (["order_date"], ["2024-02-28  23:59:59"]), (["order_date"], ["2024-2-8"]),
    (["order_date"], ["0000-01-01"]), (["order_date"], ["2024-02-28\n"]), (["order_date"], ["\t2024-02-28"]), (["order_date"], [None]),
    (["total_amount"], ["99999999.994"]), (["total_amount"], ["99999999.995"]), (["total_amount"], ["-99999999.9949999999999999999999999"]),
    (["total_amount"], ["0.00499999999999999999999999999999999999999999"]), (["total_amount"], ["-0.005"]), (["total_amount"], ["-0.001"]),
    (["total_amount"], ["9" * 60]), (["total_amount"], ["0" * 60 + "1.5"]), (["total_amount"], ["1."]), (["total_amount"], [".5"]),
    (["total_amount"], ["+1"]), (["total_amount"], ["1e3"]), (["total_amount"], ["١"]), (["total_amount"], [""]), (["total_amount"], ["- 1"]),
    (["total_amount", "order_date"], ["x", "x"]), (["total_amount", "order_date"], ["999999999", "x"]), (["total_amount", "order_date"], ["1", "2024-01-01"]),
    (["total_amount", "total_amount"], ["1", "1"]), (["Total_amount"], ["1"]), ([None], ["1"]), (["order_id"], ["1"]), (["total_amount"], []),
    (None, None), (None, ["1"]), ([], None), (None, []), (["total_amount"], None),
]


def test_odd_records(spark):
    records = [(i, [1, None, 7][i % 3], *lists) for i, lists in enumerate(ODD * 3)]
    customers = spark.createDataFrame([(1,), (1,), (None,)], "customer_id long")
    table = spark.createDataFrame(records + records[:5], SCHEMAS["order_imports"])
    found = import_orders(table, customers, 50, AS_OF)
    rows = [tuple(r) for r in found.select("seq", "customer_id", "order_id", "order_date", "total_amount", "reason").collect()]
    assert len(rows) == len(records) and {r[0]: r[1:] for r in rows} == _expected(records, {1}, 50)
    assert import_orders(table.limit(0), customers, 50, AS_OF).count() == 0
