"""Rows of a table that arrive as text: the values given by name, the rest filled with the table's defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.functions.convert import default_value, from_text
from tablework.functions.keys import number_rows
from tablework.operators.routines import known_ids
from tablework.sources.schemas import SPECS, TableSpec


def typed_fields(records: DataFrame, spec: TableSpec, now: dt.datetime, names: str = "field_names",
                 values: str = "field_values") -> DataFrame:
    """Replace two parallel lists of names and texts by one typed column for each column with a declared default.

    A column that is not named takes its default; a named one takes its value, also null. Adds ``reason``: bad_fields
    (lists of unequal length, or a name that is null, repeated or not one of these columns), bad_value (a text that
    the column's type cannot read), amount_out_of_range; null if all is well. Null lists count as empty.
    """
    columns = [c for c, _ in spec.defaults]
    empty = F.array().cast("array<string>")
    given, texts = F.coalesce(names, empty), F.coalesce(values, empty)
    rows = records.withColumns({"_names": given, "_texts": texts})
    position = {c: F.array_position("_names", F.lit(c)) for c in columns}
    rows = rows.withColumns({f"_{c}": from_text(F.when(position[c] > 0, F.try_element_at("_texts", position[c].cast("int"))),
                                                spec.schema[c].dataType) for c in columns})
    listed = F.forall("_names", lambda n: F.coalesce(n.isin(columns), F.lit(False)))
    well_formed = (F.size("_names") == F.size("_texts")) & listed & (F.size("_names") == F.size(F.array_distinct("_names")))
    all_of = lambda part, some: F.array_min(F.array(F.lit(True), *[F.col(f"_{c}")[part] for c in some]))
    amounts = [c for c in columns if isinstance(spec.schema[c].dataType, T.DecimalType)]
    reason = (F.when(~well_formed, "bad_fields").when(~all_of("readable", columns), "bad_value")
              .when(~all_of("in_range", amounts), "amount_out_of_range"))
    typed = {c: F.when(position[c] > 0, F.col(f"_{c}.value")).otherwise(default_value(spec, c, now)) for c in columns}
    return (rows.withColumns({**typed, "reason": reason})
            .drop("_names", "_texts", names, values, *[f"_{c}" for c in columns]))


def import_orders(records: DataFrame, customers: DataFrame, after: int, now: dt.datetime) -> DataFrame:
    """Decide every imported order (one per seq): its typed values and new id, or the reason of the first rule it breaks.

    After the rules of ``typed_fields``, a customer that is named but not known gives unknown_customer. Accepted orders
    are numbered ``after`` + rank by seq.
    """
    typed = typed_fields(records.dropDuplicates(["seq"]), SPECS["shop_orders"], now)
    found = typed.join(known_ids(customers.select("customer_id"), "customer_id", "_known"), "customer_id", "left")
    unknown = F.col("customer_id").isNotNull() & F.col("_known").isNull()
    decided = found.withColumn("reason", F.coalesce("reason", F.when(unknown, "unknown_customer"))).drop("_known")
    columns = ["seq", "customer_id", "order_id", "order_date", "total_amount", "reason"]
    accepted = number_rows(decided.filter(F.col("reason").isNull()), ["seq"], "order_id", after)
    schema = SPECS["shop_orders"].schema
    rejected = decided.filter(F.col("reason").isNotNull()).withColumns(
        {c: F.lit(None).cast(schema[c].dataType) for c in ("order_id", "order_date", "total_amount")})
    return accepted.select(columns).unionByName(rejected.select(columns))
