"""Values that arrive as text, converted to declared column types, and declared defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.sources.schemas import NOW, TableSpec

#: The largest integer part that can still fit a money column has as many digits as this.
_DIGITS = 20


def _timestamp(text: Column) -> tuple[Column, Column]:
    shape = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z")
    value = F.when(shape, text.try_cast("timestamp_ntz"))
    return value, F.lit(True)


def _decimal(text: Column, dtype: T.DecimalType) -> tuple[Column, Column]:
    """Digits beyond one past the scale cannot change a value rounded half away from zero, so they are cut off first."""
    shape = text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")
    short = F.regexp_replace(text, rf"(\.[0-9]{{{dtype.scale + 1}}})[0-9]*\z", "$1")
    digits = F.length(F.regexp_extract(text, r"\A-?0*([0-9]*)", 1))
    exact = F.when(digits <= _DIGITS, short.try_cast(T.DecimalType(_DIGITS + dtype.scale + 1, dtype.scale + 1)))
    rounded = F.round(exact, dtype.scale)
    limit = F.lit("9" * (dtype.precision - dtype.scale) + "." + "9" * dtype.scale).cast(T.DecimalType(38, dtype.scale))
    fits = F.coalesce(F.abs(rounded) <= limit, F.lit(False))
    return F.when(shape, F.when(fits, rounded).otherwise(0)).cast(dtype), ~shape | fits


def from_text(text: Column, dtype: T.DataType) -> Column:
    """A struct of ``value``, ``readable`` and ``in_range`` for a text that holds a timestamp or an amount.

    Spaces around it do not count. Timestamps are YYYY-MM-DD, optionally with HH:MM:SS, and must exist; amounts are
    plain decimal numbers, rounded to the column's scale, halves away from zero. Null is readable and stays null.
    """
    text = F.trim(text)
    if isinstance(dtype, T.DecimalType):
        value, in_range = _decimal(text, dtype)
    elif isinstance(dtype, T.TimestampNTZType):
        value, in_range = _timestamp(text)
    else:
        raise ValueError(f"no text form declared for {dtype.simpleString()}")
    in_range = F.coalesce(in_range, F.lit(True))
    return F.struct(F.when(in_range, value).alias("value"), (text.isNull() | value.isNotNull()).alias("readable"), in_range.alias("in_range"))


def default_value(spec: TableSpec, column: str, now: dt.datetime) -> Column:
    """The declared default of a column, of the column's type; null where none is declared."""
    value = dict(spec.defaults).get(column)
    return F.lit(now if value is NOW else value).cast(spec.schema[column].dataType)
