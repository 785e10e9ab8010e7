"""Calendar column builders: week starts, month starts and label parsing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# English month abbreviations, January first.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(c) -> Column:
    """Calendar date of a date, timestamp or timestamp_ntz column."""
    return F.to_date(as_col(c))


def week_start(c) -> Column:
    """The Monday on or before the date (weeks run Monday to Sunday)."""
    return F.trunc(to_day(c), "week")


def month_start(c) -> Column:
    """The first day of the date's month."""
    return F.trunc(to_day(c), "month")


def year_start(year: int) -> _dt.date:
    return _dt.date(year, 1, 1)


def bound_literal(value: _dt.date, dtype: T.DataType) -> Column:
    """A literal of the column's own type, so comparisons push down to Parquet.

    Comparing a ``timestamp_ntz`` column with a ``timestamp_ntz`` literal (not a
    cast of the column) lets Catalyst hand the bound to the file scan.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(dtype, T.TimestampType):
        return F.lit(value).cast("timestamp")
    return F.lit(value)


def on_or_after(df, column: str, start: _dt.date) -> Column:
    """Predicate ``column >= start`` written against the column's own type."""
    return F.col(column) >= bound_literal(start, df.schema[column].dataType)


def in_range(df, column: str, start: _dt.date, end: _dt.date) -> Column:
    """Half-open predicate ``start <= column < end``; both bounds push down."""
    dtype = df.schema[column].dataType
    return (F.col(column) >= bound_literal(start, dtype)) & (F.col(column) < bound_literal(end, dtype))


def _month_number(text: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(text)).cast("int")


def parse_short_date(c) -> Column:
    """Parse ``dd Mon yy`` (any case).  Years 69-99 mean 19yy, 00-68 mean 20yy.

    The two-digit year is resolved explicitly: Spark's ``yy`` pattern reads
    every two-digit year into 2000-2099.
    """
    parts = F.split(F.trim(as_col(c)), r"\s+")
    day = F.element_at(parts, 1).cast("int")
    month = _month_number(F.element_at(parts, 2))
    yy = F.element_at(parts, 3).cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    return F.when(month > 0, F.make_date(year, month, day))


def parse_year_month(c) -> Column:
    """Parse ``YYYY Mon`` (any case) to the first day of that month."""
    parts = F.split(F.trim(as_col(c)), r"\s+")
    year = F.element_at(parts, 1).cast("int")
    month = _month_number(F.element_at(parts, 2))
    return F.when(month > 0, F.make_date(year, month, F.lit(1)))
