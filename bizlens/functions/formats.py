"""Text formats used by the reports: currency, grouped digits, calendar names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands_text(col: Column) -> Column:
    """A whole number with ',' between groups of three digits, e.g. '12,345,678'."""
    return F.format_number(col, 0)


def currency_text(col: Column) -> Column:
    """Currency text with the sign before the symbol: '$1,234.00', '-$1,234.00'."""
    body = F.concat(F.lit("$"), F.format_number(F.abs(col), 2))
    return F.when(col < 0, F.concat(F.lit("-"), body)).otherwise(body)


def month_name(month_number: Column) -> Column:
    """Full English month name of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month_number, F.lit(1)), "MMMM")


def padded_weekday(ts: Column) -> Column:
    """English weekday name padded on the right with blanks to nine characters."""
    return F.rpad(F.date_format(ts, "EEEE"), 9, " ")
