"""Calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(col: Column, anchor: str) -> Column:
    """Start of the week holding `col`, for weeks that begin on the weekday of `anchor`."""
    return F.date_sub(col, F.pmod(F.datediff(col, F.lit(anchor).cast("date")), F.lit(7)))


def week_of_year(col: Column) -> Column:
    """Week number counted in whole 7-day blocks from 1 January: ceil(day of year / 7)."""
    return F.ceil(F.dayofyear(col) / F.lit(7)).cast("int")


def day_of_week_sunday0(col: Column) -> Column:
    """Weekday number with Sunday 0, Monday 1, ... Saturday 6."""
    return (F.dayofweek(col) - 1).cast("int")


def month_starts(first: str, last: str) -> list[dt.date]:
    """Month start dates from the month of `first` to the month of `last`, inclusive."""
    a = dt.date.fromisoformat(first).replace(day=1)
    b = dt.date.fromisoformat(last).replace(day=1)
    out = []
    while a <= b:
        out.append(a)
        a = (a.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def month_end(day: dt.date) -> dt.date:
    nxt = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def monthly_chain(start: Column, count: Column) -> Column:
    """array of `count` dates: start, then each one calendar month after the previous.

    Stepping from the previous date keeps a clipped day clipped (31 Jan, 29 Feb,
    29 Mar), unlike `sequence`, which steps from the start.
    """
    steps = F.sequence(F.lit(1), F.greatest(count - 1, F.lit(1)))
    chain = F.aggregate(
        steps, F.array(start),
        lambda acc, _: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), 1))))
    return F.when(count >= 1, F.slice(chain, 1, count))
