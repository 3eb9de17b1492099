"""Balance and time-series operators over transaction facts.

Skew: one account may hold a large share of all transactions.  Every operator
here first reduces facts to one row per (account, day) with a map-side partial
aggregate; per-account windows then sort at most one row per calendar day,
whatever the number of transactions behind it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import month_end


def signed_amount(type_col: Column, amount_col: Column,
                  credits: Sequence[str] = ("deposit",),
                  debits: Sequence[str] = ("purchase", "withdrawal")) -> Column:
    """+amount for a credit type, -amount for a debit type, else 0; NULL amount gives 0."""
    value = (F.when(type_col.isin(*credits), amount_col)
              .when(type_col.isin(*debits), -amount_col)
              .otherwise(F.lit(0)))
    return F.coalesce(value, F.lit(0)).cast("long")


def daily_totals(facts: DataFrame, key: str, date: str, amount: Column) -> DataFrame:
    """One row per (key, date): the day's net amount `amt` and its row count `n`."""
    return facts.groupBy(key, date).agg(F.sum(amount).cast("long").alias("amt"),
                                        F.count(F.lit(1)).alias("n"))


def with_running_balance(daily: DataFrame, key: str, date: str) -> DataFrame:
    """Add `balance`: the running sum of `amt` through each day (end-of-day balance).

    Rows are unique per (key, date), so a rows frame equals SQL's default range
    frame over the raw facts: every transaction of a day sees the day's close.
    """
    w = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum("amt").over(w))


def with_trailing_sums(daily: DataFrame, key: str, date: str, days: int) -> DataFrame:
    """Add `_tsum`, `_tcnt`: amount and row count over [date - days, date] per key."""
    w = (Window.partitionBy(key).orderBy(F.unix_date(F.col(date)))
               .rangeBetween(-days, 0))
    return (daily.withColumn("_tsum", F.sum("amt").over(w))
                 .withColumn("_tcnt", F.sum("n").over(w)))


def monthly_closing(facts: DataFrame, key: str, date: str, amount: Column,
                    months: Sequence[dt.date]) -> DataFrame:
    """Per key: arrays `amounts` and `balances` aligned with `months`.

    One grouped pass with a conditional sum per month replaces a dense
    key x month calendar join: keys without movements in a month get 0, keys
    with movements only outside the range still get a row, and the running
    balance is a prefix sum of the month array.
    """
    month_col = F.trunc(F.col(date), "month")
    sums = [F.sum(F.when(month_col == F.lit(m), amount).otherwise(F.lit(0))).cast("long")
             .alias(f"_m{i}") for i, m in enumerate(months)]
    wide = facts.groupBy(key).agg(*sums)
    amounts = [F.col(f"_m{i}") for i in range(len(months))]
    balances, acc = [], None
    for c in amounts:
        acc = c if acc is None else acc + c
        balances.append(acc)
    return wide.select(key, F.array(*amounts).alias("amounts"), F.array(*balances).alias("balances"))


def month_rows(wide: DataFrame, key: str, months: Sequence[dt.date],
               value_cols: dict[str, str]) -> DataFrame:
    """Turn aligned month arrays back into one row per key and month."""
    month_arr = F.array(*[F.lit(m) for m in months])
    zipped = F.arrays_zip(month_arr.alias("txn_month"),
                          *[F.col(src).alias(dst) for dst, src in value_cols.items()])
    return wide.select(key, F.inline(zipped))


def balance_segments(daily: DataFrame, key: str, date: str, start: dt.date,
                     end: dt.date) -> DataFrame:
    """Piecewise-constant daily balances within [start, end], one row per segment.

    A segment starts on a day with movements inside the range and lasts until
    the day before the next such day (or `end`); its balance is the running
    total of every movement dated on or before its first day, earlier ones
    included.  Days before a key's first in-range movement are not covered
    (their balance is 0).  Output: key, seg_start, seg_end, balance, amt.
    """
    upto = daily.filter(F.col(date) <= F.lit(end))
    w = Window.partitionBy(key).orderBy(date)
    seg = (upto.withColumn("balance", F.sum("amt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_next", F.lead(date).over(w)))
    seg = seg.filter(F.col(date) >= F.lit(start))
    seg_end = F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(end))
    return seg.select(key, F.col(date).alias("seg_start"), seg_end.alias("seg_end"),
                      "balance", "amt")


def overlap_days(seg_start: Column, seg_end: Column, lo: dt.date, hi: dt.date) -> Column:
    """Number of days a [seg_start, seg_end] segment shares with [lo, hi]."""
    days = F.datediff(F.least(seg_end, F.lit(hi)), F.greatest(seg_start, F.lit(lo))) + 1
    return F.greatest(days, F.lit(0))


def month_bounds(months: Sequence[dt.date]) -> list[tuple[dt.date, dt.date]]:
    return [(m, month_end(m)) for m in months]


def running_totals(changes: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Add `total`, the running sum of `value` by time, and `next_at`, the time of the key's next row.

    Rows are unique per key and time.  Each (key, day) is summed by itself and starts from what the
    key's earlier days add up to, so no task holds more than one day of a key.
    """
    changes = changes.withColumn("_day", F.to_date(at))
    by_day = Window.partitionBy(key).orderBy("_day")
    days = changes.groupBy(key, "_day").agg(F.sum(value).alias("_sum"), F.min(at).alias("_first")).select(
        key, "_day", (F.sum("_sum").over(by_day) - F.col("_sum")).alias("_before"),
        F.lead("_first").over(by_day).alias("_next_day"))
    within = Window.partitionBy(key, "_day").orderBy(at)
    rows = changes.withColumn("_total", F.sum(value).over(within)).withColumn("_next", F.lead(at).over(within))
    return rows.join(days, [key, "_day"]).select(
        key, at, value, (F.col("_total") + F.col("_before")).alias("total"),
        F.coalesce("_next", "_next_day").alias("next_at"))
