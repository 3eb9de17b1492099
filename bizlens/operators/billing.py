"""Recurring billing: monthly payment dates inside validity spans, and upgrade credits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import monthly_chain


def months_spanned(start: Column, end: Column) -> Column:
    """An upper bound on monthly steps from start before end (calendar months + 1)."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start) + 1).cast("int")


def payment_dates(spans: DataFrame, start: str, end: str, out: str = "payment_dates") -> DataFrame:
    """Add array `out`, the dates on which a span pays: on `start`, then each month after
    the previous payment, strictly before `end`.  A span with start >= end pays nothing
    and is dropped.

    The dates come from a fold within each row, so this step never shuffles.
    """
    chain = monthly_chain(F.col(start), months_spanned(F.col(start), F.col(end)))
    return (spans.filter(F.col(start) < F.col(end))
                 .withColumn(out, F.filter(chain, lambda d: d < F.col(end))))


def apply_upgrade_credit(spans: DataFrame, key: str, start: str, dates: str, plan: str, amount: str,
                         from_plans: tuple[int, ...], to_plans: tuple[int, ...],
                         credit: Column, within_days: int) -> DataFrame:
    """Add `first_amount`: `amount`, less `credit` when a span on `to_plans` starts fewer than
    `within_days` days after the last payment of the key's previous span on `from_plans`.

    Only the first payment of a span can follow one on another plan, so spans, which do not
    overlap, are looked at instead of their many payments.
    """
    w = Window.partitionBy(key).orderBy(start, plan)
    prev_plan, prev_date = F.lag(plan).over(w), F.lag(F.element_at(dates, -1)).over(w)
    upgraded = (F.col(plan).isin(*to_plans) & prev_plan.isin(*from_plans)
                & (F.datediff(F.col(start), prev_date) < within_days))
    return spans.withColumn(
        "first_amount", F.when(upgraded, F.col(amount) - credit).otherwise(F.col(amount)))


def payment_rows(spans: DataFrame, key: str, start: str, dates: str, plan: str, amount: str) -> DataFrame:
    """One row per payment: `payment_date`, its `amount`, and `payment_order` within the key from 1."""
    earlier = Window.partitionBy(key).orderBy(start, plan).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.size(dates)).over(earlier), F.lit(0))
    rows = spans.withColumn("_before", before).select(
        key, plan, amount, "first_amount", "_before", F.posexplode(dates).alias("_at", "payment_date"))
    return rows.select(key, plan, "payment_date",
                       F.when(F.col("_at") == 0, F.col("first_amount")).otherwise(F.col(amount)).alias(amount),
                       (F.col("_before") + F.col("_at") + 1).cast("int").alias("payment_order"))
