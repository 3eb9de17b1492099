"""Hand-built rows for the semantics that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizlens.functions.dates import monthly_chain
from bizlens.plans import  mart
from bizlens.sources.schemas import SCHEMAS

D = dt.date.fromisoformat


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


@pytest.fixture
def shuffled(spark):
    """Plans as for large tables: nothing is broadcast, and tasks stay as first planned."""
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def rows_of(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is not None, v if v is not None else 0)
                                              for v in row))


# ---------------------------------------------------------------- loyalty

@pytest.fixture
def diner(spark):
    menu = frame(spark, "diner_menu", [(31, "sushi", 7), (32, "lentil soup", 5), (33, "fig tart", 9)])
    sales = frame(spark, "diner_sales", [
        ("Noor", D("2021-01-03"), 31), ("Noor", D("2021-01-03"), 31),   # identical rows
        ("Noor", D("2021-01-11"), 33),                                  # the day before joining
        ("Noor", D("2021-01-12"), 32),                                  # on the join date
        ("Noor", D("2021-01-18"), 32),                                  # join + 6: promotion
        ("Noor", D("2021-01-19"), 32),                                  # join + 7: ordinary
        ("Noor", D("2021-01-19"), 99),                                  # not on the menu
        ("Ilse", D("2021-01-05"), 32),                                  # never joins
        ("ilse", D("2021-01-05"), 33),                                  # lower case: another diner
    ])
    members = frame(spark, "diner_members", [("Noor", D("2021-01-12")), ("Noor", D("2021-02-20")),
                                             ("Noor", None)])
    return sales, menu, members


# ---------------------------------------------------------------- delivery


@pytest.fixture
def pizzas(spark):
    recipes = frame(spark, "pizza_recipes", [(1, "Meaty", "1, 2"), (2, "Veg", "3,4"),
                                             (5, "Seasonal", None)])
    toppings = frame(spark, "pizza_toppings", [(1, "Meat"), (2, "Mat"), (3, "MBA x"),
                                               (4, "beans")])
    return recipes, toppings


def _line(order, pizza, excl=None, extras=None, hour=12, day="2020-01-01", cust=7):
    return (order, cust, pizza, excl, extras, dt.datetime.fromisoformat(f"{day} {hour:02d}:00:00"))


# ---------------------------------------------------------------- subscriptions

def test_monthly_chain_keeps_clipped_days(spark):
    df = spark.range(1).select(monthly_chain(F.lit(D("2023-01-31")), F.lit(4)).alias("d"))
    assert df.first()["d"] == [D("2023-01-31"), D("2023-02-28"), D("2023-03-28"), D("2023-04-28")]


def plain_ledger(log):
    """The ledger of one customer's plan changes, one payment at a time."""
    end, prices, paid = D("2020-12-31"), {1: "9.90", 2: "19.90", 3: "199.00"}, []
    log = sorted((d, p) for p, d in log if p is not None and d is not None and d <= end)
    for k, (day, plan) in enumerate(log):
        until = log[k + 1][0] if k + 1 < len(log) else end
        while plan in prices and day < until:
            soon = bool(paid) and paid[-1][0] == 1 and plan > 1 and (day - paid[-1][1]).days < 30
            paid.append((plan, day, Decimal(prices[plan]) - (Decimal("9.90") if soon else 0)))
            year, month = divmod(day.year * 12 + day.month, 12)
            last = (dt.date(year + (month == 11), (month + 1) % 12 + 1, 1) - dt.timedelta(1)).day
            day = dt.date(year, month + 1, min(day.day, last))
    return paid


# ---------------------------------------------------------------- bank


def _txn(cust, day, kind, amount):
    return (cust, D(day), kind, amount)


# ---------------------------------------------------------------- weekly sales

def test_weekly_sales_rules(spark):
    raw = frame(spark, "weekly_sales", [
        ("15/6/20", "ASIA", "Retail", "C1", "New", 5, 1000),
        ("22/6/20", "ASIA", "Retail", "C1", "New", 5, 0),
        ("8/6/20", "ASIA", "Shopify", "F3", "Guest", 200, 201),
        ("29/6/20", "ASIA", "Shopify", "null", "Guest", None, 2234),
    ])
    clean = mart.clean_sales(raw)
    first = clean.filter(F.col("week_date") == D("2020-06-15")).first()
    assert (first["week_number"], first["age_band"], first["demographic"]) == (
        24, "Young Adults", "Couples")
    assert mart.week_day(clean).first()["day_of_week"] == 1
    averages = {r["week_date"]: r["avg_transaction"] for r in clean.collect()}
    assert averages[D("2020-06-29")] is None and averages[D("2020-06-22")] == 0.0
    assert averages[D("2020-06-08")] == 1.01
    assert dict(rows_of(mart.platform_rows(clean), "platform", "row_count"))["Shopify"] == 1
    seg = rows_of(mart.impact_by_segment(clean), "platform", "sales_before", "sales_after",
                  "difference", "percentage")
    # Each Shopify segment has sales on one side only: NULL difference and percentage.
    assert ("Shopify", "$201.00", None, None, None) in seg
    assert ("Shopify", None, "$2,234.00", None, None) in seg
    four = mart.impact(clean.filter(F.col("platform") == "Retail")).first()
    assert (four["sales_before"], four["sales_after"], four["difference"]) == (
        "$1,000.00", "$0.00", "-$1,000.00")


def test_shares_and_impacts_of_very_large_sales(spark):
    big = 10**18
    raw = frame(spark, "weekly_sales", [
        ("15/6/20", "ASIA", "Retail", "C1", "New", 1, 4 * big), ("22/6/20", "ASIA", "Shopify", "F1", "New", 1, big)])
    clean = mart.clean_sales(raw)
    share = mart.platform_share(clean).first()
    assert (share["retail_pct"], share["shopify_pct"]) == (80.0, 20.0)
    by_year = mart.impact_by_year(clean).first()
    assert (by_year["difference"], by_year["percentage"]) == ("-$3,000,000,000,000,000,000.00", -75.0)
    assert {r.percentage for r in mart.retail_contribution(clean).collect()} == {100.0}
