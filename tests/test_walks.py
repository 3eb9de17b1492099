"""Reports against plain walks through the raw rows, on generated and odd tables."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from bizlens.plans import  mart
from bizlens.sources import read_table
from bizlens.streaming import activity_bursts

DAY = dt.timedelta(1)
MONTHS = [dt.date(2020, m, 1) for m in range(1, 5)]
PLANS = ["trial", "basic monthly", "pro monthly", "pro annual", "churn"]


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def table(spark, base):
    return lambda name: [tuple(r) for r in read_table(spark, base, name).collect()]


def rounded(value, digits):
    return float(Decimal(value).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def signed(kind, amount):
    return (amount or 0) * {"deposit": 1, "purchase": -1, "withdrawal": -1}.get(kind, 0)


def closes(txns):
    """Customer to the net movements of the four months and the balances after them."""
    moves = defaultdict(Counter)
    for customer, day, kind, amount in txns:
        moves[customer][day.replace(day=1)] += signed(kind, amount)
    amounts = {c: [own[month] for month in MONTHS] for c, own in moves.items()}
    return {c: (own, list(itertools.accumulate(own))) for c, own in amounts.items()}


def plan_logs(rows):
    logs = defaultdict(list)
    for customer, plan, day in rows:
        if day:
            logs[customer].append((day, -1 if plan is None else plan))
    return {c: sorted(log) for c, log in logs.items()}


def test_bursts_of_all_accounts(spark, base, table):
    days = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for customer, day, kind, amount in table("customer_transactions"):
        days[customer][day][0] += 1
        days[customer][day][1] += signed(kind, amount)
    expected = []
    for customer, own in days.items():
        for day in sorted(own):
            if expected and expected[-1][0] == customer and (day - expected[-1][2]).days <= 3:
                expected[-1][2] = day
                expected[-1][3:] = [a + b for a, b in zip(expected[-1][3:], own[day])]
            else:
                expected.append([customer, day, day, *own[day]])
    assert found(activity_bursts.run_activity_bursts(spark, base)) == sorted(map(tuple, expected), key=repr)


def test_sales_at_every_level(spark, base):
    clean = mart.clean_sales(mart.load(spark, base)).collect()
    expected = {}
    for n in range(4):
        for kept in itertools.combinations(range(3), n):
            names = ["region", "platform", "age_band"]
            for r in clean:
                values = [r[name] if i in kept else None for i, name in enumerate(names)]
                sums = expected.setdefault((r.calendar_year, "+".join(names[i] for i in kept) or "total", *values), [None] * 2)
                for i, value in enumerate((r.sales, r.transactions)):
                    if value is not None:
                        sums[i] = value + (sums[i] or 0)
    mean = lambda s, t: rounded(Decimal(s) / t, 2) if s is not None and t else None
    assert found(mart.run_sales_rollup(spark, base)) == sorted(((*k, *v, mean(*v)) for k, v in expected.items()), key=repr)


def test_lines_through_the_other_regions_sales(spark, base):
    weeks = defaultdict(Counter)
    for r in mart.clean_sales(mart.load(spark, base)).collect():
        if r.week_date:
            weeks[r.week_date][r.region] += r.sales or 0
    order, change = sorted(weeks), dt.date(2020, 6, 15)
    before = np.array([w <= change for w in order])
    after = np.array([change < w <= change + 84 * DAY for w in order])
    total = np.array([sum(weeks[w].values()) for w in order], float)
    rows = {r.region: r for r in mart.run_impact_controlled(spark, base).collect()}
    assert set(rows) == {region for own in weeks.values() for region in own}
    for region, row in rows.items():
        y = np.array([weeks[w][region] for w in order], float)
        slope, level = np.polyfit((total - y)[before], y[before], 1)
        line = level + slope * (total - y)
        assert row.actual_sales == y[after].sum()
        assert row.expected_sales == pytest.approx(line[after].sum(), rel=1e-9)
        assert row.weekly_error == pytest.approx(np.sqrt(np.mean((y - line)[before] ** 2)), rel=1e-7)
        assert row.effect_pct == pytest.approx(100 * (y - line)[after].sum() / line[after].sum(), rel=1e-6)


def test_unusual_weeks(spark, base):
    """With a low limit, so that ordinary tables have such weeks."""
    weeks = defaultdict(Counter)
    for r in mart.run_clean_sales(spark, base).collect():
        if r.week_date is not None:
            weeks[r.region, r.platform][r.week_date] += r.sales or 0
    expected = []
    for pair, own in weeks.items():
        judged = {}
        for day, value in own.items():
            near = [v for d, v in own.items() if d != day and abs((d - day).days) <= 28]
            if len(near) >= 3:
                judged[day] = (value, float(np.median(near)))
        typical = 1.4826 * np.median([abs(v - usual) for v, usual in judged.values()]) if judged else 0
        expected += [(*pair, day, v, usual, pytest.approx((v - usual) / typical)) for day, (v, usual) in judged.items()
                     if typical and abs(v - usual) / typical > 1.2]
    assert expected and mart.run_unusual_weeks(spark, base).columns[-1] == "score"
    reported = mart.unusual_weeks(mart.run_clean_sales(spark, base), limit=1.2)
    assert found(reported) == sorted(expected, key=lambda row: repr(row[:3]))


def test_a_failed_feed_stands_out(spark):
    """Made-up weeks: steady sales with one week of nothing."""
    monday = dt.date(2020, 1, 6)
    rows = [("ASIA", "Retail", monday + 7 * k * DAY, 0 if k == 9 else 1000 + k % 3) for k in range(20)]
    clean = spark.createDataFrame(rows, "region string, platform string, week_date date, sales long")
    assert [r.week_date for r in mart.unusual_weeks(clean).collect()] == [monday + 63 * DAY]
