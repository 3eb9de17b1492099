"""Weekly retail sales reports: cleaning, sales mix, and before/after impact.

Input: weekly_sales, pre-aggregated rows from store feeds with the week
written day-first as 'D/M/YY'.  `clean_sales` parses and labels it once; the
other reports build on that lazy frame, so Catalyst prunes the columns each
one needs.  The clean table itself is written partitioned by calendar_year,
which lets later readers of one year skip the other years' files.

The packaging change of 2020-06-15 falls in week 24 (day 167), which the
reports count on the "before" side.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import day_of_week_sunday0, week_of_year
from bizlens.functions.formats import currency_text, month_name, thousands_text
from bizlens.functions.numeric import div_round, pct
from bizlens.operators.metrics import before_after
from bizlens.plans.sqltext import money, pct as sql_pct, rnd, thousands
from bizlens.session import new_run_dir
from bizlens.sources import read_table, write_table

DATE_FORMAT = "d/M/yy"  # day-first week dates such as 15/6/20, years 20YY
CHANGE_YEAR = 2020
CHANGE_DATE = "2020-06-15"
UNUSUAL_SCORE = 3.5             # typical distances from which a week's sales stand out
ROLLUP = ("region", "platform", "age_band")
WEEKS_4 = ((21, 24), (25, 28))     # before, after: four weeks each side of the change
WEEKS_12 = ((13, 24), (25, 36))    # before, after: twelve weeks each side
DIMENSIONS = ("region", "platform", "age_band", "demographic", "customer_type")

CLEAN_COLUMNS = ["week_date", "week_number", "month_number", "calendar_year", "region",
                 "platform", "segment", "age_band", "demographic", "customer_type",
                 "transactions", "sales", "avg_transaction"]


def load(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weekly_sales")


def parse_week_date(col: Column, date_format: str = DATE_FORMAT) -> Column:
    """The week date as a DATE, NULL when the text does not parse."""
    return F.try_to_date(col, date_format)


def clean_sales(raw: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Parse and label the raw rows; one output row per input row."""
    seg = F.col("segment")
    last, first = F.substring(seg, -1, 1), F.substring(seg, 1, 1)
    age_band = (F.when(last == "1", "Young Adults").when(last == "2", "Middle Aged")
                 .when(last.isin("3", "4"), "Retirees").otherwise("unknown"))
    demographic = (F.when(first == "C", "Couples").when(first == "F", "Families")
                    .otherwise("unknown"))
    week = parse_week_date(F.col("week_date"), date_format)
    return (raw.withColumn("week_date", week).select(
        "week_date",
        week_of_year(F.col("week_date")).alias("week_number"),
        F.month("week_date").alias("month_number"),
        F.year("week_date").alias("calendar_year"),
        "region", "platform",
        F.when(seg.isNull() | (F.lower(seg) == "null"), "unknown").otherwise(seg).alias("segment"),
        age_band.alias("age_band"), demographic.alias("demographic"),
        "customer_type", "transactions", "sales",
        div_round(F.col("sales"), F.col("transactions"), 2).alias("avg_transaction")))


def week_day(clean: DataFrame) -> DataFrame:
    return (clean.filter(F.col("week_date").isNotNull())
                 .select(day_of_week_sunday0(F.col("week_date")).alias("day_of_week")).distinct())


def missing_weeks(clean: DataFrame, first: int = 1, last: int = 52) -> DataFrame:
    seen = clean.select("week_number").filter(F.col("week_number").isNotNull()).distinct()
    weeks = clean.sparkSession.range(first, last + 1).select(
        F.col("id").cast("int").alias("week_number"))
    return weeks.join(seen, "week_number", "left_anti")


def yearly_transactions(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("calendar_year")
                 .agg(thousands_text(F.sum("transactions")).alias("total_transactions")))


def region_month_sales(clean: DataFrame) -> DataFrame:
    totals = clean.groupBy("region", "calendar_year", "month_number").agg(F.sum("sales").alias("s"))
    return totals.select("region", "calendar_year", "month_number",
                         month_name(F.col("month_number")).alias("month_name"),
                         currency_text(F.col("s")).alias("total_sales"))


def platform_rows(clean: DataFrame) -> DataFrame:
    return clean.groupBy("platform").agg(F.count("transactions").alias("row_count"))


def _share_columns(category: str, values: dict[str, str]) -> list[Column]:
    """Conditional sums of sales per category value, as percentages of `_total`."""
    return [F.sum(F.when(F.col(category) == v, F.col("sales"))).alias(name)
            for name, v in values.items()]


def platform_share(clean: DataFrame) -> DataFrame:
    shares = {"retail": "Retail", "shopify": "Shopify"}
    sums = clean.groupBy("calendar_year", "month_number").agg(
        F.sum("sales").alias("_total"), *_share_columns("platform", shares))
    return sums.select(
        "calendar_year", "month_number", month_name(F.col("month_number")).alias("month_name"),
        *[pct(F.col(k), F.col("_total"), 2).alias(f"{k}_pct") for k in shares])


def demographic_share(clean: DataFrame) -> DataFrame:
    shares = {"families": "Families", "couples": "Couples", "unknown": "unknown"}
    sums = clean.groupBy("calendar_year").agg(
        F.sum("sales").alias("_total"), *_share_columns("demographic", shares))
    return sums.select("calendar_year",
                       *[pct(F.col(k), F.col("_total"), 2).alias(f"{k}_pct") for k in shares])


def retail_contribution(clean: DataFrame) -> DataFrame:
    retail = clean.filter(F.col("platform") == "Retail")
    groups = retail.groupBy("age_band", "demographic").agg(F.sum("sales").alias("s"))
    # The grand total is one row; joining it to the (at most 12) groups is a broadcast.
    total = groups.agg(F.sum("s").alias("_total"))
    return (groups.crossJoin(F.broadcast(total))
                  .select("age_band", "demographic", currency_text(F.col("s")).alias("sales"),
                          pct(F.col("s"), F.col("_total"), 2).alias("percentage")))


def average_transaction(clean: DataFrame) -> DataFrame:
    sums = clean.groupBy("calendar_year", "platform").agg(
        F.sum("sales").alias("s"), F.sum("transactions").alias("t"))
    return sums.select("calendar_year", "platform",
                       div_round(F.col("s"), F.col("t"), 2).alias("avg_transaction"))


def _impact_columns(as_text: bool) -> list[Column]:
    b, a = F.col("sales_before"), F.col("sales_after")
    diff = a - b
    fmt = currency_text if as_text else (lambda c: c)
    return [fmt(b).alias("sales_before"), fmt(a).alias("sales_after"),
            fmt(diff).alias("difference"), pct(diff, b, 2).alias("percentage")]


def impact(clean: DataFrame, weeks=WEEKS_4, year: int = CHANGE_YEAR) -> DataFrame:
    """Sales before and after the change in one year, as currency text."""
    sums = before_after(clean.filter(F.col("calendar_year") == year), "week_number", "sales",
                        weeks[0], weeks[1])
    return sums.select(*_impact_columns(as_text=True))


def impact_by_year(clean: DataFrame, weeks=WEEKS_12) -> DataFrame:
    sums = before_after(clean, "week_number", "sales", weeks[0], weeks[1], by=["calendar_year"])
    return sums.select("calendar_year", *_impact_columns(as_text=True))


def impact_by_segment(clean: DataFrame, weeks=WEEKS_12, year: int = CHANGE_YEAR) -> DataFrame:
    sums = before_after(clean.filter(F.col("calendar_year") == year), "week_number", "sales",
                        weeks[0], weeks[1], by=list(DIMENSIONS))
    return sums.select(*DIMENSIONS, *_impact_columns(as_text=True))


def impact_by_dimension(clean: DataFrame, weeks=WEEKS_12, year: int = CHANGE_YEAR) -> DataFrame:
    """The impact for each value of each dimension separately, in one pass over the rows."""
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                                for d in DIMENSIONS]))
    stacked = (clean.filter(F.col("calendar_year") == year)
                    .select("week_number", "sales", pairs.alias("p"))
                    .select("p.dimension", "p.value", "week_number", "sales"))
    sums = before_after(stacked, "week_number", "sales", weeks[0], weeks[1],
                        by=["dimension", "value"])
    return sums.select("dimension", "value", *_impact_columns(as_text=False))


# ---------------------------------------------------------------- jobs

def unusual_weeks(clean: DataFrame, days: int = 28, limit: float = UNUSUAL_SCORE) -> DataFrame:
    """Weeks in which a region's sales on a platform stand out from those up to four weeks before and after.

    Usual sales are the median of these other weeks.  The score is the distance from it over the typical
    distance of the region and platform (its median, scaled to a standard deviation); weeks beyond `limit`
    are reported.  A week without any figures counts as 0, one with fewer than three others isn't judged.
    """
    pair = ["region", "platform"]
    weekly = (clean.filter(F.col("week_date").isNotNull()).groupBy(*pair, F.unix_date("week_date").alias("_day"))
                   .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("sales")))
    # One row per week from here on, so a window holds a few dozen rows a year.
    near = Window.partitionBy(*pair).orderBy("_day").rangeBetween(-days, days)
    others = F.filter(F.collect_list(F.struct("_day", "sales")).over(near), lambda w: w["_day"] != F.col("_day"))
    judged = weekly.withColumn("_near", F.array_sort(F.transform(others, lambda w: w["sales"]))).filter(F.size("_near") >= 3)
    usual = F.expr("(_near[(size(_near) - 1) div 2] + _near[size(_near) div 2]) / 2D")
    judged = judged.withColumn("usual_sales", usual).withColumn("_off", F.col("sales") - F.col("usual_sales"))
    typical = F.median(F.abs("_off")).over(Window.partitionBy(*pair)) * 1.4826
    scored = judged.select(*pair, F.date_from_unix_date("_day").alias("week_date"), "sales", "usual_sales",
                           F.try_divide("_off", typical).alias("score"))
    return scored.filter(F.abs("score") > limit)


def weekly_trend(clean: DataFrame) -> DataFrame:
    """Per region, platform and week: sales, the same pair's sales 7 days earlier
    (NULL when that week is absent), the change and its percentage.

    Rows whose week date did not parse are left out.  Weeks are matched by an
    equi-join of the aggregated rows on the date 7 days later, not by a window
    over each (region, platform), so a dominant region is not one task.
    """
    weekly = (clean.filter(F.col("week_date").isNotNull())
                   .groupBy("region", "platform", "week_date")
                   .agg(F.sum("sales").alias("sales")))
    earlier = weekly.select("region", "platform", F.date_add("week_date", 7).alias("week_date"),
                            F.col("sales").alias("prev_sales"))
    j = weekly.join(earlier, ["region", "platform", "week_date"], "left")
    change = F.col("sales") - F.col("prev_sales")
    return j.select("region", "platform", "week_date", F.col("sales").cast("long").alias("sales"),
                    F.col("prev_sales").cast("long").alias("prev_sales"),
                    change.cast("long").alias("change"),
                    pct(change, F.col("prev_sales"), 2).alias("change_pct"))


def sales_rollup(clean: DataFrame) -> DataFrame:
    """Yearly sales at every level of region, platform and age band, subtotals included.

    Rows are first summed to the finest level, so the eight levels are made of few rows.
    `level` tells a NULL that stands for all values from one that is a value.
    """
    finest = clean.groupBy("calendar_year", *ROLLUP).agg(
        F.sum("sales").alias("sales"), F.sum("transactions").alias("transactions"))
    kept = [["calendar_year", *some] for n in range(len(ROLLUP) + 1) for some in combinations(ROLLUP, n)]
    names = F.concat_ws("+", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in ROLLUP])
    totals = finest.groupingSets(kept, "calendar_year", *ROLLUP).agg(
        names.alias("level"), F.sum("sales").cast("long").alias("sales"),
        F.sum("transactions").cast("long").alias("transactions"))
    return totals.select(
        "calendar_year", F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *ROLLUP,
        "sales", "transactions", div_round(F.col("sales"), F.col("transactions"), 2).alias("avg_transaction"))


def impact_controlled(clean: DataFrame, change: str = CHANGE_DATE, after_days: int = 84) -> DataFrame:
    """What each region sold after a change, against what the other regions' sales predict.

    The prediction is the least-squares line through the weeks up to the change.  It needs one
    row per region and week, with 0 for weeks without sales.
    """
    weekly = clean.filter(F.col("week_date").isNotNull()).groupBy("region", "week_date").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(19,0)").alias("_y"))
    spark = clean.sparkSession
    weekly = write_table(weekly, f"{new_run_dir(spark, 'mart')}/region_weeks")
    # One row holds all weeks, at most as many as the calendar has.
    weeks = weekly.groupBy("week_date").agg(F.sum("_y").alias("_all")).agg(
        F.collect_list(F.struct("week_date", "_all")).alias("_weeks"))
    grid = weekly.select("region").distinct().crossJoin(F.broadcast(weeks)).select("region", F.inline("_weeks"))
    same = F.col("g.region").eqNullSafe(F.col("w.region")) & (F.col("g.week_date") == F.col("w.week_date"))
    y = F.coalesce("_y", F.lit(0)).cast("decimal(19,0)")
    rows = grid.alias("g").join(weekly.alias("w"), same, "left").select(
        "g.region", "g.week_date", y.alias("y"), (F.col("_all") - y).cast("decimal(19,0)").alias("x"))
    day = F.lit(change).cast("date")
    before = F.col("week_date") <= day
    after = F.col("week_date").between(F.date_add(day, 1), F.date_add(day, after_days))
    x, y = F.col("x"), F.col("y")
    sums = rows.filter(before).groupBy(F.col("region").alias("_region")).agg(
        F.count(F.lit(1)).cast("decimal(9,0)").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
    # Both differences are exact, so sales that never vary give 0 and no line.
    spread, shared = F.expr("n * sxx - sx * sx"), F.expr("n * sxy - sx * sy")
    slope = F.when(spread != 0, shared.cast("double") / spread.cast("double"))
    lines = sums.select("_region", slope.alias("b"), (F.col("sx").cast("double") / F.col("n")).alias("mx"),
                        (F.col("sy").cast("double") / F.col("n")).alias("my"))
    fitted = rows.join(F.broadcast(lines), F.col("region").eqNullSafe(F.col("_region")), "left").withColumn(
        "line", F.col("my") + F.col("b") * (x.cast("double") - F.col("mx")))
    miss = y.cast("double") - F.col("line")
    result = fitted.groupBy("region").agg(
        F.coalesce(F.sum(F.when(after, y)), F.lit(0)).cast("long").alias("actual_sales"),
        F.when(F.max("b").isNotNull(), F.coalesce(F.sum(F.when(after, F.col("line"))), F.lit(0.0))).alias("expected_sales"),
        F.sqrt(F.avg(F.when(before, miss * miss))).alias("weekly_error"))
    effect = F.col("actual_sales") - F.col("expected_sales")
    return result.select("region", "actual_sales", "expected_sales", effect.alias("effect"),
                         F.try_divide(100 * effect, F.col("expected_sales")).alias("effect_pct"), "weekly_error")


def run_unusual_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return unusual_weeks(_clean(spark, base_dir))


def run_sales_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table of yearly totals at every level and return it."""
    return write_table(sales_rollup(_clean(spark, base_dir)), f"{new_run_dir(spark, 'mart')}/sales_rollup")


def run_impact_controlled(spark: SparkSession, base_dir: str) -> DataFrame:
    return impact_controlled(_clean(spark, base_dir))


def run_clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean weekly sales table partitioned by year and return it."""
    clean = clean_sales(load(spark, base_dir))
    return write_table(clean, f"{new_run_dir(spark, 'mart')}/clean_weekly_sales",
                       partition_by=["calendar_year"])


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_sales(load(spark, base_dir))


def run_week_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return week_day(_clean(spark, base_dir))


def run_missing_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_weeks(_clean(spark, base_dir))


def run_yearly_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_transactions(_clean(spark, base_dir))


def run_region_month_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_month_sales(_clean(spark, base_dir))


def run_platform_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return platform_rows(_clean(spark, base_dir))


def run_platform_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return platform_share(_clean(spark, base_dir))


def run_demographic_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return demographic_share(_clean(spark, base_dir))


def run_retail_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail_contribution(_clean(spark, base_dir))


def run_average_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    return average_transaction(_clean(spark, base_dir))


def run_impact_4_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return impact(_clean(spark, base_dir), WEEKS_4)


def run_impact_12_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return impact(_clean(spark, base_dir), WEEKS_12)


def run_impact_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return impact_by_year(_clean(spark, base_dir))


def run_impact_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return impact_by_segment(_clean(spark, base_dir))


def run_weekly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_trend(_clean(spark, base_dir))


def run_impact_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return impact_by_dimension(_clean(spark, base_dir))


# ---------------------------------------------------------------- SQL statements

_CLEAN = f"""
WITH p AS (SELECT *, try_strptime(week_date, '%d/%m/%y')::DATE AS d FROM weekly_sales),
clean AS (
  SELECT d AS week_date, ceil(dayofyear(d) / 7)::INTEGER AS week_number,
         month(d)::INTEGER AS month_number, year(d)::INTEGER AS calendar_year,
         region, platform,
         CASE WHEN segment IS NULL OR lower(segment) = 'null' THEN 'unknown' ELSE segment END
           AS segment,
         CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
              WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
         CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families'
              ELSE 'unknown' END AS demographic,
         customer_type, transactions, sales,
         {rnd('sales', 'transactions', 2)} AS avg_transaction
  FROM p)
"""

CLEAN_SALES_SQL = _CLEAN + "SELECT * FROM clean"

WEEK_DAY_SQL = _CLEAN + """
SELECT DISTINCT dayofweek(week_date)::INTEGER AS day_of_week FROM clean
WHERE week_date IS NOT NULL
"""

MISSING_WEEKS_SQL = _CLEAN + """
SELECT w::INTEGER AS week_number FROM range(1, 53) t(w)
WHERE w NOT IN (SELECT week_number FROM clean WHERE week_number IS NOT NULL)
"""

YEARLY_TRANSACTIONS_SQL = _CLEAN + f"""
SELECT calendar_year, {thousands('SUM(transactions)')} AS total_transactions
FROM clean GROUP BY calendar_year
"""

REGION_MONTH_SALES_SQL = _CLEAN + f"""
SELECT region, calendar_year, month_number,
       strftime(make_date(2000, month_number, 1), '%B') AS month_name,
       {money('SUM(sales)')} AS total_sales
FROM clean GROUP BY region, calendar_year, month_number
"""

PLATFORM_ROWS_SQL = _CLEAN + """
SELECT platform, COUNT(transactions)::BIGINT AS row_count FROM clean GROUP BY platform
"""

PLATFORM_SHARE_SQL = _CLEAN + f"""
SELECT calendar_year, month_number,
       strftime(make_date(2000, month_number, 1), '%B') AS month_name,
       {sql_pct("SUM(CASE WHEN platform = 'Retail' THEN sales END)", 'SUM(sales)', 2)} AS retail_pct,
       {sql_pct("SUM(CASE WHEN platform = 'Shopify' THEN sales END)", 'SUM(sales)', 2)}
         AS shopify_pct
FROM clean GROUP BY calendar_year, month_number
"""

DEMOGRAPHIC_SHARE_SQL = _CLEAN + f"""
SELECT calendar_year,
  {sql_pct("SUM(CASE WHEN demographic = 'Families' THEN sales END)", 'SUM(sales)', 2)}
    AS families_pct,
  {sql_pct("SUM(CASE WHEN demographic = 'Couples' THEN sales END)", 'SUM(sales)', 2)}
    AS couples_pct,
  {sql_pct("SUM(CASE WHEN demographic = 'unknown' THEN sales END)", 'SUM(sales)', 2)}
    AS unknown_pct
FROM clean GROUP BY calendar_year
"""

RETAIL_CONTRIBUTION_SQL = _CLEAN + f"""
, g AS (SELECT age_band, demographic, SUM(sales) AS s FROM clean WHERE platform = 'Retail'
        GROUP BY age_band, demographic),
t AS (SELECT SUM(sales) AS total FROM clean WHERE platform = 'Retail')
SELECT age_band, demographic, {money('s')} AS sales, {sql_pct('s', 'total', 2)} AS percentage
FROM g, t
"""

AVERAGE_TRANSACTION_SQL = _CLEAN + f"""
SELECT calendar_year, platform, {rnd('SUM(sales)', 'SUM(transactions)', 2)} AS avg_transaction
FROM clean GROUP BY calendar_year, platform
"""


def _impact_sql(weeks, where: str, keys: list[str], as_text: bool = True) -> str:
    (b0, b1), (a0, a1) = weeks
    fmt = money if as_text else (lambda x: x)
    key_list = ", ".join(keys)
    sel_keys = f"{key_list}, " if keys else ""
    group = f"GROUP BY {key_list}" if keys else ""
    return _CLEAN + f"""
, s AS (SELECT {sel_keys}
          SUM(CASE WHEN week_number BETWEEN {b0} AND {b1} THEN sales END) AS b,
          SUM(CASE WHEN week_number BETWEEN {a0} AND {a1} THEN sales END) AS a
        FROM clean {where} {group})
SELECT {sel_keys}{fmt('b')} AS sales_before, {fmt('a')} AS sales_after,
       {fmt('a - b')} AS difference, {sql_pct('a - b', 'b', 2)} AS percentage
FROM s
"""


IMPACT_4_WEEKS_SQL = _impact_sql(WEEKS_4, "WHERE calendar_year = 2020", [])
IMPACT_12_WEEKS_SQL = _impact_sql(WEEKS_12, "WHERE calendar_year = 2020", [])
IMPACT_BY_YEAR_SQL = _impact_sql(WEEKS_12, "", ["calendar_year"])
IMPACT_BY_SEGMENT_SQL = _impact_sql(WEEKS_12, "WHERE calendar_year = 2020", list(DIMENSIONS))

IMPACT_BY_DIMENSION_SQL = _CLEAN + """
, stacked AS (
  SELECT 'region' AS dimension, region AS value, week_number, sales FROM clean
    WHERE calendar_year = 2020
  UNION ALL SELECT 'platform', platform, week_number, sales FROM clean WHERE calendar_year = 2020
  UNION ALL SELECT 'age_band', age_band, week_number, sales FROM clean WHERE calendar_year = 2020
  UNION ALL SELECT 'demographic', demographic, week_number, sales FROM clean
    WHERE calendar_year = 2020
  UNION ALL SELECT 'customer_type', customer_type, week_number, sales FROM clean
    WHERE calendar_year = 2020),
s AS (SELECT dimension, value,
        SUM(CASE WHEN week_number BETWEEN 13 AND 24 THEN sales END) AS b,
        SUM(CASE WHEN week_number BETWEEN 25 AND 36 THEN sales END) AS a
      FROM stacked GROUP BY dimension, value)
SELECT dimension, value, b::BIGINT AS sales_before, a::BIGINT AS sales_after,
       (a - b)::BIGINT AS difference, """ + sql_pct('a - b', 'b', 2) + """ AS percentage
FROM s
"""

WEEKLY_TREND_SQL = _CLEAN + f"""
, w AS (SELECT region, platform, week_date, SUM(sales) AS sales FROM clean
        WHERE week_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT w.region, w.platform, w.week_date, w.sales::BIGINT AS sales, p.sales::BIGINT AS prev_sales,
       (w.sales - p.sales)::BIGINT AS change,
       {sql_pct('w.sales - p.sales', 'p.sales', 2)} AS change_pct
FROM w LEFT JOIN w p
  ON p.region = w.region AND p.platform = w.platform AND p.week_date = w.week_date - 7
"""
