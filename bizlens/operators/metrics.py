"""Metric operators: before/after comparisons, interval statistics, exact percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def before_after(df: DataFrame, period: str, measure: str, before: tuple[int, int],
                 after: tuple[int, int], by: Sequence[str] = ()) -> DataFrame:
    """Sums of `measure` over two inclusive period ranges, per group of `by`.

    One grouped pass with two conditional sums (partially aggregated before the
    shuffle).  A side with no non-NULL values is NULL.  With no `by` the result
    is one row.
    """
    p, m = F.col(period), F.col(measure)
    return df.groupBy(*by).agg(
        F.sum(F.when(p.between(*before), m)).alias("sales_before"),
        F.sum(F.when(p.between(*after), m)).alias("sales_after"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      fractions: dict[str, float]) -> DataFrame:
    """Continuous (interpolated) percentiles of an integral column, exactly.

    The values are first counted per distinct (keys, value), so the per-group
    window runs over the distinct values only (for day counts, a few hundred
    per group) rather than sorting every row of a large group in one task.
    The value at 0-based sorted position k is the smallest distinct value whose
    cumulative count exceeds k; position p x (n - 1) interpolates linearly
    between its two neighbours in decimal arithmetic.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy(value)
    hist = (hist.withColumn("_hi", F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_lo", F.col("_hi") - F.col("_cnt"))
                .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*keys))))
    aggs = []
    for name, frac in fractions.items():
        pos = (F.col("_n") - 1).cast("decimal(20,0)") * F.lit(frac).cast("decimal(6,4)")
        k = F.floor(pos)
        at = lambda idx: F.min(F.when((F.col("_lo") <= idx) & (idx < F.col("_hi")), F.col(value)))
        aggs += [F.first(pos).alias(f"_{name}_pos"),
                 at(k).alias(f"_{name}_a"),
                 at(F.least(k + 1, F.col("_n") - 1)).alias(f"_{name}_b")]
    # Every row of a group carries the same _n, so pos is the same on each row.
    picked = hist.groupBy(*keys).agg(*aggs)
    outs = []
    for name in fractions:
        pos, a, b = F.col(f"_{name}_pos"), F.col(f"_{name}_a"), F.col(f"_{name}_b")
        frac_part = pos - F.floor(pos)
        outs.append((a + (b - a) * frac_part).cast("double").alias(name))
    return picked.select(*keys, *outs)
