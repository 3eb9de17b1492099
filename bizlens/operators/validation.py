"""Table checks: rows that break a rule, rows set aside with a reason, key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_valid(df: DataFrame, rule: Column, reason: str) -> tuple[DataFrame, DataFrame]:
    """(rows passing `rule`, the other rows with a `reason` column).

    A rule that evaluates to NULL counts as broken, so nothing is lost between
    the two outputs.
    """
    ok = F.coalesce(rule, F.lit(False))
    return df.filter(ok), df.filter(~ok).withColumn("reason", F.lit(reason))


def violations(df: DataFrame, not_null: Sequence[str] = (),
               unique_key: Sequence[str] = ()) -> DataFrame:
    """Rows with a NULL in a required column, plus every row of a key seen twice."""
    checks = []
    if not_null:
        bad = None
        for c in not_null:
            bad = F.col(c).isNull() if bad is None else bad | F.col(c).isNull()
        checks.append(df.filter(bad).withColumn("reason", F.lit("missing required value")))
    if unique_key:
        dup = (df.groupBy(*unique_key).agg(F.count(F.lit(1)).alias("_n"))
                 .filter(F.col("_n") > 1).drop("_n"))
        checks.append(df.join(dup, list(unique_key), "left_semi")
                        .withColumn("reason", F.lit("duplicate key")))
    out = None
    for c in checks:
        out = c if out is None else out.unionByName(c)
    return out if out is not None else df.limit(0).withColumn("reason", F.lit(None).cast("string"))


def require_valid(df: DataFrame, not_null: Sequence[str] = (), unique_key: Sequence[str] = (),
                  label: str = "table") -> None:
    """Raise ValueError if `df` has any violation (runs one distributed count)."""
    n = violations(df, not_null, unique_key).count()
    if n:
        raise ValueError(f"{label}: {n} rows break a NOT NULL or unique-key rule")
