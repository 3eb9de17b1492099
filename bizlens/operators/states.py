"""Operators over state-change logs: each row is a state that holds until the key's next row.

Ordering within a key is (date, state).  Exact repeats are separate rows; a
repeat starts and ends on the same day.  Windows over a log first collapse
exact repeats into one row with a multiplicity, so a key's window holds at
most one row per distinct (date, state), a bound set by the calendar rather
than by how many rows a single key carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_rows(log: DataFrame, key: str, date: str, state: str, n: int) -> DataFrame:
    """Each key's first n rows in (date, state) order, with their position `_pos`.

    The filter on a row number lets Spark keep only n rows per key on the map
    side before the shuffle, so a very large key costs n rows.
    """
    w = Window.partitionBy(key).orderBy(F.col(date).asc(), F.col(state).asc())
    return log.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= n)


def latest_rows(log: DataFrame, key: str, date: str, state: str) -> DataFrame:
    """Each key's last row in (date, state) order (the state held at the end)."""
    w = Window.partitionBy(key).orderBy(F.col(date).desc(), F.col(state).desc())
    return log.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") == 1).drop("_pos")


def distinct_log(log: DataFrame, key: str, date: str, state: str) -> DataFrame:
    """Distinct (key, date, state) rows with their multiplicity `_copies`."""
    return log.groupBy(key, date, state).agg(F.count(F.lit(1)).alias("_copies"))


def with_next(log: DataFrame, key: str, date: str, state: str) -> DataFrame:
    """Add the next row's date and state (`_next_date`, `_next_state`) within each key."""
    w = Window.partitionBy(key).orderBy(F.col(date).asc(), F.col(state).asc())
    return (log.withColumn("_next_date", F.lead(date).over(w))
               .withColumn("_next_state", F.lead(state).over(w))
               .withColumn("_has_next", F.lead(F.lit(True)).over(w)))


def transitions(log: DataFrame, key: str, date: str, state: str) -> DataFrame:
    """Every (row, next row) pair of a key as (key, from, to, days, pairs).

    A group of c identical rows yields c - 1 pairs from the state to itself in
    0 days, plus one pair to the next distinct row when there is one.
    """
    d = with_next(distinct_log(log, key, date, state), key, date, state)
    repeats = (d.filter(F.col("_copies") > 1)
                .select(key, F.col(state).alias("from_state"), F.col(state).alias("to_state"),
                        F.lit(0).alias("days"), (F.col("_copies") - 1).alias("pairs")))
    steps = (d.filter(F.col("_has_next").isNotNull())
              .select(key, F.col(state).alias("from_state"), F.col("_next_state").alias("to_state"),
                      F.datediff("_next_date", date).alias("days"), F.lit(1).cast("long").alias("pairs")))
    return repeats.unionByName(steps)
