"""Ranking operators: top rows overall or per group, nearest events, membership flags.

Per-group windows here never sort raw facts of a whole key in one task:
callers first reduce facts to distinct (key, date, item) counts, which a
map-side partial aggregate does cheaply, so a hot key holds at most one row
per distinct date and item before any window runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_one(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """The single first row by `order_by` (a top-k without a full sort)."""
    return df.orderBy(*order_by).limit(1)


def keep_group_extreme(df: DataFrame, keys: Sequence[str], col: str,
                       largest: bool = True) -> DataFrame:
    """Rows whose `col` equals the group's max (or min); all ties kept."""
    w = Window.partitionBy(*keys)
    best = F.max(col).over(w) if largest else F.min(col).over(w)
    return df.withColumn("_best", best).filter(F.col(col) == F.col("_best")).drop("_best")


def nearest_events(anchors: DataFrame, events: DataFrame, key: str, anchor_col: str,
                   event_col: str, forward: bool, inclusive: bool) -> DataFrame:
    """As-of match: each anchor's events on its nearest event date, repeats kept.

    forward=True looks at events on or after the anchor (strictly after when
    not inclusive) and keeps the earliest date; forward=False looks before and
    keeps the latest.  The date is found among each key's distinct dates and
    then joined to the events, so no task repeats or sorts a key's events.
    """
    dates = events.select(key, event_col).distinct().join(anchors.select(key, anchor_col), key)
    a, e = F.col(anchor_col), F.col(event_col)
    if forward:
        near = dates.filter((e >= a) if inclusive else (e > a))
    else:
        near = dates.filter((e <= a) if inclusive else (e < a))
    best = F.min(event_col) if forward else F.max(event_col)
    return events.join(near.groupBy(key, anchor_col).agg(best.alias(event_col)), [key, event_col])
