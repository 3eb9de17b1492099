"""Cleaning of text as entered: missing-value tokens, unit suffixes, packed id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value once trimmed and lower-cased.
NULL_TOKENS = ("", "null")


def is_missing(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the value is NULL or one of the null tokens (any case, any blanks)."""
    return col.isNull() | F.lower(F.trim(col)).isin(*tokens)


def normalize_nulls(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL for missing tokens; any other value is kept unchanged and untrimmed."""
    return F.when(~is_missing(col, tokens), col)


def parse_measure(col: Column, keep: str, dtype: str) -> Column:
    """Drop every character outside the class `keep` and cast; missing gives NULL.

    Example: keep='0-9.' turns '7.5 km' into 7.5; keep='0-9' turns '22 mins' into 22.
    """
    stripped = F.regexp_replace(col, f"[^{keep}]", "")
    return F.when(~is_missing(col), stripped.try_cast(dtype))


def split_ids(col: Column) -> Column:
    """A packed list such as '3, 6,9' as array<int>; blanks trimmed, bad items NULL."""
    return F.transform(F.split(col, ","), lambda s: F.trim(s).try_cast("int"))
