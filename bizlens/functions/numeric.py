"""Exact arithmetic and rounding.

Reports round half away from zero after an exact division.  Dividing two
decimals whose integer part fits in 20 digits leaves 18 fractional digits in
Spark, far more than any report keeps, and rounding a decimal is exact, so
results do not depend on binary floating point until the final cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(col: Column, scale: int = 0) -> Column:
    return col.cast(f"decimal({20 + scale},{scale})")


def exact_div(num: Column, den: Column, num_scale: int = 0, den_scale: int = 0) -> Column:
    """num / den as a decimal; NULL when den is 0 or either side is NULL."""
    return F.try_divide(_dec(num, num_scale), _dec(den, den_scale))


def round_half_up(col: Column, digits: int) -> Column:
    """Round a decimal or integral column half away from zero; returns DOUBLE."""
    return F.round(col, digits).cast("double")


def div_round(num: Column, den: Column, digits: int, num_scale: int = 0,
              den_scale: int = 0) -> Column:
    """Exact num / den rounded half away from zero to `digits` places, as DOUBLE."""
    return round_half_up(exact_div(num, den, num_scale, den_scale), digits)


def pct(part: Column, whole: Column, digits: int, scale: int = 0) -> Column:
    """100 x part / whole rounded half away from zero, NULL when whole is 0 or NULL."""
    # Widened first: 100 times a sum near the limit of a long would overflow.
    hundredfold = _dec(part, scale) * F.lit(100)
    return round_half_up(F.try_divide(hundredfold, _dec(whole, scale)), digits)


def truncating_div(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero, as SQL integer `/`; NULL for a zero den."""
    return exact_div(num, den).cast("long")
