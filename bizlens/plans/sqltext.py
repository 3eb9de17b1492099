"""Fragments for the DuckDB statements that restate each report in SQL.

Rounding is done in integer arithmetic so the SQL agrees with the exact
decimal rounding of the Spark reports, half away from zero.
"""


def rnd(num: str, den: str, digits: int) -> str:
    """SQL for num / den rounded half away from zero, as DOUBLE; NULL for a zero den.

    num and den must be integral SQL expressions.
    """
    p, q, s = f"({num})::HUGEINT", f"({den})::HUGEINT", 10 ** digits
    return (f"(CASE WHEN {q} = 0 THEN NULL ELSE "
            f"(sign({p}) * sign({q}) * ((2 * abs({p}) * {s} + abs({q})) // (2 * abs({q}))))::DOUBLE"
            f" / {s} END)")


def pct(part: str, whole: str, digits: int) -> str:
    return rnd(f"100 * ({part})", whole, digits)


def money(x: str) -> str:
    """Currency text, sign before the symbol: '-$1,234.00'."""
    return (f"(CASE WHEN ({x}) < 0 THEN '-' ELSE '' END || '$' || "
            f"format('{{:,.2f}}', abs({x})::DOUBLE))")


def thousands(x: str) -> str:
    return f"format('{{:,}}', ({x})::BIGINT)"


def null_token(col: str) -> str:
    """SQL test for a missing text value: NULL, blank or 'null' in any case."""
    return f"({col} IS NULL OR lower(trim({col})) IN ('', 'null'))"
