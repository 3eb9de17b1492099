"""Run a report in Spark and its SQL statement in DuckDB, and compare the results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("diner_sales", "diner_menu", "diner_members", "runners", "customer_orders",
          "runner_orders", "pizza_recipes", "pizza_toppings", "subscriptions",
          "customer_nodes", "customer_transactions", "weekly_sales")


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v), str(v.normalize()))
    if isinstance(v, float):
        return ("n", v, None)
    if isinstance(v, bool):
        return ("b", v, None)
    if isinstance(v, int):
        return ("n", float(v), str(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None), None)
    if isinstance(v, dt.date):
        return ("d", v, None)
    return ("s", v, None)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v)[1])) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] != nb[0]:
        return False
    if na[0] == "n":
        return math.isclose(na[1], nb[1], rel_tol=1e-12, abs_tol=1e-9)
    return na[1] == nb[1]


def compare(spark_df, base_dir: str, sql: str, max_show: int = 5) -> None:
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    assert s_cols == d_cols, f"columns differ: spark {s_cols} sql {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} sql {len(d_rows)}"
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    bad = [(a, b) for a, b in zip(s_sorted, d_sorted)
           if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_show]}"
