"""Comparing a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "dim_customer", "dim_product", "fact_sales_monthly", "fact_gross_price", "fact_manufacturing_cost", "fact_pre_invoice_deductions",
    "fact_post_invoice_deductions", "fact_forecast_monthly", "movies", "financials", "languages", "actors",
    "movie_actor",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}") if v != v.to_integral_value() or abs(v) > 10**15 else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else "") for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """Multiset comparison of all columns (order ignored); returns (ok, message)."""
    got = normalized(spark_df.collect())
    rel = con.sql(sql)
    want = normalized(rel.fetchall())
    if len(rel.columns) != len(spark_df.columns):
        return False, f"columns differ: {spark_df.columns} vs {rel.columns}"
    if got == want:
        return True, f"{len(got)} rows equal"
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    return False, f"rows {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
