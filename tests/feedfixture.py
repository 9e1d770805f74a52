"""A small sales feed with every kind of trouble the real feed has.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from salesmart.sources.schemas import SCHEMAS


def ts(y, m, d, h=0, mi=0, us=0):
    return dt.datetime(y, m, d, h, mi, 0, us)


CUSTOMERS = [
    (1, "Acme", "E-Commerce", "Retailer", "India", "India", "APAC"),
    (2, "acme", "Brick & Mortar", "Direct", "INDIA", "India", "APAC"),
    (3, "Électra", "E-Commerce", "Retailer", "France", "SE", "EU"),
    (4, "Electra", "E-Commerce", "Distributor", "france", "SE", "Eu"),
]
PRODUCTS = [
    ("P1", "Peripherals", "S", "C", "Mouse", "Std"),
    ("P2", "Peripherals", "S", "C", "Mouse", "Pro"),
    ("P3", "Storage", "S", "C", "Disk", "1TB"),
]
# (date, product, customer, qty, loaded_at)
FEED = [
    (dt.date(2020, 9, 1), "P1", 1, 10, ts(2020, 10, 2)),
    (dt.date(2020, 9, 1), "P1", 1, 10, ts(2020, 10, 2)),        # delivered twice
    (dt.date(2020, 9, 1), "P2", 1, 5, ts(2020, 10, 3)),
    (dt.date(2020, 9, 1), "P2", 1, 7, ts(2020, 12, 5)),         # later correction
    (dt.date(2020, 10, 1), "P3", 2, None, ts(2020, 11, 2)),      # NULL quantity
    (dt.date(2020, 10, 15), "P3", 2, 4, ts(2020, 11, 2)),        # not a month start
    (dt.date(2020, 10, 1), "P3", 99, 4, ts(2020, 11, 2)),        # unknown customer
    (dt.date(2020, 10, 1), "PX", 2, 4, ts(2020, 11, 2)),         # unknown product
    (dt.date(2020, 10, 1), "P3", 3, -2, ts(2020, 11, 3)),        # a return
    (dt.date(2020, 10, 1), "P1", 4, 3, ts(2020, 11, 4, 8)),
    (dt.date(2020, 10, 1), "P1", 4, 9, ts(2020, 11, 4, 8)),      # same instant: larger wins
    (dt.date(2020, 8, 1), "P1", 3, 6, ts(2021, 1, 20)),          # months late, other fiscal year
    (dt.date(2021, 1, 1), "P2", 2, 8, ts(2021, 2, 1)),
    (dt.date(2021, 1, 1), "P2", 2, 2, ts(2021, 1, 30)),          # older version arrives first
]
# Prices large enough that market and region totals reach whole millions.
PRICES = [("P1", 2020, Decimal("100050.0050")), ("P1", 2021, Decimal("110000.0000")),
          ("P2", 2021, Decimal("201250.0000")), ("P3", 2021, Decimal("555000.0000"))]
COSTS = [("P1", 2020, Decimal("60000.0050")), ("P1", 2021, Decimal("70000.0000")), ("P2", 2021, Decimal("201250.0000"))]
PRE = [(1, 2021, Decimal("0.1000")), (2, 2021, Decimal("0.2000")), (3, 2021, Decimal("0.0500")),
       (4, 2021, Decimal("0.0000")), (3, 2020, Decimal("0.1000"))]
POST = [
    (dt.date(2020, 9, 1), "P1", 1, Decimal("0.2000"), Decimal("0.0500")),
    (dt.date(2020, 9, 1), "P2", 1, Decimal("0.1000"), Decimal("0.0100")),
    (dt.date(2020, 10, 1), "P3", 3, Decimal("0.0000"), Decimal("0.0000")),
    (dt.date(2020, 10, 1), "P1", 4, Decimal("0.0200"), Decimal("0.0300")),
    (dt.date(2020, 8, 1), "P1", 3, Decimal("0.0100"), Decimal("0.0100")),
    (dt.date(2021, 1, 1), "P2", 2, Decimal("0.1000"), Decimal("0.1000")),
]


def expected_curated() -> set[tuple]:
    """Brute force: valid rows, latest loaded_at then largest quantity per key."""
    known_c = {c[0] for c in CUSTOMERS}
    known_p = {p[0] for p in PRODUCTS}
    best: dict[tuple, tuple] = {}
    for d, p, c, q, t in FEED:
        if q is None or d.day != 1 or c not in known_c or p not in known_p:
            continue
        k = (d, c, p)
        if k not in best or (t, q) > (best[k][4], best[k][3]):
            best[k] = (d, p, c, q, t)
    return {(d, p, c, q, t, d.year + (1 if d.month >= 9 else 0)) for (d, p, c, q, t) in best.values()}


def write_tables(spark: SparkSession, root: str, feed_rows=None, extra: dict | None = None) -> str:
    os.makedirs(root, exist_ok=True)
    tables = {
        "dim_customer": CUSTOMERS, "dim_product": PRODUCTS,
        "fact_sales_monthly": FEED if feed_rows is None else feed_rows,
        "fact_gross_price": PRICES, "fact_manufacturing_cost": COSTS, "fact_pre_invoice_deductions": PRE, "fact_post_invoice_deductions": POST,
        "fact_forecast_monthly": [],
    }
    for name, more in (extra or {}).items():
        tables[name] = list(tables[name]) + list(more)
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
