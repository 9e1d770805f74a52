"""Feed loading: one pass, monthly merge with resume, streaming with restart, refresh."""

import os
from datetime import datetime
from salesmart.jobs import sales
from salesmart.plans import  revenue
from salesmart.sources.schemas import SCHEMAS
from salesmart.sources.tables import Warehouse
from salesmart.streaming import feed_stream
from tests.feedfixture import FEED, write_tables


def test_returns_and_corrections(spark, scratch):
    root = write_tables(spark, f"{scratch}/in")
    got = {(r.division, r.fiscal_year): (r.sold_quantity, r.returned_quantity, r.return_rate_pct)
           for r in sales.return_rate_by_division(spark, root).collect()}
    # Storage 2021 has one row of an unknown customer (4 units), one of a mid-month date (4) and a return of 2.
    assert got == {("Peripherals", 2020): (6, 0, 0.0), ("Peripherals", 2021): (34, 0, 0.0), ("Storage", 2021): (8, 2, 25.0)}
    by_month = {r.date.isoformat(): tuple(r)[1:] for r in sales.sales_correction_impact(spark, root).collect()}
    assert by_month["2020-09-01"] == (2, 1, 15, 17, 2)  # 5 units corrected to 7
    assert by_month["2021-01-01"] == (1, 1, 2, 8, 6)


def test_stream_market_totals_follow_corrections(spark, scratch):
    root = write_tables(spark, f"{scratch}/in")
    w = Warehouse(spark, root)
    stream_dir = f"{scratch}/stream"
    ordered = sorted(FEED, key=lambda r: r[4])
    for i, chunk in enumerate([ordered[:4], ordered[4:]]):
        spark.createDataFrame(chunk, SCHEMAS["fact_sales_monthly"]).coalesce(1).write.parquet(f"{stream_dir}/p{i}")
    s = spark.readStream.schema(SCHEMAS["fact_sales_monthly"]).option("maxFilesPerTrigger", 1) \
        .parquet(f"{stream_dir}/*")
    got = {(r.market, r.fiscal_year): r.net_sales for r in feed_stream.stream_market_net_sales(w, f"{scratch}/o", s).collect()}
    lines = revenue.net_sales_lines(w, None, customer=["market"])
    want = {}
    for r in lines.collect():
        k = (r.market.upper(), r.fiscal_year)
        want[k] = want.get(k, 0) + r.net_sales
    assert {(m.upper(), y): v for (m, y), v in got.items()} == {k: round(v, 2) for k, v in want.items()}


def test_lateness(spark, scratch):
    root = write_tables(spark, f"{scratch}/in")
    got = {r.date: r for r in feed_stream.stream_lateness(Warehouse(spark, root), f"{scratch}/o").collect()}
    sep = got[__import__("datetime").date(2020, 9, 1)]
    # Due 2020-10-01 00:00 UTC; rows arrive on Oct 2, Oct 3 and Dec 5 (65 days late).
    assert (sep.row_count, sep.late_count, sep.max_delay_days) == (4, 1, 65)
    assert sum(r.row_count for r in got.values()) == len(FEED)


def test_stream_totals_ignore_stale_versions_arriving_later(spark, scratch):
    root = write_tables(spark, f"{scratch}/in")
    w = Warehouse(spark, root)
    stream_dir = f"{scratch}/stream"
    newer = [r for r in FEED if r[4].month == 2 and r[4].year == 2021]
    older = [r for r in FEED if r[4].month == 1 and r[4].day == 30]
    rest = [r for r in FEED if r not in newer and r not in older]
    for i, chunk in enumerate([rest, newer, older]):
        spark.createDataFrame(chunk, SCHEMAS["fact_sales_monthly"]).coalesce(1).write.parquet(f"{stream_dir}/p{i}")
    s = spark.readStream.schema(SCHEMAS["fact_sales_monthly"]).option("maxFilesPerTrigger", 1) \
        .parquet(f"{stream_dir}/*")
    got = {(r.market.upper(), r.fiscal_year): r.net_sales
           for r in feed_stream.stream_market_net_sales(w, f"{scratch}/o", s).collect()}
    want = {}
    for r in revenue.net_sales_lines(w, None, customer=["market"]).collect():
        k = (r.market.upper(), r.fiscal_year)
        want[k] = want.get(k, 0) + r.net_sales
    assert got == {k: round(v, 2) for k, v in want.items()}
