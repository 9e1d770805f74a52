"""Spelling variants spread over different customers still form one group."""

from collections import defaultdict

from pyspark.sql import functions as F

from salesmart.plans import reports
from salesmart.sources.tables import Warehouse
from tests.feedfixture import write_tables


def test_groups_fold_across_customers(spark, scratch):
    w = Warehouse(spark, write_tables(spark, f"{scratch}/in"))

    pct = reports.customer_net_sales_percentiles(w).collect()
    keys = [(r.market.lower(), r.fiscal_year) for r in pct]
    assert len(keys) == len(set(keys))
    # India (code 1) and INDIA (code 2) are two customers of one market.
    india = {r.fiscal_year: r for r in pct if r.market.lower() == "india"}
    assert india[2021].market == "INDIA" and india[2021].n == 2

    share = reports.regional_customer_share(w).collect()
    per_region = defaultdict(float)
    for r in share:
        per_region[r.region.lower()] += r.pct_share
    assert set(per_region) == {"apac", "eu"}
    assert all(abs(v - 100) < 1e-9 for v in per_region.values())

    ranked = reports.top_markets_per_region(w, 2021, 1).collect()
    eu = [r for r in ranked if r.region.lower() == "eu"]
    assert [r.d_rank for r in eu] == [1]


def test_product_ranks_fold_divisions(spark, scratch):
    w = Warehouse(spark, write_tables(spark, f"{scratch}/in"))
    got = reports.top_products_per_division(w, 2021, 1)
    assert got.groupBy(F.lower("division")).agg(F.max("d_rank")).collect()



def test_growth_matches_previous_year_across_spellings(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from tests.feedfixture import FEED

    # Made-up rows: fiscal 2021 sales reach the market only as 'India'
    # (customer 1), fiscal 2022 only as 'INDIA' (customer 2).
    feed = [r for r in FEED if r[2] == 1] + [(dt.date(2021, 9, 1), "P1", 2, 4, dt.datetime(2021, 10, 1))]
    extra = {
        "fact_gross_price": [("P1", 2022, Decimal("120000.0000"))],
        "fact_pre_invoice_deductions": [(2, 2022, Decimal("0.1000"))],
        "fact_post_invoice_deductions": [(dt.date(2021, 9, 1), "P1", 2, Decimal("0.0500"), Decimal("0.0500"))],
    }
    w = Warehouse(spark, write_tables(spark, f"{scratch}/in", feed, extra))
    rows = {(r.market, r.fiscal_year): r for r in reports.net_sales_growth_by_market(w).collect()}
    assert set(rows) == {("India", 2021), ("INDIA", 2022)}
    assert rows[("INDIA", 2022)].prev_net_sales == rows[("India", 2021)].net_sales
    assert rows[("INDIA", 2022)].growth_pct is not None
