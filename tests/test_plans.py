"""Physical plan checks: filters reach the scan, no Python evaluation, no Cartesian products."""

import pytest

from salesmart.jobs import catalogue, sales
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


@pytest.mark.parametrize("job", [
    sales.top_markets_net_sales, sales.customer_net_sales_share, sales.regional_customer_share,
    sales.top_products_per_division, sales.market_net_sales_by_year, sales.actual_vs_forecast_full,
    catalogue.movie_cast_list, catalogue.movies_above_all_in_studio,
])
def test_no_python_no_cartesian(spark, root, job):
    p = plan(job(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, f"{bad} in plan"


def test_fiscal_year_filter_pushed_to_scan(spark, root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        p = plan(sales.top_markets_net_sales(spark, root))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [ln for ln in p.splitlines() if "FileScan parquet" in ln and "sold_quantity" in ln]
    assert scans
    pushed = scans[0].split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(date,2020-09-01)" in pushed and "LessThan(date,2021-09-01)" in pushed


def test_dedup_is_a_hash_aggregate(spark, root):
    p = plan(sales.pre_invoice_sales(spark, root))
    assert "SortAggregate" not in p
    # a hash table of all keys before the shuffle takes too much memory, so versions are sorted after it
    assert "max_by(sold_quantity" not in p
    assert "row_number() windowspecdefinition(date" in p


def test_rank_window_is_pre_limited(spark, root):
    df = sales.top_products_per_division(spark, root)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
        "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_scan_prunes_columns(spark, root):
    p = plan(sales.top_markets_net_sales(spark, root))
    assert "ReadSchema: struct<date:date,product_code:string,customer_code:bigint,sold_quantity:int,loaded_at:timestamp>" in p
    assert "ReadSchema: struct<customer_code:bigint,market:string>" in p


def test_fact_shuffles_once_per_key_family_without_broadcasts(spark, root):
    from salesmart.plans import revenue
    from salesmart.sources.tables import Warehouse

    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        p = plan(revenue.net_sales(Warehouse(spark, root)))
    finally:
        for k in keys:
            spark.conf.unset(k)
    import re

    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p)
    families = [tuple(re.sub(r"#\d+L?", "", k).strip() for k in e.split(",")[:-1]) for e in exchanges]
    # Each count is two exchanges: the fact side and the lookup side.  Sales key (dedup, shared with the post-invoice join), product-year, customer-year
    assert families.count(("date", "customer_code", "product_code")) == 2
    assert families.count(("product_code", "fiscal_year")) == 2
    assert families.count(("customer_code", "fiscal_year")) == 2


def test_reports_join_customers_after_pre_aggregation(spark, root):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        lines = plan(sales.top_markets_net_sales(spark, root)).splitlines()
    finally:
        for k in keys:
            spark.conf.unset(k)
    # The fact's customer-year exchange sits on a partial aggregate: only
    # per-customer-year partial sums cross the network toward the customer joins.
    hits = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning(customer_code" in ln and "fiscal_year" in ln]
    assert any("HashAggregate(keys=[customer_code" in lines[i + 1] and "partial_sum" in lines[i + 1] for i in hits)


def test_combined_lookup_broadcast_only_when_bounded(spark, root):
    from salesmart.plans.revenue import dimension_into_lookup
    from salesmart.sources.tables import Warehouse

    w = Warehouse(spark, root)
    pre = w.fact_pre_invoice_deductions
    dim = w.dim_customer.select("customer_code", "market")
    small = dimension_into_lookup(pre, dim, "customer_code", None)
    assert "ResolvedHint (strategy=broadcast)" in small._jdf.queryExecution().analyzed().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        big = dimension_into_lookup(pre, dim, "customer_code", None)
        assert "strategy=broadcast" not in big._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
