"""Reports read from the stored net sales table equal reports computed from the raw tables."""

import pytest

from salesmart.plans import reports, revenue
from salesmart.sources.store import SnapshotTable
from salesmart.sources.tables import Warehouse
from tests.conftest import data_root
from tests.oracle import normalized


@pytest.fixture(scope="module")
def stored(spark):
    import tempfile

    w = Warehouse(spark, data_root("sf0.01"))
    table = SnapshotTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/net_sales")
    table.write(revenue.net_sales(w), partition_by=["fiscal_year"])
    return w, table.read()


@pytest.mark.parametrize("report, args", [
    (reports.top_markets_net_sales, (2021, 5)),
    (reports.top_customers_in_market, ("india", 2021, 3)),
    (reports.customer_net_sales_share, (2021,)),
    (reports.regional_customer_share, ()),
    (reports.market_net_sales_by_year, ()),
    (reports.customer_gross_to_net, ()),
    (reports.net_sales_by_fiscal_quarter, ()),
    (reports.net_sales_growth_by_market, ()),
])
def test_same_result(stored, report, args):
    w, table = stored
    assert normalized(report(w, *args, stored=table).collect()) == normalized(report(w, *args).collect())


def test_one_year_report_prunes_to_one_partition(stored):
    w, table = stored
    df = reports.top_markets_net_sales(w, 2021, 5, stored=table)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fiscal_year" in plan and "(fiscal_year" in plan and "= 2021)" in plan


def test_jobs_accept_a_stored_table(spark, scratch):
    from salesmart.jobs import sales

    root = data_root("sf0.01")
    sales.net_sales(spark, root, out_dir=f"{scratch}/ns")
    a = sales.top_markets_net_sales(spark, root, net_sales_dir=f"{scratch}/ns").collect()
    b = sales.top_markets_net_sales(spark, root).collect()
    assert normalized(a) == normalized(b)


def test_region_ranking_from_stored_gross_sales(spark, scratch):
    from salesmart.jobs import sales

    root = data_root("sf0.01")
    sales.gross_sales(spark, root, out_dir=f"{scratch}/gs")
    a = sales.top_markets_per_region(spark, root, gross_sales_dir=f"{scratch}/gs").collect()
    assert normalized(a) == normalized(sales.top_markets_per_region(spark, root).collect())
