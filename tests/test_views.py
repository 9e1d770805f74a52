"""SQL over the registered views gives the same answers as the DataFrame jobs."""

import datetime as dt

from salesmart.jobs import sales
from salesmart.sources.views import register_views
from tests.conftest import data_root
from tests.oracle import normalized


def test_fiscal_functions(spark):
    register_views(spark, data_root("sf0.001"))
    got = spark.sql(
        "SELECT fiscal_year(d) AS y, fiscal_quarter(d) AS q FROM VALUES "
        "(DATE'2020-08-31'), (DATE'2020-09-01'), (DATE'2020-12-01') AS t(d)"
    ).collect()
    assert [(r.y, r.q) for r in got] == [(2020, "Q4"), (2021, "Q1"), (2021, "Q2")]


def test_sql_on_views_matches_job(spark):
    root = data_root("sf0.01")
    register_views(spark, root)
    via_sql = spark.sql("""
        SELECT min(market) AS market, CAST(round(sum(net_sales), -4) * 0.000001 AS DECIMAL(38,2)) AS net_sales_mill
        FROM net_sales WHERE fiscal_year = 2021
        GROUP BY collate(market, 'UNICODE_CI_AI')
        ORDER BY net_sales_mill DESC, market LIMIT 5
    """)
    assert normalized(via_sql.collect()) == normalized(sales.top_markets_net_sales(spark, root).collect())
    cal = spark.sql("SELECT * FROM dim_date WHERE calendar_date = DATE'2020-09-01'").first()
    assert (cal.calendar_date, cal.fiscal_year, cal.fiscal_quarter) == (dt.date(2020, 9, 1), 2021, "Q1")
