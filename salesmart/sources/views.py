"""SQL access: input tables, derived tables and fiscal functions by name.

``register_views(spark, root)`` makes every input table and the derived
tables available to ``spark.sql`` as temporary views, and defines the fiscal
calendar as SQL functions, so analysts can write plain Spark SQL against the
same plans the DataFrame jobs use:

    SELECT market, round(sum(net_sales) / 1000000, 2) AS net_sales_mill
    FROM net_sales WHERE fiscal_year = 2021 GROUP BY market

The views are lazy: nothing runs until a query does.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from salesmart.functions.fiscal import FISCAL_START_MONTH
from salesmart.plans import revenue
from salesmart.plans.feed import date_dimension
from salesmart.sources.schemas import SCHEMAS
from salesmart.sources.tables import Warehouse

DERIVED = ("sales_clean", "gross_sales", "net_sales", "dim_date")


def register_fiscal_functions(spark: SparkSession, start_month: int = FISCAL_START_MONTH) -> None:
    """SQL functions fiscal_year(d) and fiscal_quarter(d), defined in SQL itself (no Python)."""
    shift = (13 - start_month) % 12
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION fiscal_year(d DATE) RETURNS INT "
        f"RETURN year(add_months(d, {shift}))"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION fiscal_quarter(d DATE) RETURNS STRING "
        f"RETURN concat('Q', CAST(quarter(add_months(d, {shift})) AS STRING))"
    )


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Registers input tables, derived tables and fiscal functions; returns the view names."""
    w = Warehouse(spark, root)
    for name in SCHEMAS:
        w.table(name).createOrReplaceTempView(name)
    revenue.sales_lines(w).createOrReplaceTempView("sales_clean")
    revenue.gross_sales(w).createOrReplaceTempView("gross_sales")
    revenue.net_sales(w).createOrReplaceTempView("net_sales")
    date_dimension(w.fact_sales_monthly).createOrReplaceTempView("dim_date")
    register_fiscal_functions(spark)
    return list(SCHEMAS) + list(DERIVED)
