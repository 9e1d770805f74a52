"""Sales-warehouse jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import affinity, forecast, lifecycles, planning, profitability, reports, revenue
from salesmart.plans.feed import date_dimension as _date_dimension
from salesmart.session import new_output_dir
from salesmart.sources.store import SnapshotTable
from salesmart.sources.tables import Warehouse


def _store(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None, partition_by=None) -> DataFrame:
    table = SnapshotTable(spark, out_dir or new_output_dir(spark, name))
    table.write(df, partition_by=partition_by)
    return table.read(df.schema).select(*df.columns)


def _stored(spark: SparkSession, net_sales_dir: str | None) -> DataFrame | None:
    """A table stored by ``net_sales`` or ``gross_sales`` (their out_dir), if given."""
    return SnapshotTable(spark, net_sales_dir).read() if net_sales_dir else None


# ---------------------------------------------------------------- flagship
def top_markets_net_sales(spark: SparkSession, root: str, fiscal_year: int = 2021, n: int = 5,
                          net_sales_dir: str | None = None) -> DataFrame:
    """The n markets with the highest net sales in a fiscal year, in millions.

    With ``net_sales_dir`` (the out_dir of a ``net_sales`` run) the report
    reads the stored table, pruned to the fiscal year, instead of the raw facts.
    """
    return reports.top_markets_net_sales(Warehouse(spark, root), fiscal_year, n, _stored(spark, net_sales_dir))


# ---------------------------------------------------------------- wide tables
def gross_sales(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Wide priced sales table (customer, market, region, product, variant, unit price, line total), stored partitioned by fiscal_year."""
    return _store(spark, revenue.gross_sales(Warehouse(spark, root)), "gross_sales", out_dir, ["fiscal_year"])


def net_sales(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Full gross-to-net calculation per sale, stored partitioned by fiscal_year for the reports to read."""
    return _store(spark, revenue.net_sales(Warehouse(spark, root)), "net_sales", out_dir, ["fiscal_year"])


def pre_invoice_sales(spark: SparkSession, root: str, fiscal_year: int = 2021) -> DataFrame:
    """One fiscal year's priced sales with the customer's pre-invoice discount."""
    return revenue.pre_invoice_sales(Warehouse(spark, root), fiscal_year)


def net_invoice_sales(spark: SparkSession, root: str, fiscal_year: int = 2021) -> DataFrame:
    """One fiscal year's sales with the invoice value after the pre-invoice discount."""
    return revenue.net_invoice_sales(Warehouse(spark, root), fiscal_year)


def post_invoice_sales(spark: SparkSession, root: str) -> DataFrame:
    """Priced, discounted sales of all years with both post-invoice rates and their sum."""
    return revenue.post_invoice_sales(Warehouse(spark, root))


def pre_invoice_capped(spark: SparkSession, root: str, fiscal_year: int = 2021, cap: int = 1_000_000) -> DataFrame:
    """The pre-invoice report capped at ``cap`` rows in no particular order."""
    return revenue.pre_invoice_report(Warehouse(spark, root), fiscal_year).limit(cap)


def pre_invoice_via_date_dimension(spark: SparkSession, root: str, fiscal_year: int = 2021) -> DataFrame:
    """The pre-invoice report taking each sale's fiscal year from the month calendar (no cap)."""
    w = Warehouse(spark, root)
    return revenue.pre_invoice_report(w, fiscal_year, via_calendar=_date_dimension(w.fact_sales_monthly))


def date_dimension(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Month calendar with fiscal year and quarter over the span of the sales feed, stored as a table."""
    return _store(spark, _date_dimension(Warehouse(spark, root).fact_sales_monthly), "date_dimension", out_dir)


# ---------------------------------------------------------------- lookups
def customer_lookup(spark: SparkSession, root: str, name: str = "orbit megastore") -> DataFrame:
    """Customer rows whose account name matches, ignoring case and accents."""
    return reports.customer_lookup(Warehouse(spark, root), name)


def customer_fiscal_year_sales(spark: SparkSession, root: str, customer_code: int = 70000008,
                               fiscal_year: int = 2021) -> DataFrame:
    """One customer's cleaned monthly sales rows in one fiscal year, by date."""
    return reports.customer_sales(Warehouse(spark, root), customer_code, fiscal_year)


def customer_fiscal_quarter_sales(spark: SparkSession, root: str, customer_code: int = 70000008,
                                  fiscal_year: int = 2021, quarter: str = "Q1") -> DataFrame:
    """One customer's cleaned monthly sales rows in one fiscal quarter, by date."""
    return reports.customer_sales(Warehouse(spark, root), customer_code, fiscal_year, quarter)


def customer_product_sales(spark: SparkSession, root: str, customer_code: int = 70000008,
                           fiscal_year: int = 2021) -> DataFrame:
    """One customer's priced sales lines in a fiscal year with product, variant and line total."""
    return reports.customer_product_sales(Warehouse(spark, root), customer_code, fiscal_year)


def yearly_gross_sales(spark: SparkSession, root: str, customer_code: int = 70000008) -> DataFrame:
    """One customer's unrounded gross sales per fiscal year."""
    return reports.yearly_gross_sales(Warehouse(spark, root), customer_code)


def monthly_gross_sales(spark: SparkSession, root: str, customer_codes: str = "70000008,70000011") -> DataFrame:
    """Unrounded gross sales per month over a comma-separated list of customer codes."""
    return reports.monthly_gross_sales(Warehouse(spark, root), customer_codes)


def market_quantity(spark: SparkSession, root: str, market: str = "india", fiscal_year: int = 2021) -> DataFrame:
    """Units sold in one market in one fiscal year (no row when none)."""
    return reports.market_quantity(Warehouse(spark, root), market, fiscal_year)


# ---------------------------------------------------------------- net sales reports
def top_customers_in_market(spark: SparkSession, root: str, market: str = "india", fiscal_year: int = 2021,
                            n: int = 3, net_sales_dir: str | None = None) -> DataFrame:
    """The n customer names with the highest net sales in one market and year, in millions."""
    return reports.top_customers_in_market(Warehouse(spark, root), market, fiscal_year, n,
                                           _stored(spark, net_sales_dir))


def customer_net_sales_share(spark: SparkSession, root: str, fiscal_year: int = 2021,
                             net_sales_dir: str | None = None) -> DataFrame:
    """Each customer name's net sales in millions and its share of the year's total."""
    return reports.customer_net_sales_share(Warehouse(spark, root), fiscal_year, _stored(spark, net_sales_dir))


def regional_customer_share(spark: SparkSession, root: str, fiscal_year: int | None = None,
                            net_sales_dir: str | None = None) -> DataFrame:
    """Each customer name's net sales within its region and its share of the region."""
    return reports.regional_customer_share(Warehouse(spark, root), fiscal_year, _stored(spark, net_sales_dir))


def market_net_sales_by_year(spark: SparkSession, root: str, net_sales_dir: str | None = None) -> DataFrame:
    """Gross, net invoice and net sales per market and fiscal year."""
    return reports.market_net_sales_by_year(Warehouse(spark, root), stored=_stored(spark, net_sales_dir))


def customer_gross_to_net(spark: SparkSession, root: str, net_sales_dir: str | None = None) -> DataFrame:
    """Gross sales, both deduction steps and net sales per customer code and fiscal year."""
    return reports.customer_gross_to_net(Warehouse(spark, root), stored=_stored(spark, net_sales_dir))


def net_sales_by_fiscal_quarter(spark: SparkSession, root: str, net_sales_dir: str | None = None) -> DataFrame:
    """Net sales in rounded millions per market, fiscal year and quarter."""
    return reports.net_sales_by_fiscal_quarter(Warehouse(spark, root), stored=_stored(spark, net_sales_dir))


def net_sales_growth_by_market(spark: SparkSession, root: str, net_sales_dir: str | None = None) -> DataFrame:
    """Market net sales per year next to the previous year's, with growth in percent."""
    return reports.net_sales_growth_by_market(Warehouse(spark, root), stored=_stored(spark, net_sales_dir))


def market_active_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buying customers per market and fiscal year."""
    return reports.market_active_customers_approx(Warehouse(spark, root))


def customer_net_sales_percentiles(spark: SparkSession, root: str, net_sales_dir: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of per-customer net sales per market and year."""
    return reports.customer_net_sales_percentiles(Warehouse(spark, root), stored=_stored(spark, net_sales_dir))


# ---------------------------------------------------------------- gross and volume
def top_products_per_division(spark: SparkSession, root: str, fiscal_year: int = 2021, n: int = 3) -> DataFrame:
    """Product names with the top-n unit sales in each division for a fiscal year, ties sharing a rank."""
    return reports.top_products_per_division(Warehouse(spark, root), fiscal_year, n)


def product_year_gross(spark: SparkSession, root: str) -> DataFrame:
    """Units per product and fiscal year with that year's price, total value and price per item."""
    return reports.product_year_gross(Warehouse(spark, root))


def product_gross_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All product-years by gross sales in millions, largest first."""
    return reports.product_gross_ranking(Warehouse(spark, root))


def top_markets_per_region(spark: SparkSession, root: str, fiscal_year: int = 2021, n: int = 2,
                           gross_sales_dir: str | None = None) -> DataFrame:
    """Top markets per region by gross sales; ``gross_sales_dir`` reads a stored gross_sales run."""
    return reports.top_markets_per_region(Warehouse(spark, root), fiscal_year, n, _stored(spark, gross_sales_dir))


# ---------------------------------------------------------------- forecasts
def actual_vs_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Creates the stored table ``fact_act_est`` (fails if it exists) and returns it."""
    target = f"{out_dir or new_output_dir(spark, 'actual_vs_forecast')}/fact_act_est"
    df = forecast.actual_vs_forecast(Warehouse(spark, root))
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def actual_vs_forecast_full(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every sale lined up with its forecast and every forecast with its sale, stored partitioned by fiscal_year."""
    df = forecast.actual_vs_forecast_full(Warehouse(spark, root))
    return _store(spark, df, "actual_vs_forecast_full", out_dir, ["fiscal_year"])


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Forecast errors and accuracy per customer code and fiscal year."""
    return forecast.forecast_accuracy(Warehouse(spark, root))


def forecast_bias_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Forecast errors and accuracy per product division and fiscal year."""
    return forecast.forecast_bias_by_division(Warehouse(spark, root))


def return_rate_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Units returned against units sold per product division and fiscal year."""
    return reports.return_rate_by_division(Warehouse(spark, root))


def sales_correction_impact(spark: SparkSession, root: str) -> DataFrame:
    """How much later corrections changed each sales month's units from what was first reported."""
    return reports.sales_correction_impact(Warehouse(spark, root))


def gross_margin_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Net sales, manufacturing cost and gross margin per product and fiscal year."""
    return profitability.gross_margin_by_product(Warehouse(spark, root))


def gross_sales_price_volume(spark: SparkSession, root: str) -> DataFrame:
    """Each division's yearly change in gross sales by price, volume, new and discontinued products."""
    return profitability.gross_sales_price_volume(Warehouse(spark, root))


def sales_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which feed rows reach net sales and which are lost on the way, by reason and fiscal year."""
    return profitability.sales_feed_reconciliation(Warehouse(spark, root))


def revenue_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Expected gross and net invoice sales per market and month not yet sold."""
    return profitability.revenue_outlook(Warehouse(spark, root))


def products_bought_together(spark: SparkSession, root: str, min_support: float = 0.002) -> DataFrame:
    """Product pairs that customers buy in the same month, and how much more often than by chance."""
    return affinity.products_bought_together(Warehouse(spark, root), min_support)


def net_sales_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Net sales per sales channel, platform and fiscal year."""
    return reports.net_sales_by_channel(Warehouse(spark, root))


# ---------------------------------------------------------------- planning
def consistent_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The forecast of months not yet sold, corrected so that its past bias vanishes for every customer and product."""
    return planning.consistent_forecast(Warehouse(spark, root))


def stock_plan(spark: SparkSession, root: str, z: float = 1.65) -> DataFrame:
    """Forecast demand per product and month not yet sold, with a safety stock sized by past forecast errors."""
    return planning.stock_plan(Warehouse(spark, root), z)


def customer_product_retention(spark: SparkSession, root: str, quiet_months: int = 12) -> DataFrame:
    """How long customers keep buying a product, as a survival curve per product division."""
    return lifecycles.customer_product_retention(Warehouse(spark, root), quiet_months)


def product_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The runs of months over which each product's share of all units sold kept its level."""
    return lifecycles.product_level_shifts(Warehouse(spark, root))


def product_offers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n products to offer each customer next, best first."""
    return affinity.product_offers(Warehouse(spark, root), n)
