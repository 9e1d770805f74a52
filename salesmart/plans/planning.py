"""Plans for the months not yet sold: a bias-free forecast, and stock with a safety margin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.graph import connected_components
from salesmart.plans.revenue import sales_lines
from salesmart.sources.schemas import SALES_KEY
from salesmart.sources.tables import Warehouse

PARTS = 32  # lists that the cells of one row or column are dealt to, so that none grows too long


def _last_date(w: Warehouse) -> Column:
    return w.fact_sales_monthly.agg(F.max("date")).scalar()


def balanced_factors(cells: DataFrame, row: str, column: str, tolerance: float = 1e-8) -> tuple[DataFrame, DataFrame]:
    """Scale a sparse table so that its row and column sums reach given totals.

    ``cells`` has one line per (row, column) with ``value`` and ``target``,
    both positive.  Returns a factor per row and one per column, such that
    value times both factors adds up to the targets' sums in every row and
    column.  This is iterative proportional fitting: rows and columns are put
    right in turn, each turn one join and one aggregate, until no row is off
    by more than ``tolerance`` of its total.  The targets themselves have such
    sums, so it always converges.

    The cells are stored twice, as lists per row and as lists per column, so
    that a turn shuffles and sorts lists instead of single cells.
    """
    def lists(key: str, others: str) -> DataFrame:
        part = F.pmod(F.xxhash64(others), F.lit(PARTS)).alias("part")
        return cells.groupBy(key, part).agg(F.collect_list(F.struct(others, "value")).alias("cells")).drop("part").checkpoint()

    by = {row: lists(row, column), column: lists(column, row)}
    totals = {k: cells.groupBy(k).agg(F.sum("target").cast("double").alias("total")).checkpoint() for k in (row, column)}
    columns = totals[column].select(column, F.lit(1.0).alias("column_factor"))
    before = totals[row].select(row, F.lit(0.0).alias("before"))

    def turn(own: str, other: DataFrame, key: str, known: str, name: str) -> DataFrame:
        scaled = by[key].join(other, key).select(known, F.inline("cells"))
        sums = scaled.groupBy(own).agg(F.sum(F.col("value") * F.col(known)).alias("reached"))
        return totals[own].join(sums, own).select(own, (F.col("total") / F.col("reached")).alias(name))

    while True:
        rows = turn(row, columns, column, "column_factor", "row_factor").checkpoint()
        # with all columns right, a row is off by as much as its factor would still change
        off = rows.join(before, row).agg(F.max(F.abs(F.col("before") / F.col("row_factor") - 1))).first()[0]
        if off is None or off <= tolerance:
            return rows, columns
        columns = turn(column, rows, row, "row_factor", "column_factor").checkpoint()
        before = rows.withColumnRenamed("row_factor", "before")


def consistent_forecast(w: Warehouse) -> DataFrame:
    """The forecast of months not yet sold, freed of its past bias for every customer and every product at once.

    A customer's and a product's factor are found from the months in which
    both forecast and sales are positive.  Their product is only determined if
    the two are linked through such months, be it by way of others.
    """
    sold = sales_lines(w).where("sold_quantity > 0").select(*SALES_KEY, "sold_quantity")
    past = sold.join(w.fact_forecast_monthly.where("forecast_quantity > 0").select(*SALES_KEY, "forecast_quantity"), SALES_KEY)
    cells = past.groupBy("customer_code", "product_code").agg(
        F.sum("forecast_quantity").alias("value"), F.sum("sold_quantity").alias("target")).checkpoint()
    customers, products = balanced_factors(cells, "customer_code", "product_code")
    # products link customers; a product belongs to the group of any customer it has
    groups = connected_components(customers, cells, "customer_code", "product_code").checkpoint()
    customers = customers.join(groups.withColumnRenamed("group_id", "customer_group"), "customer_code")
    buyers = cells.groupBy("product_code").agg(F.min("customer_code").alias("customer_code"))
    products = products.join(buyers.join(groups, "customer_code").select("product_code", F.col("group_id").alias("product_group")), "product_code")

    outlook = w.fact_forecast_monthly.where(F.col("date") > _last_date(w)).select(*SALES_KEY, "forecast_quantity")
    both = outlook.join(customers, "customer_code", "left").join(products, "product_code", "left")
    corrected = F.when(F.col("customer_group") == F.col("product_group"), F.col("forecast_quantity") * F.col("row_factor") * F.col("column_factor"))
    return both.select("date", "customer_code", "product_code", "forecast_quantity", corrected.alias("corrected_quantity"))


def stock_plan(w: Warehouse, z: float = 1.65) -> DataFrame:
    """Each product's forecast demand per month not yet sold, plus ``z`` times its typical forecast error.

    Errors are taken per product and month, over all customers, so those that
    cancel out within a month need no stock.  Their root mean square counts a
    constant bias as well as scatter.
    """
    key, last = ["product_code", "date"], _last_date(w)
    forecast = w.fact_forecast_monthly.groupBy(*key).agg(F.sum("forecast_quantity").alias("forecast_quantity"))
    sold = sales_lines(w).groupBy(*key).agg(F.sum("sold_quantity").alias("sold_quantity"))
    error = (F.coalesce("sold_quantity", F.lit(0)) - F.coalesce("forecast_quantity", F.lit(0))).cast("double")
    errors = (sold.join(forecast, key, "full_outer").where(F.col("date") <= last)
              .groupBy("product_code").agg(F.sqrt(F.avg(error * error)).alias("typical_error")))
    safety = F.lit(float(z)) * F.col("typical_error")
    return (forecast.where(F.col("date") > last).join(errors, "product_code", "left")
            .select(*key, "forecast_quantity", safety.alias("safety_stock"), (F.col("forecast_quantity") + safety).alias("stock_target")))
