"""Actual sales lined up with demand forecasts.

Both forms rest on one full outer join of the cleaned sales with the
forecast on (date, customer_code, product_code).  The cleaned sales come out
partitioned by exactly that key, so only the forecast side is
shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_year
from salesmart.plans.revenue import sales_lines
from salesmart.sources.schemas import SALES_KEY
from salesmart.sources.tables import Warehouse

ACT_EST_COLUMNS = ["date", "fiscal_year", "product_code", "customer_code", "sold_quantity", "forecast_quantity"]


def _joined(w: Warehouse) -> DataFrame:
    s = sales_lines(w).select(*[F.col(k).alias(f"s_{k}") for k in SALES_KEY], "sold_quantity")
    f = w.fact_forecast_monthly.select(*SALES_KEY, "fiscal_year", "forecast_quantity")
    cond = [F.col(f"s_{k}") == f[k] for k in SALES_KEY]
    return s.join(f, cond, "full_outer")


def actual_vs_forecast(w: Warehouse) -> DataFrame:
    """The stored actuals-against-forecast table, keys taken from the forecast side.

    Every column except sold_quantity comes from the forecast, so a sale
    without a forecast becomes a row of NULL keys; identical rows then
    collapse (NULLs equal), leaving one such row per distinct quantity.
    Written as one full outer join and one distinct over its output: the
    feed and the forecast are each shuffled once (the cleaned feed already
    on the join key), and the NULL-key rows shrink map-side before the
    distinct's shuffle.  Measured faster than a left join plus an anti join,
    which shuffles the feed twice.
    """
    return _joined(w).select(*ACT_EST_COLUMNS).distinct()


def actual_vs_forecast_full(w: Warehouse) -> DataFrame:
    """One row per key found among sales or forecasts, keys kept from whichever side has them."""
    j = _joined(w)
    keys = {k: F.coalesce(F.col(k), F.col(f"s_{k}")) for k in SALES_KEY}
    fy = F.coalesce(F.col("fiscal_year"), fiscal_year(keys["date"]))
    return j.select(
        keys["date"].alias("date"), fy.cast("int").alias("fiscal_year"), keys["product_code"].alias("product_code"),
        keys["customer_code"].alias("customer_code"), "sold_quantity", "forecast_quantity",
    )


def forecast_accuracy(w: Warehouse) -> DataFrame:
    """Forecast error and accuracy per customer and fiscal year (missing quantities count as 0)."""
    return _accuracy(actual_vs_forecast_full(w), ["customer_code", "fiscal_year"])


def forecast_bias_by_division(w: Warehouse) -> DataFrame:
    """Forecast error and accuracy per product division and fiscal year.

    Keys whose product is not in dim_product drop.  Divisions compare
    ignoring case and accents; the per-key errors are summed per stored
    spelling first and folded afterwards.
    """
    from salesmart.functions.text import fold_groups

    full = actual_vs_forecast_full(w).join(w.dim_product.select("product_code", "division"), "product_code")
    by_spelling = _sums(full, ["division", "fiscal_year"])
    folded = fold_groups(by_spelling, ["division"], ["fiscal_year"],
                         {c: F.sum(c) for c in ("sold_quantity", "forecast_quantity", "net_error", "abs_error")})
    return _with_accuracy(folded)


def _accuracy(full: DataFrame, keys: list[str]) -> DataFrame:
    return _with_accuracy(_sums(full, keys))


def _sums(full: DataFrame, keys: list[str]) -> DataFrame:
    sold = F.coalesce(F.col("sold_quantity"), F.lit(0)).cast("bigint")
    fc = F.coalesce(F.col("forecast_quantity"), F.lit(0)).cast("bigint")
    return full.groupBy(*keys).agg(
        F.sum(sold).alias("sold_quantity"),
        F.sum(fc).alias("forecast_quantity"),
        F.sum(fc - sold).alias("net_error"),
        F.sum(F.abs(fc - sold)).alias("abs_error"),
    )


def _with_accuracy(g: DataFrame) -> DataFrame:
    acc = F.when(
        F.col("forecast_quantity") != 0,
        F.greatest(F.lit(0.0), F.lit(100.0) - F.col("abs_error").cast("double") * 100 / F.col("forecast_quantity").cast("double")),
    )
    return g.withColumn("forecast_accuracy_pct", acc)
