"""Sales reports built on the gross-to-net chain.

Aggregations run in two steps where text keys are compared ignoring case and
accents: first a hash aggregate on the stored spellings (this is where the
large input is reduced, with map-side combine), then a small re-aggregation
that folds spellings together (``functions.text.fold_groups``).  Shares use a
scalar-subquery total or a joined group total, so no report ever pulls all
rows into one partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_quarter, in_fiscal_quarter, in_fiscal_year
from salesmart.functions.money import millions_2dp, ratio, round_2dp
from salesmart.functions.text import fold_groups, folded, text_equals
from salesmart.operators.dedup import first_version, latest_per_key
from salesmart.operators.relational import (
    dense_rank_top_n,
    in_csv,
    share_of_group,
    share_of_total,
    top_k,
)
from salesmart.plans.revenue import attach, clean_sales, customer_year_totals, sales_lines, with_measures
from salesmart.sources.schemas import SALES_KEY
from salesmart.sources.tables import Warehouse


# ------------------------------------------------------------ lookups and lines
def customer_lookup(w: Warehouse, name: str) -> DataFrame:
    """Customer rows whose account name equals ``name`` ignoring case and accents."""
    return w.dim_customer.where(text_equals("customer", name))


def customer_sales(w: Warehouse, customer_code: int, fy: int, quarter: str | None = None) -> DataFrame:
    """One customer's cleaned sales rows in a fiscal year (and quarter), by date."""
    cond = F.col("customer_code") == F.lit(customer_code).cast("bigint")
    cond = cond & (in_fiscal_quarter("date", fy, quarter) if quarter else in_fiscal_year("date", fy))
    s = clean_sales(w.fact_sales_monthly, cond)
    return s.select("date", "product_code", "customer_code", "sold_quantity", "loaded_at").orderBy("date", "product_code")


def customer_product_sales(w: Warehouse, customer_code: int, fy: int) -> DataFrame:
    cond = F.col("customer_code") == F.lit(customer_code).cast("bigint")
    s = attach(sales_lines(w, fy, cond), w, product=["product", "variant"], price=True, fy=fy)
    s = with_measures(s, "gross_price_total")
    return s.select("date", "product_code", "product", "variant", "sold_quantity", "gross_price",
                    "gross_price_total").orderBy("date", "product_code")


def yearly_gross_sales(w: Warehouse, customer_code: int) -> DataFrame:
    """Unrounded gross per fiscal year for one customer."""
    cond = F.col("customer_code") == F.lit(customer_code).cast("bigint")
    s = attach(sales_lines(w, None, cond), w, price=True)
    out = s.groupBy(F.col("fiscal_year").alias("year")).agg(
        F.sum(F.col("gross_price") * F.col("sold_quantity")).cast("decimal(38,4)").alias("total_gross_price")
    )
    return out.orderBy("year")


def monthly_gross_sales(w: Warehouse, customer_codes: str) -> DataFrame:
    """Unrounded gross per month over a comma-separated list of customer codes."""
    s = attach(sales_lines(w, None, in_csv("customer_code", customer_codes)), w, price=True)
    return s.groupBy("date").agg(
        F.sum(F.col("gross_price") * F.col("sold_quantity")).cast("decimal(38,4)").alias("total_gross_price")
    ).orderBy("date")


def market_quantity(w: Warehouse, market: str, fy: int) -> DataFrame:
    """Units sold in one market in one fiscal year; no row when nothing was sold."""
    there = w.dim_customer.select("customer_code", "market").where(text_equals("market", market))
    per_customer = sales_lines(w.of_customers(there), fy).groupBy("customer_code").agg(F.sum("sold_quantity").alias("q"))
    s = per_customer.join(there, "customer_code", "inner")
    by_spelling = s.groupBy("market").agg(F.sum("q").alias("total_qty"))
    return fold_groups(by_spelling, ["market"], [], {"total_qty": F.sum("total_qty").cast("bigint")})


# ------------------------------------------------------------ net sales reports
def _net(w: Warehouse, fy: int | None, customer: list[str], stored: DataFrame | None,
         quarter: bool = False) -> DataFrame:
    """Net sales rows carrying customer columns, ready to be summed.

    From the raw tables: one row per customer-year (``customer_year_totals``),
    so the customer-side joins and the later shuffle see aggregated rows.
    ``stored`` is the written net sales table (``revenue.net_sales``,
    partitioned by fiscal_year): reading it prunes to the requested year and
    skips the chain; customer columns it lacks come from dim_customer.
    Either way the measures add up to the same group sums.
    """
    if stored is None:
        return customer_year_totals(w, fy, customer, quarter)
    s = stored if fy is None else stored.where(F.col("fiscal_year") == fy)
    if quarter:
        s = s.withColumn("fiscal_quarter", fiscal_quarter("date"))
    missing = [c for c in customer if c not in s.columns]
    if missing:
        s = s.join(w.dim_customer.select("customer_code", *missing), "customer_code", "inner")
    return s


def _market_net(w: Warehouse, fy: int | None, stored: DataFrame | None = None) -> DataFrame:
    s = _net(w, fy, ["market"], stored)
    return s.groupBy("market", "fiscal_year").agg(F.sum("net_sales").alias("net_sales"))


def top_markets_net_sales(w: Warehouse, fy: int, n: int = 5, stored: DataFrame | None = None) -> DataFrame:
    """The n markets with the highest net sales in a fiscal year, in millions."""
    grouped = fold_groups(_market_net(w, fy, stored), ["market"], [], {"net_sales": F.sum("net_sales")})
    out = grouped.select("market", millions_2dp(F.col("net_sales")).alias("net_sales_mill"))
    return top_k(out, [F.col("net_sales_mill").desc(), F.col("market").asc()], n)


def top_customers_in_market(w: Warehouse, market: str, fy: int, n: int = 3,
                            stored: DataFrame | None = None) -> DataFrame:
    w = w.of_customers(w.dim_customer.where(text_equals("market", market)))
    s = _net(w, fy, ["customer", "market"], stored).where(text_equals("market", market))
    by_spelling = s.groupBy("customer").agg(F.sum("net_sales").alias("net_sales"))
    grouped = fold_groups(by_spelling, ["customer"], [], {"net_sales": F.sum("net_sales")})
    out = grouped.select("customer", millions_2dp(F.col("net_sales")).alias("net_sales_mill"))
    return top_k(out, [F.col("net_sales_mill").desc(), F.col("customer").asc()], n)


def customer_net_sales_share(w: Warehouse, fy: int, stored: DataFrame | None = None) -> DataFrame:
    """Each customer name's net sales in millions and its share of the rounded total."""
    s = _net(w, fy, ["customer"], stored)
    by_spelling = s.groupBy("customer").agg(F.sum("net_sales").alias("net_sales"))
    grouped = fold_groups(by_spelling, ["customer"], [], {"net_sales": F.sum("net_sales")})
    out = grouped.select("customer", millions_2dp(F.col("net_sales")).alias("net_sales_mill"))
    return share_of_total(out, "net_sales_mill", "pct").orderBy(F.col("net_sales_mill").desc())


def regional_customer_share(w: Warehouse, fy: int | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Each customer name's net sales within its region (all years by default) and its regional share."""
    s = _net(w, fy, ["customer", "region"], stored)
    by_spelling = s.groupBy("region", "customer").agg(F.sum("net_sales").alias("net_sales"))
    grouped = fold_groups(by_spelling, ["region", "customer"], [], {"net_sales": F.sum("net_sales")})
    out = grouped.select("region", "customer", millions_2dp(F.col("net_sales")).alias("ns_mill"),
                        folded("region").alias("__region"))
    shared = share_of_group(out, "ns_mill", ["__region"], "pct_share").drop("__region")
    return shared.orderBy("region", F.col("ns_mill").desc())


def market_net_sales_by_year(w: Warehouse, stored: DataFrame | None = None) -> DataFrame:
    """Per market and fiscal year: gross, net invoice and net sales."""
    s = _net(w, None, ["market"], stored)
    by_spelling = s.groupBy("market", "fiscal_year").agg(
        F.sum("gross_price_total").alias("g"), F.sum("net_invoice_sales").alias("i"), F.sum("net_sales").alias("n")
    )
    grouped = fold_groups(by_spelling, ["market"], ["fiscal_year"],
                         {"g": F.sum("g"), "i": F.sum("i"), "n": F.sum("n")})
    return grouped.select("market", "fiscal_year", round_2dp(F.col("g")).alias("gross_sales"),
                         round_2dp(F.col("i")).alias("net_invoice_sales"), round_2dp(F.col("n")).alias("net_sales"))


def customer_gross_to_net(w: Warehouse, stored: DataFrame | None = None) -> DataFrame:
    """Per customer code and fiscal year: gross, both deduction steps and net."""
    s = _net(w, None, [], stored)
    g = s.groupBy("customer_code", "fiscal_year").agg(
        F.sum("gross_price_total").alias("g"), F.sum("net_invoice_sales").alias("i"), F.sum("net_sales").alias("n")
    )
    return g.select(
        "customer_code", "fiscal_year",
        round_2dp(F.col("g")).alias("gross_sales"),
        round_2dp(F.col("g") - F.col("i")).alias("pre_invoice_deductions"),
        round_2dp(F.col("i") - F.col("n")).alias("post_invoice_deductions"),
        round_2dp(F.col("n")).alias("net_sales"),
    )


def net_sales_by_fiscal_quarter(w: Warehouse, stored: DataFrame | None = None) -> DataFrame:
    s = _net(w, None, ["market"], stored, quarter=True)
    by_spelling = s.groupBy("market", "fiscal_year", "fiscal_quarter").agg(F.sum("net_sales").alias("n"))
    grouped = fold_groups(by_spelling, ["market"], ["fiscal_year", "fiscal_quarter"], {"n": F.sum("n")})
    return grouped.select("market", "fiscal_year", "fiscal_quarter", millions_2dp(F.col("n")).alias("net_sales_mill"))


def net_sales_growth_by_market(w: Warehouse, stored: DataFrame | None = None) -> DataFrame:
    """Market net sales per fiscal year next to the previous year's, with growth in percent.

    The previous year is found with a self join on (market, fiscal_year - 1)
    over the small per-market-year result, not with a window over the facts.
    """
    grouped = fold_groups(_market_net(w, None, stored), ["market"], ["fiscal_year"], {"n": F.sum("net_sales")})
    cur = grouped.select("market", "fiscal_year", round_2dp(F.col("n")).alias("net_sales"),
                         folded("market").alias("__k"))
    # Matched on the folded market: a year's label may be another spelling.
    prev = cur.select("__k", (F.col("fiscal_year") + 1).alias("fiscal_year"), F.col("net_sales").alias("prev_net_sales"))
    out = cur.join(prev, ["__k", "fiscal_year"], "left")
    growth = ratio((F.col("net_sales") - F.col("prev_net_sales")) * 100, F.col("prev_net_sales"))
    return out.select("market", "fiscal_year", "net_sales", "prev_net_sales", growth.alias("growth_pct"))


def net_sales_by_channel(w: Warehouse) -> DataFrame:
    """Net sales per channel, platform and fiscal year, rounded to cents."""
    s = _net(w, None, ["channel", "platform"], None)
    by_spelling = s.groupBy("channel", "platform", "fiscal_year").agg(F.sum("net_sales").alias("n"))
    grouped = fold_groups(by_spelling, ["channel", "platform"], ["fiscal_year"], {"n": F.sum("n")})
    return grouped.select("channel", "platform", "fiscal_year", round_2dp(F.col("n")).alias("net_sales"))


# ------------------------------------------------------------ gross and volume reports
def top_products_per_division(w: Warehouse, fy: int, n: int = 3) -> DataFrame:
    per_code = sales_lines(w, fy).groupBy("product_code").agg(F.sum("sold_quantity").alias("sold"))
    s = per_code.join(w.dim_product.select("product_code", "division", "product"), "product_code")
    by_spelling = s.groupBy("division", "product").agg(F.sum("sold").alias("total_qty"))
    folded_rows = fold_groups(by_spelling, ["division", "product"], [], {"total_qty": F.sum("total_qty").cast("bigint")})
    ranked = dense_rank_top_n(folded_rows, [folded("division")], "total_qty", n)
    return ranked.withColumn("d_rank", F.col("d_rank").cast("int"))


def return_rate_by_division(w: Warehouse) -> DataFrame:
    """Units returned (negative quantities) against units sold, per division and fiscal year.

    Returns count in the year of their own date; the rate is NULL if nothing was sold.
    """
    q = F.col("sold_quantity").cast("bigint")
    per_code = sales_lines(w).groupBy("product_code", "fiscal_year").agg(
        F.sum(F.greatest(q, F.lit(0))).alias("sold"), F.sum(F.greatest(-q, F.lit(0))).alias("returned"))
    by_spelling = (per_code.join(w.dim_product.select("product_code", "division"), "product_code")
                   .groupBy("division", "fiscal_year").agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned")))
    out = fold_groups(by_spelling, ["division"], ["fiscal_year"], {"sold_quantity": F.sum("sold"), "returned_quantity": F.sum("returned")})
    return out.select("division", "fiscal_year", "sold_quantity", "returned_quantity",
                      F.try_divide(F.col("returned_quantity") * 100.0, F.col("sold_quantity")).alias("return_rate_pct"))


def sales_correction_impact(w: Warehouse) -> DataFrame:
    """Per sales month, units as first reported against units after all corrections."""
    rows = w.fact_sales_monthly.where(F.col("sold_quantity").isNotNull())
    final = latest_per_key(rows, SALES_KEY).select(*SALES_KEY, F.col("sold_quantity").alias("final"))
    earliest = rows.groupBy(*SALES_KEY).agg(F.min_by("sold_quantity", first_version("loaded_at", "sold_quantity")).alias("first"))
    both = final.join(earliest, SALES_KEY)
    return both.groupBy("date").agg(
        F.count("*").alias("sales_count"), F.count_if(F.col("final") != F.col("first")).alias("corrected_count"),
        F.sum("first").alias("first_quantity"), F.sum("final").alias("final_quantity"),
    ).withColumn("quantity_change", F.col("final_quantity") - F.col("first_quantity"))


def _product_year_qty(w: Warehouse) -> DataFrame:
    """Units per (product_code, fiscal_year), aggregated before the price join."""
    return sales_lines(w).groupBy("product_code", "fiscal_year").agg(F.sum("sold_quantity").cast("bigint").alias("total_qty"))


def product_year_gross(w: Warehouse) -> DataFrame:
    """Units per product-year joined to that year's price, with total value and price per item."""
    q = _product_year_qty(w)
    g = w.fact_gross_price.select("product_code", "fiscal_year", "gross_price")
    out = g.join(q, ["product_code", "fiscal_year"], "inner")
    return out.select(
        "product_code", "fiscal_year", "gross_price", "total_qty",
        ratio(F.col("gross_price"), F.col("total_qty")).alias("gross_price_per_item"),
        (F.col("gross_price") * F.col("total_qty")).cast("decimal(38,4)").alias("total_gross_price"),
    )


def product_gross_ranking(w: Warehouse) -> DataFrame:
    """All product-years by gross sales in millions (rounded to cents, then scaled), largest first."""
    q = _product_year_qty(w)
    g = w.fact_gross_price.select("product_code", "fiscal_year", "gross_price")
    out = q.join(g, ["product_code", "fiscal_year"], "inner")
    # Cents first, then an exact shift by six places (decimal(30,2) keeps the
    # product's scale at 8 instead of letting Spark trim it).
    gross = F.round(F.col("total_qty") * F.col("gross_price"), 2).cast("decimal(30,2)")
    out = out.select(
        "product_code", "fiscal_year", "total_qty", "gross_price",
        (gross * F.lit(Decimal("0.000001"))).cast("decimal(38,8)").alias("gross_sales"),
    )
    return out.orderBy(F.col("gross_sales").desc())


def top_markets_per_region(w: Warehouse, fy: int, n: int = 2, stored: DataFrame | None = None) -> DataFrame:
    """Markets ranked by rounded gross millions within each region.

    ``stored`` is the written gross sales table (``revenue.gross_sales``,
    partitioned by fiscal_year); reading it prunes to the year.
    """
    if stored is not None:
        s = stored.where(F.col("fiscal_year") == fy)
    else:
        # Line totals summed per customer-year before the customer join.
        lines = with_measures(attach(sales_lines(w, fy), w, product=[], price=True, fy=fy), "gross_price_total")
        per_customer = lines.groupBy("customer_code", "fiscal_year").agg(
            F.sum("gross_price_total").alias("gross_price_total"))
        s = per_customer.join(w.dim_customer.select("customer_code", "market", "region"), "customer_code", "inner")
    by_spelling = s.groupBy("market", "region", "fiscal_year").agg(F.sum("gross_price_total").alias("g"))
    grouped = fold_groups(by_spelling, ["market", "region"], ["fiscal_year"], {"g": F.sum("g")})
    out = grouped.select("market", "region", "fiscal_year", millions_2dp(F.col("g")).alias("total_gross_price"))
    # Ranks run within the grouped region, whatever spelling each row's label has.
    ranked = dense_rank_top_n(out, [folded("region")], "total_gross_price", n)
    return ranked.withColumn("d_rank", F.col("d_rank").cast("int"))


# ------------------------------------------------------------ approximate reports
def market_active_customers_approx(w: Warehouse, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct buying customers per market and fiscal year.

    Each (stored market spelling, fiscal year) builds a mergeable HyperLogLog
    sketch; folding spellings unions the sketches, so no distinct set of
    customers is ever materialised.  lg_config_k=14 gives about 0.8% relative
    standard error.
    """
    s = sales_lines(w).select("customer_code", "fiscal_year").join(w.dim_customer.select("customer_code", "market"), "customer_code", "inner")
    by_spelling = s.groupBy("market", "fiscal_year").agg(
        F.hll_sketch_agg("customer_code", lg_config_k).alias("sketch")
    )
    grouped = fold_groups(by_spelling, ["market"], ["fiscal_year"], {"sketch": F.hll_union_agg("sketch")})
    return grouped.select("market", "fiscal_year",
                         F.hll_sketch_estimate("sketch").cast("double").alias("active_customers"))


def customer_net_sales_percentiles(w: Warehouse, accuracy: int = 10000, stored: DataFrame | None = None) -> DataFrame:
    """Approximate median and 90th percentile of per-customer net sales per market and year.

    Per-customer totals are summed per stored market spelling first, then per
    grouped market: a customer whose rows use two spellings of one market is
    one customer of that market, and the market label is the smallest
    spelling over all of its customers.
    """
    s = _net(w, None, ["market"], stored)
    per_spelling = s.groupBy("market", "fiscal_year", "customer_code").agg(F.sum("net_sales").alias("t"))
    per_cust = per_spelling.groupBy(folded("market").alias("__k"), "fiscal_year", "customer_code").agg(
        F.sum("t").alias("t"), F.min("market").alias("market")
    )
    out = per_cust.groupBy("__k", "fiscal_year").agg(
        F.min("market").alias("market"),
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("t").cast("double"), 0.5, accuracy).alias("p50"),
        F.percentile_approx(F.col("t").cast("double"), 0.9, accuracy).alias("p90"),
    )
    return out.select("market", "fiscal_year", "n", "p50", "p90")
