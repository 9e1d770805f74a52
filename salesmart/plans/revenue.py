"""Gross-to-net revenue.

Every sale goes through the same chain:

1. clean the feed: drop NULL quantities, keep the latest version per key;
2. derive the fiscal year from the date;
3. attach the lookups it needs (customer, product, yearly gross price,
   yearly pre-invoice discount, post-invoice deductions) with inner joins -
   a sale missing a lookup drops out, it is never given a zero rate;
4. compute the measures exactly on decimals:

   gross_price_total = round(gross_price * sold_quantity, 2)       (18,2)
   net_invoice_sales = gross_price_total * (1 - pre_invoice_discount_pct)  (25,6)
   post_inv_dis_pct  = discounts_pct + other_deductions_pct        (6,4)
   net_sales         = net_invoice_sales * (1 - post_inv_dis_pct)  (33,10)

Plan shape: the feed is cleaned with one shuffle and sort by
(date, customer_code, product_code).  The post-invoice table has the same key,
so it is joined first - the sort-merge join reuses their
partitions and order.  Dimensions are joined into their yearly lookups before they
meet the fact, so with no broadcast at all the fact is shuffled three times
(sales key, product-year, customer-year); adaptive execution broadcasts any
lookup whose runtime size is under the threshold and splits skewed partitions
otherwise.  Filters on fiscal year are written as date ranges so they reach
the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_year, in_fiscal_year
from salesmart.functions.money import after_rate, line_total
from salesmart.operators.dedup import latest_per_key
from salesmart.sources.schemas import SALES_KEY
from salesmart.sources.tables import Warehouse


def clean_sales(sales: DataFrame, where: Column | None = None) -> DataFrame:
    """Latest version of each sales key, NULL quantities ignored, with fiscal_year.

    ``where`` may only test key columns (date, customer_code, product_code):
    such a filter commutes with the per-key dedup, so it is applied first and
    pushed to the scan.
    """
    s = sales.where(F.col("sold_quantity").isNotNull())
    if where is not None:
        s = s.where(where)
    s = latest_per_key(s, SALES_KEY)
    return s.withColumn("fiscal_year", fiscal_year("date"))


def sales_lines(w: Warehouse, fy: int | None = None, where: Column | None = None) -> DataFrame:
    """Cleaned sales, optionally restricted to one fiscal year."""
    cond = where
    if fy is not None:
        cond = in_fiscal_year("date", fy) if cond is None else (cond & in_fiscal_year("date", fy))
    return clean_sales(w.fact_sales_monthly, cond)


def _estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (file sizes for scans), as used for its own broadcast choice."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(df: DataFrame) -> int:
    return int(df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())


def dimension_into_lookup(lookup: DataFrame, dim: DataFrame, key: str, fy: int | None) -> DataFrame:
    """Join a unique-key dimension into a yearly lookup, broadcast only when its size is proven small.

    The dimension key is unique, so the result has at most one row per lookup
    row, and it holds each dimension row at most once per fiscal year.  Its
    size is bounded by size(lookup) + years * size(dimension).  When that
    bound is under the session's broadcast threshold the result is marked for
    broadcast.  Otherwise (the large-data case) it is left to a shuffle join:
    Catalyst would otherwise size the join as the product of its inputs and
    could pick the fact side to broadcast.
    """
    combined = lookup.join(dim, key, "inner")
    threshold = _broadcast_threshold(lookup)
    if threshold <= 0:
        return combined
    base = _estimated_bytes(lookup)
    if base > threshold:
        return combined
    years = 1 if fy is not None else lookup.select("fiscal_year").distinct().count()
    bound = base + years * _estimated_bytes(dim)
    return F.broadcast(combined) if bound <= threshold else combined


def attach(
    sales: DataFrame,
    w: Warehouse,
    *,
    customer: list[str] | None = None,
    product: list[str] | None = None,
    price: bool = False,
    pre: bool = False,
    post: bool = False,
    fy: int | None = None,
) -> DataFrame:
    """Join the lookups a report needs; unmatched sales drop.

    ``customer`` / ``product``: None skips the dimension; a list of columns
    joins it and carries those columns (an empty list only checks that the
    key exists).  ``fy`` narrows the yearly lookups.

    Join order keeps the fact's shuffles to one per key family:

    1. post-invoice deductions on (date, customer_code, product_code) - the
       cleaned sales are already partitioned on exactly that key;
    2. the product dimension joined *into* the yearly gross price first
       (lookup to lookup), then once onto the fact on
       (product_code, fiscal_year);
    3. the customer dimension joined into the yearly pre-invoice discount,
       then once onto the fact on (customer_code, fiscal_year) - a key that
       also spreads the largest customer over its fiscal years.

    When a lookup is small, adaptive execution broadcasts it instead.
    """
    out = sales
    if post:
        p = w.fact_post_invoice_deductions.select(*SALES_KEY, "discounts_pct", "other_deductions_pct")
        if fy is not None:
            p = p.where(in_fiscal_year("date", fy))
        out = out.join(p, SALES_KEY, "inner")

    if price:
        g = w.fact_gross_price.select("product_code", "fiscal_year", "gross_price")
        if fy is not None:
            g = g.where(F.col("fiscal_year") == fy)
        if product is not None:
            g = dimension_into_lookup(g, w.dim_product.select("product_code", *product), "product_code", fy)
        out = out.join(g, ["product_code", "fiscal_year"], "inner")
    elif product is not None:
        d = w.dim_product.select("product_code", *product)
        out = out.join(d, "product_code", "inner" if product else "left_semi")

    if pre:
        r = w.fact_pre_invoice_deductions.select("customer_code", "fiscal_year", "pre_invoice_discount_pct")
        if fy is not None:
            r = r.where(F.col("fiscal_year") == fy)
        if customer is not None:
            r = dimension_into_lookup(r, w.dim_customer.select("customer_code", *customer), "customer_code", fy)
        out = out.join(r, ["customer_code", "fiscal_year"], "inner")
    elif customer is not None:
        c = w.dim_customer.select("customer_code", *customer)
        out = out.join(c, "customer_code", "inner" if customer else "left_semi")
    return out


def with_measures(df: DataFrame, upto: str = "net_sales") -> DataFrame:
    """Adds the gross-to-net measures up to ``upto``."""
    steps = ["gross_price_total", "net_invoice_sales", "post_inv_dis_pct", "net_sales"]
    cols: dict[str, Column] = {"gross_price_total": line_total("gross_price", "sold_quantity")}
    if steps.index(upto) >= 1:
        cols["net_invoice_sales"] = after_rate(F.col("gross_price_total"), F.col("pre_invoice_discount_pct"))
    if steps.index(upto) >= 2:
        cols["post_inv_dis_pct"] = F.col("discounts_pct") + F.col("other_deductions_pct")
    if steps.index(upto) >= 3:
        cols["net_sales"] = after_rate(F.col("net_invoice_sales"), F.col("post_inv_dis_pct"))
    out = df
    for name, c in cols.items():
        out = out.withColumn(name, c)
    return out


def net_sales_lines(w: Warehouse, fy: int | None = None, customer: list[str] | None = None,
                    where: Column | None = None) -> DataFrame:
    """Every sale that has all five lookups, with the full measure chain."""
    s = sales_lines(w, fy, where)
    s = attach(s, w, customer=customer if customer is not None else [], product=[],
               price=True, pre=True, post=True, fy=fy)
    return with_measures(s, "net_sales")


def customer_year_totals(w: Warehouse, fy: int | None = None, customer: list[str] | None = None,
                         quarter: bool = False) -> DataFrame:
    """Gross, net invoice and net sales summed per (customer_code, fiscal_year[, fiscal_quarter]).

    The pre-invoice discount is one rate per customer and fiscal year, so it
    factors out of the sum exactly:

        sum(G * (1 - pre) * (1 - post)) = (1 - pre) * sum(G * (1 - post))

    The facts are therefore priced and joined to the post-invoice deductions
    line by line, summed per customer-year (with map-side combine), and only
    then joined to the discount and the customer dimension - a join on one
    row per customer-year instead of one per sale, which also takes the
    largest customer's skew out of the shuffle.  Decimal widths are chosen so
    every step stays exact.
    """
    from salesmart.functions.fiscal import fiscal_quarter

    s = attach(sales_lines(w, fy), w, product=[], price=True, post=True, fy=fy)
    g = line_total("gross_price", "sold_quantity")
    after_post = g * (F.lit(1) - (F.col("discounts_pct") + F.col("other_deductions_pct")))
    keys = [F.col("customer_code"), F.col("fiscal_year")]
    if quarter:
        keys.append(fiscal_quarter("date").alias("fiscal_quarter"))
    agg = s.groupBy(*keys).agg(
        F.sum(g).cast("decimal(28,2)").alias("gross_price_total"),
        F.sum(after_post).cast("decimal(28,6)").alias("__after_post"),
    )
    r = w.fact_pre_invoice_deductions.select("customer_code", "fiscal_year", "pre_invoice_discount_pct")
    if fy is not None:
        r = r.where(F.col("fiscal_year") == fy)
    r = r.join(w.dim_customer.select("customer_code", *(customer or [])), "customer_code", "inner")
    out = agg.join(r, ["customer_code", "fiscal_year"], "inner")
    keep = (1 - F.col("pre_invoice_discount_pct"))
    return out.select(
        *[c for c in out.columns if c not in ("__after_post", "pre_invoice_discount_pct")],
        (F.col("gross_price_total") * keep).alias("net_invoice_sales"),
        (F.col("__after_post") * keep).alias("net_sales"),
    )


# ------------------------------------------------------------------ table forms
def gross_sales(w: Warehouse) -> DataFrame:
    """Wide priced fact: each sale with customer, market, region, product, variant and line total."""
    s = attach(sales_lines(w), w, customer=["customer", "market", "region"], product=["product", "variant"], price=True)
    s = with_measures(s, "gross_price_total")
    return s.select(
        "date", "fiscal_year", "customer_code", "customer", "market", "region", "product_code",
        "product", "variant", "sold_quantity", F.col("gross_price").alias("gross_price_per_item"),
        "gross_price_total",
    )


def pre_invoice_sales(w: Warehouse, fy: int | None = None) -> DataFrame:
    """Priced sales with the customer's pre-invoice discount (fiscal year stored with the sale)."""
    s = attach(sales_lines(w, fy), w, product=[], price=True, pre=True, fy=fy)
    s = with_measures(s, "gross_price_total")
    return s.select("date", "fiscal_year", "customer_code", "product_code", "sold_quantity", "gross_price",
                    "gross_price_total", "pre_invoice_discount_pct")


def net_invoice_sales(w: Warehouse, fy: int | None = None) -> DataFrame:
    s = attach(sales_lines(w, fy), w, product=[], price=True, pre=True, fy=fy)
    s = with_measures(s, "net_invoice_sales")
    return s.select("date", "fiscal_year", "customer_code", "product_code", "sold_quantity", "gross_price",
                    "gross_price_total", "pre_invoice_discount_pct", "net_invoice_sales")


def post_invoice_sales(w: Warehouse) -> DataFrame:
    s = attach(sales_lines(w), w, product=[], price=True, pre=True, post=True)
    s = with_measures(s, "post_inv_dis_pct")
    return s.select("date", "fiscal_year", "customer_code", "product_code", "sold_quantity", "gross_price",
                    "gross_price_total", "pre_invoice_discount_pct", "net_invoice_sales", "discounts_pct",
                    "other_deductions_pct", "post_inv_dis_pct")


def net_sales(w: Warehouse, fy: int | None = None) -> DataFrame:
    """The net sales table the market, customer and region reports read."""
    s = net_sales_lines(w, fy, customer=["market", "region"])
    return s.select("date", "fiscal_year", "customer_code", "market", "region", "product_code", "sold_quantity",
                    "gross_price_total", "pre_invoice_discount_pct", "net_invoice_sales", "post_inv_dis_pct",
                    "net_sales")


def pre_invoice_report(w: Warehouse, fy: int, via_calendar: DataFrame | None = None) -> DataFrame:
    """Pre-invoice report with product details.

    Without ``via_calendar`` the fiscal year is computed from each date.  With
    a month calendar (calendar_date, fiscal_year) each sale takes its fiscal
    year from its month's row and sales outside the calendar drop.
    """
    if via_calendar is None:
        s = sales_lines(w, fy)
    else:
        cal = via_calendar.where(F.col("fiscal_year") == fy).select(
            F.col("calendar_date").alias("date"), F.col("fiscal_year").alias("__cal_fy")
        )
        s = sales_lines(w, fy).join(cal, "date", "inner").withColumn("fiscal_year", F.col("__cal_fy")).drop("__cal_fy")
    s = attach(s, w, product=["product", "variant"], price=True, pre=True, fy=fy)
    s = with_measures(s, "gross_price_total")
    return s.select("date", "product_code", "product", "variant", "sold_quantity", "gross_price",
                    "gross_price_total", "pre_invoice_discount_pct")
