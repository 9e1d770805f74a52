"""Declared schemas of the input tables.

Tables are always read with these schemas instead of trusting whatever a file
says, so that a renamed or retyped column fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": _schema(
        ("customer_code", _L), ("customer", _S), ("platform", _S), ("channel", _S),
        ("market", _S), ("sub_zone", _S), ("region", _S),
    ),
    "dim_product": _schema(
        ("product_code", _S), ("division", _S), ("segment", _S), ("category", _S),
        ("product", _S), ("variant", _S),
    ),
    "fact_sales_monthly": _schema(
        ("date", _D), ("product_code", _S), ("customer_code", _L),
        ("sold_quantity", _I), ("loaded_at", T.TimestampType()),
    ),
    "fact_gross_price": _schema(
        ("product_code", _S), ("fiscal_year", _I), ("gross_price", T.DecimalType(15, 4)),
    ),
    "fact_manufacturing_cost": _schema(
        ("product_code", _S), ("fiscal_year", _I), ("manufacturing_cost", T.DecimalType(15, 4)),
    ),
    "fact_pre_invoice_deductions": _schema(
        ("customer_code", _L), ("fiscal_year", _I),
        ("pre_invoice_discount_pct", T.DecimalType(5, 4)),
    ),
    "fact_post_invoice_deductions": _schema(
        ("date", _D), ("product_code", _S), ("customer_code", _L),
        ("discounts_pct", T.DecimalType(5, 4)), ("other_deductions_pct", T.DecimalType(5, 4)),
    ),
    "fact_forecast_monthly": _schema(
        ("date", _D), ("fiscal_year", _I), ("product_code", _S), ("customer_code", _L),
        ("forecast_quantity", _I),
    ),
    "movies": _schema(
        ("movie_id", _L), ("title", _S), ("industry", _S), ("release_year", _I),
        ("imdb_rating", T.DecimalType(3, 1)), ("studio", _S), ("language_id", _I),
    ),
    "financials": _schema(
        ("movie_id", _L), ("budget", T.DecimalType(14, 2)), ("revenue", T.DecimalType(14, 2)),
        ("unit", _S), ("currency", _S),
    ),
    "languages": _schema(("language_id", _I), ("name", _S)),
    "actors": _schema(("actor_id", _L), ("name", _S), ("birth_year", _I)),
    "movie_actor": _schema(("movie_id", _L), ("actor_id", _L)),
}

SALES_KEY = ["date", "customer_code", "product_code"]
MOVIE_COLUMNS = [f.name for f in SCHEMAS["movies"].fields]
