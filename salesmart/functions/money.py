"""Exact money arithmetic on decimals.

Line totals are rounded to cents per line, halves away from zero (Spark's
``round`` is HALF_UP).  Rates are fractions of one.  Reports in millions round
the exact total to 10,000 units first and then shift the decimal point, which
avoids the double rounding a division by a million can cause.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_TOTAL = "decimal(18,2)"


def line_total(price: Column | str, quantity: Column | str) -> Column:
    """round(price * quantity, 2) as decimal(18,2)."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.round(p * q, 2).cast(LINE_TOTAL)


def after_rate(amount: Column, rate: Column) -> Column:
    """amount * (1 - rate), exact."""
    return amount * (F.lit(1) - rate)


def millions_2dp(total: Column) -> Column:
    """total / 1,000,000 rounded to 2 places, halves away from zero, exact."""
    return (F.round(total, -4) * F.lit(Decimal("0.000001"))).cast("decimal(38,2)")


def round_2dp(total: Column) -> Column:
    return F.round(total, 2).cast("decimal(38,2)")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
