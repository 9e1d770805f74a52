"""Fiscal calendar.

A fiscal year starts on the first day of ``start_month`` (September by
default) and is named after the calendar year it ends in: 2020-09-01 belongs
to fiscal 2021.  Quarters count from the start month: Q1 is September to
November, Q2 December to February, Q3 March to May, Q4 June to August.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 9


def _shift(start_month: int) -> int:
    return (13 - start_month) % 12


def fiscal_year(d: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Fiscal year of a date: calendar year of the date moved forward by the offset."""
    d = F.col(d) if isinstance(d, str) else d
    return F.year(F.add_months(d, _shift(start_month)))


def fiscal_quarter(d: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """'Q1' to 'Q4' within the fiscal year."""
    d = F.col(d) if isinstance(d, str) else d
    shifted = F.add_months(d, _shift(start_month))
    return F.concat(F.lit("Q"), F.quarter(shifted).cast("string"))


def fiscal_year_range(fy: int, start_month: int = FISCAL_START_MONTH) -> tuple[date, date]:
    """Half-open date range [first, end) of fiscal year ``fy``."""
    first_year = fy - 1 if start_month > 1 else fy
    return date(first_year, start_month, 1), date(first_year + 1, start_month, 1)


def fiscal_quarter_range(fy: int, quarter: str, start_month: int = FISCAL_START_MONTH) -> tuple[date, date]:
    """Half-open date range of quarter 'Q1'..'Q4' of fiscal year ``fy``."""
    q = int(quarter.strip().upper().lstrip("Q"))
    if q not in (1, 2, 3, 4):
        raise ValueError(f"quarter must be Q1..Q4, got {quarter!r}")
    start, _ = fiscal_year_range(fy, start_month)
    m0 = start.month - 1 + 3 * (q - 1)
    lo = date(start.year + m0 // 12, m0 % 12 + 1, 1)
    m1 = m0 + 3
    hi = date(start.year + m1 // 12, m1 % 12 + 1, 1)
    return lo, hi


def in_fiscal_year(d: Column | str, fy: int, start_month: int = FISCAL_START_MONTH) -> Column:
    """Predicate for one fiscal year, written as a date range.

    A range on the raw date column reaches the parquet scan as pushed filters
    (and prunes date partitions); ``fiscal_year(date) = fy`` would not.
    """
    d = F.col(d) if isinstance(d, str) else d
    lo, hi = fiscal_year_range(fy, start_month)
    return (d >= F.lit(lo)) & (d < F.lit(hi))


def in_fiscal_quarter(d: Column | str, fy: int, quarter: str, start_month: int = FISCAL_START_MONTH) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    lo, hi = fiscal_quarter_range(fy, quarter, start_month)
    return (d >= F.lit(lo)) & (d < F.lit(hi))
