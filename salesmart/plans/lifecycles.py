"""How products fare over time: how long customers stay with them, and when their sales level shifts."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.text import folded
from salesmart.plans.revenue import sales_lines
from salesmart.sources.tables import Warehouse


def _month(day: str | Column) -> Column:
    """Months since the year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def customer_product_retention(w: Warehouse, quiet_months: int = 12) -> DataFrame:
    """Share of customers still buying a product after so many months, per division (Kaplan-Meier estimate).

    A customer has dropped a product if it bought none in the last
    ``quiet_months``; one that still buys counts as long as it could be watched.
    """
    cutoff = w.fact_sales_monthly.agg(F.max(_month("date")) - quiet_months).scalar()
    pairs = (sales_lines(w).where("sold_quantity > 0").groupBy("customer_code", "product_code")
             .agg(F.min(_month("date")).alias("first"), F.max(_month("date")).alias("last")).where(F.col("first") <= cutoff))
    products = w.dim_product.select("product_code", folded("division").alias("fold"))
    labels = w.dim_product.groupBy(folded("division").alias("fold")).agg(F.min("division").alias("division"))
    spans = (pairs.join(products, "product_code")
             .groupBy("fold", (F.least("last", cutoff) - F.col("first")).alias("months"))
             .agg(F.count("*").alias("pairs"), F.count_if(F.col("last") <= cutoff).alias("dropped")))
    # from here on, one row per division and number of months
    by_division = Window.partitionBy("fold")
    at_risk = F.sum("pairs").over(by_division.orderBy(F.desc("months")))
    lost = spans.withColumn("at_risk", at_risk).where("dropped > 0")
    survival = F.product(1 - F.col("dropped") / F.col("at_risk")).over(by_division.orderBy("months").rowsBetween(Window.unboundedPreceding, 0))
    return lost.withColumn("survival", survival).join(labels, "fold").select("division", "months", "at_risk", "dropped", "survival")


def level_runs(levels: np.ndarray) -> list[int]:
    """Where the runs of a series start if each is described by its mean.

    Finds the cut with the smallest total cost by dynamic programming: a run
    costs its squared deviations plus a penalty of 3 v ln(n), where v is the
    noise seen between neighbours.  Of equally good cuts, the one with the
    fewest runs is taken.
    """
    n = len(levels)
    noise = np.mean(np.diff(levels) ** 2) / 2 if n > 1 else 0.0
    penalty = 3 * noise * np.log(n)
    centred = levels - levels.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred ** 2))
    slack = 1e-12 * squares[-1]
    cost, runs, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        first = np.arange(end)
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - first)
        total = cost[:end] + np.maximum(within, 0) + penalty
        good = np.flatnonzero(total <= total.min() + slack)
        best = good[np.argmin(runs[good])]
        cost[end], runs[end], start[end] = total[best], runs[best] + 1, best
    out, at = [], n
    while at:
        at = int(start[at])
        out.append(at)
    return out[::-1]


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    day = lambda month: date(month // 12, month % 12 + 1, 1)
    for batch in batches:
        rows = []
        for code, last, series in zip(*(c.to_pylist() for c in batch.columns)):
            first = min(m["month"] for m in series)
            units, levels = [0] * (last - first + 1), np.zeros(last - first + 1)
            for m in series:
                units[m["month"] - first], levels[m["month"] - first] = m["units"], m["level"]
            starts = level_runs(levels)
            rows += [(code, day(first + a), day(first + b - 1), sum(units[a:b]), float(levels[a:b].mean()))
                     for a, b in zip(starts, [*starts[1:], len(units)])]
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["product_code", "start_date", "end_date", "sold_quantity", "mean_level"])


def product_level_shifts(w: Warehouse) -> DataFrame:
    """Runs of months over which a product's share of all units sold kept its level, one row per run.

    Shares leave out season and growth that all products have in common.  A
    product's months are summed before they meet in one row, which is never
    longer than the calendar.
    """
    monthly = (sales_lines(w).join(w.dim_product.select("product_code"), "product_code", "left_semi")
               .groupBy("product_code", _month("date").alias("month")).agg(F.sum("sold_quantity").alias("units"))).checkpoint()
    totals = monthly.groupBy("month").agg(F.sum("units").alias("all_units"))
    level = F.when(F.col("all_units") == 0, 0.0).otherwise(F.col("units") / F.col("all_units"))
    last = monthly.agg(F.max("month")).scalar()
    series = (monthly.join(totals, "month").groupBy("product_code")
              .agg(F.collect_list(F.struct("month", "units", level.alias("level"))).alias("series"))
              .select("product_code", last.alias("last"), "series"))
    return series.mapInArrow(_shifts, "product_code string, start_date date, end_date date, sold_quantity long, mean_level double")
