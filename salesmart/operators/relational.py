"""Relational building blocks shared by the reports.

Everything here returns a lazy DataFrame built from Spark's own operators:
grouped aggregates with map-side combine, ranking windows that Spark
pre-limits before the shuffle, and scalar subqueries for one-row aggregates
(computed once and inlined as a constant, so no row is moved to a single
partition).
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- ranking
def dense_rank_top_n(df: DataFrame, by: list[str | Column], order: Column | str, n: int,
                     rank_col: str = "d_rank") -> DataFrame:
    """Rows whose dense rank (largest ``order`` first) within ``by`` is at most n.

    Ties share a rank, so a group may return more than n rows.  Spark plans a
    WindowGroupLimit below the shuffle, so only candidates cross the network.
    """
    w = Window.partitionBy(*by).orderBy(_c(order).desc())
    return df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: list[Column], k: int, skip: int = 0) -> DataFrame:
    """First k rows in ``order`` after skipping ``skip``; planned as a top-k, not a full sort."""
    out = df.orderBy(*order)
    if skip:
        out = out.offset(skip)
    return out.limit(k)


def position_in_order(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds a gap-free 1-based position in ``order``.

    Computed as a global sort followed by per-partition counts: the sort is
    range-partitioned across the cluster, each partition numbers its rows,
    and a prefix sum of the (few) partition sizes offsets them.  No single
    task ever holds the whole table.
    """
    sorted_df = df.orderBy(*order)
    # Checkpointed so the sort runs once: the sizes and the numbering below
    # must see the same partitioning.
    with_pid = (
        sorted_df.withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = with_pid.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    out = with_pid.join(F.broadcast(offsets.select("__pid", "__off", "__first")), "__pid")
    return out.withColumn(name, (F.col("__off") + F.col("__mid") - F.col("__first") + 1).cast("bigint")).drop(
        "__pid", "__mid", "__off", "__first"
    )


# ---------------------------------------------------------------- shares
def share_of_total(df: DataFrame, value: str, name: str = "pct") -> DataFrame:
    """value * 100 / sum(value) over all rows, as a double; NULL if the sum is 0.

    The grand total is a scalar subquery: computed once, then used as a
    constant, so rows stay in their partitions.
    """
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(name, F.try_divide(F.col(value).cast("double") * 100, total.cast("double")))


def share_of_group(df: DataFrame, value: str, by: list[str], name: str = "pct_share") -> DataFrame:
    """value * 100 / sum(value) within ``by``, as a double; NULL if the group sum is 0.

    Group totals are a separate aggregate joined back on ``by``: the join side
    is one row per group, which adaptive execution broadcasts when it is small.
    """
    totals = df.groupBy(*by).agg(F.sum(value).alias("__group_total"))
    out = df.join(totals, by, "inner")
    out = out.withColumn(name, F.try_divide(F.col(value).cast("double") * 100, F.col("__group_total").cast("double")))
    return out.drop("__group_total")


# ---------------------------------------------------------------- string aggregation
def sorted_string_agg(c: str, sep: str) -> Column:
    """Values of ``c`` sorted in code-point order and joined by ``sep``; NULLs skipped.

    All-NULL groups give NULL.  Nothing is truncated.
    """
    quoted = sep.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"listagg(`{c}`, '{quoted}') WITHIN GROUP (ORDER BY `{c}`)")


# ---------------------------------------------------------------- subquery filters
def rows_at(df: DataFrame, col: str, *values: Column) -> DataFrame:
    """Rows whose ``col`` equals any of the scalar subquery values."""
    cond = None
    for v in values:
        c = F.col(col) == v
        cond = c if cond is None else (cond | c)
    return df.where(F.coalesce(cond, F.lit(False)))


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    return rows_at(df, col, df.agg(F.max(col)).scalar())


def rows_at_extremes(df: DataFrame, col: str) -> DataFrame:
    return rows_at(df, col, df.agg(F.min(col)).scalar(), df.agg(F.max(col)).scalar())


def rows_vs_aggregate(df: DataFrame, col: str, op: str, agg: Column) -> DataFrame:
    """Rows where ``col <op> agg`` with ``agg`` a one-row aggregate (scalar subquery)."""
    c = F.col(col)
    cond = {">": c > agg, ">=": c >= agg, "<": c < agg, "<=": c <= agg, "=": c == agg}[op]
    return df.where(F.coalesce(cond, F.lit(False)))


def greater_than_any(df: DataFrame, col: str, cohort: DataFrame, cohort_col: str) -> DataFrame:
    """``col > ANY (cohort)``: greater than the smallest non-NULL cohort value.

    Empty or all-NULL cohorts keep nothing.
    """
    return rows_vs_aggregate(df, col, ">", cohort.agg(F.min(cohort_col)).scalar())


def greater_than_all(df: DataFrame, col: str, cohort: DataFrame, cohort_col: str) -> DataFrame:
    """``col > ALL (cohort)`` with SQL's three-valued semantics.

    Empty cohort: every row is kept (even NULL ones).  A NULL in the cohort:
    nothing is kept.  Otherwise rows greater than the cohort maximum.
    """
    stats = cohort.agg(
        F.count(F.lit(1)).alias("n"), F.count(cohort_col).alias("nn"), F.max(cohort_col).alias("mx")
    )
    n = stats.select("n").scalar()
    nn = stats.select("nn").scalar()
    mx = stats.select("mx").scalar()
    keep = (n == 0) | ((nn == n) & F.coalesce(F.col(col) > mx, F.lit(False)))
    return df.where(keep)


def count_per_parent(parent: DataFrame, child: DataFrame, key: str, name: str = "cnt") -> DataFrame:
    """Every parent row with the number of child rows sharing ``key`` (0 when none).

    The child is counted first (map-side combine), then left-joined: one
    aggregate and one join instead of a per-row subquery.
    """
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return parent.join(counts, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))


# ---------------------------------------------------------------- predicates
def in_csv(c: Column | str, csv: str) -> Column:
    """A whole-number column equals one of the comma-separated tokens, written exactly as it prints.

    Tokens are not trimmed; those that aren't plain whole numbers match
    nothing.  The column is compared as a number, so the filter reaches the
    parquet scan.
    """
    return _c(c).isin([int(t) for t in csv.split(",") if re.fullmatch(r"0|-?[1-9][0-9]{0,17}", t)])
