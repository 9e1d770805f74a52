"""Keeping the latest version of each key in a feed.

The monthly sales feed delivers some rows twice and sends corrections later.
For each key the row with the latest ``loaded_at`` wins; among rows loaded at
the same instant the largest quantity wins; identical repeats collapse.

Keys rarely repeat, so nothing is gained by combining rows before the shuffle,
and a hash table of all keys would take several times the rows' own size.  The
rows are therefore shuffled as they are and sorted by key, and the first one of
each key is kept.  A join on the same key reuses partitions and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_QTY_SPAN = 4294967296  # 2**32: room for every int quantity


def first_version(ts: str, qty: str) -> Column:
    """Orders a key's versions from the earliest; at the same instant the largest quantity comes first."""
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    return micros * F.lit(_QTY_SPAN) - F.col(qty).cast("decimal(38,0)")


def latest_per_key(
    df: DataFrame,
    key: list[str],
    ts: str = "loaded_at",
    value: str = "sold_quantity",
) -> DataFrame:
    """One row per ``key``: the latest ``ts``, ties broken by the largest ``value``.

    Rows with a NULL ``value`` must be removed by the caller first.  Output
    columns are ``key`` + ``value`` + ``ts``.
    """
    versions = Window.partitionBy(*key).orderBy(F.col(ts).desc(), F.col(value).desc())
    return (df.select(*key, value, ts).repartition(*key)
            .withColumn("__version", F.row_number().over(versions)).where("__version = 1").drop("__version"))
