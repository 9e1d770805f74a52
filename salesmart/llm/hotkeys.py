"""Equijoins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST = 1000  # keys that are broadcast, at most


def join_counted(rows: DataFrame, table: DataFrame, key: str, size: str, most: int = MOST) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key and says how many rows hold it.

    Keys that more than one row in ``most`` holds are fewer than ``most``, so
    their part of the table is broadcast and their rows stay where they are.
    The other rows are shuffled, and no task gets more than a few times its
    share.
    """
    total = table.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) > total / most
    frequent = F.broadcast(table.where(hot))
    rest = rows.join(F.broadcast(table.where(hot).select(key)), key, "left_anti")
    return rows.join(frequent, key).unionByName(rest.join(table.where(~hot), key))


def hot_keys(rows: DataFrame, key: str, most: int = MOST) -> DataFrame:
    """Keys that more than one row in ``most`` holds, with the number of ``parts`` to deal their rows to.

    There are fewer than ``most`` of them, and fewer than twice as many parts.
    """
    total = rows.count()
    sizes = rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") * most > total)
    return sizes.select(key, F.least("n", F.ceil(F.col("n") * most / F.lit(max(total, 1)))).cast("int").alias("parts"))


def join_split(rows: DataFrame, table: DataFrame, key: str, hot: DataFrame, spread: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key.

    Rows of a key in ``hot`` (see `hot_keys`) are dealt to its parts by the
    column ``spread``, and the table's row is copied to each part.
    """
    hot = F.broadcast(hot)  # bounded, see above
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("part", F.pmod(F.xxhash64(spread), parts).cast("int")).drop("parts")
    copied = table.join(hot, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return dealt.join(copied, [key, "part"]).drop("part")
