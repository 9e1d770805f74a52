"""Row changes on immutable tables: insert, delete and update.

Parquet files are not updated in place.  Each change returns the table's next
version as a DataFrame, to be written as a new snapshot
(``sources.store.SnapshotTable``) - never over the version being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_rows(df: DataFrame, rows: Sequence[dict], id_col: str) -> DataFrame:
    """Append ``rows`` given for some columns; other columns become NULL.

    The k-th new row (from 1) gets ``id_col`` = current maximum + k (k for an
    empty table).  The maximum is a scalar subquery, so the existing table is
    only scanned for one aggregate and never collected.
    """
    spark = df.sparkSession
    given = sorted({k for r in rows for k in r})
    if id_col in given:
        raise ValueError(f"{id_col} is generated; do not pass it")
    schema = df.schema
    new_schema = ", ".join([f"__pos bigint"] + [f"`{c}` {schema[c].dataType.simpleString()}" for c in given])
    new = spark.createDataFrame([(i + 1, *[r.get(c) for c in given]) for i, r in enumerate(rows)], new_schema)
    base = F.coalesce(df.agg(F.max(id_col)).scalar(), F.lit(0))
    new = new.withColumn(id_col, (base + F.col("__pos")).cast(schema[id_col].dataType))
    cols = []
    for f in schema.fields:
        if f.name in given or f.name == id_col:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.unionByName(new.select(*cols))


def parse_whole_number(text: str) -> int:
    """A key given as text; rejects anything but an optionally signed whole number."""
    t = text.strip()
    body = t[1:] if t[:1] in "+-" else t
    if not body.isdigit():
        raise ValueError(f"not a whole number: {text!r}")
    return int(t)


def delete_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Drops rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_rows(df: DataFrame, cond: Column, values: dict[str, object]) -> DataFrame:
    """Sets ``values`` on rows where ``cond`` is true; other rows are unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {c: F.when(hit, F.lit(v).cast(types[c])).otherwise(F.col(c)) for c, v in values.items()}
    )
