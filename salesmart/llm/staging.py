"""Intermediate tables in the cluster's shared folder.

A staged table cuts the lineage: when an executor is lost, later steps read
the committed files again instead of repeating the work before them.  It also
gives the planner true sizes, so Spark itself decides which side of a join is
small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.session import new_output_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
