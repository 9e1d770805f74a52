"""Reading the warehouse tables.

A warehouse root is a folder holding one parquet dataset per table, named
``<table>.parquet``.  Each table is read with its declared schema, so column
pruning and filter pushdown reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Warehouse:
    """Lazy accessor for the input tables under one root folder.

    ``Warehouse(spark, root).fact_sales_monthly`` returns a DataFrame; nothing is
    read until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def of_customers(self, codes: DataFrame) -> Warehouse:
        """The same warehouse with the sales of some customers only.

        The customer is part of a sale's key, so the filter can come before
        corrections are resolved.
        """
        other = Warehouse(self.spark, self.root)
        other.fact_sales_monthly = self.fact_sales_monthly.join(codes.select("customer_code"), "customer_code", "left_semi")
        return other

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
