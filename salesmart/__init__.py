"""salesmart: sales-warehouse and film-catalogue analytics as Spark DataFrame jobs.

Layout
------
sources/    declared schemas, table readers and versioned table writes
functions/  Column-level helpers: fiscal calendar, text matching, money
operators/  reusable DataFrame operators (dedup, ranking, shares, subquery
            filters, string aggregation, table changes, graph traversal)
plans/      the analyses: gross-to-net revenue, reports, forecasts, catalogue,
            feed loading, models
streaming/  Structured Streaming ingestion and live aggregates
jobs/       runnable entry points taking (spark, root) where root is a folder
            holding one parquet file per input table
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
