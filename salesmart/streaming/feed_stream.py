"""Streaming ingestion of the sales feed.

The feed is read with ``readStream`` and a declared schema.  Each micro-batch
is validated against the dimension tables (static lookups), invalid rows go
to a quarantine with their reasons, and valid rows are merged into the
curated table by key with ``foreachBatch``.  The merge writes only into
the partitions a micro-batch touches and is keyed by the batch id, so a batch
replayed after a failure is skipped, and the stream's checkpoint makes a
stopped query resume exactly where it left off.  Nothing is dropped for
arriving late: there is no watermark on the merge, the latest ``loaded_at``
simply wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.plans.feed import CURATED_COLUMNS, CURATED_SCHEMA, FEED_COLUMNS, curate, curated_table, merge_into, split_feed
from salesmart.plans.revenue import attach, with_measures
from salesmart.sources.schemas import SALES_KEY, SCHEMAS
from salesmart.sources.store import SnapshotTable, committed_runs, is_dir, write_run
from salesmart.sources.tables import Warehouse, table_path

DAY_MICROS = 86_400_000_000


def read_feed_stream(spark: SparkSession, folder: str, table: str = "fact_sales_monthly",
                     files_per_trigger: int | None = None) -> DataFrame:
    """The feed table under ``folder`` as a stream, with the declared schema.

    The table may be a folder of part files (``<table>.parquet/part-*``) or a
    single file ``<table>.parquet`` next to other tables.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(folder, table)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _run(query_builder, checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout_s)
    return q


def stream_load(w: Warehouse, out_dir: str, stream: DataFrame | None = None,
                available_now: bool = True) -> DataFrame:
    """Stream the feed into the curated table, partitioned by fiscal year and, within it, sales month; returns the table."""
    spark = w.spark
    stream = stream if stream is not None else read_feed_stream(spark, w.root)
    customers, products = w.dim_customer, w.dim_product
    table = curated_table(spark, f"{out_dir}/curated", within="fiscal_year")

    def apply(batch: DataFrame, batch_id: int) -> None:
        valid, quarantine = split_feed(batch, customers, products)
        write_run(quarantine, f"{out_dir}/quarantine", batch_id)
        merge_into(table, curate(valid), batch_id)

    _run(stream.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint", available_now)
    return table.read(CURATED_SCHEMA).select(*CURATED_COLUMNS)


MARKET_TOTALS_SCHEMA = T.StructType([
    T.StructField("market", T.StringType()), T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("net_sales", T.DecimalType(38, 10)),
])


def _net_by_market(w: Warehouse, rows: DataFrame, sign: int) -> DataFrame:
    lines = attach(rows.select(*SALES_KEY, "sold_quantity", "fiscal_year"), w, customer=["market"], product=[],
                   price=True, pre=True, post=True)
    lines = with_measures(lines, "net_sales")
    return lines.select("market", "fiscal_year", (F.col("net_sales") * F.lit(sign)).alias("net_sales"))


def stream_market_net_sales(w: Warehouse, out_dir: str, stream: DataFrame | None = None,
                            available_now: bool = True) -> DataFrame:
    """Net sales per market and fiscal year, kept current as the feed streams in.

    Each micro-batch changes the totals by a delta: for every key the batch
    carries, the net sales of the key's new winning row minus those of the
    row it replaces (a correction therefore replaces the earlier row's
    contribution).  A batch reads the sales months it touches.  Totals are kept per stored market spelling, one committed
    version per batch id, and spellings are folded when read.

    Replays are safe: the totals version of a batch is written before the
    batch is merged into the curated sales, and each step is skipped when its
    batch id is already committed.
    """
    from salesmart.functions.money import round_2dp
    from salesmart.functions.text import fold_groups

    spark = w.spark
    stream = stream if stream is not None else read_feed_stream(spark, w.root)
    customers, products = w.dim_customer, w.dim_product
    curated = curated_table(spark, f"{out_dir}/curated")
    totals_dir = f"{out_dir}/totals"

    def totals_before(batch_id: int) -> DataFrame | None:
        done = {n: path for n, path in committed_runs(spark, totals_dir).items() if n < batch_id}
        return spark.read.schema(MARKET_TOTALS_SCHEMA).parquet(done[max(done)]) if done else None

    def apply(batch: DataFrame, batch_id: int) -> None:
        valid, quarantine = split_feed(batch, customers, products)
        write_run(quarantine, f"{out_dir}/quarantine", batch_id)
        winners = curate(valid).checkpoint(eager=True)
        touched = [r[0] for r in winners.select("date").distinct().collect()]
        if batch_id not in committed_runs(spark, totals_dir):
            keys = winners.select(*SALES_KEY)
            old = curated.read(CURATED_SCHEMA, touched).join(keys, SALES_KEY, "left_semi") if curated.holds(touched) else None
            new = winners if old is None else curate(old.select(*FEED_COLUMNS).unionByName(winners.select(*FEED_COLUMNS)))
            delta = _net_by_market(w, new, 1)
            if old is not None:
                delta = delta.unionByName(_net_by_market(w, old, -1))
            prev = totals_before(batch_id)
            if prev is not None:
                delta = delta.unionByName(prev)
            updated = delta.groupBy("market", "fiscal_year").agg(
                F.sum("net_sales").cast("decimal(38,10)").alias("net_sales"))
            write_run(updated, totals_dir, batch_id)
        merge_into(curated, winners, batch_id, touched)

    _run(stream.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint", available_now)
    done = committed_runs(spark, totals_dir)
    if not done:
        return spark.createDataFrame([], "market string, fiscal_year int, net_sales decimal(38,2)")
    current = spark.read.schema(MARKET_TOTALS_SCHEMA).parquet(done[max(done)])
    folded = fold_groups(current, ["market"], ["fiscal_year"], {"net_sales": F.sum("net_sales")})
    return folded.select("market", "fiscal_year", round_2dp(F.col("net_sales")).alias("net_sales"))


def lateness_metrics(feed: DataFrame) -> DataFrame:
    """Per sales month: rows, rows more than 30 days late, longest delay in whole days.

    Delay is measured from 00:00 UTC of the first day of the next month, with
    time-zone-free arithmetic (days since epoch and microseconds since epoch).
    """
    due = F.unix_date(F.add_months(F.trunc("date", "MM"), 1)).cast("bigint") * F.lit(DAY_MICROS)
    delay = F.unix_micros("loaded_at") - due
    return feed.groupBy("date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(delay > 30 * DAY_MICROS, 1)).alias("late_count"),
        F.floor(F.max(delay) / F.lit(DAY_MICROS)).cast("int").alias("max_delay_days"),
    )


def stream_lateness(w: Warehouse, out_dir: str, stream: DataFrame | None = None,
                    available_now: bool = True) -> DataFrame:
    """Feed lateness per sales month, maintained as a stateful streaming aggregate.

    The aggregate's state lives in the query checkpoint; every micro-batch
    publishes the complete (one row per month) result as a new snapshot.
    """
    spark = w.spark
    stream = stream if stream is not None else read_feed_stream(spark, w.root)
    snapshots = SnapshotTable(spark, f"{out_dir}/lateness")

    def publish(result: DataFrame, batch_id: int) -> None:
        snapshots.write(result)

    agg = lateness_metrics(stream)
    _run(agg.writeStream.outputMode("complete").foreachBatch(publish), f"{out_dir}/_checkpoint", available_now)
    return snapshots.read().select("date", "row_count", "late_count", "max_delay_days")
