"""Mix sources to target weights by Poisson replication.

Each source gets the repetition rate that brings it to its share of the
mixture.  A document's number of copies is a Poisson draw with that mean: a
hash of the seed and the id gives a uniform number, and inverting the
distribution gives the count.  The draw depends on nothing else, so a repeated
task, another partitioning or a resumed run gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import staged


def _distributions(rates: DataFrame) -> DataFrame:
    """Per source, the cumulative Poisson probabilities of 0, 1, 2, ... copies.

    The terms go far enough that what lies beyond is below a draw's precision.
    They are summed as logarithms, so high rates don't underflow.
    """
    by_count = Window.partitionBy("source").orderBy("n")
    last = F.ceil(F.col("rate") + 10 * F.sqrt("rate") + 20).cast("int")
    terms = (rates.select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("n"))
             .withColumn("log_factorial", F.sum(F.when(F.col("n") > 0, F.ln("n")).otherwise(0.0)).over(by_count))
             .withColumn("p", F.when(F.col("rate") > 0, F.exp(F.col("n") * F.ln("rate") - F.col("rate") - F.col("log_factorial")))
                         .otherwise(F.when(F.col("n") == 0, 1.0).otherwise(0.0)))
             .withColumn("upto", F.sum("p").over(by_count)))
    return terms.groupBy("source").agg(F.array_sort(F.collect_list("upto")).alias("distribution"))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0,
                     source: str = "source", text: str = "text") -> DataFrame:
    """Mean number of copies of a document per source, as (source, rate).

    ``weights`` holds (source, weight): the wanted shares of the mixture in
    characters, in any unit.  Without it all sources weigh the same.  The
    mixture is ``epochs`` times as large as the input.  Sources without a
    positive weight or any text get rate 0; documents without a source form a
    source of their own, which a null in ``weights`` names.
    """
    sizes = staged(docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.length(text)).cast("double").alias("size")), "source-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").cast("double").alias("weight"))
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    weighted = weighted.withColumn("weight", F.when((F.col("weight") > 0) & (F.col("size") > 0), F.col("weight")).otherwise(0.0))
    total = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = epochs * (total.size or 0.0) / total.weight if total.weight else 0.0
    return weighted.select("source", F.when(F.col("weight") > 0, F.col("weight") * scale / F.col("size")).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 42,
                doc_id: str = "doc_id", source: str = "source", text: str = "text", copy: str | None = None) -> DataFrame:
    """Replicate documents so that sources reach their target weights, in a random global order.

    Returns the input's columns, one row per copy; ``copy`` names a column
    for the copy's number (from 1), which replaces an input column of that
    name.  Rows that repeat an id draw the same count; null ids draw by their
    text.  An empty input gives an empty mixture.
    """
    chances = staged(_distributions(repetition_rates(docs, weights, epochs, source, text)), "repetition-rates")
    key = F.when(F.col(f"doc.{doc_id}").isNotNull(), F.xxhash64(F.lit(seed), f"doc.{doc_id}")).otherwise(F.xxhash64(F.lit(seed), f"doc.{text}"))
    # the upper 53 bits of the hash as a number from 0 to 1
    drawn = F.shiftrightunsigned("key", 11).cast("double") / float(1 << 53)
    copies = (docs.select(F.struct("*").alias("doc")).withColumn("key", key)
              .join(chances, F.col(f"doc.{source}").eqNullSafe(F.col("source")))
              .withColumn("drawn", drawn)
              .withColumn("copies", F.expr("size(filter(distribution, upto -> upto <= drawn))"))
              .where("copies > 0")
              .select("doc", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    order = F.xxhash64("key", "copy")
    # a copy's hash chooses its partition, another one its place there
    mixed = copies.withColumn("order", order).repartition("order").sortWithinPartitions(F.xxhash64("order"))
    columns = [F.col(f"doc.`{c}`") for c in docs.columns if c != copy]
    return mixed.select(*columns, *([F.col("copy").alias(copy)] if copy else []))


def balanced_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table with all sources brought to the same size, one row per copy."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"), copy="copy")
