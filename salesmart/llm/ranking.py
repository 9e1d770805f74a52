"""Quality scores learnt from preferences between documents (Bradley-Terry).

Each preference says that one document is better than another.  The chance
that it holds is the logistic function of the difference of their scores, and
scores are linear in the documents' features, so the model is fitted by
logistic loss on feature differences.  The documents' scores are then placed
around a quantile of the training scores, which becomes 0.5.

All labelled documents take part.  They are dealt to groups of about GROUP,
each group is fitted on all of its pairs, and the groups' weights are averaged.
Only labelled texts are shuffled, once, to their groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.keyfilter import key_bitmap, may_hold
from salesmart.llm.linear import Rows, minimise, ngrams, sigmoid
from salesmart.llm.staging import staged
from salesmart.llm.textbatch import Texts, sliced
from salesmart.llm.textstats import shape, text_counts

BITS, CHARACTERS = 14, 3
WIDTH = (1 << BITS) + 64  # weights: n-grams and measures of form
GROUP = 2000  # labelled documents that are compared with each other, on average


def features(texts: Texts) -> Rows:
    """Measures of form, then the shares of hashed character n-grams."""
    form = shape(texts, text_counts(texts))
    _, _, grams, ranges = ngrams(texts, CHARACTERS, BITS)
    docs = np.repeat(np.arange(len(texts)), np.diff(ranges))
    packed, n = np.unique((docs << BITS) | grams, return_counts=True)
    docs, grams = packed >> BITS, packed & ((1 << BITS) - 1)
    shares = np.sqrt(n / np.diff(ranges)[docs])
    width = form.shape[1]
    ends = np.searchsorted(docs, np.arange(len(texts) + 1))
    columns = np.insert(grams + width, np.repeat(ends[:-1], width), np.tile(np.arange(width), len(texts)))
    return Rows(columns, np.insert(shares, np.repeat(ends[:-1], width), form.ravel()), ends + width * np.arange(len(texts) + 1))


@dataclass
class Ranking:
    """Score weights, and the training quantile and spread that place the scores."""

    weights: np.ndarray
    middle: float = 0.0
    spread: float = 1.0

    def margin(self, rows: Rows) -> np.ndarray:
        return (rows.dot(self.weights) - self.middle) / self.spread

    def score(self, rows: Rows) -> np.ndarray:
        return sigmoid(self.margin(rows))


def fit_ranking(rows: Rows, labels: np.ndarray) -> np.ndarray | None:
    """Weights fitted on every pair of a better and a worse row; None if there is no pair."""
    good, bad = np.flatnonzero(labels > 0), np.flatnonzero(labels <= 0)
    if not len(good) or not len(bad):
        return None
    pairs = len(good) * len(bad)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = rows.dot(weights)
        odds = np.exp(np.clip(scores[bad][:, None] - scores[good], -500, 500))
        wrong = odds / (1 + odds)
        slope = np.zeros(len(rows))
        slope[good], slope[bad] = -wrong.sum(0) / pairs, wrong.sum(1) / pairs
        return np.log1p(odds).sum() / pairs + 5e-4 * weights @ weights, rows.back(slope, WIDTH) + 1e-3 * weights

    return minimise(objective, np.zeros(WIDTH))


def _fit_group(group: pa.Table) -> pa.Table:
    """Weights of one group of labelled texts, or no row if its labels are all the same."""
    packed, labels = [], []
    for batch in group.sort_by("doc_id").to_batches():
        for rows, texts in sliced(batch, "text"):
            packed += features(texts).pack()
            labels += rows.column("label").to_pylist()
    weights = fit_ranking(Rows.unpack(packed), np.array(labels))
    return pa.table({"weights": pa.array([] if weights is None else [weights.tolist()], pa.list_(pa.float64()))})


def _scores(model: Ranking, column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in sliced(batch, "text"):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.score(features(texts)))], names=[*rows.schema.names, column])

    return run


def score_quality(docs: DataFrame, model: Ranking, column: str = "score") -> DataFrame:
    """Add the quality score, from 0 to 1, to documents; it replaces a column of that name.

    Null and empty texts are scored as texts without words.
    """
    rows = docs.drop(column)
    schema = T.StructType([*rows.schema.fields, T.StructField(column, T.DoubleType())])
    return rows.mapInArrow(_scores(model, column), schema)


def _remainder(doc_id: str, by: int) -> F.Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % by


def _likely_labelled(bits: np.ndarray) -> Callable:
    """Ids and texts of rows whose key a bitmap may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bits, batch.column(2).to_numpy()))).select(["doc_id", "text"])

    return run


def _likely_margins(bits: np.ndarray, model: Ranking) -> Callable:
    """Ids and margins of the same rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _likely_labelled(bits)(batches):
            for rows, texts in sliced(batch, "text"):
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(model.margin(features(texts)))], names=["doc_id", "score"])

    return run


def labelled_groups(texts: DataFrame, known: DataFrame, groups: int) -> DataFrame:
    """Inner join of (doc_id, text) with (doc_id, label), dealt to ``groups`` by a hash of the id.

    Texts and labels go to their group in one shuffle and meet there, so that
    the texts need no second one to be grouped.
    """
    both = texts.withColumn("label", F.lit(None).cast("double")).unionByName(known.withColumn("text", F.lit(None).cast("string")))
    return (both.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups))).repartition("group")
            .withColumn("label", F.max("label").over(Window.partitionBy("group", "doc_id")))
            .where("text IS NOT NULL AND label IS NOT NULL"))


def quality_model(docs: DataFrame, labels: DataFrame) -> Ranking:
    """A ranking learnt from all of ``labels.quality``, without the third of ids kept for testing.

    Rows with a null id, label or text are passed over; of labels that repeat
    an id, the smallest counts.  The threshold is the quantile of the training
    scores that leaves as many documents below it as were labelled worse.
    Without both labels nothing can be compared, and every score is 0.5.
    """
    known = staged(labels.where(F.col("quality").isNotNull() & (_remainder("doc_id", 3) != 1))
                   .groupBy("doc_id").agg(F.min("quality").cast("double").alias("label")), "quality-labels")
    groups = -(-known.count() // GROUP) or 1
    key = F.xxhash64(F.col("doc_id").cast("string")).alias("key")
    bits = key_bitmap(known.select(key), "key")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", key)
    doc_id = texts.schema["doc_id"]
    training = labelled_groups(texts.mapInArrow(_likely_labelled(bits), T.StructType([doc_id, texts.schema["text"]])), known, groups)
    fitted = training.groupBy("group").applyInArrow(_fit_group, "weights array<double>")
    means = fitted.select(F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(F.avg("weight").alias("weight")).collect()
    weights = np.zeros(WIDTH)
    if not means:
        return Ranking(weights)
    weights[[r["at"] for r in means]] = [r.weight for r in means]
    scores = texts.mapInArrow(_likely_margins(bits, Ranking(weights)), T.StructType([doc_id, T.StructField("score", T.DoubleType())]))
    scores = scores.join(known, "doc_id").select("label", "score").checkpoint()
    found = scores.agg(F.count("*").alias("n"), F.count_if(F.col("label") <= 0).alias("worse"), F.stddev_pop("score").alias("spread")).first()
    # between the last document below the threshold and the first one above it
    around = scores.agg(F.percentile_approx("score", [found.worse / found.n, min((found.worse + 1) / found.n, 1.0)], 1_000_000)).first()[0]
    return Ranking(weights, sum(around) / 2, found.spread / 4 or 1.0)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the ``documents`` table by quality, one row per document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = quality_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more, with all columns."""
    scored = score_quality(docs, quality_model(docs, labels), "__quality")
    return scored.where(F.col("__quality") >= 0.5).drop("__quality")
