"""Quality rules: fixed limits on counts, and a calibrated text classifier.

The classifier is a logistic regression over hashed words and character
n-grams, learnt from labelled rows.  Its raw scores are turned into
probabilities on rows it wasn't fitted on, so fixed thresholds keep their
meaning from model to model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.linear import SAMPLE, Rows, labelled_features, minimise, ngrams, sigmoid
from salesmart.llm.textbatch import Texts, per_document, sliced
from salesmart.llm.textstats import text_counts

BITS, CHARACTERS = 17, 4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5  # of good quality
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def features(texts: Texts) -> Rows:
    """Counts of hashed words and character n-grams, each kind divided by the root of its total."""
    columns, values, docs = [], [], []
    words, word_ranges, grams, gram_ranges = ngrams(texts, CHARACTERS, BITS)
    for found, ranges in ((words, word_ranges), (grams, gram_ranges)):
        doc = np.repeat(np.arange(len(texts)), np.diff(ranges))
        packed, n = np.unique((doc << BITS) | found, return_counts=True)
        docs.append(packed >> BITS)
        columns.append(packed & ((1 << BITS) - 1))
        values.append(n / np.diff(ranges)[docs[-1]])
    doc = np.concatenate(docs)
    order = np.argsort(doc, kind="stable")
    return Rows(np.concatenate(columns)[order], np.concatenate(values)[order], np.searchsorted(doc[order], np.arange(len(texts) + 1)))


@dataclass
class Classifier:
    """Feature weights, then slope and offset of the calibration."""

    weights: np.ndarray
    slope: float = 0.0
    offset: float = 30.0  # unfitted: everything is good

    def probability(self, texts: Texts) -> np.ndarray:
        """Chance of good quality; a sum over occurrences equals the features' weighted sum."""
        words, word_ranges, grams, gram_ranges = ngrams(texts, CHARACTERS, BITS)
        raw = sum(per_document(self.weights[found], ranges) / np.maximum(np.diff(ranges), 1)
                  for found, ranges in ((words, word_ranges), (grams, gram_ranges)))
        return sigmoid(self.slope * raw + self.offset)


def _logistic(rows: Rows, labels: np.ndarray, size: int) -> np.ndarray:
    sign = np.where(labels > 0, 1.0, -1.0)

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        margin = sign * (rows.dot(x[:-1]) + x[-1])
        slope = -sign * sigmoid(-margin) / len(rows)
        return np.logaddexp(0, -margin).mean() + 5e-6 * x[:-1] @ x[:-1], np.append(rows.back(slope, size) + 1e-5 * x[:-1], slope.sum())

    return minimise(objective, np.zeros(size + 1), steps=200)[:-1]


def fit_classifier(rows: Rows, labels: np.ndarray) -> Classifier:
    """Fit on four fifths of the rows and calibrate on the others.

    If either part lacks a label there is nothing to tell apart, and every
    text counts as good.
    """
    size = 1 << BITS
    held = np.arange(len(labels)) % 5 == 4
    if any(len(set((labels[part] > 0).tolist())) < 2 for part in (held, ~held)):
        return Classifier(np.zeros(size))
    weights = _logistic(rows.take(np.flatnonzero(~held)), labels[~held], size)
    raw, good = rows.take(np.flatnonzero(held)).dot(weights), labels[held] > 0
    scale = raw.std() or 1.0
    # targets just short of 0 and 1 keep separable rows from an endless slope
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        z = x[0] * raw / scale + x[1]
        error = (sigmoid(z) - target) / len(raw)
        return (np.logaddexp(0, z) - target * z).mean(), np.array([error @ raw / scale, error.sum()])

    slope, offset = minimise(objective, np.array([1.0, 0.0]), steps=500)
    return Classifier(weights, float(slope / scale), float(offset))


def _judge(model: Classifier) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in sliced(batch, "text"):
                counts = text_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(model.probability(texts))],
                    names=["doc_id", *COUNTS, "p_good"])

    return run


def apply_quality_rules(docs: DataFrame, model: Classifier, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, probability of good quality and verdict, one row per input row.

    ``base_failed`` marks texts of under 50 words, or with more than half of
    their words in repeated three-word windows.  The others are ``kept`` if
    their probability is at least one half.  Null and empty texts have no
    words and fail.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("p_good", T.DoubleType())])
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    return (rows.mapInArrow(_judge(model), schema).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= MIN_PROBABILITY)))


def quality_verdicts(spark: SparkSession, root: str, limit: int = SAMPLE // 2) -> DataFrame:
    """Judge the ``documents`` table by rules learnt from ``labels.quality``, one row per document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit_classifier(*labelled_features(docs, spark.read.parquet(f"{root}/labels.parquet"), "quality", features, limit=limit))
    return apply_quality_rules(docs, model).select("doc_id", *COUNTS, "base_failed", "kept", "p_good")
