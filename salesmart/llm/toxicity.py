"""Toxicity grades by cumulative-link ordinal regression.

Severity has ordered grades, 0 for harmless texts.  One weight per feature serves
all grades; they differ only in their thresholds: the chance that a text lies
above grade k is the logistic function of its score less threshold k.
Features are words, and the beginnings of longer words, as insults are
inflected.  Only those with clear evidence in the labelled rows get a weight,
so harmless texts score alike whatever their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.linear import SAMPLE, Rows, labelled_features, minimise, sigmoid
from salesmart.llm.textbatch import Texts, sliced, span_hashes

BITS = 24
GRADES = 4
STEMS = (6, 7)  # bytes of a longer word's beginning
LETTERS = np.array([65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])
_U = np.uint64


def features(texts: Texts) -> Rows:
    """The set of a text's words and their beginnings, without signs and in lower case (ASCII), hashed."""
    starts, ends, ranges = texts.spans(LETTERS)
    prefix = texts.prefix(fold_case=True)
    document = np.repeat(np.arange(len(texts)), np.diff(ranges))
    keys, documents = [span_hashes(prefix, starts, ends)], [document]
    first_byte = (np.append(texts.data, 0) & 0xC0) != 0x80
    for size in STEMS:
        longer = np.flatnonzero(starts + size < ends)
        longer = longer[first_byte[starts[longer] + size]]
        keys.append(span_hashes(prefix, starts[longer], starts[longer] + size) + _U(1))  # a stem isn't the word of the same letters
        documents.append(document[longer])
    found = np.unique(np.concatenate(documents).astype(_U) << _U(BITS) | np.concatenate(keys) & _U((1 << BITS) - 1))
    ranges = np.searchsorted(found >> _U(BITS), np.arange(len(texts) + 1, dtype=_U))
    return Rows((found & _U((1 << BITS) - 1)).astype(np.int64), np.ones(len(found)), ranges)


def telling_features(rows: Rows, toxic: np.ndarray, ratio: float = 10, deviations: float = 6) -> np.ndarray:
    """Features that set toxic rows apart, ascending.

    Their share of toxic rows is ``ratio`` times that of the others, and so far
    above it, in standard deviations, that no rare word gets there by chance.
    Of features that occur in exactly the same rows, one is taken.
    """
    bad = toxic > 0
    columns, at = np.unique(rows.columns, return_inverse=True)
    inside, outside = (np.bincount(at, kind[rows.row], len(columns)) for kind in (bad.astype(float), (~bad).astype(float)))
    n, m = max(bad.sum(), 1), max((~bad).sum(), 1)
    error = np.sqrt((inside + outside + 1) / (n + m) * (1 / n + 1 / m))
    telling = (inside / n >= ratio * (outside + 0.1) / m) & (inside / n - outside / m >= deviations * error)
    where = np.bincount(at, np.random.default_rng(1).random(len(rows))[rows.row], len(columns))[telling]
    return np.sort(columns[telling][np.unique(where.round(9), return_index=True)[1]])


@dataclass
class OrdinalModel:
    columns: np.ndarray  # features with a weight, ascending
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def above(self, rows: Rows) -> np.ndarray:
        """Chance of lying above each grade but the last."""
        return sigmoid(chosen(rows, self.columns).dot(self.weights)[:, None] - self.thresholds)


def chosen(rows: Rows, columns: np.ndarray) -> Rows:
    """The rows with these features only, numbered from 0."""
    at = np.searchsorted(columns, rows.columns)
    held = np.append(columns, -1)[at] == rows.columns
    return Rows(at[held], rows.values[held], np.concatenate(([0], np.cumsum(held)))[rows.offsets])


def fit_ordinal(rows: Rows, grades: np.ndarray, columns: np.ndarray, decay: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood over the given features, with a slight pull of all weights to 0.

    Most toxic rows hold many telling words, which says little about one of
    them.  So every feature also counts as a text of its own, of the lowest
    toxic grade if four fifths of the rows with it are toxic.

    Grades without any row are left out of the thresholds' fit: they keep the
    next grade's threshold.  Rows of one grade only give a model that finds
    every text harmless.
    """
    size, top = len(columns), int(max(grades.max(initial=0), 1))
    present = np.unique(np.append(grades, 0))
    if len(np.unique(grades)) < 2 or not size:
        return OrdinalModel(columns, np.zeros(size), np.full(top, 30.0))
    rows = chosen(rows, columns)
    mostly = rows.back(np.where(grades > 0, 1.0, -4.0), size) > 0
    rows = Rows(np.append(rows.columns, np.arange(size)), np.append(rows.values, np.ones(size)), np.append(rows.offsets, rows.offsets[-1] + 1 + np.arange(size)))
    level = np.searchsorted(present, np.append(grades, np.where(mostly, present[1], 0)))
    links = len(present) - 1
    rest = np.arange(len(level))

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, cuts = x[:size], x[size:]
        if np.any(np.diff(cuts) <= 0):
            return np.inf, x * 0
        over = np.hstack([np.ones((len(level), 1)), sigmoid(rows.dot(weights)[:, None] - cuts), np.zeros((len(level), 1))])
        upper, lower = over[rest, level], over[rest, level + 1]
        chance = np.maximum(upper - lower, 1e-12)
        by_score = -(1 - upper - lower) / len(level)
        by_cut = np.zeros(links + 2)
        np.add.at(by_cut, level, upper * (1 - upper) / chance / len(level))
        np.add.at(by_cut, level + 1, -lower * (1 - lower) / chance / len(level))
        return -np.log(chance).mean() + decay * weights @ weights, np.append(rows.back(by_score, size) + 2 * decay * weights, by_cut[1:-1])

    start = np.append(np.zeros(size), np.log((level[:, None] <= np.arange(links)).sum(0) / (level[:, None] > np.arange(links)).sum(0)))
    found = minimise(objective, start, steps=400)
    cuts = found[size:]
    return OrdinalModel(columns, found[:size], cuts[np.searchsorted(present[1:], np.arange(1, top + 1))])


def _grade(model: OrdinalModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in sliced(batch, "text"):
                above = model.above(features(texts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(above.sum(1)), pa.array((above >= 0.5).sum(1), pa.int32()), pa.array(above[:, 0])],
                    names=["doc_id", "expected_severity", "grade", "p_toxic"])

    return run


def grade_toxicity(docs: DataFrame, model: OrdinalModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Severity of each text, one row per input row.

    ``expected_severity`` is the mean grade under the model, ``grade`` the
    median one, ``toxic`` whether that is above 0, and ``kept`` the opposite,
    for filters.  Null and empty texts have no words and are harmless.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("expected_severity", T.DoubleType()),
                           T.StructField("grade", T.IntegerType()), T.StructField("p_toxic", T.DoubleType())])
    return rows.mapInArrow(_grade(model), schema).withColumn("toxic", F.col("grade") > 0).withColumn("kept", ~F.col("toxic"))


def toxicity_model(docs: DataFrame, labels: DataFrame, limit: int = 2 * SAMPLE) -> OrdinalModel:
    """An ordinal model learnt from ``labels.toxic``, which only says whether a text is toxic.

    A toxic row's grade is its number of telling features, from 1 to the highest grade.
    """
    rows, toxic = labelled_features(docs, labels, "toxic", features, limit=limit)
    columns = telling_features(rows, toxic)
    counts = chosen(rows, columns).dot(np.ones(len(columns)))
    return fit_ordinal(rows, np.where(toxic > 0, np.clip(counts, 1, GRADES - 1), 0).astype(int), columns)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Severity of every text of the ``documents`` table, one row per document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return grade_toxicity(docs, toxicity_model(docs, spark.read.parquet(f"{root}/labels.parquet")))
