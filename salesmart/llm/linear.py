"""Linear models over hashed text features.

Models are fitted on a bounded sample of labelled rows, whose size is a
parameter; scoring takes any number of texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.textbatch import ASCII_SPACE, Texts, per_document, sliced, span_hashes

SAMPLE = 4000  # labelled rows that a model is fitted on, at most


class Rows:
    """Sparse feature rows: columns and values, with n + 1 offsets."""

    def __init__(self, columns: np.ndarray, values: np.ndarray, offsets: np.ndarray):
        self.columns, self.values, self.offsets = columns, values, offsets
        self.row = np.repeat(np.arange(len(self)), np.diff(offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return per_document(weights[self.columns] * self.values, self.offsets)

    def back(self, by_row: np.ndarray, size: int) -> np.ndarray:
        """Each column's sum of values times its rows' numbers."""
        return np.bincount(self.columns, self.values * by_row[self.row], size)

    def take(self, rows: np.ndarray) -> Rows:
        at = np.concatenate([np.arange(a, b) for a, b in zip(self.offsets[rows], self.offsets[rows + 1])]) if len(rows) else np.zeros(0, int)
        return Rows(self.columns[at], self.values[at], np.concatenate(([0], np.cumsum(np.diff(self.offsets)[rows]))))

    def pack(self) -> list[bytes]:
        """A row's columns and values as bytes, to be gathered from the executors."""
        both = np.stack([self.columns.astype("<f4"), self.values.astype("<f4")], 1)  # exact for columns below 2**24
        return [both[a:b].tobytes() for a, b in zip(self.offsets[:-1], self.offsets[1:])]

    @staticmethod
    def unpack(packed: list[bytes]) -> Rows:
        both = np.frombuffer(b"".join(packed), "<f4").reshape(-1, 2)
        return Rows(both[:, 0].astype(np.int64), both[:, 1].astype(float), np.concatenate(([0], np.cumsum([len(x) // 8 for x in packed]))).astype(np.int64))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.asarray(x, float) / 2))


def minimise(objective: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray,
             sparsity: np.ndarray | float = 0.0, steps: int = 150) -> np.ndarray:
    """Accelerated proximal gradient descent: a smooth objective plus ``sparsity`` times absolute weights."""
    x = y = start
    t, rate = 1.0, 1.0
    for _ in range(steps):
        value, slope = objective(y)
        while True:
            new = y - rate * slope
            new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
            moved = new - y
            bound = value + slope @ moved + moved @ moved / (2 * rate)
            if objective(new)[0] <= bound + 1e-12 or rate < 1e-9:
                break
            rate /= 2
        following = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y = new + (t - 1) / following * (new - x)
        if np.abs(new - x).max(initial=0) < 1e-6:
            return new
        x, t, rate = new, following, rate * 1.3
    return x


def ngrams(texts: Texts, characters: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed lower-cased words and character n-grams (case kept) of each document.

    Words take the lower half of the 2**bits columns, character n-grams the
    upper half.  Returns each kind's columns with its ranges.
    """
    half = np.uint64(1 << (bits - 1))
    starts, ends, ranges = texts.spans(~ASCII_SPACE)
    words = (span_hashes(texts.prefix(fold_case=True), starts, ends) % half).astype(np.int64)
    points = np.flatnonzero((texts.data & 0xC0) != 0x80)
    upto = np.searchsorted(points, texts.offsets)
    last = np.append(points, len(texts.data))
    first = np.arange(max(len(points) - characters + 1, 0))
    first = first[first + characters <= upto[np.searchsorted(upto, first, "right")]]
    grams = (span_hashes(texts.prefix(), last[first], last[first + characters]) % half + half).astype(np.int64)
    return words, ranges, grams, np.searchsorted(first, upto)


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, features: Callable[[Texts], Rows],
                      training: Column | None = None, limit: int = SAMPLE) -> tuple[Rows, np.ndarray]:
    """Features and labels of a sample of labelled documents, gathered for fitting.

    At most ``limit`` rows take part: those whose ids have the smallest
    hashes.  Rows with a null id, label or text are passed over; of labels
    that repeat an id, the smallest counts.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    chosen = (chosen if training is None else chosen.where(training)).groupBy("doc_id").agg(F.min(label).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in sliced(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(features(texts).pack(), pa.binary())], names=["doc_id", "label", "row"])

    # the sample is small by its limit
    sample = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    found = sorted((r.doc_id, r.label, bytes(r.row)) for r in sample.mapInArrow(run, f"doc_id {sample.schema['doc_id'].dataType.simpleString()}, label double, row binary").collect())
    return Rows.unpack([r[2] for r in found]), np.array([r[1] for r in found])
