"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words (a shorter item
is one window).  Each window is a set of word pairs.  A document can only hold
the window if it holds all of its pairs, so it is enough to look for one: the
pair that is rarest over all documents.  Places where such a pair occurs are
joined with the windows that chose it; the pair's offset in the window gives
the only possible start, which must leave room for the whole window, and the
words of that stretch are compared with the window's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.keyfilter import key_bitmap, may_hold
from salesmart.llm.staging import staged
from salesmart.llm.textbatch import mix, sliced, span_hashes, windows

WINDOW = 10
WORD_BYTES = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])
_U = np.uint64


def _words(texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, ranges = texts.spans(WORD_BYTES)
    return span_hashes(texts.prefix(fold_case=True), starts, ends), ranges


def _marks(words: np.ndarray, ranges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the word pairs (of the words, for windows of one word), by window length, and where they start."""
    keys, at = windows(words, ranges, min(length, 2))
    return mix(keys + _U(length)), at


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window and word pair in it."""
    for batch in batches:
        for rows, texts in sliced(batch, "text"):
            words, ranges = _words(texts)
            out = []
            for k in range(len(texts)):
                own = words[ranges[k]:ranges[k + 1]]
                length = min(WINDOW, len(own))
                if not length:
                    continue
                bounds = np.array([0, len(own)])
                found, _ = windows(own, bounds, length)
                keys, _ = _marks(own, bounds, length)
                per = max(length - 1, 1)
                at = (np.arange(len(found))[:, None] + np.arange(per)).ravel()
                out.append((np.full(len(at), k), np.repeat(found, per), np.full(len(at), length),
                            np.tile(np.arange(per), len(found)), keys[at]))
            if out:
                k, found, length, offset, key = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(rows.schema.get_field_index("item_id")).take(pa.array(k)), pa.array(found.view(np.int64)),
                     pa.array(length, pa.int32()), pa.array(offset, pa.int32()), pa.array(key.view(np.int64))],
                    names=["item_id", "window", "length", "offset", "key"])


def _frequencies(bits: np.ndarray, lengths: list[int]) -> Callable:
    """Counts of the looked-for pairs, summed over each task's documents before they are sent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, _U), np.zeros(0, np.int64)
        for batch in batches:
            for _, texts in sliced(batch, "text"):
                words, ranges = _words(texts)
                for length in lengths:
                    found, _ = _marks(words, ranges, length)
                    own, n = np.unique(found[may_hold(bits, found)], return_counts=True)
                    keys, back = np.unique(np.concatenate((keys, own)), return_inverse=True)
                    counts = np.bincount(back, np.concatenate((counts, n)), len(keys)).astype(np.int64)
                if len(keys) > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])
                    keys, counts = keys[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    return run


def _places(bits: np.ndarray, lengths: list[int]) -> Callable:
    """Per document, its number of words and the places of looked-for pairs.

    A place carries the hashes of the stretches that could be the window: one
    for each offset of the pair, 0 where the document has no room.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in sliced(batch, "text"):
                words, ranges = _words(texts)
                parts = []
                for length in lengths:
                    keys, at = _marks(words, ranges, length)
                    chosen = may_hold(bits, keys)
                    keys, at = keys[chosen], at[chosen]
                    stretch, first = windows(words, ranges, length)
                    every = np.zeros(len(words) + 1, _U)
                    every[first] = stretch
                    doc = np.searchsorted(ranges, at, "right") - 1
                    start = at[:, None] - np.arange(WINDOW - 1)
                    around = np.where(start >= ranges[doc][:, None], every[np.maximum(start, 0)], _U(0))
                    around[:, max(length - 1, 1):] = 0
                    parts.append((doc, keys, at - ranges[doc], around))
                doc, keys, at, around = (np.concatenate(x) for x in zip(*parts))
                order = np.argsort(doc, kind="stable")
                around = pa.ListArray.from_arrays(pa.array(np.arange(len(doc) + 1) * (WINDOW - 1), pa.int32()),
                                                  pa.array(around[order].ravel().view(np.int64)))
                places = pa.StructArray.from_arrays(
                    [pa.array(keys[order].view(np.int64)), pa.array(at[order], pa.int64()), around], names=["key", "at", "around"])
                kept = [c for c in rows.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(rows.schema.get_field_index(c)) for c in kept), pa.array(np.diff(ranges), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[order], np.arange(len(texts) + 1)), pa.int32()), places)],
                    names=[*kept, "n_words", "places"])

    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id") -> DataFrame:
    """Words of each document that lie in a benchmark item's window.

    Words are runs of ASCII letters, digits and all non-ASCII characters, A-Z
    in lower case.  Returns one row per input row: ``doc_id``, ``text_hash``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items`` (items with an occurring window), ``items`` (their ids as
    sorted text) and ``contaminated``.  Null texts have no words; items
    without an id or words are passed over; rows that repeat an item or a
    document change nothing for the others.
    """
    items = benchmark.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))
    pairs = staged(items.mapInArrow(_item_windows, "item_id string, window long, length int, offset int, key long"), "item-windows")
    lengths = sorted(r.length for r in pairs.select("length").distinct().collect()) or [WINDOW]  # ten values at most

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    counted = (rows.select("text").mapInArrow(_frequencies(key_bitmap(pairs, "key"), lengths), "key long, n long")
               .groupBy("key").agg(F.sum("n").alias("n")))
    rarest = staged(
        pairs.select("window", "length", "offset", "key").distinct().join(counted, "key", "left")
        .groupBy("window", "length").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "key")).alias("rarest"))
        .where("rarest.n > 0").select("window", "length", F.col("rarest.offset").alias("offset"), F.col("rarest.key").alias("key")), "rarest-pairs")

    place = T.StructType([T.StructField("key", T.LongType()), T.StructField("at", T.LongType()),
                          T.StructField("around", T.ArrayType(T.LongType()))])
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("n_words", T.LongType()), T.StructField("places", T.ArrayType(place))])
    found = staged(rows.mapInArrow(_places(key_bitmap(rarest, "key"), lengths), schema), "document-places")

    hits = staged(
        found.select("row", F.explode("places").alias("place")).select("row", "place.*").join(rarest, "key")
        .where(F.col("around")[F.col("offset")] == F.col("window"))
        .select("row", (F.col("at") - F.col("offset")).alias("start"), "length", "window"), "window-hits")
    covered = hits.selectExpr(
        "row", "start", "start + length AS end",
        "max(start + length) OVER (PARTITION BY row ORDER BY start, length ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before",
    ).groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce("before", F.lit(0))))).alias("n_hit"))
    named = (hits.select("row", "window").distinct().join(pairs.select("window", "item_id").distinct(), "window")
             .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (found.select("row", "doc_id", "text_hash", "n_words").join(covered, "row", "left").join(named, "row", "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of the ``documents`` table with the ``benchmark`` table, one row per document."""
    found = benchmark_overlap(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all columns."""
    found = staged(benchmark_overlap(docs, benchmark).where("contaminated").select("doc_id", "text_hash").distinct(), "contaminated")
    return docs.alias("d").join(
        found.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.xxhash64("d.text") == F.col("k.text_hash")), "left_anti")
