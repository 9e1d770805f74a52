"""Which tokens of two tokenizers stand for the same stretch of text.

Both token sequences of a text are cut wherever tokens of both end at the same
byte.  What lies between two cuts is a group: mostly one token on either side,
sometimes several.  Tokens of one group are linked, and over a whole corpus it
is counted how many documents link a pair of ids, which shows each id's usual
counterpart in the other vocabulary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.staging import staged
from salesmart.llm.textbatch import Texts, per_document, sliced
from salesmart.llm.tokens import spelled_entries, text_encoder, tokenizer_path
from salesmart.session import new_output_dir

HELD = 1_000_000  # pair counts that every task holds, at most: 17 MB
WIDE = 4096  # links of a group from which equal ids are counted first
MEMORY = {"slots": 1 << 20, "most": 1_000_000}  # of each encoder
# ids of pairs ascend within a document, so their differences are stored
WRITER = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary#pairs.list.element": "false"}


def group_ends(a: list[int], b: list[int]) -> tuple[bytearray, bytearray]:
    """Mark the tokens at which a group ends, given both sequences' ascending end positions.

    As long as tokens match one to one, the sequences run on at the same
    shift: stretches of 1, 2, 4 and more ends are compared at once, then
    halved to find where the run stops.  The group there is closed by moving
    on whichever side is behind, and its sizes give the shift of the next run.
    Both sequences must end at the same position.
    """
    ends_a, ends_b = bytearray(b"\1") * len(a), bytearray(b"\1") * len(b)
    n, a, b = len(a), [*a, -1], [*b, -2]  # the last comparison fails
    i = j = 0
    while True:
        step = 1
        while a[i:i + step] == b[j:j + step]:
            i += step
            j += step
            step += step
        while step > 1:
            step >>= 1
            if a[i:i + step] == b[j:j + step]:
                i += step
                j += step
        if i == n:
            return ends_a, ends_b
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                ends_a[i] = 0
                i += 1
                x = a[i]
            else:
                ends_b[j] = 0
                j += 1
                y = b[j]
        i += 1
        j += 1


def _range_of(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each first one on, ``count`` of them."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class Vocabularies:
    """What the entries of both vocabularies stand for, and how they are written in a list of groups."""

    def __init__(self, files: tuple[str, str]):
        self.bytes = [spelled_entries(f) for f in files]
        self.sizes = [len(b) for b in self.bytes]
        self.lengths = [np.array([len(x) for x in b]) for b in self.bytes]
        self.written = np.array([b"%d%s" % (i, sign) for size, signs in zip(self.sizes, (b",|", b",;"))
                                 for sign in (signs[:1], signs[1:]) for i in range(size)], object)


@lru_cache(maxsize=1)
def _vocabularies(files: tuple[str, str]) -> Vocabularies:
    return Vocabularies(files)


def _links(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, document: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, a, b) of all groups as one number each, ascending, with how often they are linked."""
    first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    code = lambda d, x, y: (d * sizes[0] + x) * sizes[1] + y
    some = size_a * size_b <= WIDE
    tokens = _range_of(first_a[some], size_a[some])
    group = np.repeat(np.flatnonzero(some), size_a[some])
    keys = [code(np.repeat(document[group], size_b[group]), np.repeat(a[tokens], size_b[group]), b[_range_of(first_b[group], size_b[group])])]
    times = [np.ones(len(keys[0]), np.int64)]
    for g in np.flatnonzero(~some):
        (x, n), (y, m) = (np.unique(ids[first[g]:first[g] + size[g]], return_counts=True) for ids, first, size in ((a, first_a, size_a), (b, first_b, size_b)))
        keys.append(code(document[g], x[:, None], y).ravel())
        times.append(np.outer(n, m).ravel())
    keys, times = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(times, first) if len(keys) else times


def _spaced(texts: Texts) -> Texts:
    """The texts with a space before each."""
    return Texts(np.insert(texts.data, texts.offsets[:-1], 0x20), texts.offsets + np.arange(len(texts) + 1))


def aligned_texts(texts: Texts, files: tuple[str, str]) -> dict[str, pa.Array]:
    """Align each text; see `align_tokenizers` for the columns."""
    words, spaced = _vocabularies(files), _spaced(texts)
    ids, offsets = [], []
    for f in files:
        found = text_encoder(f, plain=True, **MEMORY).encode(texts if f.endswith(".model") else spaced)
        ids.append(found[0].astype(np.int64))
        offsets.append(found[1])
    raw, filled = spaced.data.tobytes(), np.diff(texts.offsets) > 0
    same = filled
    for spelled, found, upto in zip(words.bytes, ids, offsets):
        parts = [spelled[i] for i in found.tolist()]
        if b"".join(parts) != raw:  # mostly, all texts are kept at once
            same = same & [b"".join(parts[s:e]) == raw[x:y] for s, e, x, y in zip(upto[:-1], upto[1:], spaced.offsets[:-1], spaced.offsets[1:])]
    counts = [np.where(same, np.diff(o), 0) for o in offsets]
    if not same.all():
        ids = [i[np.repeat(same, np.diff(o))] for i, o in zip(ids, offsets)]
    offsets = [np.concatenate(([0], np.cumsum(c))) for c in counts]
    # documents follow each other, and every one ends a group
    marks = [np.frombuffer(m, np.uint8).astype(np.int64) for m in group_ends(*(np.cumsum(n[i]).tolist() for n, i in zip(words.lengths, ids)))]
    last = [np.flatnonzero(m) + 1 for m in marks]
    sizes = [np.diff(x, prepend=0) for x in last]
    document = np.searchsorted(offsets[0], last[0] - 1, "right") - 1
    # each group's a tokens, then its b tokens
    written = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    group = [np.repeat(np.arange(len(last[0])), s) for s in sizes]
    written[np.arange(len(ids[0])) + (last[1] - sizes[1])[group[0]]] = ids[0] + marks[0] * words.sizes[0]
    written[np.arange(len(ids[1])) + last[0][group[1]]] = ids[1] + marks[1] * words.sizes[1] + 2 * words.sizes[0]
    parts, ends = words.written[written].tolist(), (offsets[0] + offsets[1]).tolist()
    digests = [hashlib.sha256(b"".join(parts[s:e])[:-1]).hexdigest() if e > s else "" for s, e in zip(ends[:-1], ends[1:])]
    keys, times = _links(*ids, *sizes, document, words.sizes)
    area = words.sizes[0] * words.sizes[1]
    ranges = np.searchsorted(keys, np.arange(len(texts) + 1) * area)
    lists = lambda values: pa.ListArray.from_arrays(pa.array(ranges, pa.int32()), pa.array(values))
    groups = np.searchsorted(document, np.arange(len(texts) + 1))
    return {"n_a": pa.array(counts[0]), "n_b": pa.array(counts[1]), "n_groups": pa.array(np.diff(groups)), "n_links": pa.array(per_document(times, ranges)),
            "groups_sha256": pa.array(digests, pa.string()), "pairs": lists(keys % area), "times": lists(times)}


def _aligning(files: tuple[str, str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in sliced(batch, "text"):
                found = aligned_texts(texts, files)
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], *found.values()], names=["row", "doc_id", *found])

    return run


def _summing(pairs: np.ndarray, documents: np.ndarray, best: np.ndarray) -> Callable:
    """Sum the counts that tasks hold over each document's links, and pass on the other links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, times = (batch.column(batch.schema.get_field_index(c)) for c in ("pairs", "times"))
            ranges = np.concatenate(([0], np.cumsum(np.diff(linked.offsets.to_numpy()))))
            keys, n = linked.flatten().to_numpy(), times.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pairs, keys), max(len(pairs) - 1, 0))
            known = pairs[at] == keys if len(pairs) else np.zeros(len(keys), bool)
            counted = np.where(known, n, 0)
            of = lambda values: per_document(counted * values[at], ranges) if len(pairs) else np.zeros(len(batch), np.int64)
            rest = pa.array(np.searchsorted(np.flatnonzero(~known), ranges), pa.int32())
            kept = [c for c in batch.schema.names if c not in ("pairs", "times")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(of(best)), pa.array(of(documents)),
                 *(pa.ListArray.from_arrays(rest, pa.array(x[~known])) for x in (keys, n))], names=[*kept, "held_best", "held_sum", "pairs", "times"])

    return run


def pair_counts(aligned: DataFrame, second: int) -> DataFrame:
    """How many documents link each pair, and whether no pair of the same first id has more: (pair, documents, best).

    ``second`` is the size of the second vocabulary: a pair is the first id times that, plus the second id.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.expr(f"pair div {second}")))  # at most one row per id of the second vocabulary
    return counts.withColumn("best", (F.col("documents") == most).cast("long"))


def align_tokenizers(docs: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text", held: int = HELD) -> DataFrame:
    """Align two tokenizers over each text, one row per input row.

    Texts are encoded with a space before them.  Columns: ``doc_id``; ``n_a``
    and ``n_b`` (tokens of either file), ``n_groups``, ``n_links`` (pairs of
    tokens in one group), ``n_best`` (links of pairs that no other pair of the
    first id exceeds in documents), ``count_sum`` (the links' documents, summed)
    and ``groups_sha256`` (of the groups' ids, written like ``1,2|3;4|5``).
    Null and empty texts, and those that a tokenizer changes, have no tokens:
    zeros and an empty string.
    """
    files, spark = (first, second), docs.sparkSession
    longs = lambda *names: [T.StructField(n, T.LongType()) for n in names]
    lists = [T.StructField(n, T.ArrayType(T.LongType())) for n in ("pairs", "times")]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([*rows.schema.fields[:2], *longs("n_a", "n_b", "n_groups", "n_links"), T.StructField("groups_sha256", T.StringType()), *lists])
    path = new_output_dir(spark, "aligned-texts")
    rows.mapInArrow(_aligning(files), schema).write.options(**WRITER).parquet(path)
    aligned = spark.read.schema(schema).parquet(path)
    counts = staged(pair_counts(aligned, len(spelled_entries(second))), "pair-counts")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    # fewer than ``held`` pairs can have more than one link in ``held``; the others are joined
    frequent = F.col("documents") > total / held
    top = counts.where(frequent).toArrow()
    order = np.argsort(top["pair"].to_numpy())
    table = [top[c].to_numpy()[order].astype(t) for c, t in (("pair", np.int64), ("documents", np.int64), ("best", np.int8))]
    schema = T.StructType([*schema.fields[:-2], *longs("held_best", "held_sum"), *lists])
    summed = staged(aligned.mapInArrow(_summing(*table), schema), "link-sums")
    rest = summed.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times"))).join(counts.where(~frequent), "pair")
    rest = rest.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("rest_best"), F.sum(F.col("times") * F.col("documents")).alias("rest_sum"))
    both = lambda name: F.col(f"held_{name}") + F.coalesce(f"rest_{name}", F.lit(0))
    return summed.join(rest, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", both("best").alias("n_best"),
                                                   both("sum").alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, root: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """Align a byte-level and a sentencepiece vocabulary over the ``documents`` table."""
    return align_tokenizers(spark.read.parquet(f"{root}/documents.parquet"), first or tokenizer_path(), second or tokenizer_path("piece_bpe_32k.model"))
