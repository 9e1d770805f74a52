"""Near-duplicate documents by MinHash bands, odd sketches and exact checks.

A document is its set of distinct word shingles.  MinHash samples of the set
form bands; documents that agree in a whole band are candidates.  The same
samples are folded into an odd sketch, a bitmap of parities: the number of
bits in which two sketches differ estimates a high similarity closely, so most
false candidates are dropped without reading their sets.  The rest are
confirmed on the full sets, and confirmed links are closed into groups.

Large groups never become all their pairs.  Documents with equal sets count
once.  Each document is compared with the leading one of each of its buckets,
the hub, which shares most buckets with others.  A document that isn't similar
to the hub can only be similar to those that differ from the hub in the same
shingles, so the rest of the bucket is searched by such shared differences.
No candidate between different groups is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.hotkeys import hot_keys, join_split
from salesmart.llm.keyfilter import key_bitmap, may_hold
from salesmart.llm.staging import staged
from salesmart.llm.textbatch import ASCII_SPACE, Texts, mix, shingles, sliced, span_hashes
from salesmart.operators.graph import component_labels

BANDS, ROWS = 40, 6  # a pair of similarity 0.8 misses every band once in 190,000 times
SAMPLES = 960  # MinHash values in a sketch; the first 240 also form the bands
SKETCH_WORDS = 32  # 2,048 bits
_U = np.uint64


def _sketch_limit(percent: int) -> int:
    """Most differing sketch bits for which a pair may still reach the similarity.

    The samples of two sets of similarity J differ in 2k(1-J) values on
    average, which flip n/2 (1 - exp(-2d/n)) of n bits.  Four and a half
    standard deviations are allowed for, of the samples and of the folding.
    """
    k, n, j = SAMPLES, 64 * SKETCH_WORDS, percent / 100
    flipped = lambda low: n / 2 * (1 - np.exp(-4 * k * (1 - low) / n))
    slope = 2 * k * np.exp(-4 * k * (1 - j) / n)  # bits for each unit of similarity
    spread = (slope**2 * j * (1 - j) / k + n / 4 * (1 - np.exp(-8 * k * (1 - j) / n))) ** 0.5
    return int(flipped(j) + 4.5 * spread) + 1


def _signatures(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of non-empty sets."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 2**63, SAMPLES, dtype=np.uint64) * _U(2) + _U(1)
    values, starts = mix(values), offsets[:-1]
    bands = np.zeros((len(starts), BANDS), _U)
    sketch = np.zeros((len(starts), SKETCH_WORDS), _U)
    rows = np.arange(len(starts))
    for k, factor in enumerate(factors):
        least = mix(np.minimum.reduceat(values * factor, starts) + _U(k))
        band = k // ROWS
        if band < BANDS:
            bands[:, band] = mix(bands[:, band] * _U(0xA24BAED4963EE407) + least)
        bit = least & _U(64 * SKETCH_WORDS - 1)
        sketch[rows, (bit >> _U(6)).astype(np.int64)] ^= _U(1) << (bit & _U(63))
    return bands, sketch


def _shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, ranges = texts.spans(~ASCII_SPACE)
    return shingles(span_hashes(texts.prefix(fold_case=True), starts, ends), ranges, width)


def _features(text: str, width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in sliced(batch, text):
                values, offsets = _shingle_sets(texts, width)
                size = np.diff(offsets)
                full = np.flatnonzero(size)
                bands = np.zeros((len(size), BANDS), _U)
                sketch = np.zeros((len(size), SKETCH_WORDS), _U)
                sums = np.zeros((2, len(size)), _U)
                if len(full):
                    bands[full], sketch[full] = _signatures(values, np.append(offsets[:-1][full], len(values)))
                    for i in range(2):
                        sums[i][full] = np.add.reduceat(mix(values + _U(i * 77_777 + 1)), offsets[:-1][full])
                kept = [c for c in rows.schema.names if c != text]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(rows.schema.get_field_index(c)) for c in kept),
                     pa.array(size, pa.int64()), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     _lists(bands, size > 0), _lists(sketch, size > 0)],
                    names=[*kept, "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return run


def _lists(values: np.ndarray, some: np.ndarray) -> pa.ListArray:
    """The rows as lists, empty where ``some`` is false."""
    ends = np.concatenate(([0], np.cumsum(some * values.shape[1])))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[some].ravel().view(np.int64)))


def _sets(bits: np.ndarray, width: int) -> Callable:
    """The shingle sets of rows whose key a bitmap may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(batch.schema.get_field_index("key")).to_numpy()
            for rows, texts in sliced(batch.filter(pa.array(may_hold(bits, keys))), "text"):
                values, offsets = _shingle_sets(texts, width)
                raw = values.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array([raw[8 * a:8 * b] for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                    names=["doc_id", "text_hash", "shingles"])

    return run


def _similar(percent: int) -> Callable:
    """Pass only pairs (a, b) whose full sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets are alike.

    Words are runs without ASCII white space, A-Z in lower case.  Documents
    are linked if 100 * intersection >= percent * union.  Returns one row per
    input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``
    (smallest id in its group) and ``kept`` (true for one row of each group,
    that with the smallest id).  A text with fewer words than a shingle is one
    shingle; null, empty and blank texts are linked with nothing and kept.
    Rows that repeat an id are separate documents.  Null ids take part; a
    group of null ids only has a null component.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    schema = T.StructType([*rows.schema.fields[:-1], *(T.StructField(c, T.LongType()) for c in ("n_shingles", "set_a", "set_b")),
                           *(T.StructField(c, T.ArrayType(T.LongType())) for c in ("bands", "sketch"))])
    found = staged(rows.mapInArrow(_features("text", shingle_words), schema), "signatures")

    equal = found.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("row").alias("node"))
    same = found.select("row", "set_a", "set_b", "n_shingles").join(equal, ["set_a", "set_b", "n_shingles"]).select("row", "node")
    nodes = staged(found.drop("set_a", "set_b").join(equal.select(F.col("node").alias("row")), "row", "left_semi"), "distinct-sets")

    def sets_of(chosen: DataFrame) -> DataFrame:
        """Full sets of the chosen nodes, taken from the texts again: most documents never need theirs."""
        key = F.xxhash64("doc_id", "text_hash").alias("key")
        wanted = staged(nodes.join(chosen, "row", "left_semi").select("row", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), key), "candidates")
        texts = rows.select("doc_id", "text_hash", key, "text")
        schema = T.StructType([*texts.schema.fields[:2], T.StructField("shingles", T.BinaryType())])
        return staged(texts.mapInArrow(_sets(key_bitmap(wanted, "key"), shingle_words), schema)
                      .join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
                      .select("row", "shingles"), "candidate-sets")

    links = _similar_sets(nodes, sets_of, percent)
    labels = component_labels(links)
    groups = same.join(labels, "node", "left").select("row", F.coalesce("component", "node").alias("component"))

    grouped = staged(found.select("row", "doc_id", "text_hash", "n_shingles").join(groups, "row", "left")
                     .withColumn("component", F.coalesce("component", "row")), "near-duplicates")
    first = grouped.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first"))
    large = staged(hot_keys(grouped, "component"), "large-groups")
    return join_split(grouped, first, "component", large, "row").select(
        "doc_id", "text_hash", "n_shingles", F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"))


def _similar_sets(nodes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links (a, b) between rows of distinct sets that join all similar ones into groups.

    ``nodes`` has bands and sketches; ``sets_of`` gives the full sets of some
    of them, and is asked for those that share a bucket with another.
    """
    limit = _sketch_limit(percent)
    sketches = nodes.select("row", "n_shingles", "sketch")

    def likely(pairs: DataFrame, hot: DataFrame) -> DataFrame:
        """Drop pairs that sizes or sketches rule out; ``hot`` names documents that stand second in many pairs."""
        a = sketches.toDF("a", "n_a", "sketch_a")
        b = sketches.toDF("b", "n_b", "sketch_b")
        return join_split(pairs.join(a, "a"), b, "b", hot, "a").where(_alike(limit, percent)).select("a", "b")

    def confirmed(pairs: DataFrame, hot: DataFrame) -> DataFrame:
        pairs = staged(pairs, "likely-pairs")  # its true size lets Spark choose how to join
        return (join_split(pairs.join(candidates.toDF("a", "set_a"), "a"), candidates.toDF("b", "set_b"), "b", hot, "a")
                .select("a", "b", "set_a", "set_b").mapInArrow(_similar(percent), "a long, b long"))

    members = nodes.select("row", F.explode("bands").alias("bucket"))
    shared = staged(members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"), "shared-buckets")
    candidates = sets_of(shared.select("row"))
    # Copies of one text are often closer to it than to each other.  It shares more buckets than they do, so it leads them.
    central = shared.groupBy("row").agg(F.sum("n").alias("weight"))
    hubs = shared.join(central, "row").groupBy("bucket").agg(F.max(F.struct("weight", "row"))["row"].alias("hub"))
    spokes = staged(shared.select("bucket", "row").join(hubs, "bucket").where("row != hub").select("row", "hub").distinct(), "hubs")
    hot = staged(hot_keys(spokes, "hub"), "large-hubs")  # a hub may lead a large share of all documents
    links = staged(confirmed(likely(spokes.toDF("a", "b"), hot.withColumnRenamed("hub", "b")), hot.withColumnRenamed("hub", "b")), "links")

    label = nodes.select("row").join(component_labels(links), F.col("row") == F.col("node"), "left").select(
        "row", F.coalesce("component", "row").alias("component"))
    placed = (join_split(spokes.join(label, "row"), label.toDF("hub", "hub_component"), "hub", hot, "row")
              .select("hub", "row", "component", (F.col("component") != F.col("hub_component")).alias("outside")))
    mixed = placed.groupBy("hub").agg(F.max("outside").alias("some"), F.count("*").alias("n")).where("some AND n > 1")
    members = staged(join_split(placed, mixed.select("hub"), "hub", hot, "row"), "open-hubs")
    marks = staged(join_split(members.join(candidates.toDF("row", "set"), "row"), candidates.toDF("hub", "hub_set"), "hub", hot, "row")
                   .select("hub", "row", "component", "outside", "set", "hub_set")
                   .mapInArrow(_differences(percent), "hub long, row long, component long, size long, weight long, excess long, n_seeks int, n_offers int, marks array<long>"), "differences")
    marks = staged(_rare_first(marks, hot), "ordered-differences")
    left = F.col("size") - F.col("place")  # differences from this one on, which bound what two documents may share
    seeks = marks.select("hub", "row", "component", "size", "excess", F.posexplode("seeks").alias("place", "mark")).select(
        "hub", "mark", F.col("row").alias("a"), F.col("component").alias("group_a"), left.alias("left_a"), "excess")
    offers = marks.select("hub", "row", "component", "size", "weight", F.posexplode("offers").alias("place", "mark")).select(
        "hub", "mark", F.col("row").alias("b"), F.col("component").alias("group_b"), left.alias("left_b"), "weight")
    met = staged(seeks.join(offers, ["hub", "mark"])
           .where((F.col("group_a") != F.col("group_b")) & ((100 + percent) * F.least("left_a", "left_b") >= F.col("excess") + F.col("weight")))
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "met")
    often = staged(hot_keys(met, "b"), "often-met")
    return links.unionByName(confirmed(likely(met, often), often))


def _rare_first(marks: DataFrame, hot: DataFrame) -> DataFrame:
    """Move the differences that many of a hub's documents share to the end, and cut ``seeks`` and ``offers`` off the front.

    Common ones are held by ten documents and one in fifty at least, so a
    hub's list of them is at most fifty times as long as its documents' average.
    """
    sizes = marks.groupBy("hub").agg(F.count("*").alias("members"))
    common = (marks.select("hub", F.explode("marks").alias("mark")).groupBy("hub", "mark").agg(F.count("*").alias("n")).where("n >= 10")
              .join(sizes, "hub").where("n * 50 >= members")
              .groupBy("hub").agg(F.sort_array(F.collect_list(F.struct("n", "mark")))["mark"].alias("common")))
    lists = sizes.join(common, "hub", "left").select("hub", F.coalesce("common", F.array().cast("array<long>")).alias("common"))
    order = F.concat(F.array_except("marks", "common"), F.array_intersect("common", "marks"))
    return join_split(marks, lists, "hub", hot, "row").withColumn("marks", order).select(
        "hub", "row", "component", "size", "weight", "excess",
        F.slice("marks", 1, F.col("n_seeks")).alias("seeks"), F.slice("marks", 1, F.col("n_offers")).alias("offers"))


def _differences(percent: int) -> Callable:
    """What tells documents from their hub, as far as similar ones must share it.

    Let a document lack r of the hub's h shingles and add a others, and weigh
    100 r + percent a.  It is similar to the hub if that is at most
    (100 - percent) h; what it weighs beyond is its excess.  Two documents are
    similar if they share c of these differences and (100 + percent) c is at
    least the excess of one plus the weight of the other.  So one that isn't
    similar to the hub is similar only to those that share some differences
    with it.  In an order that all follow, two sets that share c elements
    share one of the first size - c + 1 of each: so many are looked for
    (``n_seeks``, documents outside the hub's group) and found (``n_offers``,
    all).  Here added shingles come first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks = [], []
            for outside, own, hub in zip(batch.column(3).to_pylist(), batch.column(4), batch.column(5)):
                own, hub = np.frombuffer(own.as_buffer(), np.int64), np.frombuffer(hub.as_buffer(), np.int64)
                added, lacking = np.setdiff1d(own, hub, assume_unique=True), np.setdiff1d(hub, own, assume_unique=True)
                both = np.concatenate((added, lacking))
                weight = 100 * len(lacking) + percent * len(added)
                excess = weight - (100 - percent) * len(hub)
                seeks = max(len(both) - max(-(-excess // 100), 1) + 1, 0) if outside else 0
                sizes.append((len(both), weight, excess, seeks, len(both) - weight // (100 + percent)))
                marks.append(both)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(c, t) for c, t in zip(np.array(sizes, np.int64).reshape(-1, 5).T, [pa.int64()] * 3 + [pa.int32()] * 2)),
                 pa.array(marks, pa.list_(pa.int64()))],
                names=["hub", "row", "component", "size", "weight", "excess", "n_seeks", "n_offers", "marks"])

    return run


def _alike(limit: int, percent: int) -> F.Column:
    """Whether sizes and sketches leave room for the similarity."""
    differing = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    sizes = F.least("n_a", "n_b") * 100 >= percent * F.greatest("n_a", "n_b")
    return sizes & (differing <= limit)


def document_groups(spark: SparkSession, root: str, shingle_words: int = 2) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by word pairs, one row per document."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), shingle_words).select(
        "doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates, with all columns.

    Rows equal in id and text are one document here and are kept once.
    """
    groups = near_duplicate_groups(docs, shingle_words, percent)
    kept = staged(groups.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("kept"), "kept")
    found = docs.alias("d").join(
        kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.xxhash64("d.text") == F.col("k.text_hash")), "left_semi")
    return found if kept.where("n > 1").isEmpty() else found.dropDuplicates(["doc_id", "text"])
