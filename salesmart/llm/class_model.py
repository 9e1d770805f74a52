"""Language-model scores from a class-based bigram model (Brown clustering).

Every word of the training corpus is assigned to a class.  The most frequent
words are clustered by exchange: they move, one at a time, to the class that
makes the class sequence of the corpus most predictable.  All others are then
placed by the same gain, from their counts of neighbouring classes: frequent
ones beside clustered words, then the next ones beside those, and rare words
last.  So each word's neighbours are counted about once, not in every sweep.  A text's probability is the product,
over its words and its end, of the chance of the word's class after the class
before it and the chance of the word in its class.

Each task holds the classes of frequent words in a table of bounded size; the
classes of all others are joined to where they are used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.staging import staged
from salesmart.llm.textbatch import ASCII_SPACE, Texts, per_document, sliced, span_hashes

CLUSTERED = 1000  # words that are clustered by exchange
WIDER = 8  # each of two steps places the words up to so many times the rank reached, the last step all others
CLASSES = 32  # 61 at most, so that a word's slots fit into SLOT_BITS
FREQUENT = 500_000  # words whose counts and classes every task holds: 9 MB
ADDED = 0.1  # to every count
SLOT_BITS = 7  # the low bits of a word's hash, left free for what is counted of it
_U = np.uint64
_SLOTS = 1 << SLOT_BITS
_END = _U(_SLOTS)  # stands for a text's end, which is also what precedes its first word
_JOINED = 255  # stands for the class of a word that tasks don't hold


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-cased words, each text closed by its end."""
    starts, ends, ranges = texts.spans(~ASCII_SPACE)
    words = span_hashes(texts.prefix(fold_case=True), starts, ends) & ~_U(_SLOTS - 1)
    return np.insert(words, ranges[1:], _END), ranges + np.arange(len(ranges))


def _sums(keys: list[str], most: int, find: Callable[[Texts], tuple]) -> Callable:
    """Count keys in a task's texts, summing before rows are sent; at most ``most`` keys are held."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.zeros(0, _U), np.zeros(0, np.int64)

        def batch_of() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), pa.array(counts)], names=[*keys, "n"])

        waiting: list = []
        size = 0
        for batch in batches:
            for _, texts in sliced(batch, "text"):
                waiting.append(np.unique(find(texts), return_counts=True))
                size += len(waiting[-1][0])
                if size > most:
                    held, counts = _merged([(held, counts), *waiting])
                    waiting, size = [], 0
                    if len(held) > most:
                        yield batch_of()
                        held, counts = held[:0], counts[:0]
        held, counts = _merged([(held, counts), *waiting])
        yield batch_of()

    return run


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], (np.add.reduceat(counts, first) if len(keys) else counts).astype(np.int64)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 8) -> np.ndarray:
    """Assign words to classes from the counts of neighbouring words.

    ``pairs[i, j]`` counts word j after word i.  The last two words (all
    other words, and a text's end) keep classes of their own.  Words start in
    classes by frequency; each sweep moves every word to the class with the
    highest sum of n log n over class pairs, less the same over classes.
    """
    n = len(pairs)
    free = n - 2
    classes = min(classes, max(free, 1))
    label = np.append(np.arange(free) % classes, [classes, classes + 1])
    member = np.eye(classes + 2)[label]
    pairs = pairs.astype(float)
    after, before = pairs @ member, pairs.T @ member  # words by class of the next, and of the previous word
    table = member.T @ after
    f = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for w in range(free):
            old, own = label[w], pairs[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            # take the word out
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            rows, columns = table[:classes] + right, table[:, :classes] + left[:, None]
            gain = (f(rows) - f(table[:classes])).sum(1) + (f(columns) - f(table[:, :classes])).sum(0)
            at = np.arange(classes)
            cell = table[at, at]
            gain += f(cell + right[at] + left[at] + own) - f(cell + right[at]) - f(cell + left[at]) + f(cell)
            # totals of the classes, with the word's neighbours counted wherever it goes
            out, into = (table.sum(1) + left)[:classes], (table.sum(0) + right)[:classes]
            gain -= f(out + right.sum() + own) - f(out) + f(into + left.sum() + own) - f(into)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                label[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
                moved += 1
        if not moved:
            break
    return label


def _rise(x: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What x log x gains when x grows by n."""
    return n * np.log(np.maximum(x + n, 1)) + x * np.log1p(n / np.maximum(x, 1))


def best_classes(table: np.ndarray, right: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The best class of each word that has none yet.

    ``table`` counts class pairs; its last two classes (words never seen, and
    a text's end) take no words.  ``right`` and ``left`` count each word's next
    and previous classes.
    """
    classes = len(table) - 2
    gain = np.zeros((len(right), classes))
    for pairs, there in ((table, right), (table.T, left)):
        word, beside = np.nonzero(there)
        found, first = np.unique(word, return_index=True)
        if len(found):
            gain[found] += np.add.reduceat(_rise(pairs[:classes, beside].T, there[word, beside][:, None]), first)
    gain -= _rise(table.sum(1)[:classes], right.sum(1)[:, None]) + _rise(table.sum(0)[:classes], left.sum(1)[:, None])
    return gain.argmax(1)


@dataclass
class ClassModel:
    words: np.ndarray  # hashes of frequent words, ascending
    counts: np.ndarray
    label: np.ndarray  # class of each frequent word
    kinds: int  # classes, with those of words never seen and of a text's end
    total: int  # training tokens
    distinct: int  # different training tokens
    transition: np.ndarray | None = None  # log10 chance of a class after a class; the last two are words never seen, and the end
    emission: np.ndarray | None = None  # log10 of each class's smoothed total, negative


def _found(words: np.ndarray, values: np.ndarray, tokens: np.ndarray, other: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's index in ``words`` (-1 if it isn't there) and its value."""
    if not len(words):
        return np.full(len(tokens), -1), np.full(len(tokens), other)
    at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
    at = np.where(words[at] == tokens, at, -1)
    return at, np.where(at >= 0, values[at], other)


def _beside(words: np.ndarray, label: np.ndarray, kinds: int, among: np.ndarray | None) -> Callable:
    """Slots for the known classes beside each word that isn't in ``words``, only for those in ``among`` if given."""
    def find(texts: Texts) -> np.ndarray:
        tokens, _ = _tokens(texts)
        at, now = _found(words, label, tokens, _JOINED)
        wanted = (at < 0) & (tokens != _END)
        if among is not None:
            wanted &= _found(among, among, tokens, 0)[0] >= 0
        last, following = np.append(kinds - 1, now[:-1]), np.append(now[1:], _JOINED)  # an end precedes every text, and closes it
        after, before = wanted & (following != _JOINED), wanted & (last != _JOINED)
        return np.concatenate([tokens[after] | following[after].astype(_U), tokens[before] | (last[before] + kinds).astype(_U)])

    return find


def _placing(table: np.ndarray) -> Callable:
    kinds = len(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.slice(start, 2048)
                lists = part.column(1)
                packed = lists.flatten().to_numpy()
                row = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                counted = np.bincount(row * _SLOTS + packed % _SLOTS, packed // _SLOTS, len(part) * _SLOTS).reshape(len(part), _SLOTS)
                label = best_classes(table, counted[:, :kinds], counted[:, kinds:2 * kinds])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(label.astype(np.int32))], names=["word", "label"])

    return run


def _placed(texts: DataFrame, table: np.ndarray, find: Callable) -> DataFrame:
    """Classes of the words whose neighbours ``find`` counts, as (word, label)."""
    counts = texts.mapInArrow(_sums(["key"], 1_000_000, find), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    slots = (counts.groupBy(F.col("key").bitwiseAND(-_SLOTS).alias("word"))
             .agg(F.collect_list(F.col("n") * _SLOTS + F.col("key").bitwiseAND(_SLOTS - 1)).alias("slots")))
    return staged(slots.mapInArrow(_placing(table), "word long, label int"), "word-classes")


def learn_classes(training: DataFrame, text: str = "text", clustered: int = CLUSTERED, classes: int = CLASSES,
                  frequent: int = FREQUENT) -> tuple[ClassModel, DataFrame]:
    """Assign all words of ``training`` to classes.

    Returns a model without transitions yet, and all words' counts and classes as (word, c, label).
    """
    texts = training.select(F.col(text).alias("text"))
    counts = staged(texts.mapInArrow(_sums(["word"], 1_000_000, lambda t: _tokens(t)[0]), "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("c")), "word-counts")
    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    top = counts.orderBy(F.desc("c"), "word").limit(max(frequent, WIDER ** 2 * clustered)).toArrow()
    by_rank, c = top["word"].to_numpy().astype(np.int64).view(_U), top["c"].to_numpy()[:frequent]
    words, by_rank = by_rank[:frequent], by_rank[by_rank != _END]
    least, last = (int(c[-1]), int(words.view(np.int64)[-1])) if len(c) else (0, 0)
    held = (F.col("c") > least) | (F.col("c") == least) & (F.col("word") <= last)  # the frequent words
    n = min(clustered, len(by_rank))
    few = np.append(by_rank[:n], _END)
    by_hash = np.argsort(few)
    few, place = few[by_hash], np.where(by_hash == n, n + 1, by_hash)

    def neighbours(t: Texts) -> np.ndarray:
        _, now = _found(few, place, _tokens(t)[0], n)
        before = np.append(n + 1, now[:-1])  # an end precedes every text
        return (before * (n + 2) + now).astype(_U)

    # at most (clustered + 2) squared counts, whatever the corpus
    found = (texts.mapInArrow(_sums(["pair"], 4_000_000, neighbours), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros((n + 2) ** 2, np.int64)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    first = exchange_classes(pairs.reshape(n + 2, n + 2), classes)
    kinds = int(first.max()) + 1
    member = np.eye(kinds)[first]
    table = member.T @ pairs.reshape(n + 2, n + 2) @ member
    known, label, rest = few, first[place], []
    for step in (WIDER, WIDER ** 2, None):
        if len(known) >= size.distinct:
            break
        among = None if step is None else np.sort(by_rank[:step * clustered])
        placed = _placed(texts, table, _beside(known, label, kinds, among))
        if step is None:
            rest = [placed]
        else:
            found = placed.toArrow()
            known = np.append(known, found["word"].to_numpy().astype(np.int64).view(_U))
            order = np.argsort(known)
            known, label = known[order], np.append(label, found["label"].to_numpy())[order]
    assigned = training.sparkSession.createDataFrame(pa.table({"word": known.view(np.int64), "label": label.astype(np.int32)}))
    for placed in rest:
        assigned = assigned.unionByName(placed)
    # words that stand beside no placed one go to the first class
    labels = staged(counts.join(assigned, "word", "left").select("word", "c", F.coalesce("label", F.lit(0)).alias("label")), "class-counts")
    model = labels.where(held).toArrow()
    words = model["word"].to_numpy().astype(np.int64).view(_U)
    order = np.argsort(words)
    return ClassModel(words[order], model["c"].to_numpy()[order], model["label"].to_numpy()[order].astype(np.int64), kinds,
                      int(size.total), int(size.distinct)), labels


def _pairs(kinds: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(kinds * kinds, np.int64)
        for batch in batches:
            now = np.frombuffer(b"".join(x.as_buffer() for x in batch.column(0)), np.uint8).astype(np.int64)
            table += np.bincount(np.append(kinds - 1, now[:-1])[:len(now)] * kinds + now, minlength=kinds * kinds)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(kinds * kinds)), pa.array(table)], names=["pair", "n"])

    return run


def with_transitions(model: ClassModel, labels: DataFrame, sequences: DataFrame) -> ClassModel:
    """Complete a model by the class pairs of its training texts, as `class_sequences` gives them."""
    kinds = model.kinds
    sums = sequences.select("classes").mapInArrow(_pairs(kinds), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(kinds * kinds)
    table[sums["pair"].to_numpy()] = sums["n"].to_numpy()
    table = table.reshape(kinds, kinds)
    different = np.zeros(kinds)
    for r in labels.groupBy("label").count().collect():
        different[r.label] = r["count"]
    different[kinds - 2] += 1  # words never seen
    return replace(model, transition=np.log10((table + ADDED) / (table.sum(1, keepdims=True) + ADDED * kinds)),
                   emission=-np.log10(table.sum(0) + ADDED * np.maximum(different, 1)))


def fit_class_model(training: DataFrame, text: str = "text", clustered: int = CLUSTERED, classes: int = CLASSES,
                    frequent: int = FREQUENT) -> tuple[ClassModel, DataFrame]:
    """Learn the model from all texts of ``training``; also returns all words' counts and classes as (word, c, label)."""
    model, labels = learn_classes(training, text, clustered, classes, frequent)
    texts = training.select(F.lit(0).alias("doc_id"), F.col(text).alias("text"))
    return with_transitions(model, labels, class_sequences(texts, model, labels)), labels


def _held_classes(model: ClassModel) -> Callable:
    """Counts and classes of the words that tasks hold, and the other words in order."""
    log_counts = np.log10(model.counts + ADDED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in sliced(batch, "text"):
                tokens, ranges = _tokens(texts)
                at, now = _found(model.words, model.label, tokens, _JOINED)
                known = at >= 0
                counted = np.where(known, log_counts[at] if len(log_counts) else 0.0, 0.0)
                rare = np.flatnonzero(~known)
                classes = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ranges.astype(np.int32)), pa.py_buffer(now.astype(np.uint8))])
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(i) for i, c in enumerate(rows.schema.names) if c != "text"), pa.array(np.diff(ranges), pa.int64()),
                     pa.array(per_document(known, ranges), pa.int64()), pa.array(per_document(counted, ranges)), classes,
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, ranges), pa.int32()), pa.array(tokens[rare].view(np.int64)))],
                    names=[*(c for c in rows.schema.names if c != "text"), "n_tokens", "n_frequent", "log_counts", "classes", "rare"])

    return run


def _complete(end: int) -> Callable:
    """Put the joined classes in ``more`` into ``classes``; words that the corpus lacks have the class before the end's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, more = (batch.column(batch.schema.get_field_index(c)) for c in ("classes", "more"))
            ranges = np.concatenate(([0], np.cumsum([len(x.as_buffer()) for x in classes]))).astype(np.int64)
            now = np.frombuffer(b"".join(x.as_buffer() for x in classes), np.uint8).copy()
            rare = np.flatnonzero(now == _JOINED)
            now[rare] = end - 1
            packed = more.flatten().to_numpy()
            first = np.repeat(np.searchsorted(rare, ranges[:-1]), np.diff(more.offsets.to_numpy()))
            now[rare[first + packed // _SLOTS]] = packed % _SLOTS
            kept = [c for c in batch.schema.names if c not in ("classes", "more")]
            whole = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ranges.astype(np.int32)), pa.py_buffer(now)])
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept), whole], names=[*kept, "classes"])

    return run


def class_sequences(docs: DataFrame, model: ClassModel, words: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text as the classes of its words and its end, a byte each.

    Columns: ``doc_id``, ``n_tokens``, ``n_known``, ``logs`` (the sum of the
    tokens' log10 counts in the training corpus, smoothed) and ``classes``.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sums = [T.StructField("n_tokens", T.LongType()), T.StructField("n_frequent", T.LongType()), T.StructField("log_counts", T.DoubleType())]
    schema = T.StructType([*rows.schema.fields[:-1], *sums, T.StructField("classes", T.BinaryType()), T.StructField("rare", T.ArrayType(T.LongType()))])
    held = staged(rows.mapInArrow(_held_classes(model), schema), "held-classes")
    found = (held.select("row", F.posexplode("rare").alias("at", "word")).join(words, "word")
             .groupBy("row").agg(F.sum(F.log10(F.col("c") + ADDED) - float(np.log10(ADDED))).alias("log_more"),
                                 F.collect_list(F.col("at").cast("long") * _SLOTS + F.col("label")).alias("more")))
    # a word that the corpus lacks counts as 0
    logs = F.col("log_counts") + (F.col("n_tokens") - F.col("n_frequent")) * float(np.log10(ADDED)) + F.coalesce("log_more", F.lit(0.0))
    whole = (held.join(found, "row", "left").withColumn("more", F.coalesce("more", F.array().cast("array<long>")))
             .select("doc_id", "n_tokens", (F.col("n_frequent") + F.size("more")).alias("n_known"), logs.alias("logs"), "classes", "more"))
    return staged(whole.mapInArrow(_complete(model.kinds - 1), T.StructType(whole.schema.fields[:-1])), "class-sequences")


def _class_scores(model: ClassModel) -> Callable:
    """Replace ``classes`` by their part of the score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = batch.column(batch.schema.get_field_index("classes"))
            ranges = np.concatenate(([0], np.cumsum([len(x.as_buffer()) for x in classes]))).astype(np.int64)
            now = np.frombuffer(b"".join(x.as_buffer() for x in classes), np.uint8).astype(np.int64)
            scores = model.transition[np.append(model.kinds - 1, now[:-1])[:len(now)], now] + model.emission[now]
            kept = [c for c in batch.schema.names if c != "classes"]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(per_document(scores, ranges))],
                                             names=[*kept, "log_classes"])

    return run


def score_sequences(sequences: DataFrame, model: ClassModel) -> DataFrame:
    """Scores of texts that `class_sequences` gives; see `score_texts`."""
    schema = T.StructType([*sequences.schema.fields[:-1], T.StructField("log_classes", T.DoubleType())])
    unit = float(np.log10(model.total + ADDED * (model.distinct + 1)))
    return (sequences.mapInArrow(_class_scores(model), schema)
            .select("doc_id", "n_tokens", "n_known", (F.col("logs") - F.col("n_tokens") * unit).alias("base_score"),
                    (F.col("logs") + F.col("log_classes")).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def score_texts(docs: DataFrame, model: ClassModel, words: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each text, one row per input row.

    ``words`` are all words' counts and classes, as `fit_class_model` returns
    them.  Columns: ``doc_id``, ``n_tokens`` (words and the end), ``n_known``
    (those in the training corpus), ``base_score`` (by word counts alone),
    ``score`` (by classes) and ``perplexity`` (of a token, by classes).  Null
    and empty texts consist of their end.
    """
    return score_sequences(class_sequences(docs, model, words, doc_id, text), model)


def _held_out() -> Column:
    """A tenth of the ids, never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the ``documents`` table by a model of nine tenths of it, one row per document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model, words = learn_classes(docs.where(~_held_out()))
    sequences = class_sequences(docs, model, words)
    model = with_transitions(model, words, sequences.where(~_held_out()))
    return score_sequences(sequences, model).select(
        "doc_id", _held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
