"""Held-out accuracy of the learnt operators, and brute-force counts."""

import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm import class_model, quality_rules, ranking, toxicity
from salesmart.llm.quality_rules import COUNTS, apply_quality_rules
from salesmart.llm.textbatch import word_hash
from tests.conftest import data_root
from tests.llm.corpus import documents, words

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def labels(spark):
    return {r.doc_id: r for r in spark.read.parquet(f"{data_root('sf0.01')}/labels.parquet").collect()}


def test_ranking_tells_held_out_quality(spark, labels):
    rows = [r for r in ranking.quality_scores(spark, data_root("sf0.01")).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id].quality for r in rows) >= 0.95 * len(rows)


def test_ranking_learns_from_every_label(spark, monkeypatch):
    """Documents are dealt to several groups; a word that only two documents of the last ids have still counts."""
    monkeypatch.setattr(ranking, "GROUP", 1500)
    texts = [" ".join(words(30, i)) + (" spam" if i % 4 == 0 else " fine") for i in range(6000)] + ["zyzzyva " * 30] * 12
    docs = documents(spark, texts)
    marks = spark.createDataFrame([(i, int(i % 4 != 0 and i < 6000)) for i in range(len(texts))], "doc_id long, quality int")
    model = ranking.quality_model(docs, marks)
    rows = ranking.score_quality(docs, model).select("doc_id", "score").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 != 0 and r.doc_id < 6000) for r in rows) >= 0.99 * len(rows)
    without = ranking.quality_model(docs, marks.where("doc_id < 6000"))
    assert abs(model.weights - without.weights).max() > 1e-3


def test_labelled_texts_are_shuffled_once(spark):
    """They meet their labels and their group in one exchange, however large both tables are; rows come out as from a join."""
    texts = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (4, None), (5, "e")], "doc_id long, text string")
    known = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 1.0), (4, 1.0)], "doc_id long, label double")
    grouped = ranking.labelled_groups(texts, known, 3)
    assert sorted((r.doc_id, r.text, r.label) for r in grouped.collect()) == [(1, "a", 0.0), (1, "b", 0.0), (2, "c", 1.0)]
    fitted = grouped.groupBy("group").applyInArrow(lambda group: group.select(["text"]), "text string")
    assert fitted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_unlabelled_texts_stay_where_they_are(spark, monkeypatch):
    """Texts that reach the fit are those with a label that may be learnt from."""
    met = []
    join = ranking.labelled_groups
    monkeypatch.setattr(ranking, "labelled_groups", lambda texts, *rest: met.extend(r.doc_id for r in texts.collect()) or join(texts, *rest))
    marks = spark.createDataFrame([(i, i % 2) for i in range(0, 300, 10)], "doc_id long, quality int")
    ranking.quality_model(documents(spark, [" ".join(words(20, i)) for i in range(300)]), marks)
    assert sorted(met) == [i for i in range(0, 300, 10) if zlib.crc32(str(i).encode()) % 3 != 1]


def test_toxicity_is_told_on_rows_kept_out_of_the_fit(spark):
    """Recall and false alarms on a quarter of the labels, and on harmless texts with one insult added for the test."""
    root = data_root("sf0.1")
    docs, marks = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    out = F.xxhash64("doc_id") % 4 == 0
    model = toxicity.toxicity_model(docs, marks.where(~out))
    held = docs.join(marks.where(out), "doc_id").cache()
    found = [(r.toxic, r.expected) for r in toxicity.grade_toxicity(held, model).join(held.select("doc_id", F.col("toxic").alias("expected")), "doc_id").select("toxic", "expected").collect()]
    assert sum(t for t, e in found if e) >= 0.8 * sum(e for _, e in found)
    assert sum(t for t, e in found if not e) <= 0.01 * len(found)
    insulted = held.where("toxic = 0 AND lang = 'en'").withColumn("text", F.concat("text", F.lit(" You idiot.")))
    assert toxicity.grade_toxicity(insulted, model).agg(F.avg(F.col("toxic").cast("int"))).first()[0] >= 0.95


def counts(text):
    w = re.findall(WORD, text or "")
    windows = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_ones_and_models_take_odd_texts(spark):
    texts = [None, "", " \n ", "é#|日本 x\né#|日本 x\n\n\n", "a b c a b c a", " ".join(words(7000, 1, 20)), "a b\n a b\na b", " ".join(words(80, 2))]
    docs = documents(spark, texts)
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality_rules.fit_classifier(*quality_rules.labelled_features(docs, empty, "quality", quality_rules.features))
    rows = apply_quality_rules(docs, model).collect()
    assert {r.doc_id: tuple(r[c] for c in COUNTS) for r in rows} == {i: counts(t) for i, t in enumerate(texts)}
    assert [r.doc_id for r in rows if r.kept] == [7]
    assert {r.score for r in ranking.score_quality(docs, ranking.quality_model(docs, empty)).collect()} == {0.5}
    assert not any(r.toxic for r in toxicity.grade_toxicity(docs, toxicity.toxicity_model(docs, empty)).collect())


def test_classes_predict_better_than_counts(spark):
    """Two kinds of words in turn: their order is learnt, unseen words and empty texts are scored."""
    turns = [" ".join(w.replace("w", "ab"[i % 2]) for i, w in enumerate(words(200, seed, 30))) for seed in range(40)]
    model, counted = class_model.fit_class_model(documents(spark, turns), clustered=60, classes=4)
    scored = documents(spark, [turns[0], None, "never seen"])
    rows = {r.doc_id: r for r in class_model.score_texts(scored, model, counted).collect()}
    assert rows[0].score > rows[0].base_score + 40 and rows[0].n_known == 201
    assert (rows[1].n_tokens, rows[1].n_known) == (1, 1) and (rows[2].n_tokens, rows[2].n_known) == (3, 1)
    small = class_model.fit_class_model(documents(spark, turns), clustered=10, classes=4, frequent=20)  # most counts are joined
    assert {r.doc_id: (r.n_known, round(r.base_score, 6)) for r in class_model.score_texts(scored, *small).collect()} == {
        i: (r.n_known, round(r.base_score, 6)) for i, r in rows.items()}
    assert {r.doc_id: round(r.score, 6) for r in class_model.score_texts(scored, *class_model.fit_class_model(
        documents(spark, turns), clustered=10, classes=4)).collect()} == {r.doc_id: round(r.score, 6) for r in class_model.score_texts(scored, *small).collect()}
    none = documents(spark, turns).limit(0)
    assert class_model.score_texts(none, *class_model.fit_class_model(none)).count() == 0


def test_infrequent_words_are_classed_by_their_neighbours(spark):
    """Rare words of two kinds take turns; only frequent ones are placed one at a time."""
    common, rare = words(400, 1, 8), words(400, 2, 150)
    turns = [" ".join((common if (i + k) % 5 else rare)[(i * 7 + k * 31) % 400].replace("w", "ab"[i % 2]) for i in range(200)) for k in range(30)]
    fitted = class_model.fit_class_model(documents(spark, turns), clustered=8, classes=4, frequent=20)
    kinds = {}
    for r in fitted[1].collect():
        kinds[r.word] = r.label
    hashes = {w: word_hash(w) // 128 * 128 for t in turns for w in t.split()}
    found = {k: {kinds[(h + 2**63) % 2**64 - 2**63] for w, h in hashes.items() if w[0] == k} for k in "ab"}
    assert len(hashes) > 200 and not found["a"] & found["b"]


def test_kept_documents_have_all_their_columns(spark):
    docs = documents(spark, ["some text", None]).withColumnRenamed("row", "score")
    kept = ranking.keep_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert kept.columns == docs.columns and [r.score for r in kept.collect()] == [1, 1]


def test_base_scores_equal_plain_ones(spark):
    """Word counts of the documents learnt from, taken one by one."""
    rows = {r.doc_id: r for r in spark.read.parquet(f"{data_root('sf0.001')}/documents.parquet").collect()}
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*re.findall(WORD, (r.text or "").translate(fold)), None] for i, r in rows.items()}
    held = {i for i in rows if zlib.crc32(str(i).encode()) % 10 == 0}
    known = Counter(t for i, words in tokens.items() if i not in held for t in words)
    total = sum(known.values())
    found = class_model.language_scores(spark, data_root("sf0.001")).collect()
    assert len(found) == len(rows) and {r.doc_id for r in found if r.held_out} == held
    for r in found:
        want = sum(math.log10((known[t] + 0.1) / (total + 0.1 * (len(known) + 1))) for t in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(t in known for t in tokens[r.doc_id]), total)
        assert r.base_score == pytest.approx(want, rel=1e-9)
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)  # classes help with texts not learnt from


def test_quality_classifier_on_rows_kept_out_of_the_fit(spark):
    """Accuracy on a quarter of the labels, and whether its probabilities match how often it is right.

    Without the counting rules it misses about a quarter of the bad texts, mostly repetitive ones; that must not get worse.
    """
    root = data_root("sf0.1")
    docs, marks = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    out = F.xxhash64("doc_id") % 4 == 0
    model = quality_rules.fit_classifier(*quality_rules.labelled_features(docs, marks.where(~out), "quality", quality_rules.features, limit=2000))
    held = docs.join(marks.where(out), "doc_id")
    judged = apply_quality_rules(held, model).join(marks, "doc_id").select("p_good", "quality").collect()
    by_label = {k: [r.p_good for r in judged if r.quality == k] for k in (0, 1)}
    right = {k: sum((p >= 0.5) == k for p in found) for k, found in by_label.items()}
    assert sum(right.values()) >= 0.94 * len(judged)  # calling every text good would reach about 0.85
    assert right[1] >= 0.98 * len(by_label[1]) and right[0] >= 0.65 * len(by_label[0])
    assert abs(sum(r.p_good for r in judged) - len(by_label[1])) <= 0.05 * len(judged)
