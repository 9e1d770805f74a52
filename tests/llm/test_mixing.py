import pytest

from salesmart.llm.mixing import mix_sources
from tests.llm.corpus import documents


def sizes(df):
    return {r.source: r.n for r in df.groupBy("source").agg({"text": "count"}).withColumnRenamed("count(text)", "n").collect()}


def test_sources_reach_their_weights(spark):
    """One source holds most rows; texts are equally long, so rows measure the mixture."""
    docs = documents(spark, ["word"] * 12000, ["a"] * 9000 + ["b"] * 2000 + [None] * 1000)
    assert all(n == pytest.approx(4000, rel=0.1) for n in sizes(mix_sources(docs)).values())
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("c", 5.0)], "source string, weight double")
    got = sizes(mix_sources(docs, weights, epochs=2.0))
    assert got == {"a": pytest.approx(18000, rel=0.05), "b": pytest.approx(6000, rel=0.05)}


def test_counts_are_poisson_and_repeatable(spark):
    docs = documents(spark, ["word"] * 10000, ["a"] * 10000)
    first = mix_sources(docs, epochs=1.5, copy="row")
    counts = [r["count"] for r in first.groupBy("doc_id").count().collect()]
    assert len(counts) / 10000 == pytest.approx(1 - 2.718281828 ** -1.5, abs=0.02)
    assert sum(n * n for n in counts) / 10000 == pytest.approx(1.5 + 1.5 ** 2, rel=0.06)
    again = mix_sources(docs.repartition(7), epochs=1.5, copy="row")
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_missing_texts_and_empty_tables(spark):
    docs = documents(spark, [None, "", None], ["a", "b", None])
    assert mix_sources(docs).count() == 0 and mix_sources(docs.limit(0)).columns == docs.columns
