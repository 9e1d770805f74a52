"""Hand-worked edge cases for the column helpers and operators."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions.fiscal import fiscal_quarter, fiscal_year, fiscal_quarter_range, in_fiscal_year
from salesmart.functions.money import after_rate, line_total, millions_2dp
from salesmart.functions.text import fold_groups, text_equals
from salesmart.operators import changes, relational as R
from salesmart.operators.dedup import latest_per_key
from salesmart.operators.graph import bfs_distance, connected_components


def test_fiscal_year_and_quarter(spark):
    df = spark.createDataFrame([(dt.date(2020, 8, 31),), (dt.date(2020, 9, 1),), (dt.date(2020, 12, 1),), (None,)], "d date")
    got = [tuple(r) for r in df.select(fiscal_year("d"), fiscal_quarter("d")).collect()]
    assert got == [(2020, "Q4"), (2021, "Q1"), (2021, "Q2"), (None, None)]


def test_fiscal_ranges():
    assert fiscal_quarter_range(2021, "Q1") == (dt.date(2020, 9, 1), dt.date(2020, 12, 1))
    assert fiscal_quarter_range(2021, "Q2") == (dt.date(2020, 12, 1), dt.date(2021, 3, 1))
    assert fiscal_quarter_range(2021, "Q4") == (dt.date(2021, 6, 1), dt.date(2021, 9, 1))
    with pytest.raises(ValueError):
        fiscal_quarter_range(2021, "Q5")


def test_fiscal_filter_is_a_date_range(spark):
    df = spark.createDataFrame([(dt.date(2020, 8, 1),), (dt.date(2020, 9, 1),), (dt.date(2021, 8, 1),), (dt.date(2021, 9, 1),)], "d date")
    assert [r.d for r in df.where(in_fiscal_year("d", 2021)).collect()] == [dt.date(2020, 9, 1), dt.date(2021, 8, 1)]


def test_add_months_clamps(spark):
    r = spark.createDataFrame([(dt.date(2020, 10, 31),)], "d date").select(F.add_months("d", 4)).first()
    assert r[0] == dt.date(2021, 2, 28)


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.345"),), (Decimal("-2.345"),)], "x decimal(10,3)")
    assert [r[0] for r in df.select(F.round("x", 2)).collect()] == [Decimal("2.35"), Decimal("-2.35")]


def test_gross_to_net_example(spark):
    df = spark.createDataFrame([(Decimal("10.0050"), 3, Decimal("0.10"), Decimal("0.20"), Decimal("0.05"))],
                               "p decimal(15,4), q int, pre decimal(5,4), d decimal(5,4), o decimal(5,4)")
    g = df.select(line_total("p", "q").alias("g"), "pre", "d", "o")
    i = g.select("g", after_rate(F.col("g"), F.col("pre")).alias("i"), "d", "o")
    n = i.select("g", "i", after_rate(F.col("i"), F.col("d") + F.col("o")).alias("n")).first()
    assert (n.g, n.i, n.n) == (Decimal("30.02"), Decimal("27.018"), Decimal("20.2635"))


def test_millions_no_double_rounding(spark):
    df = spark.createDataFrame([(Decimal("4999.99"),), (Decimal("5000"),), (Decimal("-5000"),), (Decimal("1004000"),)],
                               "t decimal(38,10)")
    got = [r[0] for r in df.select(millions_2dp(F.col("t"))).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), Decimal("1.00")]


def test_fold_groups_label_is_smallest_spelling(spark):
    df = spark.createDataFrame([("India", 1), ("INDIA", 2), ("Électra", 3), ("Electra", 4), (None, 5)], "m string, v int")
    got = {r.m: r.v for r in fold_groups(df, ["m"], [], {"v": F.sum("v")}).collect()}
    assert got == {"INDIA": 3, "Electra": 7, None: 5}


def test_text_equals_ignores_case_and_accents_not_spaces(spark):
    df = spark.createDataFrame([("Électra",), ("ELECTRA",), (" electra",), (None,)], "c string")
    assert [r.c for r in df.where(text_equals("c", "electra")).collect()] == ["Électra", "ELECTRA"]


def test_latest_per_key_holds_no_table_of_keys(spark):
    """Every key of a large file split would stand in a hash table; a sort can spill and takes a fraction of that."""
    df = spark.range(100).selectExpr("id AS k", "timestamp'2021-01-01' AS ts", "1 AS q")
    plan = latest_per_key(df, ["k"], "ts", "q")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and plan.count("Exchange") == 1


def test_latest_per_key(spark):
    t = dt.datetime(2021, 1, 1)
    df = spark.createDataFrame(
        [(1, 5, t), (1, 5, t), (1, 3, t.replace(day=2)), (2, -4, t), (2, 9, t), (3, -7, t)], "k int, q int, ts timestamp")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "ts", "q").select("k", "q").collect())
    assert got == [(1, 3), (2, 9), (3, -7)]


def test_dense_rank_ties(spark):
    df = spark.createDataFrame([("a", 9), ("a", 9), ("a", 7), ("a", 5)], "g string, v int")
    got = sorted(r.d_rank for r in R.dense_rank_top_n(df, ["g"], "v", 2).collect())
    assert got == [1, 1, 2]


def test_sorted_string_agg(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (1, "a"), (2, None)], "k int, v string")
    got = {r.k: r.s for r in df.groupBy("k").agg(R.sorted_string_agg("v", "/").alias("s")).collect()}
    assert got == {1: "a/a/b", 2: None}


@pytest.mark.parametrize("cohort, any_rows, all_rows", [
    ([1, 3], [2, 4], [4]),
    ([1, None], [2, 4], []),
    ([], [], [2, 4, None]),
])
def test_any_all(spark, cohort, any_rows, all_rows):
    df = spark.createDataFrame([(2,), (4,), (None,)], "x int")
    coh = spark.createDataFrame([(c,) for c in cohort], "y int")
    assert sorted(r.x for r in R.greater_than_any(df, "x", coh, "y").collect()) == any_rows
    assert sorted((r.x for r in R.greater_than_all(df, "x", coh, "y").collect()), key=lambda v: (v is None, v)) == all_rows


def test_count_per_parent_includes_zero(spark):
    parents = spark.createDataFrame([(1,), (2,)], "id bigint")
    child = spark.createDataFrame([(1,), (1,)], "id bigint")
    assert sorted(tuple(r) for r in R.count_per_parent(parents, child, "id").collect()) == [(1, 2), (2, 0)]


def test_in_csv_exact_tokens(spark):
    df = spark.createDataFrame([(7,)], "c bigint")
    assert df.where(R.in_csv("c", "5,7")).count() == 1
    assert df.where(R.in_csv("c", "5, 7")).count() == 0
    assert df.where(R.in_csv("c", "17")).count() == 0


def test_position_is_gap_free(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("r"), F.col("id").alias("k")).repartition(5)
    got = R.position_in_order(df, [F.col("r"), F.col("k")]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 1001))
    assert [(r.r, r.k) for r in got] == sorted((r.r, r.k) for r in got)


def test_changes_null_condition_keeps_row(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "id bigint, s string")
    assert changes.delete_rows(df, F.col("id") == 1).collect()[0].s == "b"
    upd = {r.s: r for r in changes.update_rows(df, F.col("id") == 1, {"s": "z"}).collect()}
    assert set(upd) == {"z", "b"}


def test_insert_generates_ids(spark):
    df = spark.createDataFrame([(5, "a", None), (9, "b", 3)], "id bigint, t string, n int")
    out = changes.insert_rows(df, [{"t": "x"}, {"t": "y", "n": 1}], "id")
    assert sorted((r.id, r.t, r.n) for r in out.collect() if r.id > 9) == [(10, "x", None), (11, "y", 1)]
    empty = spark.createDataFrame([], "id bigint, t string, n int")
    assert [r.id for r in changes.insert_rows(empty, [{"t": "x"}], "id").collect()] == [1]


def test_parse_whole_number():
    assert changes.parse_whole_number("100141") == 100141
    for bad in ["12a", "", "1.5", "1e3"]:
        with pytest.raises(ValueError):
            changes.parse_whole_number(bad)


def test_bfs_and_components(spark):
    # Two films link 1-2-3; film 30 links 4-5; actor 6 has no credit.
    credits = spark.createDataFrame([(10, 1), (10, 2), (20, 2), (20, 3), (20, 3), (30, 4), (30, 5)],
                                    "movie_id bigint, actor_id bigint")
    d = {r.actor_id: r.distance for r in bfs_distance(credits, 1).collect()}
    assert d == {1: 0, 2: 1, 3: 2}
    assert {r.actor_id: r.distance for r in bfs_distance(credits, 6).collect()} == {6: 0}
    actors = spark.createDataFrame([(i,) for i in range(1, 7)], "actor_id bigint")
    g = {r.actor_id: r.group_id for r in connected_components(actors, credits).collect()}
    assert g == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
