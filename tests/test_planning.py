"""Forecast correction, level shifts and influence against their defining equations and brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from salesmart.jobs import catalogue, sales
from salesmart.operators import graph
from salesmart.operators.graph import influence
from salesmart.plans.lifecycles import level_runs, product_level_shifts
from salesmart.plans.planning import balanced_factors, consistent_forecast, stock_plan
from salesmart.sources.tables import Warehouse
from tests.conftest import data_root
from tests.feedfixture import write_tables
from tests.oracle import duck

LATEST = """SELECT * FROM fact_sales_monthly WHERE sold_quantity IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY date, customer_code, product_code ORDER BY loaded_at DESC, sold_quantity DESC) = 1"""


def test_corrected_forecast_has_no_past_bias(spark):
    """With the factors, past forecasts add up to the sales of every customer and product; the outlook has the same factors."""
    root = data_root("sf0.01")
    past = duck(root).sql(f"""SELECT customer_code, product_code, sum(forecast_quantity)::BIGINT, sum(sold_quantity)::BIGINT
        FROM ({LATEST}) JOIN fact_forecast_monthly USING (date, customer_code, product_code)
        WHERE sold_quantity > 0 AND forecast_quantity > 0 GROUP BY ALL""").fetchall()
    cells = spark.createDataFrame(past, "customer_code long, product_code string, value long, target long").repartition(4).checkpoint()
    customer, product = (dict(map(tuple, f.collect())) for f in balanced_factors(cells, "customer_code", "product_code"))
    for at in (0, 1):
        reached, wanted = Counter(), Counter()
        for line in past:
            reached[line[at]] += line[2] * customer[line[0]] * product[line[1]]
            wanted[line[at]] += line[3]
        assert all(abs(reached[k] / wanted[k] - 1) < 1e-6 for k in wanted)
    rows = sales.consistent_forecast(spark, root).collect()
    assert len(rows) == duck(root).sql("SELECT count(*) FROM fact_forecast_monthly WHERE date > (SELECT max(date) FROM fact_sales_monthly)").fetchall()[0][0]
    known = [r for r in rows if r.customer_code in customer and r.product_code in product]
    assert known and all(r.corrected_quantity == pytest.approx(r.forecast_quantity * customer[r.customer_code] * product[r.product_code], rel=1e-6) for r in known)


@pytest.fixture()
def small(spark, scratch):
    """Two groups of customers and products that never meet; customer 9 and product P9 are new."""
    months = [dt.date(2021, m, 1) for m in range(1, 5)]
    pairs = [(1, "P1"), (1, "P2"), (2, "P2"), (3, "P3"), (4, "P3")]
    feed = [(d, p, c, 5 + c * d.month, dt.datetime(2022, 1, 1)) for d in months for c, p in pairs]
    feed.append((dt.date(2021, 5, 1), "P1", 1, None, dt.datetime(2022, 1, 1)))  # no quantity, but a sales row
    after = dt.date(2021, 6, 1)
    forecast = [(d, 2021, p, c, 4 * c) for d in [*months, dt.date(2021, 5, 1)] for c, p in pairs]
    forecast += [(after, 2021, p, c, 10) for c, p in [(1, "P1"), (2, "P1"), (1, "P3"), (9, "P1"), (1, "P9")]]
    build = lambda name, scale: Warehouse(spark, write_tables(spark, f"{scratch}/{name}", feed, {
        "fact_forecast_monthly": [(*row[:4], row[4] * scale) for row in forecast]}))
    return build


def test_only_linked_customers_and_products_are_corrected(small):
    one, two = ({(r.customer_code, r.product_code): r.corrected_quantity for r in consistent_forecast(small(str(k), k)).collect()} for k in (1, 2))
    assert {k for k, v in one.items() if v is None} == {(1, "P3"), (9, "P1"), (1, "P9")}
    assert all(v == pytest.approx(two[k], rel=1e-6) for k, v in one.items() if v)  # doubled forecasts change nothing


def test_groups_are_searched_among_customers_only(spark, monkeypatch):
    """Products link customers, so the search takes a few links per customer and not one for every product bought."""
    searched = []
    search = graph.component_labels
    monkeypatch.setattr(graph, "component_labels", lambda edges: searched.append(edges.distinct().count()) or search(edges))
    w = Warehouse(spark, data_root("sf0.01"))
    consistent_forecast(w)
    assert len(searched) == 1 and searched[0] < 10 * w.fact_sales_monthly.select("customer_code").distinct().count()


def test_months_without_sales_count_as_errors(small):
    plan = {r.product_code: r for r in stock_plan(small("s", 1), z=2).collect()}
    errors = [5 + m - 4 for m in range(1, 5)] + [-4]
    assert plan["P1"].forecast_quantity == 30
    assert plan["P1"].safety_stock == pytest.approx(2 * (sum(e * e for e in errors) / 5) ** 0.5)
    assert plan["P9"].safety_stock is None and plan["P9"].stock_target is None


def cheapest(levels):
    """All cuts of a series, tried one by one."""
    n = len(levels)
    penalty = 3 * (np.mean(np.diff(levels) ** 2) / 2 if n > 1 else 0) * np.log(n)
    cuts = [(0, *c, n) for k in range(n) for c in combinations(range(1, n), k)]
    cost = lambda cut: sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() + penalty for a, b in zip(cut, cut[1:]))
    least = min(map(cost, cuts))
    return list(min((c for c in cuts if cost(c) <= least + 1e-12), key=len))[:-1]


def test_level_runs_equal_the_cheapest_cut():
    r = np.random.default_rng(1)
    for n in (1, 2, 3, 7, 10):
        for jump in (0, 3, 20):
            levels = r.normal(size=n) + np.where(np.arange(n) >= n // 2, jump, 0)
            assert level_runs(levels) == cheapest(levels)
    assert level_runs(np.zeros(9)) == level_runs(np.full(9, 0.1)) == [0]
    assert level_runs(np.array([0.0] * 20 + [1.0] * 20)) == [0, 20]


def test_runs_cover_every_product_month(spark):
    root = data_root("sf0.01")
    rows = product_level_shifts(Warehouse(spark, root)).collect()
    want = duck(root).sql(f"""SELECT product_code, min(date_trunc('month', date)), sum(sold_quantity)
        FROM ({LATEST}) JOIN dim_product USING (product_code) GROUP BY 1""").fetchall()
    by_product = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start_date):
        by_product[r.product_code].append(r)
    assert {(p, x[0].start_date, sum(r.sold_quantity for r in x)) for p, x in by_product.items()} == {(p, d if type(d) is dt.date else d.date(), int(n)) for p, d, n in want}
    last = max(r.end_date for r in rows)
    for x in by_product.values():
        assert x[-1].end_date == last
        assert all((b.start_date - a.end_date).days in range(28, 32) for a, b in zip(x, x[1:]))


def test_influence_solves_its_equations(spark):
    """One film has a large cast, some actors work alone, credits are repeated."""
    r = random.Random(3)
    credits = [(m, r.randrange(60)) for m in range(50) for _ in range(4)] + [(99, a) for a in range(40)] + [(200, 500), (201, None), (None, 3)]
    found = {x.actor_id: x.score for x in influence(spark.createDataFrame(credits + credits[:30], "movie_id long, actor_id long")).collect()}
    casts = defaultdict(set)
    for m, a in credits:
        if m is not None and a is not None:
            casts[m].add(a)
    weights = Counter(pair for cast in casts.values() for a in cast for pair in ((a, b) for b in cast if b != a))
    actors = sorted({a for a, _ in weights})
    table = np.array([[weights[a, b] for b in actors] for a in actors], float)
    want = np.linalg.solve(np.eye(len(actors)) - 0.85 * (table / table.sum(1, keepdims=True)).T, np.full(len(actors), 0.15 / len(actors)))
    assert sorted(found) == actors and np.allclose([found[a] for a in actors], want, rtol=1e-5)


def test_influence_sums_to_one(spark):
    rows = catalogue.actor_influence(spark, data_root("sf0.01")).collect()
    assert abs(sum(r.score for r in rows) - 1) < 1e-5 and min(r.score for r in rows) > 0
    assert influence(spark.createDataFrame([], "movie_id long, actor_id long")).count() == 0
