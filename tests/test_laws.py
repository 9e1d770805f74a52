"""Queries without exact SQL: laws, approximation bounds, brute force and held-out accuracy (sf0.01)."""

import math
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import catalogue, sales
from tests.conftest import data_root
from tests.oracle import duck, normalized

@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_pre_invoice_capped_is_a_sub_multiset(spark, root):
    full = normalized(sales.pre_invoice_via_date_dimension(spark, root).collect())
    capped = normalized(sales.pre_invoice_capped(spark, root, cap=1000).collect())
    assert len(capped) == min(1000, len(full))
    pool = defaultdict(int)
    for r in full:
        pool[r] += 1
    for r in capped:
        pool[r] -= 1
        assert pool[r] >= 0
    assert normalized(sales.pre_invoice_capped(spark, root).collect()) == full


def test_active_customers_within_five_percent(spark, root, con):
    got = {(r.market, r.fiscal_year): r.active_customers for r in sales.market_active_customers_approx(spark, root).collect()}
    exact = con.sql("""
        WITH c AS (SELECT * , CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fy FROM fact_sales_monthly
                   WHERE sold_quantity IS NOT NULL)
        SELECT min(d.market) AS m, fy, count(DISTINCT c.customer_code) AS n
        FROM c JOIN dim_customer d USING (customer_code) GROUP BY lower(strip_accents(d.market)), fy
    """).fetchall()
    assert len(got) == len(exact)
    for m, fy, n in exact:
        assert abs(got[(m, fy)] - n) <= 0.05 * n


def test_percentiles_within_rank_tolerance(spark, root):
    from salesmart.plans.revenue import net_sales_lines
    from salesmart.sources.tables import Warehouse
    lines = net_sales_lines(Warehouse(spark, root), None, customer=["market"])
    per = lines.groupBy(F.upper("market").alias("m"), "fiscal_year", "customer_code").agg(F.sum("net_sales").alias("t"))
    totals = defaultdict(list)
    for r in per.collect():
        totals[(r.m, r.fiscal_year)].append(float(r.t))
    got = sales.customer_net_sales_percentiles(spark, root).collect()
    assert len(got) == len(totals)
    for r in got:
        vals = sorted(totals[(r.market.upper(), r.fiscal_year)])
        n = len(vals)
        assert r.n == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) <= 1e-6 * max(1.0, abs(x))]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_costar_distance_matches_brute_force(spark, root, con):
    credits = con.sql("SELECT DISTINCT movie_id, actor_id FROM movie_actor").fetchall()
    by_movie, by_actor = defaultdict(set), defaultdict(set)
    for m, a in credits:
        by_movie[m].add(a)
        by_actor[a].add(m)
    credit_rows = con.sql("SELECT actor_id, count(*) FROM movie_actor GROUP BY actor_id").fetchall()
    start = max(credit_rows, key=lambda r: (r[1], -r[0]))[0]
    dist, todo = {start: 0}, deque([start])
    while todo:
        a = todo.popleft()
        for m in by_actor[a]:
            for b in by_movie[m]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    todo.append(b)
    got = {r.actor_id: r.distance for r in catalogue.actor_costar_distance(spark, root, start=start).collect()}
    assert got == dist


def test_catalogue_laws(spark, root):
    n = catalogue.movies_per_studio(spark, root).agg(F.sum("no_of_movies")).first()[0]
    assert n == catalogue.movies_with_rating(spark, root).count() + catalogue.movies_without_rating(spark, root).count()
    credited = {tuple(r) for r in catalogue.actor_credit_counts(spark, root).where("cnt > 0").collect()}
    assert credited == {tuple(r) for r in catalogue.actor_credits(spark, root).collect()}
    assert sorted(map(tuple, sales.customer_lookup(spark, root, "ORBIT MEGASTORE").collect())) == \
        sorted(map(tuple, sales.customer_lookup(spark, root, "orbit megastore").collect()))
    a = {tuple(r) for r in sales.product_year_gross(spark, root).select("product_code", "fiscal_year", "total_qty").collect()}
    b = {tuple(r) for r in sales.product_gross_ranking(spark, root).select("product_code", "fiscal_year", "total_qty").collect()}
    assert a == b
    pct = sales.customer_net_sales_share(spark, root).agg(F.sum("pct")).first()[0]
    assert abs(pct - 100) < 1e-6


def test_report_order(spark, root):
    ranks = [r.net_sales_mill for r in sales.top_markets_net_sales(spark, root).collect()]
    assert ranks == sorted(ranks, reverse=True) and len(ranks) == 5
    ages = [r.age for r in catalogue.actor_ages(spark, root).collect() if r.age is not None]
    assert ages == sorted(ages, reverse=True)
