"""Pairs of products and films, with groups so large that their pairs aren't formed."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from salesmart.plans.affinity import product_offers, products_bought_together, similar_movies_by_cast
from salesmart.plans.sql import reference_sql
from salesmart.sources.tables import Warehouse
from tests.conftest import data_root
from tests.feedfixture import write_tables
from tests.oracle import compare, duck


@pytest.mark.parametrize("star_films", [0, 3, 12])
def test_stars_change_no_recommendation(spark, star_films):
    root = data_root("sf0.001")
    found = similar_movies_by_cast(Warehouse(spark, root), star_films=star_films)
    ok, message = compare(found, duck(root), reference_sql()["similar_movies_by_cast"])
    assert ok, message


def test_pairs_need_the_largest_baskets_counted(spark, scratch):
    """The wholesaler (customer 1) buys everything each month; the others buy two or three products."""
    months = [dt.date(2021, m, 1) for m in range(1, 11)]
    baskets = {(1, d): {f"P{i:02}" for i in range(40)} for d in months[:2]}
    baskets |= {(c, d): {f"P{(c + k * d.month) % 9:02}" for k in range(3)} for c in range(2, 12) for d in months}
    feed = [(d, p, c, 5, dt.datetime(2022, 1, 1)) for (c, d), products in baskets.items() for p in products]
    feed.append((months[0], "P99", 2, -1, dt.datetime(2022, 1, 1)))  # a return isn't bought

    counts = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    want = {pair: n for pair, n in counts.items() if n * 20 >= len(baskets)}
    rows = products_bought_together(Warehouse(spark, write_tables(spark, f"{scratch}/t", feed)), min_support=0.05).collect()
    assert {(r.product_a, r.product_b): r.basket_count for r in rows} == want


def test_no_baskets(spark, scratch):
    w = Warehouse(spark, write_tables(spark, f"{scratch}/t", []))
    assert products_bought_together(w).count() == 0


def test_offers_are_new_and_taken_up_like_the_most_popular_ones(spark):
    """Hits in the year after the one learnt from, against offering what most customers bought."""
    root = data_root("sf0.1")
    bought = duck(root).sql("""SELECT DISTINCT customer_code, product_code, year(date + INTERVAL 4 MONTH) FROM (
            SELECT * FROM fact_sales_monthly WHERE sold_quantity IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY date, customer_code, product_code ORDER BY loaded_at DESC, sold_quantity DESC) = 1)
        JOIN dim_customer USING (customer_code) JOIN dim_product USING (product_code) WHERE sold_quantity > 0""").fetchall()
    year = max(y for *_, y in bought)
    had, later = ({(c, p) for c, p, y in bought if (y < year) == early} for early in (True, False))
    customers, buyers = {c for c, _ in had}, Counter(p for _, p in had)
    rows = product_offers(Warehouse(spark, root)).collect()
    offers = {(r.customer_code, r.product_code) for r in rows}
    assert not offers & had and {r.product_code for r in rows} <= set(buyers)
    open_to = Counter({c: len(buyers) for c in customers}) - Counter(c for c, _ in had)
    assert sorted((r.customer_code, r.position) for r in rows) == sorted((c, i + 1) for c in customers for i in range(min(5, open_to[c])))
    order = sorted(buyers, key=lambda p: (-buyers[p], p))
    popular = {(c, p) for c in customers for p in [p for p in order if (c, p) not in had][:5]}
    assert len(offers & later) >= 0.95 * len(popular & later)
