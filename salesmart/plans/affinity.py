"""What goes together: products in one basket, films with one cast.

Both questions are about pairs within groups, and the largest groups (a
wholesaler's monthly basket, a star's filmography) would yield most of the
pairs.  Neither is expanded: each has an exact way around it.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.relational import position_in_order
from salesmart.plans.revenue import sales_lines
from salesmart.sources.tables import Warehouse


def products_bought_together(w: Warehouse, min_support: float = 0.002) -> DataFrame:
    """Product pairs that share at least ``min_support`` of all baskets, with support, confidence and lift.

    A basket is what one customer bought in one month.  The few largest
    baskets, fewer than the support asks for, can't make a pair frequent
    alone.  Pairs are therefore formed in the other baskets only, and those
    still in reach are then looked up in the largest.
    """
    basket = ["customer_code", "date"]
    items = sales_lines(w).where("sold_quantity > 0").select(*basket, "product_code").checkpoint()
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("size"))
    share = Decimal(str(min_support))
    stats = sizes.agg(F.count(F.lit(1)).alias("baskets"),
                      F.percentile_approx("size", float(1 - share / 2), int(10 / share) + 1).alias("usual")).first()
    needed = max(1, int((share * stats.baskets).to_integral_value(ROUND_CEILING)))
    usual = stats.usual or 0
    large_baskets = sizes.where(F.col("size") > usual).count()

    sold = items.groupBy("product_code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed)
    sized = items.join(sold.select("product_code"), "product_code", "left_semi").join(sizes, basket)
    small, large = (sized.where(c).select(*basket, "product_code") for c in (F.col("size") <= usual, F.col("size") > usual))

    def first(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("product_code", "product_a")

    def second(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("product_code", "product_b")

    pair = ["product_a", "product_b"]
    likely = (first(small).join(second(small), basket).where("product_a < product_b")
              .groupBy(*pair).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed - large_baskets).checkpoint())
    more = (likely.select(*pair).join(first(large), "product_a").join(second(large), [*basket, "product_b"])
            .groupBy(*pair).agg(F.count(F.lit(1)).alias("more")))
    together = (likely.join(more, pair, "left").withColumn("basket_count", F.col("n") + F.coalesce("more", F.lit(0)))
                .where(F.col("basket_count") >= needed).select(*pair, "basket_count"))

    both, total = F.col("basket_count").cast("double"), F.lit(float(stats.baskets))
    return (together.join(first(sold).withColumnRenamed("n", "n_a"), "product_a")
            .join(second(sold).withColumnRenamed("n", "n_b"), "product_b")
            .select(*pair, "basket_count", (both / total).alias("support"), (both / F.col("n_a")).alias("confidence_a_b"),
                    (both / F.col("n_b")).alias("confidence_b_a"), (both / F.col("n_a") / (F.col("n_b") / total)).alias("lift")))


def product_offers(w: Warehouse, n: int = 5, older: float = 0.3) -> DataFrame:
    """The ``n`` products to offer each customer next, learnt from all fiscal years before the latest.

    Offers are what most other customers took up and still buy, less what the
    customer had already.  A buyer counts in full if it bought the product in
    the last year learnt from, and as ``older`` if only before.

    All products are ranked once.  A customer with k purchases finds its
    offers among the first k + n ranks, so what is looked up grows with the
    purchases, not with customers times products.
    """
    bought = (sales_lines(w).where("sold_quantity > 0").join(w.dim_customer.select("customer_code"), "customer_code", "left_semi")
              .join(w.dim_product.select("product_code"), "product_code", "left_semi")
              .groupBy("customer_code", "product_code", "fiscal_year").agg(F.count("*").alias("sales")).checkpoint())
    year = bought.agg(F.max("fiscal_year")).scalar()
    had = bought.where(F.col("fiscal_year") < year).groupBy("customer_code", "product_code").agg(F.max("fiscal_year").alias("latest")).checkpoint()
    buyers = had.groupBy("product_code").agg(F.sum(F.when(F.col("latest") == year - 1, 1.0).otherwise(older)).alias("buyers"))
    ranked = position_in_order(buyers, [F.desc("buyers"), F.asc("product_code")], "rank").select("product_code", "rank").checkpoint()
    reach = had.groupBy("customer_code").agg((F.count("*") + n).alias("reach"))
    near = reach.select("customer_code", F.explode(F.sequence(F.lit(1).cast("long"), "reach")).alias("rank")).join(ranked, "rank")
    new = near.join(had, ["customer_code", "product_code"], "left_anti")
    best_first = Window.partitionBy("customer_code").orderBy("rank")
    return (new.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= n)
            .select("customer_code", "position", "product_code"))


def similar_movies_by_cast(w: Warehouse, n: int = 5, star_films: int = 200) -> DataFrame:
    """For each film, the ``n`` films whose casts overlap most with its own (shared actors over all actors).

    Films are paired through actors with up to ``star_films`` films.  How much
    a film shares through the others, the stars, depends only on its stars and
    its cast's size.  Films alike in both form a class, and only the first
    n + 1 films of a class can be among anyone's best through stars alone.
    """
    credits = w.movie_actor.select("movie_id", "actor_id").distinct().checkpoint()
    stars = credits.groupBy("actor_id").agg(F.count(F.lit(1)).alias("films")).where(F.col("films") > star_films)
    marked = credits.join(stars, "actor_id", "left")
    films = marked.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("cast_size"),
        F.array_sort(F.collect_list(F.when(F.col("films").isNotNull(), F.col("actor_id")))).alias("stars")).checkpoint()

    def other(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({"movie_id": "similar_movie_id", "cast_size": "other_size", "stars": "other_stars"})

    usual = marked.where("films IS NULL").select("movie_id", "actor_id")
    shared_stars = F.size(F.array_intersect("stars", "other_stars"))
    through_cast = (usual.join(other(usual), "actor_id").where("movie_id <> similar_movie_id")
                    .groupBy("movie_id", "similar_movie_id").agg(F.count(F.lit(1)).alias("usual"))
                    .join(films, "movie_id").join(other(films), "similar_movie_id")
                    .select("movie_id", "similar_movie_id", "cast_size", "other_size", (F.col("usual") + shared_stars).alias("shared")))

    def best(df: DataFrame, group: list[str], keep: int) -> DataFrame:
        """The first ``keep`` films of each group by similarity, then by id."""
        similarity = F.col("shared") / (F.col("cast_size") + F.col("other_size") - F.col("shared"))
        order = Window.partitionBy(*group).orderBy(F.desc("similarity"), "similar_movie_id")
        return (df.withColumn("similarity", similarity).withColumn("position", F.row_number().over(order))
                .where(F.col("position") <= keep))

    alike = ["stars", "cast_size"]
    starred = films.where(F.size("stars") > 0)
    leading = (starred.withColumn("place", F.row_number().over(Window.partitionBy(*alike).orderBy("movie_id")))
               .where(F.col("place") <= n + 1).drop("place"))
    classes = starred.select(*alike).distinct()
    met = (classes.withColumn("star", F.explode("stars"))
           .join(other(leading).withColumn("star", F.explode("other_stars")), "star")
           .groupBy(*alike, "similar_movie_id", "other_size").agg(F.count(F.lit(1)).alias("shared")))
    through_stars = (starred.join(best(met, alike, n + 1).drop("similarity", "position"), alike)
                     .where("movie_id <> similar_movie_id").select(*through_cast.columns))

    # A pair found both ways counts its whole overlap only in the first.
    pairs = (through_cast.unionByName(through_stars).groupBy("movie_id", "similar_movie_id", "cast_size", "other_size")
             .agg(F.max("shared").alias("shared")))
    return best(pairs, ["movie_id"], n).select(
        "movie_id", F.col("position").cast("int"), "similar_movie_id", F.col("shared").cast("int").alias("shared_actors"), "similarity")
