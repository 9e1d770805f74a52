"""Film catalogue analyses.

Text groupings (titles, studios, industries, names) compare ignoring case
and accents and are labelled with the smallest stored spelling.  One-row
aggregates (average, minimum, maximum) are scalar subqueries, evaluated once
and used as constants.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import fold_groups, folded, text_equals
from salesmart.operators.relational import (
    count_per_parent,
    greater_than_all,
    greater_than_any,
    position_in_order,
    rows_at_extremes,
    rows_at_max,
    rows_vs_aggregate,
    top_k,
)


def _avg_2dp(c: str) -> Column:
    """Exact mean rounded to 2 places, halves away from zero, as double."""
    return _round_mean(F.sum(F.col(c)), F.count(F.col(c)))


def _round_mean(total: Column, n: Column) -> Column:
    # decimal(20,1) / decimal(12,0) keeps 14 decimal places, so rounding to 2
    # afterwards is exact for any realistic count.
    exact = F.try_divide(total.cast("decimal(20,1)"), n.cast("decimal(12,0)"))
    return F.round(exact, 2).cast("double")


# ------------------------------------------------------------ counts and summaries
def count_by_folded(movies: DataFrame, key: str, name: str) -> DataFrame:
    """Films per value of ``key`` ignoring case and accents; NULL is its own group."""
    by_spelling = movies.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return fold_groups(by_spelling, [key], [], {name: F.sum(name).cast("bigint")})


def movies_per_language(movies: DataFrame, languages: DataFrame) -> DataFrame:
    named = movies.select("language_id").join(languages, "language_id", "left")
    return count_by_folded(named, "name", "movie_count")


def movies_per_industry(movies: DataFrame) -> DataFrame:
    return count_by_folded(movies, "industry", "movie_count")


def movies_per_studio(movies: DataFrame) -> DataFrame:
    return count_by_folded(movies, "studio", "no_of_movies").orderBy(F.col("no_of_movies").desc())


def rating_summary(movies: DataFrame, key: str) -> DataFrame:
    """Per folded ``key``: number of films (rated or not) and rounded average rating."""
    by_spelling = movies.groupBy(key).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("imdb_rating").alias("s"), F.count("imdb_rating").alias("n")
    )
    g = fold_groups(by_spelling, [key], [], {"cnt": F.sum("cnt"), "s": F.sum("s"), "n": F.sum("n")})
    avg = _round_mean(F.col("s"), F.col("n"))
    return g.select(key, F.col("cnt").cast("bigint").alias("cnt"), avg.alias("avg_rating")).orderBy(
        F.col("avg_rating").desc()
    )


def industry_rating_summary(movies: DataFrame) -> DataFrame:
    return rating_summary(movies, "industry")


def studio_rating_summary(movies: DataFrame) -> DataFrame:
    return rating_summary(movies.where(F.col("studio") != ""), "studio")


def movies_per_release_year(movies: DataFrame) -> DataFrame:
    return movies.groupBy("release_year").agg(F.count(F.lit(1)).alias("cnt")).orderBy(F.col("release_year").desc())


def busy_release_years(movies: DataFrame, threshold: int = 2) -> DataFrame:
    g = movies.groupBy("release_year").agg(F.count(F.lit(1)).alias("cnt"))
    return g.where(F.col("cnt") > threshold).orderBy(F.col("cnt").desc())


def rating_stats(movies: DataFrame) -> DataFrame:
    return movies.agg(
        _avg_2dp("imdb_rating").alias("avg_rating"),
        F.max("imdb_rating").alias("max_rating"),
        F.min("imdb_rating").alias("min_rating"),
    )


# ------------------------------------------------------------ cast lists
def _sorted_list_by_folded(credits: DataFrame, key: str, value: str, sep: str, key_out: str,
                           value_out: str, count_out: str | None = None) -> DataFrame:
    """Per ``key`` folded for case and accents: the sorted ``value`` list joined by ``sep``.

    Two stages keep the large step on the hash path: the credits are grouped
    by the stored spelling into sorted arrays (map-side partial collection),
    and only those per-spelling rows are folded, concatenated and re-sorted.
    NULL values are skipped; a group of only NULLs gives NULL.
    """
    aggs = [F.collect_list(value).alias("__vals")]
    if count_out:
        aggs.append(F.count(value).alias("__n"))
    by_spelling = credits.groupBy(key).agg(*aggs)
    folded_aggs = [F.min(key).alias(key_out), F.flatten(F.collect_list("__vals")).alias("__all")]
    if count_out:
        folded_aggs.append(F.sum("__n").cast("bigint").alias(count_out))
    g = by_spelling.groupBy(folded(key).alias("__k")).agg(*folded_aggs)
    joined = F.when(F.size("__all") > 0, F.array_join(F.array_sort("__all"), sep))
    cols = [key_out, joined.alias(value_out)] + ([count_out] if count_out else [])
    return g.select(*cols)


def movie_cast_list(movies: DataFrame, movie_actor: DataFrame, actors: DataFrame, sep: str = " | ") -> DataFrame:
    """Per title (folded), the sorted names of all its credited actors."""
    credits = movie_actor.join(movies.select("movie_id", "title"), "movie_id").join(
        actors.select("actor_id", "name"), "actor_id"
    )
    return _sorted_list_by_folded(credits, "title", "name", sep, "title", "actors_name")


def actor_filmography(actors: DataFrame, movie_actor: DataFrame, movies: DataFrame, sep: str = " | ") -> DataFrame:
    credits = movie_actor.join(actors.select("actor_id", "name"), "actor_id").join(
        movies.select("movie_id", "title"), "movie_id"
    )
    out = _sorted_list_by_folded(credits, "name", "title", sep, "name", "movies_name", "movies_count")
    return out.orderBy(F.col("movies_count").desc(), "name")


# ------------------------------------------------------------ filters
def top_rated_titles(movies: DataFrame, min_rating: float | Decimal = 9) -> DataFrame:
    hits = movies.where(F.col("imdb_rating") >= F.lit(Decimal(str(min_rating)))).select("title").distinct()
    return hits.groupBy(folded("title").alias("__k")).agg(F.min("title").alias("title")).select("title")


def movies_rating_between(movies: DataFrame, lo, hi) -> DataFrame:
    return movies.where(F.col("imdb_rating").between(F.lit(Decimal(str(lo))), F.lit(Decimal(str(hi)))))


def movies_released_in(movies: DataFrame, years: list[int]) -> DataFrame:
    return movies.where(F.col("release_year").isin(sorted(set(years))))


def movies_without_rating(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("imdb_rating").isNull())


def movies_with_rating(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("imdb_rating").isNotNull())


def movies_by_rating(movies: DataFrame) -> DataFrame:
    """The catalogue ordered by rating (NULL first), ties by id, with a gap-free position."""
    return position_in_order(movies, [F.col("imdb_rating").asc_nulls_first(), F.col("movie_id").asc()])


def top_rated_movies(movies: DataFrame, n: int = 5, skip: int = 0) -> DataFrame:
    return top_k(movies, [F.col("imdb_rating").desc_nulls_last(), F.col("movie_id").asc()], n, skip)


def movies_at_max_rating(movies: DataFrame) -> DataFrame:
    return rows_at_max(movies, "imdb_rating")


def movies_at_rating_extremes(movies: DataFrame) -> DataFrame:
    return rows_at_extremes(movies, "imdb_rating")


def movies_first_last_year(movies: DataFrame) -> DataFrame:
    return rows_at_extremes(movies, "release_year").select("movie_id", "title", "release_year").orderBy(
        F.col("release_year").desc(), "movie_id"
    )


def movies_above_average_rating(movies: DataFrame) -> DataFrame:
    """Films rated strictly above the exact mean of all ratings."""
    return movies.where(_above_exact_mean(movies))


def _above_exact_mean(movies: DataFrame) -> Column:
    # rating > sum/count  <=>  rating * count > sum  (count > 0): exact, no division.
    stats = movies.agg(F.sum("imdb_rating").alias("s"), F.count("imdb_rating").alias("n"))
    s = stats.select("s").scalar()
    n = stats.select("n").scalar()
    return F.coalesce(F.col("imdb_rating") * n > s, F.lit(False))


def _below_exact_mean(movies: DataFrame) -> Column:
    stats = movies.agg(F.sum("imdb_rating").alias("s"), F.count("imdb_rating").alias("n"))
    s = stats.select("s").scalar()
    n = stats.select("n").scalar()
    return F.coalesce(F.col("imdb_rating") * n < s, F.lit(False))


def studio_cohort(movies: DataFrame, studio: str) -> DataFrame:
    return movies.where(text_equals("studio", studio)).select("imdb_rating")


def movies_above_any_in_studio(movies: DataFrame, studio: str) -> DataFrame:
    return greater_than_any(movies, "imdb_rating", studio_cohort(movies, studio), "imdb_rating")


def movies_above_all_in_studio(movies: DataFrame, studio: str) -> DataFrame:
    return greater_than_all(movies, "imdb_rating", studio_cohort(movies, studio), "imdb_rating")


# ------------------------------------------------------------ joins
def movie_languages(movies: DataFrame, languages: DataFrame) -> DataFrame:
    return movies.select("movie_id", "title", "language_id").join(languages, "language_id", "left").select(
        "movie_id", "title", "name"
    )


def movies_in_language(movies: DataFrame, languages: DataFrame, language: str) -> DataFrame:
    lang = languages.where(text_equals("name", language))
    return movies.select("movie_id", "title", "language_id").join(lang, "language_id").select("movie_id", "title", "name")


def actor_credits(movie_actor: DataFrame, actors: DataFrame) -> DataFrame:
    counts = movie_actor.groupBy("actor_id").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.join(actors.select("actor_id", "name"), "actor_id").select("actor_id", "name", "cnt").orderBy(
        F.col("cnt").desc(), "actor_id"
    )


def actor_credit_counts(actors: DataFrame, movie_actor: DataFrame) -> DataFrame:
    return count_per_parent(actors.select("actor_id", "name"), movie_actor, "actor_id").orderBy(
        F.col("cnt").desc(), "actor_id")


def actor_credit_count(movie_actor: DataFrame, actor_id: int) -> DataFrame:
    """Exactly one row: credits of one actor (0 when none)."""
    return movie_actor.where(F.col("actor_id") == F.lit(actor_id).cast("bigint")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


# ------------------------------------------------------------ money
def _unit_factor(unit: Column) -> tuple[Column, Column]:
    """(is thousands, is billions) for a unit compared ignoring case and accents."""
    f = F.collate(unit, "UNICODE_CI_AI")
    thousands = f.isin(F.lit("thousand"), F.lit("thousands"))
    billions = f.isin(F.lit("billion"), F.lit("billions"))
    return F.coalesce(thousands, F.lit(False)), F.coalesce(billions, F.lit(False))


def in_millions(amount: Column, unit: Column) -> Column:
    """An amount stated in ``unit`` expressed in millions; unknown units pass through."""
    thousands, billions = _unit_factor(unit)
    return (
        F.when(thousands, amount / F.lit(Decimal("1000")))
        .when(billions, amount * F.lit(Decimal("1000")))
        .otherwise(amount)
    )


def normalize_revenue(financials: DataFrame) -> DataFrame:
    return financials.withColumn(
        "revenue_millions", in_millions(F.col("revenue"), F.col("unit")).cast("decimal(20,5)")
    )


def movie_profit(movies: DataFrame, financials: DataFrame) -> DataFrame:
    j = movies.select("movie_id", "title").join(financials, "movie_id")
    profit = F.round(in_millions(F.col("revenue") - F.col("budget"), F.col("unit")), 2).cast("decimal(20,2)")
    return j.select("movie_id", "title", "budget", "revenue", "currency", "unit", profit.alias("profit"))


def high_return_low_rated(movies: DataFrame, financials: DataFrame, min_pct=500) -> DataFrame:
    """Films rated below the catalogue average whose profit is at least ``min_pct`` % of budget."""
    low = movies.where(_below_exact_mean(movies)).select("movie_id", "title", "imdb_rating")
    # (revenue - budget) * 100 / budget >= min_pct, decided exactly on decimals
    # by multiplying out (the inequality flips for a negative budget).
    gain = (F.col("revenue") - F.col("budget")) * 100
    bar = F.col("budget") * F.lit(Decimal(str(min_pct)))
    hit = F.when(F.col("budget") > 0, gain >= bar).when(F.col("budget") < 0, gain <= bar)
    f = financials.where(F.coalesce(hit, F.lit(False)))
    pct = ((F.col("revenue") - F.col("budget")).cast("double") * 100 / F.col("budget").cast("double"))
    return f.select("movie_id", pct.alias("pct_profit")).join(low, "movie_id").select(
        "movie_id", "pct_profit", "title", "imdb_rating"
    )


# ------------------------------------------------------------ ages
def with_age(actors: DataFrame, as_of: date) -> DataFrame:
    return actors.withColumn("age", (F.lit(as_of.year) - F.col("birth_year")).cast("int"))


def actor_ages(actors: DataFrame, as_of: date) -> DataFrame:
    return with_age(actors, as_of).orderBy(F.col("age").desc(), "actor_id")


def actor_age_band(actors: DataFrame, as_of: date, lo: int = 65, hi: int = 85) -> DataFrame:
    a = with_age(actors, as_of)
    return a.where(F.col("age").between(lo, hi)).select(F.col("name").alias("actor_name"), "age")


def actors_older_than(actors: DataFrame, as_of: date, min_age: int = 65) -> DataFrame:
    a = with_age(actors, as_of)
    return rows_vs_aggregate(a, "age", ">", F.lit(min_age)).select("name", "age")
