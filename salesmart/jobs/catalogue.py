"""Film catalogue jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import changes, graph
from salesmart.plans import affinity
from salesmart.plans import catalogue as c
from salesmart.session import new_output_dir
from salesmart.sources.schemas import MOVIE_COLUMNS
from salesmart.sources.store import SnapshotTable
from salesmart.sources.tables import Warehouse

AS_OF = date(2024, 6, 30)


def _w(spark, root) -> Warehouse:
    return Warehouse(spark, root)


def movies_per_language(spark: SparkSession, root: str) -> DataFrame:
    """Films per language name, unknown languages counted together."""
    w = _w(spark, root)
    return c.movies_per_language(w.movies, w.languages)


def movies_per_industry(spark: SparkSession, root: str) -> DataFrame:
    """Films per industry."""
    return c.movies_per_industry(_w(spark, root).movies)


def movies_per_studio(spark: SparkSession, root: str) -> DataFrame:
    """Films per studio, missing and empty studios as their own groups."""
    return c.movies_per_studio(_w(spark, root).movies)


def industry_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Film count and rounded average rating per industry."""
    return c.industry_rating_summary(_w(spark, root).movies)


def studio_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Film count and rounded average rating per named studio."""
    return c.studio_rating_summary(_w(spark, root).movies)


def movies_per_release_year(spark: SparkSession, root: str) -> DataFrame:
    """Films per release year, latest first."""
    return c.movies_per_release_year(_w(spark, root).movies)


def busy_release_years(spark: SparkSession, root: str, threshold: int = 2) -> DataFrame:
    """Release years with more films than a threshold."""
    return c.busy_release_years(_w(spark, root).movies, threshold)


def rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue-wide average, highest and lowest rating."""
    return c.rating_stats(_w(spark, root).movies)


def movie_cast_list(spark: SparkSession, root: str) -> DataFrame:
    """Per title, the sorted names of its credited actors joined into one text."""
    w = _w(spark, root)
    return c.movie_cast_list(w.movies, w.movie_actor, w.actors)


def actor_filmography(spark: SparkSession, root: str) -> DataFrame:
    """Per actor name, the sorted titles of their films and the number of credits."""
    w = _w(spark, root)
    return c.actor_filmography(w.actors, w.movie_actor, w.movies)


def top_rated_titles(spark: SparkSession, root: str, min_rating: float = 9) -> DataFrame:
    """Distinct titles of films rated at or above a threshold."""
    return c.top_rated_titles(_w(spark, root).movies, min_rating)


def movies_rating_between(spark: SparkSession, root: str, lo: float = 7, hi: float = 9) -> DataFrame:
    """Films whose rating lies in a range, both ends included."""
    return c.movies_rating_between(_w(spark, root).movies, lo, hi)


def movies_released_in(spark: SparkSession, root: str, years: tuple[int, ...] = (2018, 2019, 2020)) -> DataFrame:
    """Films released in any of the listed years."""
    return c.movies_released_in(_w(spark, root).movies, list(years))


def movies_without_rating(spark: SparkSession, root: str) -> DataFrame:
    """Films with no rating."""
    return c.movies_without_rating(_w(spark, root).movies)


def movies_with_rating(spark: SparkSession, root: str) -> DataFrame:
    """Films with a rating."""
    return c.movies_with_rating(_w(spark, root).movies)


def movies_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalogue in rating order with each film's position."""
    return c.movies_by_rating(_w(spark, root).movies)


def top_rated_movies(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n highest-rated films."""
    return c.top_rated_movies(_w(spark, root).movies, n)


def top_rated_movies_offset(spark: SparkSession, root: str, n: int = 5, skip: int = 1) -> DataFrame:
    """The n highest-rated films after skipping the first few."""
    return c.top_rated_movies(_w(spark, root).movies, n, skip)


def movies_at_max_rating(spark: SparkSession, root: str) -> DataFrame:
    """All films tied at the highest rating."""
    return c.movies_at_max_rating(_w(spark, root).movies)


def movies_at_rating_extremes(spark: SparkSession, root: str) -> DataFrame:
    """All films at the lowest or the highest rating."""
    return c.movies_at_rating_extremes(_w(spark, root).movies)


def normalize_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Every film's revenue in millions, read from the stated unit."""
    return c.normalize_revenue(_w(spark, root).financials)


def movie_profit(spark: SparkSession, root: str) -> DataFrame:
    """Each film with financials and its profit in millions, rounded to cents."""
    w = _w(spark, root)
    return c.movie_profit(w.movies, w.financials)


def high_return_low_rated(spark: SparkSession, root: str, min_pct: float = 500) -> DataFrame:
    """Films rated below average whose profit is at least a percentage of their budget."""
    w = _w(spark, root)
    return c.high_return_low_rated(w.movies, w.financials, min_pct)


def actor_ages(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Every actor with an age as a difference of years from a given date."""
    return c.actor_ages(_w(spark, root).actors, as_of)


def actor_age_band(spark: SparkSession, root: str, as_of: date = AS_OF, lo: int = 65, hi: int = 85) -> DataFrame:
    """Names and ages of actors whose age lies within a band."""
    return c.actor_age_band(_w(spark, root).actors, as_of, lo, hi)


def actors_older_than(spark: SparkSession, root: str, as_of: date = AS_OF, min_age: int = 65) -> DataFrame:
    """Names and ages of actors older than a given age."""
    return c.actors_older_than(_w(spark, root).actors, as_of, min_age)


def movie_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every film's title with its language name, or NULL."""
    w = _w(spark, root)
    return c.movie_languages(w.movies, w.languages)


def movies_in_language(spark: SparkSession, root: str, language: str = "telugu") -> DataFrame:
    """Titles of the films in one named language."""
    w = _w(spark, root)
    return c.movies_in_language(w.movies, w.languages, language)


def actor_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits per actor with at least one credit."""
    w = _w(spark, root)
    return c.actor_credits(w.movie_actor, w.actors)


def actor_credit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Credits per actor for every actor, zero included."""
    w = _w(spark, root)
    return c.actor_credit_counts(w.actors, w.movie_actor)


def actor_credit_count(spark: SparkSession, root: str, actor_id: int | None = None) -> DataFrame:
    """Credits of one actor; defaults to the actor with the smallest id."""
    w = _w(spark, root)
    if actor_id is None:
        actor_id = w.actors.agg(F.min("actor_id")).first()[0]
    return c.actor_credit_count(w.movie_actor, actor_id)


def movies_first_last_year(spark: SparkSession, root: str) -> DataFrame:
    """Films released in the earliest or the latest release year."""
    return c.movies_first_last_year(_w(spark, root).movies)


def movies_above_average_rating(spark: SparkSession, root: str) -> DataFrame:
    """Films rated above the catalogue's average rating."""
    return c.movies_above_average_rating(_w(spark, root).movies)


def movies_above_any_in_studio(spark: SparkSession, root: str, studio: str = "silver arc pictures") -> DataFrame:
    """Films rated above at least one film of a studio."""
    return c.movies_above_any_in_studio(_w(spark, root).movies, studio)


def movies_above_all_in_studio(spark: SparkSession, root: str, studio: str = "silver arc pictures") -> DataFrame:
    """Films rated above every film of a studio (SQL's > ALL rules)."""
    return c.movies_above_all_in_studio(_w(spark, root).movies, studio)


# ---------------------------------------------------------------- table changes
def _new_version(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    table = SnapshotTable(spark, out_dir or new_output_dir(spark, name))
    table.write(df.select(*MOVIE_COLUMNS))
    return table.read().select(*MOVIE_COLUMNS)


def movie_insert(spark: SparkSession, root: str, rows: tuple[dict, ...] | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Adds films given title, industry and language, generating ids; writes a new catalogue version."""
    if rows is None:
        rows = ({"title": "Northern Tide 2", "industry": "Westcoast", "language_id": 2},)
    df = changes.insert_rows(_w(spark, root).movies, list(rows), "movie_id")
    return _new_version(spark, df, "movies", out_dir)


def movie_delete(spark: SparkSession, root: str, movie_id: str = "100141", out_dir: str | None = None) -> DataFrame:
    """Removes the film with an id given as text; writes a new catalogue version."""
    key = changes.parse_whole_number(movie_id)
    df = changes.delete_rows(_w(spark, root).movies, F.col("movie_id") == F.lit(key).cast("bigint"))
    return _new_version(spark, df, "movies", out_dir)


def movie_update(spark: SparkSession, root: str, movie_id: int = 100143, industry: str = "Eastvale",
                 studio: str = "Kite Hill Films", out_dir: str | None = None) -> DataFrame:
    """Sets industry and studio of one film; writes a new catalogue version."""
    df = changes.update_rows(
        _w(spark, root).movies, F.col("movie_id") == F.lit(movie_id).cast("bigint"),
        {"industry": industry, "studio": studio},
    )
    return _new_version(spark, df, "movies", out_dir)


# ---------------------------------------------------------------- co-star graph
def similar_movies_by_cast(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """For each film, the n films whose casts overlap most with its own."""
    return affinity.similar_movies_by_cast(_w(spark, root), n)


def actor_costar_distance(spark: SparkSession, root: str, start: int | None = None) -> DataFrame:
    """Fewest co-star steps from ``start`` (default: the most credited actor, lowest id on ties)."""
    credits = _w(spark, root).movie_actor
    if start is None:
        top = credits.groupBy("actor_id").count().orderBy(F.col("count").desc(), F.col("actor_id")).first()
        start = top["actor_id"] if top else 0
    return graph.bfs_distance(credits, int(start)).select("actor_id", F.col("distance").cast("int"))


def actor_costar_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of actors connected through shared films, labelled by their smallest actor id."""
    w = _w(spark, root)
    return graph.connected_components(w.actors, w.movie_actor).select("actor_id", "group_id")


def actor_influence(spark: SparkSession, root: str) -> DataFrame:
    """Every actor's influence: high for those who share many films with influential actors."""
    return graph.influence(_w(spark, root).movie_actor)
