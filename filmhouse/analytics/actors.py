"""Actor career reports. Credits may be heavily skewed towards a single actor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmhouse.catalog.films import FilmTables
from filmhouse.functions.sql import exprs, literal, literals
from filmhouse.operators.joins import lookup_join
from filmhouse.operators.reshape import stack_expr
from filmhouse.operators.running import MovingSum, number_rows, running_totals
from filmhouse.workspace import materialize


def build_filmographies(films: FilmTables) -> DataFrame:
    """Return every credit with ``film_no``, its row number per actor ordered by release date, nulls last."""
    credits = materialize(films.with_movie(films.credits, "title", "release_date"))
    numbered = number_rows(
        credits,
        ["actor_id"],
        ["release_date IS NULL", "release_date", "movie_id"],
        "film_no",
    )
    return films.with_actor(numbered, "name").selectExpr(
        "actor_id", "name", "movie_id", "title", "release_date", "film_no"
    )


def compute_career_progress(films: FilmTables, window_size: int = 5) -> DataFrame:
    """Return each actor's running revenue and ``window_size``-film moving average vote per distinct dated credit."""
    credits = films.with_movie(
        films.credits.distinct(),
        "release_date",
        "revenue",
        "int(vote_average * 10) AS tenths",
    )
    progress = running_totals(
        materialize(credits.filter("release_date IS NOT NULL")),
        ["actor_id"],
        ["release_date", "movie_id"],
        {"running_revenue": "revenue"},
        MovingSum(
            window_size,
            {"recent_tenths": "tenths", "n_votes": "int(tenths IS NOT NULL)"},
        ),
    )
    return progress.selectExpr(
        "actor_id",
        "movie_id",
        "release_date",
        "running_revenue",
        "try_divide(recent_tenths, 10 * n_votes) AS moving_vote",
    )


def build_genre_profiles(films: FilmTables) -> DataFrame:
    """Return the movie count, revenue, mean vote and share of career credits per actor and genre."""
    profiles = (
        films.per_genre(films.credits, "revenue", "double(vote_average) AS vote")
        .groupBy("actor_id", "genre_id")
        .agg(
            *exprs(
                "count(*) AS n_movies",
                "sum(revenue) AS total_revenue",
                "avg(vote) AS mean_vote",
            )
        )
    )
    credit_counts = films.credits.groupBy("actor_id").agg(
        *exprs("count(*) AS career_size")
    )
    return films.with_genre(profiles.join(credit_counts, "actor_id")).selectExpr(
        "actor_id",
        "genre",
        "n_movies",
        "total_revenue",
        "mean_vote",
        "n_movies / career_size AS career_share",
    )


def find_versatile_actors(films: FilmTables, min_genres: int = 5) -> DataFrame:
    """Return the actors whose movies cover at least ``min_genres`` genres, with their career statistics."""
    genre_stats = (
        films.with_genre(
            films.per_genre(films.credits).select("actor_id", "genre_id").distinct()
        )
        .groupBy("actor_id")
        .agg(
            *exprs(
                "count(*) AS n_genres",
                "array_join(sort_array(collect_list(genre)), ',') AS genre_list",
            )
        )
        .filter(f"n_genres >= {min_genres}")
    )
    career_stats = (
        films.with_movie(films.credits, "success", "year(release_date) AS release_year")
        .distinct()
        .groupBy("actor_id")
        .agg(
            *exprs(
                "count(*) AS n_movies",
                "count_if(success) AS n_successful",
                "count(DISTINCT release_year) AS n_years",
            )
        )
    )
    actor_names = films.actors.selectExpr("id AS actor_id", "name")
    return actor_names.join(genre_stats, "actor_id").join(career_stats, "actor_id")


def compare_genre_actor_sets(
    films: FilmTables, genre_a: str, genre_b: str
) -> DataFrame:
    """Apply set and multiset operations to the actors credited in two genres.

    Returns one row per ``operation`` and ``actor_id``, with its multiplicity in ``copies``. All six
    operations are derived from counts per actor and genre, so the credits are aggregated only once.
    """
    genre_links = films.genre_links().filter(
        f"genre IN ({literals([genre_a, genre_b])})"
    )
    counts = (
        lookup_join(films.credits, genre_links, ["movie_id"])
        .groupBy("actor_id")
        .agg(
            *exprs(
                f"count_if(genre = {literal(genre_a)}) AS a",
                f"count_if(genre = {literal(genre_b)}) AS b",
            )
        )
    )
    multiplicity_exprs = {
        "union": "least(a + b, 1)",
        "intersect": "least(a, b, 1)",
        "except": "if(b = 0, least(a, 1), 0)",
        "union_all": "a + b",
        "intersect_all": "least(a, b)",
        "except_all": "a - b",
    }
    results = counts.selectExpr(
        "actor_id", stack_expr(multiplicity_exprs, "operation", "copies")
    )
    return results.filter("copies > 0").select("operation", "actor_id", "copies")
