"""Filters that select movies by date, metrics, genre and text."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from filmhouse.catalog.films import FilmTables
from filmhouse.catalog.schema import MOST_POPULAR_FIRST
from filmhouse.functions.dates import in_year
from filmhouse.functions.sql import exprs, literal, literals
from filmhouse.operators.ranking import top_rows
from filmhouse.workspace import materialize_if_large


def get_most_popular_in_year(
    films: FilmTables, year: int, limit: int = 10
) -> DataFrame:
    """Return the year's most popular movies, including upcoming releases, with their ``place`` and ``n_genres``."""
    movies_in_year = films.movies.filter(in_year("release_date", year)).select(
        "id", "title", "popularity"
    )
    top_movies = materialize_if_large(
        top_rows(movies_in_year, MOST_POPULAR_FIRST, limit)
    )
    genre_counts = (
        films.movie_genres.selectExpr("movie_id AS id")
        .join(top_movies, "id", "left_semi")
        .groupBy("id")
        .agg(*exprs("count(*) AS n_genres"))
    )
    return top_movies.join(genre_counts, "id", "left").selectExpr(
        "place", "id", "title", "popularity", "coalesce(n_genres, 0) AS n_genres"
    )


def get_recent_releases(
    movies: DataFrame, today: datetime.date, days: int = 7
) -> DataFrame:
    """Return the movies released in the last ``days`` days, plus upcoming releases (negative ``days_ago``)."""
    recent = movies.filter(
        f"release_date >= {literal(today - datetime.timedelta(days=days))}"
    )
    return recent.selectExpr(
        "id",
        "title",
        "release_date",
        f"datediff({literal(today)}, release_date) AS days_ago",
    )


def filter_well_received(
    movies: DataFrame, min_vote: float = 7.0, runtime_range: tuple[int, int] = (80, 120)
) -> DataFrame:
    """Return the highly rated movies within ``runtime_range`` that were successful or profitable."""
    min_runtime, max_runtime = runtime_range
    return (
        movies.filter(
            f"vote_average >= {min_vote} AND runtime >= {min_runtime} AND runtime <= {max_runtime}"
        )
        .filter("success OR (revenue > budget AND budget > 0)")
        .selectExpr("id", "title", "vote_average", "runtime", "budget", "revenue")
    )


def filter_by_genres(films: FilmTables, genres: Sequence[str]) -> DataFrame:
    """Return the distinct movies in any of the given genres."""
    links = films.genre_links().filter(
        f"array_contains(array({literals(genres)}), genre)"
    )
    return films.movies.join(links.selectExpr("movie_id AS id"), "id", "left_semi")


def mentioning(movies: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per (term, movie) with a case-insensitive literal substring match in the title or overview."""
    lowercased = movies.selectExpr(
        "id",
        "title",
        "lower(title) AS lower_title",
        "lower(overview) AS lower_overview",
    )
    match_exprs = ", ".join(
        f"{term}, contains(lower_title, lower({term})) IS TRUE, contains(lower_overview, lower({term})) IS TRUE"
        for term in map(literal, dict.fromkeys(terms))
    )
    return (
        lowercased.selectExpr(
            "id",
            "title",
            f"stack({len(set(terms))}, {match_exprs}) AS (term, in_title, in_overview)",
        )
        .filter("in_title OR in_overview")
        .selectExpr("term", "id", "title", "in_title", "in_overview")
    )
