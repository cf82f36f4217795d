"""Movie-level reports and catalogue-wide totals."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from filmhouse.catalog.films import FilmTables
from filmhouse.catalog.schema import POPULARITY
from filmhouse.charts.figures import ranked_figures
from filmhouse.functions.dates import decade
from filmhouse.functions.sql import exprs, literal
from filmhouse.operators.joins import lookup_join, with_global_aggregates
from filmhouse.operators.reshape import labelled_union
from filmhouse.workspace import materialize_if_large


def compute_movie_returns(movies: DataFrame, today: datetime.date) -> DataFrame:
    """Return each movie's profit, return on budget and display fields. Weekdays start at Sunday = 0."""
    return movies.selectExpr(
        "id",
        "revenue - budget AS profit",
        "try_divide(revenue - budget, budget) AS return_on_budget",
        f"{decade('release_date')} AS decade",
        "dayofweek(release_date) - 1 AS release_weekday",
        f"datediff({literal(today)}, release_date) AS days_since_release",
        "int(runtime div 60) AS full_hours",
        "substring_index(title, ':', 1) AS main_title",
        "length(overview) AS overview_length",
    )


def find_rated_above_average(movies: DataFrame) -> DataFrame:
    """Return the movies rated above both their release year's mean and the overall mean."""
    rated = movies.filter("vote_average IS NOT NULL").selectExpr(
        "id",
        "title",
        "year(release_date) AS release_year",
        "vote_average",
        "bigint(vote_average * 10) AS tenths",
    )
    yearly_totals = rated.groupBy("release_year").agg(
        *exprs("sum(tenths) AS total", "count(*) AS n")
    )
    yearly_totals = with_global_aggregates(
        yearly_totals, rated, "sum(tenths) AS total", "count(*) AS n"
    )
    # Safe to broadcast: at most one row per year. Compare integer tenths to exclude votes exactly equal to a mean.
    return (
        rated.join(yearly_totals.hint("broadcast"), "release_year")
        .filter("tenths * n > total AND tenths * overall.n > overall.total")
        .selectExpr(
            "id",
            "title",
            "release_year",
            "vote_average",
            "total / (10 * n) AS year_mean",
            "overall.total / (10 * overall.n) AS overall_mean",
        )
    )


def summarize_casts(films: FilmTables) -> DataFrame:
    """Return cast size, female count, mean age and most popular actor per movie, including movies with no cast."""
    cast_members = films.with_actor(
        films.credits, "gender = 'Female' AS is_female", "age", f"{POPULARITY} AS score"
    )
    cast_stats = cast_members.groupBy(*exprs("movie_id AS id")).agg(
        *exprs(
            "count(*) AS cast_size",
            "count_if(is_female) AS n_female",
            "avg(age) AS mean_age",
            "max_by(actor_id, struct(score, ~actor_id)) AS star_id",
        )
    )
    return (
        films.movies.select("id", "title")
        .join(cast_stats, "id", "left")
        .fillna(0, ["cast_size", "n_female"])
    )


def count_competing_releases(films: FilmTables, days: int = 7) -> DataFrame:
    """For each dated movie and genre, count the genre's other releases within ``days`` and sum their budgets.

    The window runs over daily totals per genre, so partition size is bounded by the number of distinct dates.
    """
    releases = films.genre_movies(
        "unix_date(release_date) AS day", "coalesce(budget, 0) AS budget"
    )
    releases = materialize_if_large(releases.filter("day IS NOT NULL"))
    date_window = f"OVER (PARTITION BY genre_id ORDER BY day RANGE BETWEEN {days} PRECEDING AND {days} FOLLOWING)"
    rolling_totals = (
        releases.groupBy("genre_id", "day")
        .agg(*exprs("count(*) AS n", "sum(budget) AS spent"))
        .selectExpr(
            "genre_id",
            "day",
            f"sum(n) {date_window} AS n",
            f"sum(spent) {date_window} AS spent",
        )
    )
    return lookup_join(
        releases, materialize_if_large(rolling_totals), ["genre_id", "day"]
    ).selectExpr(
        "movie_id", "genre_id", "n - 1 AS n_rivals", "spent - budget AS rival_budget"
    )


def find_unlinked_entities(films: FilmTables) -> DataFrame:
    """Return ``gap``, ``id`` and ``name`` for the movies, actors and genres missing from a link table."""
    movies = films.movies.selectExpr("id", "title AS name")

    def get_ids(links: DataFrame, column: str) -> DataFrame:
        return links.selectExpr(f"{column} AS id").distinct()

    def find_unlinked(entities: DataFrame, links: DataFrame, column: str) -> DataFrame:
        return entities.select("id", "name").join(
            get_ids(links, column), "id", "left_anti"
        )

    return labelled_union(
        "gap",
        movie_without_cast=find_unlinked(movies, films.credits, "movie_id"),
        cast_but_no_genre=find_unlinked(movies, films.movie_genres, "movie_id").join(
            get_ids(films.credits, "movie_id"), "id"
        ),
        actor_without_movie=find_unlinked(films.actors, films.credits, "actor_id"),
        genre_without_movie=find_unlinked(films.genres, films.movie_genres, "genre_id"),
    )


def compute_summary_metrics(films: FilmTables) -> DataFrame:
    """Return the catalogue's counts and totals as ``metric``, ``amount`` and ``place``, largest first."""
    return ranked_figures(
        films.movies.selectExpr(
            "count(*) AS n_movies",
            "count_if(success) AS n_successful",
            *(
                f"coalesce(sum({name}), 0) AS total_{name}"
                for name in ("budget", "revenue", "runtime")
            ),
        ),
        films.actors.selectExpr("count(*) AS n_actors"),
        films.credits.selectExpr("count(*) AS n_credits"),
    )
