"""Analytics reports over the catalogue in a data directory."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from filmhouse.analytics import actors, genres, movies, network
from filmhouse.catalog.films import FilmTables
from filmhouse.plans import REPORTING_DATE
from filmhouse.sources.datasets import read_table


def movies_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each movie to its genres."""
    tables = FilmTables.in_folder(spark, data_dir)
    movie_genres = tables.with_genre(tables.genre_movies("title", "release_date"))
    return movie_genres.selectExpr(
        "movie_id", "title", "release_date", "genre_id", "genre"
    )


def movie_returns(
    spark: SparkSession, data_dir: str, today: datetime.date = REPORTING_DATE
) -> DataFrame:
    """Derive each movie's profit, return on budget, decade and display fields."""
    return movies.compute_movie_returns(read_table(spark, data_dir, "movies"), today)


def above_year_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies rated above both their release year's mean and the overall mean."""
    return movies.find_rated_above_average(read_table(spark, data_dir, "movies"))


def cast_size_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cast statistics for each movie, including movies with no cast."""
    return movies.summarize_casts(FilmTables.in_folder(spark, data_dir))


def release_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the competing releases in the same genre within a week before or after each movie."""
    return movies.count_competing_releases(FilmTables.in_folder(spark, data_dir))


def unlinked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies, actors and genres that are missing from the link tables."""
    return movies.find_unlinked_entities(FilmTables.in_folder(spark, data_dir))


def catalog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalogue's summary counts and totals, ranked in descending order."""
    return movies.compute_summary_metrics(FilmTables.in_folder(spark, data_dir))


def actor_filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each actor's movies, numbered in release order."""
    return actors.build_filmographies(FilmTables.in_folder(spark, data_dir))


def actor_career_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's cumulative revenue and moving average rating in release order."""
    return actors.compute_career_progress(FilmTables.in_folder(spark, data_dir))


def actor_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each actor's movies, revenue and ratings by genre."""
    return actors.build_genre_profiles(FilmTables.in_folder(spark, data_dir))


def versatile_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the actors who have worked in five or more genres."""
    return actors.find_versatile_actors(FilmTables.in_folder(spark, data_dir))


def genre_actor_sets(
    spark: SparkSession,
    data_dir: str,
    first_genre: str = "Comedy",
    second_genre: str = "Drama",
) -> DataFrame:
    """Compare the actors of two genres using set and multiset operations."""
    return actors.compare_genre_actor_sets(
        FilmTables.in_folder(spark, data_dir), first_genre, second_genre
    )


def genre_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie counts, totals and averages per genre."""
    return genres.compute_genre_statistics(FilmTables.in_folder(spark, data_dir))


def genre_year_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie counts and revenue by genre and year, with subtotals that avoid double counting."""
    return genres.compute_genre_year_subtotals(FilmTables.in_folder(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three top-rated movies per genre and year."""
    return genres.get_top_rated_by_year(FilmTables.in_folder(spark, data_dir))


def genre_revenue_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's annual revenue to that of its previous year with releases."""
    return genres.compute_yoy_revenue(FilmTables.in_folder(spark, data_dir))


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of actors per genre and decade."""
    return genres.count_actors_by_decade(FilmTables.in_folder(spark, data_dir))


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of actors who have worked together more than once."""
    return network.find_frequent_costars(FilmTables.in_folder(spark, data_dir))


def movies_sharing_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of movies with high cast overlap, such as sequels."""
    return network.find_overlapping_casts(read_table(spark, data_dir, "movie_actors"))


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every actor's degrees of separation from the most credited actor."""
    return network.compute_degrees_of_separation(FilmTables.in_folder(spark, data_dir))


def costar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-star graph."""
    return network.find_actor_components(FilmTables.in_folder(spark, data_dir))
