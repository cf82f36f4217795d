"""Jobs that search movies and resolve the search terms in a data directory's questions."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filmhouse.answers.lists import MAX_NAME_EDITS, MAX_TITLE_EDITS, on_topic
from filmhouse.catalog.films import FilmTables
from filmhouse.plans import REPORTING_DATE
from filmhouse.search import movies
from filmhouse.search.genres import GenreWords
from filmhouse.search.names import Directory, distinct_terms
from filmhouse.sources.datasets import read_table


def most_popular_this_year(
    spark: SparkSession, data_dir: str, today: datetime.date = REPORTING_DATE
) -> DataFrame:
    """List the ten most popular movies of the current year."""
    return movies.get_most_popular_in_year(
        FilmTables.in_folder(spark, data_dir), today.year
    )


def recent_releases(
    spark: SparkSession,
    data_dir: str,
    today: datetime.date = REPORTING_DATE,
    days: int = 7,
) -> DataFrame:
    """List the movies released in the last ``days`` days, plus upcoming releases."""
    return movies.get_recent_releases(
        read_table(spark, data_dir, "movies"), today, days
    )


def filter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the highly rated movies with a typical runtime that were successful or profitable."""
    return movies.filter_well_received(read_table(spark, data_dir, "movies"))


def movies_in_genres(
    spark: SparkSession, data_dir: str, genres: Sequence[str] = ("Horror", "Thriller")
) -> DataFrame:
    """List the distinct movies in any of the given genres."""
    matches = movies.filter_by_genres(FilmTables.in_folder(spark, data_dir), genres)
    return matches.selectExpr("id", "title", "release_date", "popularity")


def search_movie_text(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("HARBOR", "100%", "_", "ZÓ"),
) -> DataFrame:
    """Find the movies whose title or overview contains one of the terms, ignoring case."""
    return movies.mentioning(read_table(spark, data_dir, "movies"), terms)


def search_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search term, count the titles that contain it and return the most popular match."""
    matches = _load_name_index(spark, data_dir, "title").containing_text(
        _read_search_terms(spark, data_dir, "title")
    )
    return matches.withColumnsRenamed({"id": "movie_id", "name": "title"})


def match_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search term, count the actor names containing its tokens in order and return the most popular match."""
    matches = _load_name_index(spark, data_dir, "actor").containing_words(
        _read_search_terms(spark, data_dir, "actor")
    )
    return matches.withColumnRenamed("id", "actor_id")


def lookup_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each question's title or actor name by case-insensitive exact match."""
    questions = read_table(spark, data_dir, "questions")
    title_matches, actor_matches = (
        _load_name_index(spark, data_dir, topic).same_ignoring_case(
            on_topic(questions, topic)
        )
        for topic in ("title", "actor")
    )
    return title_matches.union(actor_matches).selectExpr(
        "question_id", "topic", "n_matches", "best_id"
    )


def resolve_actor_names(
    spark: SparkSession, data_dir: str, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Fuzzy-match each search term to the closest actor name within ``max_edits``, or null if there is none."""
    matches = _load_name_index(spark, data_dir, "actor").closest(
        _read_search_terms(spark, data_dir, "actor"), max_edits
    )
    return matches.withColumnRenamed("id", "actor_id")


def resolve_titles(
    spark: SparkSession, data_dir: str, max_edits: int = MAX_TITLE_EDITS
) -> DataFrame:
    """Fuzzy-match each search term to the closest non-empty title within ``max_edits``, or null if there is none."""
    titled_movies = read_table(spark, data_dir, "movies").filter("trim(title) != ''")
    matches = Directory(titled_movies, "title").closest(
        _read_search_terms(spark, data_dir, "title"), max_edits
    )
    return matches.selectExpr("term", "id AS movie_id", "distance")


def resolve_genre_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each genre question to its matching genres, or to one row of nulls if it cannot be resolved."""
    questions = on_topic(read_table(spark, data_dir, "questions"), "genre")
    resolved = GenreWords(read_table(spark, data_dir, "genres")).resolve(questions)
    return resolved.selectExpr("question_id", "inline_outer(genres)")


def _load_name_index(spark: SparkSession, data_dir: str, topic: str) -> Directory:
    table, column = {"actor": ("actors", "name"), "title": ("movies", "title")}[topic]
    return Directory(read_table(spark, data_dir, table), column)


def _read_search_terms(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return distinct_terms(
        read_table(spark, data_dir, "questions").filter(f"topic = '{topic}'")
    )
