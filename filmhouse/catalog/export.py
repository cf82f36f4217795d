"""Denormalize the catalogue into one nested document per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmhouse.catalog.films import FilmTables
from filmhouse.functions.sql import exprs


def build_movie_documents(films: FilmTables) -> DataFrame:
    """Return every movie with sorted ``genre_names`` and ``cast_members`` (by id). Both default to empty arrays."""
    genres = (
        films.genre_links()
        .groupBy("movie_id")
        .agg(*exprs("sort_array(collect_list(genre)) AS genre_names"))
    )
    casts = (
        films.with_actor(films.credits, "name", "gender")
        .groupBy("movie_id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(actor_id AS id, name, gender))) AS cast_members"
            )
        )
    )
    movies = films.movies.withColumnRenamed("id", "movie_id")
    return (
        movies.join(genres, "movie_id", "left")
        .join(casts, "movie_id", "left")
        .selectExpr(
            "movie_id AS id",
            "title",
            "overview",
            "vote_average",
            "revenue",
            "release_date",
            "coalesce(genre_names, array()) AS genre_names",
            "coalesce(cast_members, array()) AS cast_members",
        )
    )
