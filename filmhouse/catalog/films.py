"""Read access to the five catalogue tables, with helpers for common joins."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from filmhouse.operators.joins import lookup_join
from filmhouse.sources.datasets import read_table


class FilmTables:
    """The catalogue's tables, loaded lazily through ``read``, for example ``FilmTables(catalog.read)``."""

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        self._read = read

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> FilmTables:
        """Create an instance that reads its tables from ``data_dir``."""
        return cls(partial(read_table, spark, data_dir))

    @cached_property
    def movies(self) -> DataFrame:
        """The ``movies`` table."""
        return self._read("movies")

    @cached_property
    def actors(self) -> DataFrame:
        """The ``actors`` table."""
        return self._read("actors")

    @cached_property
    def genres(self) -> DataFrame:
        """The ``genres`` table."""
        return self._read("genres")

    @cached_property
    def credits(self) -> DataFrame:
        """The ``movie_actors`` table."""
        return self._read("movie_actors")

    @cached_property
    def movie_genres(self) -> DataFrame:
        """The ``movie_genres`` table."""
        return self._read("movie_genres")

    def genre_links(self) -> DataFrame:
        """Return ``movie_id``, ``genre_id`` and the ``genre`` name for each movie-genre pair."""
        return self.with_genre(self.movie_genres)

    def with_genre(self, df: DataFrame) -> DataFrame:
        """Add the ``genre`` name by joining on ``genre_id``."""
        return lookup_join(
            df, self.genres.selectExpr("id AS genre_id", "name AS genre"), ["genre_id"]
        )

    def by_genre_name(self, report: DataFrame) -> DataFrame:
        """Replace ``genre_id`` in an aggregated report with the ``genre`` name as the first column."""
        return (
            self.genres.selectExpr("id AS genre_id", "name AS genre")
            .join(report, "genre_id")
            .drop("genre_id")
        )

    def genre_movies(self, *columns: str) -> DataFrame:
        """Return ``movie_id``, ``genre_id`` and the given movie ``columns`` for each movie-genre pair."""
        return self.movie_genres.join(
            self.movies.selectExpr("id AS movie_id", *columns), "movie_id"
        )

    def with_movie(self, credits: DataFrame, *columns: str) -> DataFrame:
        """Add movie columns or SQL expressions to ``credits`` by joining on ``movie_id``."""
        return lookup_join(
            credits,
            self.movies.selectExpr("id AS movie_id", *columns),
            ["movie_id"],
            like=self.credits,
        )

    def with_actor(self, credits: DataFrame, *columns: str) -> DataFrame:
        """Add actor columns or SQL expressions to ``credits`` by joining on ``actor_id``."""
        return lookup_join(
            credits,
            self.actors.selectExpr("id AS actor_id", *columns),
            ["actor_id"],
            like=self.credits,
        )

    def per_genre(self, credits: DataFrame, *columns: str) -> DataFrame:
        """Expand ``credits`` to one row per credit and ``genre_id``, adding the given movie ``columns``."""
        links = self.genre_movies(*columns) if columns else self.movie_genres
        return lookup_join(credits, links, ["movie_id"], like=self.credits)
