"""Data quality audits that report the constraint violations an unvalidated append would cause."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from filmhouse.catalog.constraints import (
    find_check_violations,
    find_foreign_key_violations,
    find_null_violations,
    find_duplicate_keys,
)
from filmhouse.catalog.films import FilmTables
from filmhouse.catalog.schema import MOVIE_ACTORS, MOVIES
from filmhouse.functions.parsing import to_integer
from filmhouse.functions.text import clean_text
from filmhouse.ingest.actors import (
    RECORD_CHECKS,
    parse_records,
    extract_person_records,
    parse_payload,
)
from filmhouse.ingest.credits import TYPED_KEYS
from filmhouse.ingest.movie_cells import parse_movie_cells
from filmhouse.operators.reshape import labelled_union


def find_missing_values(
    staged_movies: DataFrame, staged_credits: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return ``table_name``, ``row_key`` and ``column_name`` for each raw key, title or name that is null."""
    persons = parse_payload(extract_person_records(responses)).selectExpr(
        "actor_id", "string(record.name) AS name"
    )
    return labelled_union(
        "table_name",
        movie_staging=find_null_violations(staged_movies, "row_id", MOVIES.not_null),
        cast_staging=find_null_violations(
            staged_credits, "row_id", MOVIE_ACTORS.not_null
        ),
        person_replies=find_null_violations(persons, "actor_id", ["name"]),
    )


def find_out_of_domain_values(
    staged_movies: DataFrame, responses: DataFrame, today: datetime.date
) -> DataFrame:
    """Return the source values that parse but fall outside their column's range or allowed values."""
    persons = parse_records(extract_person_records(responses), today)
    movies = parse_movie_cells(staged_movies.select("row_id", *MOVIES.checks))
    return labelled_union(
        "table_name",
        movie_staging=find_check_violations(
            movies, "row_id", MOVIES.checks, shown="text.{}"
        ),
        person_replies=find_check_violations(
            persons, "id", RECORD_CHECKS, shown="given.{}"
        ),
    )


def find_key_conflicts(
    films: FilmTables, staged_movies: DataFrame, staged_credits: DataFrame
) -> DataFrame:
    """Return each duplicate key across a table and its staged rows, with its stored and staged counts."""

    def find_conflicts(
        existing: DataFrame, incoming: DataFrame, *keys: str
    ) -> DataFrame:
        duplicates = find_duplicate_keys(existing, incoming, keys).dropna(subset=keys)
        return duplicates.selectExpr(
            f"concat_ws(',', {', '.join(keys)}) AS key_text",
            "n_stored",
            "n_offered AS n_staged",
        )

    return labelled_union(
        "table_name",
        movies=find_conflicts(
            films.movies,
            staged_movies.selectExpr(f"{to_integer(clean_text('id'))} AS id"),
            "id",
        ),
        movie_actors=find_conflicts(
            films.credits, staged_credits.selectExpr(*TYPED_KEYS), *MOVIE_ACTORS.key
        ),
        genres=find_conflicts(films.genres, films.genres.limit(0), "name"),
    )


def find_orphaned_ids(films: FilmTables, staged_credits: DataFrame) -> DataFrame:
    """Return each staged or stored foreign key value that has no parent row, with its reference count."""

    def find_orphans(child: DataFrame, **parents: DataFrame) -> DataFrame:
        violations = {
            column: find_foreign_key_violations(child, column, parent)
            for column, parent in parents.items()
        }
        return labelled_union("column_name", **violations)

    return labelled_union(
        "table_name",
        cast_staging=find_orphans(
            staged_credits.selectExpr(*TYPED_KEYS),
            movie_id=films.movies,
            actor_id=films.actors,
        ),
        movie_actors=find_orphans(
            films.credits, movie_id=films.movies, actor_id=films.actors
        ),
        movie_genres=find_orphans(
            films.movie_genres, movie_id=films.movies, genre_id=films.genres
        ),
    )
