"""Plans that create, modify, query and export a catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from filmhouse.catalog.changes import Update, delete_from_tables, execute, seed
from filmhouse.catalog.export import build_movie_documents
from filmhouse.catalog.films import FilmTables
from filmhouse.catalog.schema import TABLES
from filmhouse.catalog.sql import SqlGateway
from filmhouse.catalog.store import Catalog
from filmhouse.operators.reshape import labelled_union
from filmhouse.sources.datasets import read_table
from filmhouse.sources.json_lines import write_json_lines
from filmhouse.workspace import new_scratch_path

ZEROS_TO_NULL = {
    name: f"nullif({name}, 0)" for name in ("budget", "revenue", "runtime")
}

OUTDATED_CONDITIONS = {
    "movies": "release_date < DATE '1970-01-01'",
    "actors": "age >= 100",
    "genres": "name = 'TV Movie'",
}

GENRE_OVERVIEW = """
WITH releases AS (
    SELECT link.genre_id, count(DISTINCT link.movie_id) AS n_movies,
           max(vote_average) AS best_vote, max(release_date) AS latest_release
    FROM movie_genres link JOIN movies ON movies.id = link.movie_id
    GROUP BY link.genre_id
), women AS (
    SELECT link.genre_id, count(DISTINCT credit.actor_id) AS n_female_actors
    FROM movie_actors credit
    JOIN actors ON actors.id = credit.actor_id AND actors.gender = 'Female'
    JOIN movie_genres link ON link.movie_id = credit.movie_id
    GROUP BY link.genre_id
)
SELECT genres.name AS genre, coalesce(n_movies, 0) AS n_movies, coalesce(n_female_actors, 0) AS n_female_actors,
       best_vote, latest_release
FROM genres
LEFT JOIN releases ON releases.genre_id = genres.id
LEFT JOIN women ON women.genre_id = genres.id;
"""


def create_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a catalog with only movies and genres, register views, and list all columns."""
    catalog = Catalog.copy_of(spark, data_dir, ["movies", "genres"])
    catalog.create()
    catalog.register_views()
    return catalog.describe()


def reset_and_seed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the catalog, seed genres, movies and their links, and return per-table row counts at each step."""
    catalog = Catalog.copy_of(spark, data_dir)
    counts = {"rows_before": catalog.row_counts()}
    catalog.create(clean_first=True)
    counts["rows_after_reset"] = catalog.row_counts()
    seed(
        catalog,
        {
            name: read_table(spark, data_dir, name)
            for name in ("genres", "movies", "movie_genres")
        },
    )
    counts["rows_after_seed"] = catalog.row_counts()
    return (
        labelled_union("step", **counts)
        .groupBy("table_name")
        .pivot("step", list(counts))
        .max("n_rows")
    )


def update_movies_where(
    spark: SparkSession,
    data_dir: str,
    condition: str = "budget = 0 OR runtime = 0",
    assignments: Mapping[str, str] = ZEROS_TO_NULL,
) -> DataFrame:
    """Update matching movies (by default, set placeholder zeros to null) and return all with an ``updated`` flag."""
    catalog = Catalog.copy_of(spark, data_dir)
    change = execute(catalog, Update("movies", assignments, condition))
    updated = change.rows.selectExpr("id", "true AS updated")
    return catalog.read("movies").join(updated, "id", "left").fillna(False, ["updated"])


def delete_cascade(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, str] = OUTDATED_CONDITIONS,
) -> DataFrame:
    """Delete rows matching each table's condition and return all deleted keys, including cascaded link rows."""
    catalog = Catalog.copy_of(spark, data_dir)
    snapshots = {name: catalog.read(name) for name in TABLES}
    delete_from_tables(catalog, conditions)

    def get_deleted_keys(name: str) -> DataFrame:
        key_columns = list(TABLES[name].key)
        id_expr, linked_id_expr = (*key_columns, "bigint(NULL)")[:2]
        deleted = snapshots[name].join(catalog.read(name), key_columns, "left_anti")
        return deleted.selectExpr(f"{id_expr} AS id", f"{linked_id_expr} AS linked_id")

    return labelled_union(
        "table_name", **{name: get_deleted_keys(name) for name in TABLES}
    )


def run_sql_query(
    spark: SparkSession,
    data_dir: str,
    query: str = GENRE_OVERVIEW,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Run a SQL query (the genre overview by default) and return its rows as exported to JSON."""
    return SqlGateway(Catalog.copy_of(spark, data_dir)).export(
        query, new_scratch_path(spark, "result"), timeout_seconds
    )


def export_movies_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each movie with its genres and cast as a JSON document, and return the documents read back."""
    return write_json_lines(
        build_movie_documents(FilmTables.in_folder(spark, data_dir)),
        new_scratch_path(spark, "documents"),
    )
