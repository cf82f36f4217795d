"""Validate and load staged movies, which have ten string columns, a ``row_id`` and a ``sent_at`` timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filmhouse.catalog.changes import Change, ConstraintViolation, Insert, execute
from filmhouse.catalog.schema import LINEAGE_COLUMNS, MOVIES
from filmhouse.catalog.store import Catalog
from filmhouse.ingest.load import LoadResult, load_rows
from filmhouse.ingest.movie_cells import validate_cells
from filmhouse.operators.ranking import first_per_key
from filmhouse.workspace import materialize

# Metrics that continue to change after a movie's release.
UPDATABLE_COLUMNS = ("popularity", "vote_average", "revenue")


def validate_staged_movies(staged: DataFrame) -> DataFrame:
    """Parse and validate the staged rows, using ``row_id`` as their lineage."""
    return validate_cells(
        staged.selectExpr("*", "string(NULL) AS source_file", "row_id AS source_row_id")
    )


def load_staged_movies(catalog: Catalog, staged: DataFrame) -> LoadResult:
    """Insert the valid row with the lowest ``row_id`` for each new id, and quarantine invalid rows."""
    return load_rows(catalog, MOVIES, validate_staged_movies(staged), ["source_row_id"])


def insert_movies_strictly(catalog: Catalog, validated: DataFrame) -> Change:
    """Insert the output of ``validate_staged_movies`` as an all-or-nothing batch.

    Raises ``ConstraintViolation`` of kind ``check`` if any row is invalid, otherwise of kind ``unique``
    if an id already exists or is duplicated in the batch.
    """
    invalid_row = validated.filter("problem IS NOT NULL").select("cells").first()
    if invalid_row:
        raise ConstraintViolation(MOVIES.name, "check", invalid_row.cells)
    return execute(
        catalog,
        Insert(MOVIES.name, validated.select(*MOVIES.columns, *LINEAGE_COLUMNS)),
    )


def update_from_staged(
    catalog: Catalog, staged: DataFrame, columns: Sequence[str] = UPDATABLE_COLUMNS
) -> DataFrame:
    """Update ``columns`` of each existing movie from its latest valid staged row; nulls keep the old value.

    Returns the movies that changed: ``id``, ``source_row_id`` and each column's ``old_`` and ``new_``
    value.
    """
    table = catalog.table(MOVIES.name)
    existing = table.read()
    validated = materialize(
        validate_staged_movies(staged).select(
            "id", "row_id", "sent_at", "problem", *columns
        )
    )
    latest = first_per_key(
        validated.filter("problem IS NULL"), ["id"], "sent_at DESC, row_id DESC"
    ).selectExpr("id", "row_id", f"struct({', '.join(columns)}) AS sent")
    change_exprs = [
        expr
        for name in columns
        for expr in (
            f"{name} AS old_{name}",
            f"coalesce(sent.{name}, {name}) AS new_{name}",
        )
    ]
    changes = materialize(
        existing.join(latest, "id")
        .selectExpr("id", "row_id AS source_row_id", *change_exprs)
        .filter(
            " OR ".join(f"old_{name} IS DISTINCT FROM new_{name}" for name in columns)
        )
    )
    if not changes.isEmpty():
        value_exprs = (
            f"coalesce(new_{name}, {name}) AS {name}" if name in columns else name
            for name in table.columns
        )
        table.replace(
            existing.join(changes.drop("source_row_id"), "id", "left").selectExpr(
                *value_exprs
            )
        )
    return changes
