"""Table schemas and constraints for the catalogue.

actors 1──< movie_actors >──1 movies 1──< movie_genres >──1 genres
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from filmhouse.functions.parsing import finite_or_null
from filmhouse.functions.sql import literals

# Gender labels, indexed by the person service's codes 0 to 3.
GENDERS = ("Not set", "Female", "Male", "Non-binary")

# Numeric movie columns used as metrics in reports and charts.
METRICS = ("popularity", "vote_average", "runtime", "budget", "revenue")

# English and Spanish keywords that identify each metric in user input.
METRIC_KEYWORDS = {
    "popularity": ("popularity", "popular", "popularidad"),
    "vote_average": ("rating", "rated", "vote", "nota"),
    "runtime": ("runtime", "length", "duración", "duraciones"),
    "budget": ("budget", "presupuesto"),
    "revenue": ("revenue", "takings", "ingresos", "recaudación"),
}

# Movie or actor popularity for ranking and aggregation. NaN and infinity are treated as null.
POPULARITY = finite_or_null("popularity")
MOST_POPULAR_FIRST = f"{POPULARITY} DESC NULLS LAST, id"

# Lineage metadata for loaded rows. Every table stores these in addition to its own columns.
LINEAGE_COLUMNS = {"source_file": "string", "source_row_id": "bigint"}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. ``checks`` maps a column to its CHECK condition; a null result passes.

    ``parents`` maps each foreign key column to the table whose ``id`` it references. Deleting a parent
    row cascades to the rows that reference it.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def not_null(self) -> tuple[str, ...]:
        """The non-nullable columns: the primary key plus the required columns."""
        return self.key + self.required

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """All column sets that must be unique, including the primary key."""
        return [self.key, *((column,) for column in self.unique)]


MOVIES = TableSpec(
    "movies",
    {
        "id": "bigint",
        "title": "string",
        "popularity": "float",
        "vote_average": "decimal(3,1)",
        "runtime": "smallint",
        "budget": "bigint",
        "revenue": "bigint",
        "overview": "string",
        "release_date": "date",
        "success": "boolean",
    },
    key=("id",),
    required=("title",),
    checks={
        "vote_average": "vote_average >= 0 AND vote_average <= 10",
        "runtime": "runtime >= 0",
        "budget": "budget >= 0",
        "revenue": "revenue >= 0",
    },
)

ACTORS = TableSpec(
    "actors",
    {
        "id": "bigint",
        "name": "string",
        "age": "smallint",
        "gender": "string",
        "popularity": "float",
    },
    key=("id",),
    required=("name",),
    checks={
        "age": "age >= 0 AND age <= 150",
        "gender": f"gender IN ({literals(GENDERS)})",
    },
)

GENRES = TableSpec(
    "genres",
    {"id": "bigint", "name": "string"},
    key=("id",),
    required=("name",),
    unique=("name",),
)

MOVIE_ACTORS = TableSpec(
    "movie_actors",
    {"movie_id": "bigint", "actor_id": "bigint"},
    key=("movie_id", "actor_id"),
    parents={"movie_id": "movies", "actor_id": "actors"},
)

MOVIE_GENRES = TableSpec(
    "movie_genres",
    {"movie_id": "bigint", "genre_id": "bigint"},
    key=("movie_id", "genre_id"),
    parents={"movie_id": "movies", "genre_id": "genres"},
)

ENTITY_TABLES = (GENRES, MOVIES, ACTORS)
LINK_TABLES = (MOVIE_GENRES, MOVIE_ACTORS)

# Dependency order: parent tables come before the link tables that reference them.
TABLES = {spec.name: spec for spec in ENTITY_TABLES + LINK_TABLES}


def get_foreign_keys_to(parent: str) -> list[tuple[str, str]]:
    """Return the table and column of every foreign key that references ``parent``."""
    return [
        (spec.name, column)
        for spec in TABLES.values()
        for column, target in spec.parents.items()
        if target == parent
    ]
