"""Cleaning, parsing and validation rules for the ten string columns of a raw movie record."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from filmhouse.catalog.schema import MOVIES
from filmhouse.functions.parsing import (
    to_boolean,
    to_date,
    to_integer,
    to_number,
    to_tenths,
)
from filmhouse.functions.sql import names_where
from filmhouse.functions.text import clean_text

TEXT_COLUMNS = ("title", "overview")

_PARSERS = {
    "id": to_integer,
    "popularity": partial(to_number, data_type="float"),
    "vote_average": to_tenths,
    "runtime": partial(to_integer, data_type="smallint"),
    "budget": to_integer,
    "revenue": to_integer,
    "release_date": to_date,
    "success": lambda cell: f"if({cell} = '', false, {to_boolean(cell)})",
}


def clean_texts(staged: DataFrame) -> DataFrame:
    """Return the cleaned title and overview per ``row_id``, with a ``changed`` flag set if either was modified."""
    cleaned = staged.selectExpr(
        "*", *(f"{clean_text(name)} AS clean_{name}" for name in TEXT_COLUMNS)
    )
    changed = " OR ".join(
        f"clean_{name} IS DISTINCT FROM {name}" for name in TEXT_COLUMNS
    )
    return cleaned.selectExpr(
        "row_id",
        *(f"clean_{name} AS {name}" for name in TEXT_COLUMNS),
        f"{changed} AS changed",
    )


def clean_cells(df: DataFrame) -> DataFrame:
    """Add a ``text`` struct with the cleaned value of each movie column present in ``df``."""
    columns = [name for name in MOVIES.columns if name in df.columns]
    # Use a single transform: ten copies of the expression would generate a method too large to JIT-compile.
    cleaned = df.selectExpr(
        "*",
        f"transform(array({', '.join(columns)}), cell -> {clean_text('cell')}) AS text",
    )
    fields = ", ".join(f"text[{index}] AS {name}" for index, name in enumerate(columns))
    return cleaned.selectExpr("* EXCEPT (text)", f"struct({fields}) AS text")


def parse_movie_cells(df: DataFrame) -> DataFrame:
    """Parse the movie columns into typed values, keeping the cleaned strings in the ``text`` struct.

    Blank cells become null, except in the text columns (empty string) and ``success`` (false).
    Malformed cells become null. Range checks are not applied here.
    """
    parsed_exprs = (
        (
            f"{_PARSERS.get(name, str)(f'text.{name}')} AS {name}"
            if name in MOVIES.columns
            else name
        )
        for name in df.columns
    )
    return clean_cells(df).selectExpr(*parsed_exprs, "text")


def validate_cells(df: DataFrame, known_problem: str = "NULL") -> DataFrame:
    """Parse the ten string columns and add ``problem``, ``bad_columns`` and, for failing rows, ``cells``.

    ``problem`` is the ``known_problem`` expression if non-null, otherwise the first of ``blank_id``,
    ``malformed`` and ``out_of_range`` that applies, or null if none does. Invalid cells become null.
    """
    passthrough_columns = [name for name in df.columns if name not in MOVIES.columns]
    malformed = {name: f"{name} IS NULL AND text.{name} != ''" for name in _PARSERS}
    out_of_range = {
        name: f"NOT ({condition})" for name, condition in MOVIES.checks.items()
    }
    invalid = {
        name: f"{malformed[name]} OR {out_of_range.get(name, 'false')}"
        for name in _PARSERS
    }
    validated = parse_movie_cells(df).selectExpr(
        "*",
        f"{names_where(invalid)} AS bad_columns",
        f"""coalesce({known_problem}, CASE
            WHEN text.id = '' THEN 'blank_id'
            WHEN {" OR ".join(malformed.values())} THEN 'malformed'
            WHEN {" OR ".join(out_of_range.values())} THEN 'out_of_range'
        END) AS problem""",
    )
    value_exprs = (
        (
            f"if({MOVIES.checks[name]}, {name}, NULL) AS {name}"
            if name in MOVIES.checks
            else name
        )
        for name in MOVIES.columns
    )
    return validated.selectExpr(
        *passthrough_columns,
        *value_exprs,
        "problem",
        "bad_columns",
        "if(problem IS NULL, NULL, to_json(text)) AS cells",
    )
