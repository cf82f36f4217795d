"""Parse raw person service records and load them into the actors table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from filmhouse.catalog.schema import ACTORS, GENDERS
from filmhouse.catalog.store import Catalog
from filmhouse.functions.dates import completed_years
from filmhouse.functions.json_text import (
    is_json_null,
    is_json_object,
    json_number,
    json_string,
)
from filmhouse.functions.parsing import to_date
from filmhouse.functions.sql import literal, names_where
from filmhouse.ingest.load import LoadResult, load_rows
from filmhouse.operators.ranking import first_per_key

# Read the fields as variants so that values of the wrong JSON type are detected instead of coerced.
RECORD_SCHEMA = "name variant, birthday variant, gender variant, popularity variant"

# Validation checks on the output of ``parse_records``. A check that evaluates to null passes.
RECORD_CHECKS = {
    "gender": "given.gender IS NULL OR gender IS NOT NULL",
    "age": ACTORS.checks["age"],
}


def extract_person_records(responses: DataFrame) -> DataFrame:
    """Return each ``actor_id``'s ``payload``: the earliest status-200 body that is a JSON object."""
    valid = responses.filter(f"status = '200' AND {is_json_object('body')}").select(
        "person_id", "attempt", "body"
    )
    return first_per_key(valid, ["person_id"], "attempt").selectExpr(
        "person_id AS actor_id", "body AS payload"
    )


def parse_payload(records: DataFrame) -> DataFrame:
    """Add a ``record`` struct column by parsing ``payload`` with ``RECORD_SCHEMA``."""
    return records.selectExpr("*", f"from_json(payload, '{RECORD_SCHEMA}') AS record")


def parse_records(records: DataFrame, today: datetime.date) -> DataFrame:
    """Return each record's unvalidated actor columns, its ``payload``, and a ``given`` struct of source values."""
    gender_cases = " ".join(
        f"WHEN {code} THEN {literal(label)}" for code, label in enumerate(GENDERS)
    )
    with_birthday = parse_payload(records).selectExpr(
        "*", f"{to_date(json_string('record.birthday'))} AS birthday"
    )
    return with_birthday.selectExpr(
        "actor_id AS id",
        f"{json_string('record.name')} AS name",
        f"smallint({completed_years('birthday', today)}) AS age",
        f"CASE {json_number('record.gender')} {gender_cases} END AS gender",
        f"{json_number('record.popularity', 'float')} AS popularity",
        "payload",
        f"""struct(if({is_json_null("record.gender")}, NULL, string(record.gender)) AS gender,
                   string(birthday) AS age) AS given""",
    )


def load_person_records(
    catalog: Catalog, records: DataFrame, today: datetime.date
) -> LoadResult:
    """Insert the people not yet in the actors table, with their age as of ``today``.

    ``records`` must have one ``payload`` per ``actor_id``, like the output of ``extract_person_records``
    or the ``found`` rows of an enrichment job. Records with a missing name, an unknown gender code or
    an out-of-range age are quarantined.
    """
    failure_conditions = {"name": "name IS NULL"} | {
        name: f"NOT ({check})" for name, check in RECORD_CHECKS.items()
    }
    flagged = parse_records(records, today).selectExpr(
        "*", f"{names_where(failure_conditions)} AS bad_columns"
    )
    validated = flagged.selectExpr(
        *ACTORS.columns,
        "string(NULL) AS source_file",
        "id AS source_row_id",
        "concat('bad_', get(bad_columns, 0)) AS problem",
        "bad_columns",
        "if(size(bad_columns) = 0, NULL, payload) AS cells",
    )
    return load_rows(catalog, ACTORS, validated, ["source_row_id"])
