"""Inserts, updates and deletes that enforce the catalogue's constraints.

Each statement is fully validated before any write, so a rejected statement has no effect. Its rows
and expressions are evaluated once for validation and again for the write, so they must be deterministic.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from filmhouse.catalog.constraints import (
    find_check_violations,
    find_foreign_key_violations,
    find_null_violations,
    find_duplicate_keys,
)
from filmhouse.catalog.schema import (
    ENTITY_TABLES,
    LINEAGE_COLUMNS,
    LINK_TABLES,
    TABLES,
    TableSpec,
    get_foreign_keys_to,
)
from filmhouse.catalog.store import Catalog
from filmhouse.operators.joins import lookup_join, get_existing_keys
from filmhouse.workspace import run_concurrently

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Insert:
    """Insert ``rows``, filling missing columns with null. A duplicate key is an error."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Update:
    """Update the rows matching ``condition``, using SQL expressions evaluated against the old values."""

    table: str
    assignments: Mapping[str, str]
    condition: str = "true"


@dataclass(frozen=True)
class Delete:
    """Delete the rows matching ``condition``, cascading to the link tables."""

    table: str
    condition: str = "true"


Statement = Insert | Update | Delete


class Change(NamedTuple):
    """A statement's result: its type, affected row count and affected rows (with the new values for updates)."""

    statement_type: str
    affected: int
    rows: DataFrame


class ConstraintViolation(ValueError):
    """A statement violated a constraint. ``kind`` is ``not_null``, ``check``, ``unique`` or ``foreign_key``."""

    def __init__(self, table: str, kind: str, example: str) -> None:
        super().__init__(
            f"The change breaks a {kind} constraint of {table}, for example {example}"
        )
        self.table = table
        self.kind = kind


def execute(catalog: Catalog, statement: Statement) -> Change:
    """Validate and apply a statement, or raise ``ConstraintViolation``."""
    match statement:
        case Insert(table, rows):
            change = _insert(catalog, TABLES[table], rows)
        case Update(table, assignments, condition):
            change = _update(catalog, TABLES[table], assignments, condition)
        case Delete(table, condition):
            change = delete_from_tables(catalog, {table: condition})[table]
        case _:
            raise TypeError(f"Not a statement: {statement!r}")
    _log.info(
        "%s affected %d rows of %s", change.statement_type, change.affected, table
    )
    return change


def delete_from_tables(
    catalog: Catalog, conditions: Mapping[str, str]
) -> dict[str, Change]:
    """Delete the rows matching each table's condition, rewriting each affected table only once."""
    deleted = {
        name: catalog.read(name).filter(condition)
        for name, condition in conditions.items()
    }
    counts = run_concurrently(catalog.spark, *(df.count for df in deleted.values()))
    changes = {
        name: Change("DELETE", n, deleted[name])
        for name, n in zip(deleted, counts, strict=True)
    }
    tables_with_deletes = {name for name, change in changes.items() if change.affected}

    def rewrite_table(spec: TableSpec) -> None:
        table = catalog.table(spec.name)
        existing = table.read()
        remaining = existing.filter(
            f"({conditions.get(spec.name, 'false')}) IS NOT TRUE"
        )
        for column, parent in spec.parents.items():
            if parent in tables_with_deletes:
                deleted_keys = deleted[parent].selectExpr(f"id AS {column}")
                remaining = lookup_join(
                    remaining, deleted_keys, [column], "left_anti", like=existing
                )
        table.replace(remaining)

    # Rewrite link tables first so that a partial failure leaves no orphans and the job can be retried.
    for table_group in (LINK_TABLES, ENTITY_TABLES):
        affected_specs = [
            spec
            for spec in table_group
            if tables_with_deletes & {spec.name, *spec.parents.values()}
        ]
        run_concurrently(
            catalog.spark, *(partial(rewrite_table, spec) for spec in affected_specs)
        )
    return changes


def seed(
    catalog: Catalog, tables: Mapping[str, DataFrame]
) -> dict[str, Change | ConstraintViolation]:
    """Insert each table's rows, parent tables first, and return the outcome per table.

    Each insert is all-or-nothing, and a constraint violation in one table does not stop the others.
    """
    outcomes: dict[str, Change | ConstraintViolation] = {}

    def try_insert(name: str) -> None:
        try:
            outcomes[name] = execute(catalog, Insert(name, tables[name]))
        except ConstraintViolation as violation:
            outcomes[name] = violation

    for table_group in (ENTITY_TABLES, LINK_TABLES):
        run_concurrently(
            catalog.spark,
            *(
                partial(try_insert, name)
                for name in tables
                if TABLES[name] in table_group
            ),
        )
    return outcomes


def _insert(catalog: Catalog, spec: TableSpec, df: DataFrame) -> Change:
    _require_columns(spec, set(df.columns) - set(LINEAGE_COLUMNS))
    table = catalog.table(spec.name)
    df = table.conform(df)
    _raise_on_violation(
        spec, _build_violation_queries(catalog, spec, df, table.read(), spec.columns)
    )
    inserted = table.append(df)
    return Change("INSERT", inserted.count(), inserted.drop(*LINEAGE_COLUMNS))


def _update(
    catalog: Catalog, spec: TableSpec, assignments: Mapping[str, str], condition: str
) -> Change:
    _require_columns(spec, assignments)
    table = catalog.table(spec.name)
    projection = (
        (
            f"if(_matched, CAST(({assignments[name]}) AS {data_type}), {name}) AS {name}"
            if name in assignments
            else name
        )
        for name, data_type in table.columns.items()
    )
    result = (
        table.read()
        .selectExpr("*", f"({condition}) IS TRUE AS _matched")
        .selectExpr(*projection, "_matched")
    )
    updated = result.filter("_matched").select(*spec.columns)
    n_updated = updated.count()
    if n_updated:
        violations = _build_violation_queries(
            catalog, spec, updated, result.filter("NOT _matched"), assignments
        )
        if "id" in assignments:
            orphans = (
                find_foreign_key_violations(catalog.read(link), column, result)
                for link, column in get_foreign_keys_to(spec.name)
            )
            violations += [("foreign_key", df) for df in orphans]
        _raise_on_violation(spec, violations)
        table.replace(result)
    return Change("UPDATE", n_updated, updated)


def _require_columns(spec: TableSpec, columns: Iterable[str]) -> None:
    if unknown := sorted(set(columns) - set(spec.columns)):
        raise ValueError(f"{spec.name} has no column {', '.join(unknown)}.")


def _build_violation_queries(
    catalog: Catalog,
    spec: TableSpec,
    incoming: DataFrame,
    existing: DataFrame,
    modified_columns: Collection[str],
) -> list[tuple[str, DataFrame]]:
    """Build queries for violations on ``modified_columns`` caused by adding ``incoming`` rows to ``existing``."""
    row_key = f"struct({', '.join(spec.key)})"
    violations = []
    if required := [column for column in spec.not_null if column in modified_columns]:
        violations.append(
            ("not_null", find_null_violations(incoming, row_key, required))
        )
    if checks := {
        column: condition
        for column, condition in spec.checks.items()
        if column in modified_columns
    }:
        violations.append(("check", find_check_violations(incoming, row_key, checks)))
    for keys in spec.unique_keys:
        if any(key in modified_columns for key in keys):
            duplicates = find_duplicate_keys(
                get_existing_keys(existing, incoming, keys), incoming, keys
            )
            violations.append(("unique", duplicates.filter("n_offered > 0")))
    for column, parent in spec.parents.items():
        if column in modified_columns:
            violations.append(
                (
                    "foreign_key",
                    find_foreign_key_violations(incoming, column, catalog.read(parent)),
                )
            )
    return violations


def _raise_on_violation(
    spec: TableSpec, violations: list[tuple[str, DataFrame]]
) -> None:
    """Run all violation queries as one job and raise ``ConstraintViolation`` for the first non-empty one."""
    if not violations:
        return
    examples = (
        df.selectExpr(
            f"struct({index} AS number, to_json(struct(*)) AS example) AS finding"
        )
        for index, (_, df) in enumerate(violations)
    )
    first_violation = (
        reduce(DataFrame.union, examples).selectExpr("min(finding)").first()[0]
    )
    if first_violation:
        raise ConstraintViolation(
            spec.name, violations[first_violation.number][0], first_violation.example
        )
