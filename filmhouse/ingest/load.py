"""Shared load logic: insert valid rows, quarantine invalid rows, and report each row's outcome."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from filmhouse.catalog.schema import LINEAGE_COLUMNS, TABLES, TableSpec
from filmhouse.catalog.store import Catalog
from filmhouse.functions.sql import exprs
from filmhouse.operators.joins import lookup_join
from filmhouse.operators.reshape import labelled_union
from filmhouse.sources.table import Table
from filmhouse.workspace import materialize, materialize_if_large, run_concurrently

# Rows with a blank key are skipped silently. Any other problem makes a row invalid.
IS_BLANK = "problem IN ('blank_id', 'blank_key')"
IS_BAD = f"NOT {IS_BLANK}"

QUARANTINE_COLUMNS = {
    **LINEAGE_COLUMNS,
    "problem": "string",
    "bad_columns": "array<string>",
    "cells": "string",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: all input rows after validation (``checked``) and the ``inserted`` rows."""

    spec: TableSpec
    checked: DataFrame
    inserted: DataFrame

    def outcomes(self) -> DataFrame:
        """Return the lineage, key and ``outcome`` of every row in a row-level load.

        The outcome is the row's ``problem`` if set, otherwise ``already_stored``, ``repeated`` or ``inserted``.
        """
        lineage_expr = f"struct({', '.join(LINEAGE_COLUMNS)})"
        inserted_lineage = self.inserted.selectExpr(
            *self.spec.key, f"{lineage_expr} AS winner"
        )
        input_rows = self.checked.select(*LINEAGE_COLUMNS, *self.spec.key, "problem")
        return lookup_join(
            input_rows, inserted_lineage, self.spec.key, "left"
        ).selectExpr(
            *LINEAGE_COLUMNS,
            *self.spec.key,
            f"""CASE
                WHEN problem IS NOT NULL THEN problem
                WHEN winner IS NULL THEN 'already_stored'
                WHEN winner = {lineage_expr} THEN 'inserted'
                ELSE 'repeated'
            END AS outcome""",
        )

    def file_counts(self, files: DataFrame) -> DataFrame:
        """Add ``n_rows``, ``n_blank``, ``n_bad`` and ``inserted`` counts for each ``file_name`` in ``files``."""
        input_rows = self.checked.selectExpr(
            "source_file AS file_name", "problem", "true AS offered"
        )
        counts = (
            input_rows.union(self.inserted.selectExpr("source_file", "NULL", "false"))
            .groupBy("file_name")
            .agg(
                *exprs(
                    "count_if(offered) AS n_rows",
                    f"count_if({IS_BLANK}) AS n_blank",
                    f"count_if({IS_BAD}) AS n_bad",
                    "count_if(NOT offered) AS inserted",
                )
            )
        )
        return files.join(counts, "file_name", "left").fillna(0)


def quarantine(catalog: Catalog, table_name: str) -> Table:
    """Return the quarantine table for ``table_name``; ``cells`` holds each rejected row as JSON."""
    return Table(
        catalog.spark,
        f"{catalog.root}/quarantine/{table_name}",
        {**QUARANTINE_COLUMNS, "digest": "string"},
    )


def count_quarantine_reasons(catalog: Catalog) -> DataFrame:
    """Count quarantined rows by ``table_name``, ``problem`` and each failing ``column_name``."""
    quarantined = labelled_union(
        "table_name", **{name: quarantine(catalog, name).read() for name in TABLES}
    )
    reasons = quarantined.selectExpr(
        "table_name", "problem", "explode_outer(bad_columns) AS column_name"
    )
    return reasons.groupBy(*reasons.columns).agg(*exprs("count(*) AS n_rows"))


def load_rows(
    catalog: Catalog, spec: TableSpec, validated: DataFrame, order_by: Sequence[str]
) -> LoadResult:
    """Insert the first valid row for each new key, and quarantine invalid rows.

    ``validated`` has the table's columns and ``QUARANTINE_COLUMNS``; ``problem`` is null for a valid
    row. ``order_by`` lists the lineage columns that order rows for deduplication.
    """
    validated = materialize(validated)
    invalid = (
        validated.filter(IS_BAD)
        .select(*QUARANTINE_COLUMNS)
        .selectExpr("*", "sha1(to_json(struct(*))) AS digest")
    )
    quarantine_table = quarantine(catalog, spec.name)
    inserted, _ = run_concurrently(
        catalog.spark,
        lambda: _insert_valid_rows(catalog, spec, validated, order_by),
        lambda: quarantine_table.append(quarantine_table.unseen(invalid, ["digest"])),
    )
    return LoadResult(spec, validated, inserted)


def load_valid_files(
    catalog: Catalog, spec: TableSpec, validated: DataFrame
) -> LoadResult:
    """Insert the first valid row for each new key in file and row order, skipping files with any invalid row."""
    validated = materialize(validated)
    rejected_files = materialize_if_large(
        validated.filter(IS_BAD).select("source_file").distinct()
    )
    accepted = lookup_join(validated, rejected_files, ["source_file"], "left_anti")
    return LoadResult(
        spec,
        validated,
        _insert_valid_rows(catalog, spec, accepted, list(LINEAGE_COLUMNS)),
    )


def _insert_valid_rows(
    catalog: Catalog, spec: TableSpec, validated: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    valid_rows = validated.filter("problem IS NULL").select(
        *spec.columns, *LINEAGE_COLUMNS
    )
    inserted = catalog.table(spec.name).insert_new(
        valid_rows, spec.key, ", ".join(order_by)
    )
    if _log.isEnabledFor(logging.INFO):
        _log.info("Inserted %d rows into %s", inserted.count(), spec.name)
    return inserted
