"""Queries that find NOT NULL, CHECK, UNIQUE and FOREIGN KEY violations. Parquet enforces no constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from filmhouse.functions.sql import exprs, names_where
from filmhouse.operators.joins import anti_join
from filmhouse.operators.reshape import stack_expr


def find_null_violations(
    df: DataFrame, row_key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``row_key`` and ``column_name`` for every null in the required ``columns``."""
    null_conditions = {column: f"{column} IS NULL" for column in columns}
    return df.filter(" OR ".join(null_conditions.values())).selectExpr(
        f"{row_key} AS row_key",
        f"explode({names_where(null_conditions)}) AS column_name",
    )


def find_check_violations(
    df: DataFrame, row_key: str, checks: Mapping[str, str], shown: str = "{}"
) -> DataFrame:
    """Return ``row_key``, ``column_name`` and ``bad_value`` for every failed check constraint.

    A null condition passes. ``shown`` is a SQL template for the reported value, formatted with the column name.
    """
    bad_value_exprs = {
        column: f"if(NOT ({condition}), string({shown.format(column)}), NULL)"
        for column, condition in checks.items()
    }
    check_results = df.selectExpr(
        f"{row_key} AS row_key", stack_expr(bad_value_exprs, "column_name", "bad_value")
    )
    return check_results.filter("bad_value IS NOT NULL")


def find_duplicate_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return duplicate keys in the combined inputs, with existing (``n_stored``) and incoming (``n_offered``) counts."""
    combined = existing.selectExpr(*keys, "true AS is_stored").union(
        incoming.selectExpr(*keys, "false")
    )
    return (
        combined.groupBy(*keys)
        .agg(
            *exprs(
                "count_if(is_stored) AS n_stored",
                "count_if(NOT is_stored) AS n_offered",
            )
        )
        .filter("n_stored + n_offered > 1")
    )


def find_foreign_key_violations(
    links: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    """Return each ``missing_id`` referenced by ``column`` but absent from ``parents``, with its count ``n_rows``."""
    referenced_ids = (
        links.selectExpr(f"{column} AS id")
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*exprs("count(*) AS n_rows"))
    )
    return anti_join(referenced_ids, parents, ["id"]).selectExpr(
        "id AS missing_id", "n_rows"
    )
