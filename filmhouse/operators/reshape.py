"""Helpers to union DataFrames, unpivot columns and build literal tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from filmhouse.functions.sql import literal, literals


def labelled_union(label: str, /, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames that have the same columns, prepending a column ``label`` with each input's name."""
    labelled = (
        df.selectExpr(f"{literal(name)} AS {label}", "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def stack_expr(named_exprs: Mapping[str, str], label: str, value_col: str) -> str:
    """Build a ``stack`` call that unpivots ``named_exprs``, with names in ``label`` and values in ``value_col``."""
    pairs = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in named_exprs.items()
    )
    return f"stack({len(named_exprs)}, {pairs}) AS ({label}, {value_col})"


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[str | int | None]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals inlined in the query plan, so it needs no Python worker."""
    structs = ", ".join(f"struct({literals(row)})" for row in rows)
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline(CAST(array({structs}) AS array<struct<{schema}>>))"
    )
