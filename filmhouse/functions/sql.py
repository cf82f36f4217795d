"""Helpers for safely embedding identifiers and literals in SQL expression strings."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# "$" is escaped because Spark would otherwise expand "${...}" inside the literal.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns for methods that do not accept strings, such as ``agg``."""
    return [expr(expression) for expression in expressions]


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | datetime.date | None) -> str:
    """Format a value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return str(value)


def literals(values: Iterable[str | int]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(literal(value) for value in values)


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, preserving their order."""
    entries = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({entries}))"
