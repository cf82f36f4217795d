"""Date arithmetic expressions."""

from __future__ import annotations

import datetime

from filmhouse.functions.sql import literal


def decade(date_expr: str) -> str:
    """Return the date's year, rounded down to a multiple of ten."""
    return f"(year({date_expr}) - pmod(year({date_expr}), 10))"


def completed_years(start: str, today: datetime.date) -> str:
    """Count the full years from ``start`` to ``today``; negative if and only if ``start`` is later."""
    before_anniversary = (
        f"month({start}) * 100 + day({start}) > {today.month * 100 + today.day}"
    )
    return f"({today.year} - year({start}) - int({before_anniversary}))"


def in_year(date_expr: str, year: int) -> str:
    """Check whether the date falls in ``year``, using a range to allow Parquet predicate pushdown."""
    first_day = datetime.date(year, 1, 1)
    last_day = datetime.date(year, 12, 31)
    return (
        f"({date_expr} >= {literal(first_day)} AND {date_expr} <= {literal(last_day)})"
    )
