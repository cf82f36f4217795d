"""Strict string parsers that return null for invalid input.

Spark's built-in casts are too lenient for ingestion: they accept ``1.5d`` as a number and ``2020-03`` or
``2020-03-01 junk`` as a date. Each cast here is therefore guarded by a regex.
"""

from __future__ import annotations

INTEGER = r"[+-]?[0-9]++"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
PARTIAL_DATE = r"(?!0000)[0-9]{4}(?:-[0-9]{2}){0,2}"

# Accepted boolean strings, in lowercase.
TRUE_WORDS = ("1", "on", "t", "tr", "tru", "true", "y", "ye", "yes")
FALSE_WORDS = ("0", "of", "off", "f", "fa", "fal", "fals", "false", "n", "no")


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches the pattern."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def finite_or_null(number: str) -> str:
    """Return the number, or null if it is NaN or infinite and therefore not a valid measurement."""
    return f"if(abs({number}) < float('inf'), {number}, NULL)"


def to_integer(text: str, data_type: str = "bigint") -> str:
    """Parse optionally signed ASCII digits as an integer; null if it overflows ``data_type``."""
    return _cast_if(text, INTEGER, data_type)


def to_number(text: str, data_type: str = "double") -> str:
    """Parse decimal or scientific notation as a floating-point number; null if it overflows ``data_type``."""
    return f"if({matches(text, NUMBER)}, {finite_or_null(f'try_cast({text} AS {data_type})')}, NULL)"


def to_tenths(text: str) -> str:
    """Parse a numeric string as ``decimal(3,1)``, rounding half away from zero.

    Magnitudes are clamped to 99, so oversized values fail a range check instead of being reported as
    malformed. Rounding uses the original decimal digits, never an intermediate floating-point value.
    """
    as_double = f"try_cast({text} AS double)"
    return f"""CAST(CASE
        WHEN NOT {matches(text, NUMBER)} THEN NULL
        WHEN abs({as_double}) < 0.01 THEN 0
        WHEN abs({as_double}) < 99 THEN try_cast({text} AS decimal(3,1))
        ELSE 99 * int(sign({as_double}))
    END AS decimal(3,1))"""


def to_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_if(text, DATE, "date")


def to_partial_date(text: str) -> str:
    """Parse a valid yyyy-MM-dd, yyyy-MM or yyyy date. A missing month or day defaults to 1."""
    return _cast_if(text, PARTIAL_DATE, "date")


def to_boolean(text: str) -> str:
    """Parse one of ``TRUE_WORDS`` or ``FALSE_WORDS`` as a boolean, ignoring case."""
    is_true, is_false = (
        matches(text, f"(?i){'|'.join(words)}") for words in (TRUE_WORDS, FALSE_WORDS)
    )
    return f"CASE WHEN {is_true} THEN true WHEN {is_false} THEN false END"


def _cast_if(text: str, pattern: str, data_type: str) -> str:
    return f"if({matches(text, pattern)}, try_cast({text} AS {data_type}), NULL)"
