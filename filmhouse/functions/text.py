"""Text cleaning and normalization."""

from __future__ import annotations

# The code points with Unicode's White_Space property, as inclusive ranges.
WHITE_SPACE = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)

# Control characters other than tab and line feed, plus the line and paragraph separators.
UNPRINTABLE_PATTERN = r"[\x00-\x08\x0B-\x1F\x{2028}\x{2029}]"

# Fast path: most values are already clean, and this check is much cheaper than cleaning them.
_ALREADY_CLEAN_PATTERN = r"\A[!-~][ -\x{2027}]*+(?<=[!-~])\z"

_WHITE_SPACE_ESCAPES = "".join(
    f"\\u{code:04X}" for first, last in WHITE_SPACE for code in range(first, last + 1)
)


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, '{_WHITE_SPACE_ESCAPES}')"


def clean_text(text: str) -> str:
    """Normalize line endings to LF, replace control characters with spaces, and trim. Null becomes an empty string."""
    lf_normalized = rf"replace(replace({text}, '\r\n', '\n'), '\r', '\n')"
    cleaned = strip_whitespace(
        f"regexp_replace({lf_normalized}, r'{UNPRINTABLE_PATTERN}', ' ')"
    )
    return (
        f"coalesce(if({text} RLIKE r'{_ALREADY_CLEAN_PATTERN}', {text}, {cleaned}), '')"
    )


def normalize_name(text: str) -> str:
    """Normalize a name for comparison: lowercase, trim and collapse repeated spaces. Accents are preserved."""
    return f"trim(lower(if(contains({text}, '  '), regexp_replace({text}, '  +', ' '), {text})))"
