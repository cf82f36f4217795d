"""DuckDB SQL fragments shared by the reference queries, deliberately independent of the Spark implementation."""

TODAY = "DATE '2025-08-15'"
METRICS = ("popularity", "vote_average", "runtime", "budget", "revenue")
MOVIE_COLUMNS = ("id", "title", *METRICS, "overview", "release_date", "success")
MOVIE_COLUMN_LIST = ", ".join(MOVIE_COLUMNS)

INTEGER_PATTERN = r"'[+-]?[0-9]+'"
NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
DATE_PATTERN = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

FINITE_POPULARITY = "CASE WHEN isfinite(popularity) THEN popularity END"
BY_POPULARITY = f"{FINITE_POPULARITY} DESC NULLS LAST, id"

GENRE_MOVIES_CTE = """genre_movies AS (
    SELECT genres.name AS genre, genre_id, movies.*
    FROM movie_genres JOIN genres ON genres.id = genre_id JOIN movies ON movies.id = movie_id
)"""

CREDITED_MOVIES_CTE = "credited_movies AS (SELECT actor_id, movies.* FROM movie_actors JOIN movies ON id = movie_id)"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def clean_text_sql(expr: str) -> str:
    """Return SQL that normalizes line endings and control characters, trims, and maps null to an empty string."""
    normalized = rf"regexp_replace(coalesce({expr}, ''), '\r\n|\r', chr(10), 'g')"
    return strip(
        rf"regexp_replace({normalized}, '[\x00-\x08\x0B-\x1F\p{{Zl}}\p{{Zp}}]', ' ', 'g')"
    )


def normalize_name_sql(expr: str) -> str:
    """Return SQL that normalizes a name for comparison by lowercasing it and collapsing and trimming spaces."""
    return f"trim(regexp_replace(lower({expr}), ' +', ' ', 'g'), ' ')"


def strict_cast_sql(expr: str, pattern: str, data_type: str) -> str:
    """Return SQL that casts ``expr`` to ``data_type`` if it fully matches ``pattern``, otherwise null."""
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast({expr} AS {data_type}) END"


def json_type_sql(expr: str) -> str:
    """Return SQL for the JSON type of ``expr``, or an empty string if it is not valid JSON."""
    return f"CASE WHEN json_valid({expr}) THEN json_type({expr}) ELSE '' END"
