"""DuckDB reference queries for the search plans, using brute-force pairwise comparison."""

from filmhouse.plans.common_sql import BY_POPULARITY, TODAY, normalize_name_sql


def _search_terms_sql(topic: str) -> str:
    return f"(SELECT DISTINCT {normalize_name_sql('term')} AS term FROM questions WHERE topic = '{topic}' AND {normalize_name_sql('term')} <> '')"


def _edit_distance_sql(left: str, right: str) -> str:
    """Build SQL for edit distance by code point. DuckDB counts bytes, so map characters to single bytes first."""
    alphabet = f"list_distinct(string_split({left} || {right}, ''))"
    codes = "(SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) codes(code))"
    encoded = (
        f"translate({text}, array_to_string(list_sort({alphabet}), ''), {codes})"
        for text in (left, right)
    )
    return f"levenshtein({', '.join(encoded)})"


def closest(topic: str, names_sql: str, max_edits: int) -> str:
    """Build a subquery for the ``id``, ``name`` and ``distance`` of the closest match to each of a topic's terms."""
    return f"""(
    SELECT term, id, name, distance::INTEGER AS distance FROM {_search_terms_sql(topic)} LEFT JOIN (
        SELECT *, CASE WHEN strlen(term || text) = length(term || text) THEN levenshtein(term, text)
                       WHEN levenshtein(term, text) <= {4 * max_edits} THEN {_edit_distance_sql("term", "text")} END AS distance
        FROM {_search_terms_sql(topic)} JOIN {names_sql} ON abs(length(term) - length(text)) <= {max_edits}
        WHERE distance <= {max_edits}
        QUALIFY row_number() OVER (PARTITION BY term ORDER BY distance, {BY_POPULARITY}) = 1
    ) USING (term)
)"""


ACTOR_NAMES = (
    f"(SELECT id, name, popularity, {normalize_name_sql('name')} AS text FROM actors)"
)
_TITLES = f"(SELECT id, title AS name, popularity, {normalize_name_sql('title')} AS text FROM movies WHERE text <> '')"

REQUESTED_GENRES_CTE = f"""meanings AS (
    SELECT lower(name) AS piece, id, name FROM genres
    UNION ALL
    SELECT piece, id, name FROM genres JOIN (VALUES
        ('terror', 'Horror'), ('terror', 'Thriller'), ('suspenso', 'Horror'), ('suspenso', 'Thriller'),
        ('ciencia ficción', 'Science Fiction'), ('sci-fi', 'Science Fiction'),
        ('aventura', 'Adventure'), ('familiar', 'Family'), ('crimen', 'Crime')) synonyms(piece, name) USING (name)
), pieces AS (
    SELECT question_id, asked_at, unnest(string_split(coalesce(term, ''), '/')) AS typed
    FROM questions WHERE topic = 'genre'
), asked_genres AS (
    SELECT DISTINCT question_id, asked_at, if(known, id, NULL) AS genre_id, if(known, name, NULL) AS genre
    FROM (SELECT *, bool_and(id IS NOT NULL) OVER (PARTITION BY question_id) AS known
          FROM pieces LEFT JOIN meanings ON piece = {normalize_name_sql("typed")})
)"""

MOST_POPULAR_THIS_YEAR = f"""
SELECT row_number() OVER (ORDER BY {BY_POPULARITY})::INTEGER AS place, id, title, popularity,
       (SELECT count(*) FROM movie_genres WHERE movie_id = id) AS n_genres
FROM movies WHERE year(release_date) = year({TODAY}) QUALIFY place <= 10
"""

RECENT_RELEASES = f"""
SELECT id, title, release_date, ({TODAY} - release_date)::INTEGER AS days_ago FROM movies WHERE days_ago <= 7
"""

FILTER_MOVIES = """
SELECT id, title, vote_average, runtime, budget, revenue FROM movies
WHERE vote_average >= 7 AND runtime BETWEEN 80 AND 120 AND (success OR revenue > nullif(budget, 0))
"""

MOVIES_IN_GENRES = """
SELECT DISTINCT movies.id, title, release_date, popularity
FROM movies JOIN movie_genres ON movie_id = movies.id JOIN genres ON genres.id = genre_id
WHERE name IN ('Horror', 'Thriller')
"""

SEARCH_MOVIE_TEXT = """
SELECT term, id, title, contains(lower(title), lower(term)) AS in_title,
       contains(lower(coalesce(overview, '')), lower(term)) AS in_overview
FROM movies, (VALUES ('HARBOR'), ('100%'), ('_'), ('ZÓ')) terms(term) WHERE in_title OR in_overview
"""

SEARCH_TITLE_TERMS = f"""
SELECT term, count(id) AS n_matches, first(id ORDER BY {BY_POPULARITY}) AS movie_id,
       first(name ORDER BY {BY_POPULARITY}) AS title
FROM {_search_terms_sql("title")} LEFT JOIN {_TITLES} ON contains(text, term) GROUP BY term
"""

MATCH_NAME_TOKENS = rf"""
SELECT term, count(id) AS n_matches, first(id ORDER BY {BY_POPULARITY}) AS actor_id,
       first(name ORDER BY {BY_POPULARITY}) AS name
FROM (SELECT term, '%' || replace(regexp_replace(term, '[%_!]', '!\0', 'g'), ' ', '%') || '%' AS pattern
      FROM {_search_terms_sql("actor")})
LEFT JOIN {ACTOR_NAMES} ON text LIKE pattern ESCAPE '!' GROUP BY term
"""

LOOKUP_IGNORE_CASE = f"""
WITH names AS (
    SELECT 'title' AS kind, id, lower(title) AS text, popularity FROM movies
    UNION ALL SELECT 'actor', id, lower(name), popularity FROM actors
)
SELECT question_id, topic, count(id) AS n_matches, first(id ORDER BY {BY_POPULARITY}) AS best_id
FROM (SELECT DISTINCT * FROM questions WHERE topic IN ('title', 'actor'))
LEFT JOIN names ON kind = topic AND text = lower(term) GROUP BY question_id, topic
"""

RESOLVE_ACTOR_NAMES = f"SELECT term, id AS actor_id, name, distance FROM {closest('actor', ACTOR_NAMES, 2)}"

RESOLVE_TITLES = (
    f"SELECT term, id AS movie_id, distance FROM {closest('title', _TITLES, 3)}"
)

RESOLVE_GENRE_TERMS = (
    f"WITH {REQUESTED_GENRES_CTE} SELECT question_id, genre_id, genre FROM asked_genres"
)
