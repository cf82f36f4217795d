"""DuckDB reference queries for the load and audit plans."""

from filmhouse.plans.common_sql import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    MOVIE_COLUMN_LIST,
    MOVIE_COLUMNS,
    NUMBER_PATTERN,
    TODAY,
    clean_text_sql,
    json_type_sql,
    strict_cast_sql,
)
from filmhouse.plans.enrichment_sql import lookup_outcomes_sql


def typed_movies_cte(source: str) -> str:
    """Build the ``typed`` CTE: ``source`` rows with parsed values, ``<column>_text`` and validation flags."""
    parse_failures = (
        f"({name} IS NULL AND {name}_text <> '')" for name in MOVIE_COLUMNS
    )
    return f"""cleaned AS (
    SELECT * EXCLUDE ({MOVIE_COLUMN_LIST}), {", ".join(f"{clean_text_sql(name)} AS {name}_text" for name in MOVIE_COLUMNS)}
    FROM {source}
), parsed AS (
    SELECT *, {strict_cast_sql("id_text", INTEGER_PATTERN, "BIGINT")} AS id, title_text AS title,
           if(isfinite(try_cast(popularity_text AS FLOAT)),
              {strict_cast_sql("popularity_text", NUMBER_PATTERN, "FLOAT")}, NULL) AS popularity,
           round({strict_cast_sql("vote_average_text", NUMBER_PATTERN, "DECIMAL(38,18)")}, 1) AS vote_average,
           {strict_cast_sql("runtime_text", INTEGER_PATTERN, "SMALLINT")} AS runtime,
           {strict_cast_sql("budget_text", INTEGER_PATTERN, "BIGINT")} AS budget,
           {strict_cast_sql("revenue_text", INTEGER_PATTERN, "BIGINT")} AS revenue, overview_text AS overview,
           {strict_cast_sql("release_date_text", DATE_PATTERN, "DATE")} AS release_date,
           CASE WHEN lower(success_text) IN ('0', 'of', 'off') OR starts_with('false', lower(success_text))
                     OR starts_with('no', lower(success_text)) THEN false
                WHEN lower(success_text) IN ('1', 'on') OR starts_with('true', lower(success_text))
                     OR starts_with('yes', lower(success_text)) THEN true END AS success
    FROM cleaned
), typed AS MATERIALIZED (
    SELECT * REPLACE (if(abs(vote_average) > 99, 99, vote_average)::DECIMAL(3,1) AS vote_average),
           id_text = '' AS blank, {" OR ".join(parse_failures)} AS malformed,
           (vote_average NOT BETWEEN 0 AND 10 OR runtime < 0 OR budget < 0 OR revenue < 0) IS TRUE AS out_of_range,
           NOT (blank OR malformed OR out_of_range) AS valid
    FROM parsed
)"""


STAGED_MOVIES_CTE = f"""{typed_movies_cte("movie_staging")}, new_movies AS (
    SELECT * FROM typed WHERE valid AND id NOT IN (SELECT id FROM movies)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id) = 1
)"""

STAGED_CREDITS_CTE = f"""staged_credits AS (
    SELECT row_id, file_name, coalesce(movie_id, '') = '' OR coalesce(actor_id, '') = '' AS blank,
           {strict_cast_sql("trim(movie_id, ' ')", INTEGER_PATTERN, "BIGINT")} AS movie_id,
           {strict_cast_sql("trim(actor_id, ' ')", INTEGER_PATTERN, "BIGINT")} AS actor_id
    FROM cast_staging
)"""

_PERSONS_CTE = f"""records AS MATERIALIZED (
    SELECT person_id AS id, arg_min(body, attempt) AS body FROM person_replies
    WHERE status = '200' AND {json_type_sql("body")} = 'OBJECT' GROUP BY person_id
), fields AS (
    SELECT id, body->>'name' AS name, json_type(body, 'name') AS name_type, body->>'gender' AS code,
           {strict_cast_sql("(body->>'birthday')", DATE_PATTERN, "DATE")} AS birthday,
           if(json_type(body, 'popularity') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              try_cast(body->>'popularity' AS FLOAT), NULL) AS popularity
    FROM records
), persons AS (
    SELECT *, date_sub('year', birthday, {TODAY}) AS age, (code NOT IN ('0', '1', '2', '3')) IS TRUE AS bad_gender,
           (birthday > {TODAY} OR age > 150) IS TRUE AS bad_age
    FROM fields
), new_actors AS (
    SELECT id, name, age::SMALLINT AS age,
           ['Not set', 'Female', 'Male', 'Non-binary'][try_cast(code AS INTEGER) + 1] AS gender, popularity
    FROM persons WHERE name_type = 'VARCHAR' AND NOT bad_gender AND NOT bad_age AND id NOT IN (SELECT id FROM actors)
)"""

CLEAN_TEXT_CELLS = f"""
SELECT row_id, new_title AS title, new_overview AS overview,
       new_title IS DISTINCT FROM title OR new_overview IS DISTINCT FROM overview AS changed
FROM (SELECT *, {clean_text_sql("title")} AS new_title, {clean_text_sql("overview")} AS new_overview FROM movie_staging)
"""

_BAD_COLUMNS = ", ".join(
    f"if({name} IS NULL AND {name}_text <> '', ['{name}'], [])"
    for name in MOVIE_COLUMNS
)
CAST_STAGED_MOVIES = f"""
WITH {STAGED_MOVIES_CTE}
SELECT row_id, {MOVIE_COLUMN_LIST}, flatten([{_BAD_COLUMNS}]) AS bad_columns
FROM (SELECT * REPLACE (if(vote_average BETWEEN 0 AND 10, vote_average, NULL) AS vote_average,
                        if(runtime >= 0, runtime, NULL) AS runtime, if(budget >= 0, budget, NULL) AS budget,
                        if(revenue >= 0, revenue, NULL) AS revenue)
      FROM typed WHERE NOT blank)
"""

INSERT_IF_ABSENT = f"""
WITH {STAGED_MOVIES_CTE}
SELECT *, NULL::BIGINT AS source_row_id FROM movies
UNION ALL SELECT {MOVIE_COLUMN_LIST}, row_id FROM new_movies
"""

UPDATE_MOVIES_FROM_STAGING = f"""
WITH {STAGED_MOVIES_CTE}, latest AS (
    SELECT * FROM typed WHERE valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, row_id DESC) = 1
)
SELECT id, row_id AS source_row_id,
       movies.popularity AS old_popularity, coalesce(latest.popularity, movies.popularity) AS new_popularity,
       movies.vote_average AS old_vote_average, coalesce(latest.vote_average, movies.vote_average) AS new_vote_average,
       movies.revenue AS old_revenue, coalesce(latest.revenue, movies.revenue) AS new_revenue
FROM movies JOIN latest USING (id)
WHERE old_popularity IS DISTINCT FROM new_popularity OR old_vote_average IS DISTINCT FROM new_vote_average
   OR old_revenue IS DISTINCT FROM new_revenue
"""

LOAD_CAST_LINKS_QUARANTINE = f"""
WITH {STAGED_CREDITS_CTE}
SELECT row_id, staged.movie_id, staged.actor_id,
       CASE WHEN blank THEN 'blank_key'
            WHEN staged.movie_id IS NULL OR staged.actor_id IS NULL THEN 'malformed'
            WHEN staged.movie_id NOT IN (SELECT id FROM movies) THEN 'unknown_movie'
            WHEN staged.actor_id NOT IN (SELECT id FROM actors) THEN 'unknown_actor'
            WHEN EXISTS (FROM movie_actors WHERE movie_id = staged.movie_id AND actor_id = staged.actor_id)
                THEN 'already_stored'
            WHEN row_id > min(row_id) OVER (PARTITION BY staged.movie_id, staged.actor_id) THEN 'repeated'
            ELSE 'inserted' END AS outcome
FROM staged_credits staged
"""

CURATE_ACTORS = f"WITH {_PERSONS_CTE} SELECT *, false AS added FROM actors UNION ALL SELECT *, true FROM new_actors"

REFRESH_CATALOG = f"""
WITH {STAGED_MOVIES_CTE}, {_PERSONS_CTE}, {STAGED_CREDITS_CTE}, all_movies AS (
    SELECT id, title, false AS added FROM movies UNION ALL SELECT id, title, true FROM new_movies
), all_credits AS (
    SELECT * FROM movie_actors
    UNION ALL (SELECT movie_id, actor_id FROM staged_credits
               WHERE actor_id IN (SELECT id FROM actors UNION ALL SELECT id FROM new_actors)
               EXCEPT SELECT * FROM movie_actors)
)
SELECT *, (SELECT count(*) FROM movie_actors WHERE movie_id = movie.id) AS cast_before,
       (SELECT count(*) FROM all_credits WHERE movie_id = movie.id) AS cast_after,
       (SELECT count(*) FROM all_credits JOIN new_actors ON new_actors.id = actor_id
        WHERE movie_id = movie.id) AS new_actors
FROM all_movies movie
"""

_PERSON_REJECT_REASON = """CASE WHEN name_type IS DISTINCT FROM 'VARCHAR' THEN 'bad_name'
                          WHEN bad_gender THEN 'bad_gender' WHEN bad_age THEN 'bad_age' END"""

QUARANTINE_SUMMARY = f"""
WITH {STAGED_MOVIES_CTE}, {_PERSONS_CTE}, causes(table_name, problem, column_name) AS (
    SELECT 'movies', if(malformed, 'malformed', 'out_of_range'), unnest(bad_columns)
    FROM typed JOIN ({CAST_STAGED_MOVIES}) USING (row_id)
    UNION ALL
    SELECT 'actors', {_PERSON_REJECT_REASON},
           unnest([if(name_type = 'VARCHAR', NULL, 'name'), if(bad_gender, 'gender', NULL), if(bad_age, 'age', NULL)])
    FROM persons
    UNION ALL
    SELECT 'movie_actors',
           CASE WHEN outcome = 'malformed' THEN outcome WHEN has_movie THEN 'unknown_actor' ELSE 'unknown_movie' END,
           unnest([if(has_movie, NULL, 'movie_id'), if(has_actor, NULL, 'actor_id')])
    FROM (SELECT outcome, movie_id IN (SELECT id FROM movies UNION ALL SELECT id FROM new_movies) AS has_movie,
                 actor_id IN (SELECT id FROM actors UNION ALL SELECT id FROM new_actors) AS has_actor
          FROM ({LOAD_CAST_LINKS_QUARANTINE}) WHERE outcome <> 'blank_key')
)
SELECT *, count(*) AS n_rows FROM causes WHERE column_name IS NOT NULL GROUP BY ALL
"""

BACKFILL_CREDITED_ACTORS = f"""
WITH {_PERSONS_CTE}, {STAGED_CREDITS_CTE}, unknown AS (
    SELECT actor_id, count(*) AS n_rows, count(DISTINCT movies.id) AS n_movies
    FROM staged_credits LEFT JOIN movies ON movies.id = movie_id
    WHERE actor_id IS NOT NULL AND actor_id NOT IN (SELECT id FROM actors) GROUP BY actor_id
), fared AS (
    SELECT unknown.*,
           if(outcome = 'found', coalesce({_PERSON_REJECT_REASON}, 'inserted'), coalesce(outcome, 'missing')) AS fate
    FROM unknown LEFT JOIN {lookup_outcomes_sql("person_replies")} USING (actor_id) LEFT JOIN persons ON id = actor_id
)
SELECT actor_id, n_rows, if(fate = 'inserted', n_movies, 0) AS credits_loaded, fate AS outcome FROM fared
"""

DATABASE_BULK_WRITE = """
SELECT row_id, file_name, nullif(movie_id, '') AS movie_id, nullif(actor_id, '') AS actor_id FROM cast_staging
"""

CHECK_NOT_NULL = f"""
WITH {_PERSONS_CTE}
SELECT 'movie_staging' AS table_name, row_id AS row_key, 'id' AS column_name FROM movie_staging WHERE id IS NULL
UNION ALL SELECT 'movie_staging', row_id, 'title' FROM movie_staging WHERE title IS NULL
UNION ALL SELECT 'cast_staging', row_id, 'movie_id' FROM cast_staging WHERE movie_id IS NULL
UNION ALL SELECT 'cast_staging', row_id, 'actor_id' FROM cast_staging WHERE actor_id IS NULL
UNION ALL SELECT 'person_replies', id, 'name' FROM persons WHERE name IS NULL
"""

CHECK_DOMAINS = f"""
WITH {STAGED_MOVIES_CTE}, {_PERSONS_CTE}
SELECT 'movie_staging' AS table_name, row_id AS row_key, 'vote_average' AS column_name, vote_average_text AS bad_value
FROM typed WHERE vote_average NOT BETWEEN 0 AND 10
UNION ALL SELECT 'movie_staging', row_id, 'runtime', runtime_text FROM typed WHERE runtime < 0
UNION ALL SELECT 'movie_staging', row_id, 'budget', budget_text FROM typed WHERE budget < 0
UNION ALL SELECT 'movie_staging', row_id, 'revenue', revenue_text FROM typed WHERE revenue < 0
UNION ALL SELECT 'person_replies', id, 'gender', code FROM persons WHERE bad_gender
UNION ALL SELECT 'person_replies', id, 'age', birthday::VARCHAR FROM persons WHERE bad_age
"""

CHECK_UNIQUE = f"""
WITH {STAGED_MOVIES_CTE}, {STAGED_CREDITS_CTE}, occurrences(table_name, key_text, is_stored) AS (
    SELECT 'movies', id::VARCHAR, true FROM movies
    UNION ALL SELECT 'movies', id::VARCHAR, false FROM typed
    UNION ALL SELECT 'movie_actors', movie_id || ',' || actor_id, true FROM movie_actors
    UNION ALL SELECT 'movie_actors', movie_id || ',' || actor_id, false FROM staged_credits
    UNION ALL SELECT 'genres', name, true FROM genres
)
SELECT table_name, key_text, count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_staged
FROM occurrences WHERE key_text IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS = f"WITH {STAGED_CREDITS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{parent}_id' AS column_name, {parent}_id AS missing_id, count(*) AS n_rows
        FROM {child_table} ANTI JOIN {parent}s ON id = {parent}_id WHERE {parent}_id IS NOT NULL GROUP BY ALL"""
    for name, child_table, parents in (
        ("cast_staging", "staged_credits", ("movie", "actor")),
        ("movie_actors", "movie_actors", ("movie", "actor")),
        ("movie_genres", "movie_genres", ("movie", "genre")),
    )
    for parent in parents
)
