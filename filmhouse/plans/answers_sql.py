"""DuckDB reference queries for the plans that answer questions with movie lists."""

from filmhouse.plans.common_sql import (
    BY_POPULARITY,
    CREDITED_MOVIES_CTE,
    normalize_name_sql,
)
from filmhouse.plans.search_sql import ACTOR_NAMES, REQUESTED_GENRES_CTE, closest

ANSWER_ACTOR_QUESTIONS = f"""
WITH {CREDITED_MOVIES_CTE}, careers AS (
    SELECT actor_id AS id, count(*) AS n, list(credited_movies.id ORDER BY {BY_POPULARITY})[:5] AS best
    FROM credited_movies GROUP BY actor_id
)
SELECT question_id,
       CASE WHEN id IS NULL THEN 'unanswerable' WHEN n IS NULL THEN 'no_results' ELSE 'answered' END AS status,
       id AS actor_id, if(id IS NULL, NULL, coalesce(n, 0)) AS n_movies,
       if(id IS NULL, NULL, coalesce(best, [])) AS top_movie_ids
FROM (SELECT DISTINCT question_id, {normalize_name_sql("term")} AS term FROM questions WHERE topic = 'actor')
LEFT JOIN {closest("actor", ACTOR_NAMES, 2)} USING (term) LEFT JOIN careers USING (id)
"""

ANSWER_GENRE_QUESTIONS = f"""
WITH {REQUESTED_GENRES_CTE}, matches AS (
    SELECT DISTINCT question_id, id, popularity
    FROM asked_genres JOIN movie_genres USING (genre_id) JOIN movies ON id = movie_id
    WHERE year(release_date) = year(asked_at)
)
SELECT question_id, answerable, if(answerable, count(id), NULL) AS n_movies,
       if(answerable, coalesce(list(id ORDER BY {BY_POPULARITY}) FILTER (id IS NOT NULL), [])[:10], NULL)
           AS top_movie_ids
FROM (SELECT DISTINCT question_id, genre_id IS NOT NULL AS answerable FROM asked_genres)
LEFT JOIN matches USING (question_id) GROUP BY question_id, answerable
"""
