"""Straightforward DuckDB reference queries for the analytics reports."""

from filmhouse.plans.common_sql import (
    BY_POPULARITY,
    CREDITED_MOVIES_CTE,
    GENRE_MOVIES_CTE,
    FINITE_POPULARITY,
    TODAY,
)

_COSTARS_CTE = """costars AS MATERIALIZED (
    SELECT DISTINCT one.actor_id, other.actor_id AS costar_id
    FROM movie_actors one JOIN movie_actors other USING (movie_id)
)"""

MOVIES_WITH_GENRES = f"""
WITH {GENRE_MOVIES_CTE} SELECT id AS movie_id, title, release_date, genre_id, genre FROM genre_movies
"""

MOVIE_RETURNS = f"""
SELECT id, revenue - budget AS profit, profit / nullif(budget, 0) AS return_on_budget,
       (decade(release_date) * 10)::INTEGER AS decade, dayofweek(release_date)::INTEGER AS release_weekday,
       ({TODAY} - release_date)::INTEGER AS days_since_release, (runtime // 60)::INTEGER AS full_hours,
       split_part(title, ':', 1) AS main_title, length(overview)::INTEGER AS overview_length
FROM movies
"""

ABOVE_YEAR_AVERAGE = """
SELECT id, title, year(release_date)::INTEGER AS release_year, vote_average,
       avg(vote_average) OVER same_year AS year_mean, avg(vote_average) OVER () AS overall_mean
FROM movies WINDOW same_year AS (PARTITION BY year(release_date))
QUALIFY release_date IS NOT NULL
    AND vote_average * count(vote_average) OVER same_year > sum(vote_average) OVER same_year
    AND vote_average * count(vote_average) OVER () > sum(vote_average) OVER ()
"""

CAST_SIZE_BY_MOVIE = f"""
SELECT movie_id AS id, title, count(actor_id) AS cast_size, count(*) FILTER (gender = 'Female') AS n_female,
       avg(age) AS mean_age, first(actor_id ORDER BY {FINITE_POPULARITY} DESC NULLS LAST, actor_id) AS star_id
FROM (SELECT id AS movie_id, title FROM movies)
LEFT JOIN movie_actors USING (movie_id) LEFT JOIN actors ON actors.id = actor_id GROUP BY movie_id, title
"""

RELEASE_COMPETITION = f"""
WITH {GENRE_MOVIES_CTE}
SELECT own.id AS movie_id, own.genre_id, count(rival.id) AS n_rivals,
       coalesce(sum(rival.budget), 0)::BIGINT AS rival_budget
FROM genre_movies own LEFT JOIN genre_movies rival
  ON rival.genre_id = own.genre_id AND rival.id <> own.id AND abs(rival.release_date - own.release_date) <= 7
WHERE own.release_date IS NOT NULL GROUP BY ALL
"""

UNLINKED_ENTITIES = """
SELECT 'movie_without_cast' AS gap, id, title AS name FROM movies WHERE id NOT IN (SELECT movie_id FROM movie_actors)
UNION ALL SELECT 'cast_but_no_genre', id, title FROM movies
          WHERE id IN (SELECT movie_id FROM movie_actors EXCEPT SELECT movie_id FROM movie_genres)
UNION ALL SELECT 'actor_without_movie', id, name FROM actors WHERE id NOT IN (SELECT actor_id FROM movie_actors)
UNION ALL SELECT 'genre_without_movie', id, name FROM genres WHERE id NOT IN (SELECT genre_id FROM movie_genres)
"""

CATALOG_KPIS = """
SELECT metric, amount::BIGINT AS amount, row_number() OVER (ORDER BY amount DESC, metric)::INTEGER AS place FROM (
    SELECT 'n_movies' AS metric, count(*) AS amount FROM movies
    UNION ALL SELECT 'n_actors', count(*) FROM actors
    UNION ALL SELECT 'n_credits', count(*) FROM movie_actors
    UNION ALL SELECT 'n_successful', count(*) FROM movies WHERE success
    UNION ALL SELECT 'total_budget', coalesce(sum(budget), 0) FROM movies
    UNION ALL SELECT 'total_revenue', coalesce(sum(revenue), 0) FROM movies
    UNION ALL SELECT 'total_runtime', coalesce(sum(runtime), 0) FROM movies
)
"""

ACTOR_FILMOGRAPHIES = """
SELECT actor_id, name, movie_id, title, release_date,
       row_number() OVER (PARTITION BY actor_id ORDER BY release_date NULLS LAST, movie_id) AS film_no
FROM movie_actors JOIN actors ON actors.id = actor_id JOIN movies ON movies.id = movie_id
"""

ACTOR_CAREER_PROGRESS = f"""
WITH {CREDITED_MOVIES_CTE}
SELECT actor_id, id AS movie_id, release_date,
       (sum(coalesce(revenue, 0)) OVER (career ROWS UNBOUNDED PRECEDING))::BIGINT AS running_revenue,
       avg(vote_average) OVER (career ROWS 4 PRECEDING) AS moving_vote
FROM (SELECT DISTINCT * FROM credited_movies) WHERE release_date IS NOT NULL
WINDOW career AS (PARTITION BY actor_id ORDER BY release_date, id)
"""

ACTOR_GENRE_PROFILE = f"""
WITH {GENRE_MOVIES_CTE}
SELECT actor_id, genre, count(*) AS n_movies, sum(revenue)::BIGINT AS total_revenue, avg(vote_average) AS mean_vote,
       count(*) / any_value(career_size) AS career_share
FROM (SELECT *, count(*) OVER (PARTITION BY actor_id) AS career_size FROM movie_actors)
JOIN genre_movies ON id = movie_id GROUP BY actor_id, genre
"""

VERSATILE_ACTORS = f"""
WITH {CREDITED_MOVIES_CTE}
SELECT actor_id, actors.name, count(DISTINCT genre_id) AS n_genres,
       string_agg(DISTINCT genres.name, ',' ORDER BY genres.name) AS genre_list, count(DISTINCT movie.id) AS n_movies,
       count(DISTINCT movie.id) FILTER (success) AS n_successful, count(DISTINCT year(release_date)) AS n_years
FROM credited_movies movie JOIN actors ON actors.id = actor_id
LEFT JOIN movie_genres ON movie_id = movie.id LEFT JOIN genres ON genres.id = genre_id
GROUP BY actor_id, actors.name HAVING n_genres >= 5
"""

_SET_RESULTS = " UNION ALL ".join(
    f"SELECT '{operation.replace(' ', '_')}' AS operation, actor_id FROM (FROM comedy {operation} FROM drama)"
    for operation in (
        "union",
        "intersect",
        "except",
        "union all",
        "intersect all",
        "except all",
    )
)
GENRE_ACTOR_SETS = f"""
WITH {GENRE_MOVIES_CTE},
     comedy AS (SELECT actor_id FROM movie_actors JOIN genre_movies ON id = movie_id WHERE genre = 'Comedy'),
     drama AS (SELECT actor_id FROM movie_actors JOIN genre_movies ON id = movie_id WHERE genre = 'Drama')
SELECT operation, actor_id, count(*) AS copies FROM ({_SET_RESULTS}) GROUP BY ALL
"""

GENRE_STATISTICS = f"""
WITH {GENRE_MOVIES_CTE}
SELECT genre, count(*) AS n_movies, sum(budget)::BIGINT AS total_budget, sum(revenue)::BIGINT AS total_revenue,
       avg(vote_average) AS mean_vote, avg({FINITE_POPULARITY}) AS mean_popularity, min(runtime) AS min_runtime,
       max(runtime) AS max_runtime, avg(success::INTEGER) AS success_rate
FROM genre_movies GROUP BY genre
"""

GENRE_YEAR_SUBTOTALS = """
WITH dated AS (SELECT id, year(release_date)::INTEGER AS release_year, revenue FROM movies), linked AS (
    SELECT name AS genre, release_year, revenue
    FROM dated LEFT JOIN movie_genres ON movie_id = dated.id LEFT JOIN genres ON genres.id = genre_id
)
SELECT grain, genre, release_year, count(*) AS n_movies, sum(revenue)::BIGINT AS total_revenue FROM (
    SELECT 'genre_year' AS grain, genre, release_year, revenue FROM linked
    UNION ALL SELECT 'genre', genre, NULL, revenue FROM linked
    UNION ALL SELECT 'year', NULL, release_year, revenue FROM dated
    UNION ALL SELECT 'total', NULL, NULL, revenue FROM dated
) GROUP BY ALL
"""

TOP_MOVIES_PER_GENRE = f"""
WITH {GENRE_MOVIES_CTE}
SELECT genre, year(release_date)::INTEGER AS release_year,
       row_number() OVER (rivals ORDER BY vote_average DESC, {BY_POPULARITY})::INTEGER AS place,
       id AS movie_id, title, vote_average, rank() OVER (rivals ORDER BY vote_average DESC)::INTEGER AS vote_rank,
       dense_rank() OVER (rivals ORDER BY vote_average DESC)::INTEGER AS dense_vote_rank
FROM genre_movies WHERE vote_average IS NOT NULL AND release_date IS NOT NULL
WINDOW rivals AS (PARTITION BY genre, year(release_date)) QUALIFY place <= 3
"""

GENRE_REVENUE_YEAR_ON_YEAR = f"""
WITH {GENRE_MOVIES_CTE}, years AS (
    SELECT genre, year(release_date)::INTEGER AS release_year, sum(coalesce(revenue, 0))::BIGINT AS revenue
    FROM genre_movies WHERE release_date IS NOT NULL GROUP BY ALL
)
SELECT *, lag(release_year) OVER history AS previous_year, lag(revenue) OVER history AS previous_revenue,
       lead(release_year) OVER history AS next_year,
       (SELECT (years.revenue - before.revenue) / before.revenue FROM years before
        WHERE before.genre = years.genre AND before.release_year = years.release_year - 1 AND before.revenue > 0)
           AS growth,
       first(revenue) OVER history AS first_revenue
FROM years WINDOW history AS (PARTITION BY genre ORDER BY release_year)
"""

EXACT_ACTORS_BY_DECADE = f"""
WITH {GENRE_MOVIES_CTE}
SELECT genre, decade(release_date) * 10 AS decade, count(*) AS n_credits, count(DISTINCT actor_id) AS n_actors
FROM movie_actors JOIN genre_movies ON id = movie_id WHERE release_date IS NOT NULL GROUP BY ALL
"""

COSTAR_PAIRS = """
WITH credits AS (SELECT DISTINCT * FROM movie_actors)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS n_movies,
       min(release_date) AS first_release, max(release_date) AS last_release
FROM credits a JOIN credits b USING (movie_id) JOIN movies ON id = movie_id
WHERE a.actor_id < b.actor_id GROUP BY ALL HAVING count(*) >= 2
"""

MOVIES_SHARING_CAST = """
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM (SELECT DISTINCT * FROM movie_actors))
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized a JOIN sized b USING (actor_id) WHERE a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size HAVING n_shared >= 3 AND overlap >= 0.5
"""

COSTAR_DISTANCE = f"""
WITH RECURSIVE {_COSTARS_CTE}, reached(actor_id, hops, via_actor_id) USING KEY (actor_id) AS (
    (SELECT actor_id, 0, NULL::BIGINT FROM movie_actors GROUP BY actor_id ORDER BY count(*) DESC, actor_id LIMIT 1)
    UNION ALL
    SELECT costar_id, min(hops) + 1, min(actor_id) FROM reached JOIN costars USING (actor_id)
    WHERE costar_id NOT IN (SELECT actor_id FROM recurring.reached) GROUP BY costar_id
)
SELECT id AS actor_id, hops, via_actor_id FROM actors LEFT JOIN reached ON actor_id = id
"""

COSTAR_GROUPS = f"""
WITH RECURSIVE {_COSTARS_CTE}, labelled(actor_id, group_id) USING KEY (actor_id) AS (
    SELECT id, id FROM actors
    UNION ALL
    SELECT costar_id, min(changed.group_id)
    FROM labelled changed JOIN costars USING (actor_id) JOIN recurring.labelled known ON known.actor_id = costar_id
    WHERE changed.group_id < known.group_id GROUP BY costar_id
)
SELECT * FROM labelled JOIN (
    SELECT group_id, count(DISTINCT actor_id) AS group_size, count(DISTINCT movie_id) AS group_movies
    FROM labelled LEFT JOIN movie_actors USING (actor_id) GROUP BY group_id
) USING (group_id)
"""
