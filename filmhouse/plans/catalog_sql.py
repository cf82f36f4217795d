"""DuckDB reference queries for the catalog plans."""

_TABLES = ("movies", "actors", "genres", "movie_actors", "movie_genres")

CREATE_CATALOG = f"""
SELECT table_name, column_name, ordinal_position AS column_no,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       if(column_name IN ('id', 'movie_id', 'actor_id', 'genre_id', 'title', 'name'), 'NO', 'YES') AS is_nullable,
       CASE table_name WHEN 'movies' THEN (SELECT count(*) FROM movies)
                       WHEN 'genres' THEN (SELECT count(*) FROM genres) ELSE 0 END AS n_rows
FROM information_schema.columns WHERE table_name IN {_TABLES}
"""

_SEEDED_COUNTS = {
    "genres": "count(*)",
    "movies": "count(*)",
    "movie_genres": "if(count(DISTINCT (movie_id, genre_id)) = count(*), count(*), 0)",
}
RESET_AND_SEED_CATALOG = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after_reset,
               {_SEEDED_COUNTS.get(name, 0)} AS rows_after_seed FROM {name}"""
    for name in _TABLES
)

UPDATE_MOVIES_WHERE = """
SELECT * REPLACE (nullif(runtime, 0) AS runtime, nullif(budget, 0) AS budget, nullif(revenue, 0) AS revenue),
       true AS updated
FROM movies WHERE budget = 0 OR runtime = 0
UNION ALL
SELECT *, false FROM movies WHERE (budget = 0 OR runtime = 0) IS NOT TRUE
"""

DELETE_CASCADE = """
WITH old_movies AS (SELECT id FROM movies WHERE release_date < DATE '1970-01-01'),
     old_actors AS (SELECT id FROM actors WHERE age >= 100),
     tv AS (SELECT id FROM genres WHERE name = 'TV Movie')
SELECT 'movies' AS table_name, id, NULL::BIGINT AS linked_id FROM old_movies
UNION ALL SELECT 'actors', id, NULL FROM old_actors
UNION ALL SELECT 'genres', id, NULL FROM tv
UNION ALL SELECT 'movie_actors', * FROM movie_actors
          WHERE movie_id IN (FROM old_movies) OR actor_id IN (FROM old_actors)
UNION ALL SELECT 'movie_genres', * FROM movie_genres WHERE movie_id IN (FROM old_movies) OR genre_id IN (FROM tv)
"""

RUN_SQL_QUERY = """
SELECT genres.name AS genre, count(DISTINCT movies.id) AS n_movies,
       count(DISTINCT actors.id) FILTER (gender = 'Female') AS n_female_actors,
       max(vote_average)::DOUBLE AS best_vote, max(release_date)::VARCHAR AS latest_release
FROM genres
LEFT JOIN movie_genres ON genre_id = genres.id
LEFT JOIN movies ON movies.id = movie_genres.movie_id
LEFT JOIN movie_actors ON movie_actors.movie_id = movies.id
LEFT JOIN actors ON actors.id = actor_id
GROUP BY genres.name
"""

EXPORT_MOVIES_JSON = """
SELECT id, title, overview, vote_average::DOUBLE AS vote_average, revenue, release_date::VARCHAR AS release_date,
       coalesce((SELECT list(name ORDER BY name) FROM movie_genres JOIN genres ON genres.id = genre_id
                 WHERE movie_id = movies.id), []) AS genre_names,
       coalesce((SELECT list({'id': actor_id, 'name': name, 'gender': gender} ORDER BY actor_id)
                 FROM movie_actors JOIN actors ON actors.id = actor_id
                 WHERE movie_id = movies.id), []) AS cast_members
FROM movies
"""
