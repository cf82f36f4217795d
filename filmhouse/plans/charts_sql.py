"""DuckDB reference queries for the chart data and column profiles."""

from itertools import combinations

from filmhouse.plans.common_sql import (
    CREDITED_MOVIES_CTE,
    DATE_PATTERN,
    GENRE_MOVIES_CTE,
    METRICS,
    MOVIE_COLUMNS,
    NUMBER_PATTERN,
    FINITE_POPULARITY,
    TODAY,
    strict_cast_sql,
)

_MOVIE_METRICS_CTE = f"measured AS (SELECT * REPLACE (({FINITE_POPULARITY})::DOUBLE AS popularity) FROM movies)"

_GENRE_CREDITS_CTE = """genre_credits AS (
    SELECT genres.name AS genre, movie_id, actor_id, actors.name, gender, age
    FROM movie_actors JOIN movie_genres USING (movie_id)
    JOIN genres ON genres.id = genre_id JOIN actors ON actors.id = actor_id
)"""

RESULT_SUMMARY = f"""
WITH {CREDITED_MOVIES_CTE}
SELECT actors.id AS actor_id, count(movie.id) AS n_rows,
       CASE WHEN n_rows = 0 THEN 'no_results' WHEN n_rows <= 10 THEN 'all_rows' ELSE 'summary' END AS answer_kind,
       min(revenue) AS min_revenue, max(revenue) AS max_revenue, avg(revenue) AS mean_revenue,
       list(title ORDER BY revenue DESC NULLS LAST, movie.id)[:if(n_rows <= 10, n_rows, 5)] AS listed_titles
FROM actors LEFT JOIN credited_movies movie ON movie.actor_id = actors.id GROUP BY actors.id
"""

RELEASE_TREND = f"""
WITH {_MOVIE_METRICS_CTE}, grained AS (
    SELECT *, if(max(release_date) OVER whole - min(release_date) OVER whole > 90, 'month', 'day') AS grain FROM (
        SELECT 'all' AS series, * FROM measured WHERE release_date IS NOT NULL
        UNION ALL SELECT 'recent', * FROM measured WHERE release_date BETWEEN {TODAY} - 90 AND {TODAY}
    ) WINDOW whole AS (PARTITION BY series)
)
SELECT series, date_trunc(grain, release_date)::DATE AS period_start, grain, count(*) AS n_movies,
       {", ".join(f"avg({metric}) AS mean_{metric}" for metric in METRICS)}
FROM grained GROUP BY ALL
"""

RANK_ACTORS_BY_REVENUE = f"""
WITH {CREDITED_MOVIES_CTE}, amounts AS (
    SELECT actor_id, statistic, if(statistic = 'sum', sum(revenue)::DOUBLE, sum(revenue) / count(*)) AS amount
    FROM credited_movies, (VALUES ('sum'), ('mean')) statistics(statistic)
    WHERE revenue IS NOT NULL GROUP BY actor_id, statistic
)
SELECT statistic, side,
       row_number() OVER (PARTITION BY statistic, side ORDER BY sign * amount, actor_id)::INTEGER AS place,
       actor_id, name, amount
FROM amounts JOIN actors ON id = actor_id, (VALUES ('top', -1), ('bottom', 1)) sides(side, sign) QUALIFY place <= 20
"""

COMPARE_ACTORS_BY_GENRE = f"""
WITH {_GENRE_CREDITS_CTE}, busiest AS (
    SELECT actor_id, row_number() OVER (ORDER BY count(DISTINCT movie_id) DESC, actor_id)::INTEGER AS actor_place
    FROM genre_credits GROUP BY actor_id QUALIFY actor_place <= 20
), main AS (
    SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre)::INTEGER AS genre_place
    FROM genre_credits JOIN busiest USING (actor_id) GROUP BY genre QUALIFY genre_place <= 6
)
SELECT actor_id, name, genre, count(*) AS n_movies, actor_place, genre_place
FROM genre_credits JOIN busiest USING (actor_id) JOIN main USING (genre) GROUP BY ALL
"""

GENRE_GENDER_COMPOSITION = f"""
WITH {_GENRE_CREDITS_CTE}
SELECT genre, gender, count(*) AS n_credits, count(*) / sum(count(*)) OVER (PARTITION BY genre) AS credit_share
FROM genre_credits WHERE gender IS NOT NULL GROUP BY genre, gender
"""

_GENDERS = {
    "not_set": "Not set",
    "female": "Female",
    "male": "Male",
    "non_binary": "Non-binary",
}
GENRE_GENDER_MATRIX = f"""
WITH {_GENRE_CREDITS_CTE}
SELECT genres.name AS genre,
       {", ".join(f"count(*) FILTER (gender = '{label}') AS n_{name}" for name, label in _GENDERS.items())},
       {", ".join(f"avg(age) FILTER (gender = '{label}') AS age_{name}" for name, label in _GENDERS.items())}
FROM genres LEFT JOIN (SELECT DISTINCT genre, actor_id, gender, age FROM genre_credits) ON genre = genres.name
GROUP BY genres.name
"""

METRIC_RELATIONSHIPS = f"WITH {_MOVIE_METRICS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{x}' AS x_metric, '{y}' AS y_metric, count(*) AS n_movies,
               if(count(DISTINCT {x}) > 1, regr_slope({y}, {x}), NULL) AS slope,
               if(count(DISTINCT {x}) > 1, regr_intercept({y}, {x}), NULL) AS intercept,
               if(count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1, corr({y}, {x}), NULL) AS r
        FROM measured WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x, y in combinations(METRICS, 2)
)


def _histogram_sql(metric: str) -> str:
    """Build histogram SQL that puts each value in the last bin whose lower bound it meets, without division."""
    return f"""SELECT '{metric}' AS metric, bin_no::INTEGER AS bin_no,
           low + bin_no * span::DOUBLE / 20 AS bin_low, low + (bin_no + 1) * span::DOUBLE / 20 AS bin_high,
           (SELECT count(*) FROM measured WHERE 20 * ({metric} - low) >= bin_no * span
            AND (bin_no = 19 OR 20 * ({metric} - low) < (bin_no + 1) * span)) AS n_movies
    FROM range(20) bins(bin_no), (SELECT min({metric}) AS low, max({metric}) - min({metric}) AS span
                                  FROM measured HAVING count(DISTINCT {metric}) >= 15)"""


METRIC_HISTOGRAMS = f"WITH {_MOVIE_METRICS_CTE} " + " UNION ALL ".join(
    map(_histogram_sql, METRICS)
)


def _trend_sql(chart_no: int, column: str, agg_expr: str) -> str:
    return f"""
    SELECT 4, {chart_no}, row_number() OVER (ORDER BY day), 'trend', day::VARCHAR, {agg_expr} FROM (
        SELECT budget, if(max(release_date) OVER () - min(release_date) OVER () > 90,
                          date_trunc('month', release_date), release_date)::DATE AS day
        FROM movies WHERE release_date IS NOT NULL AND {column} IS NOT NULL
    ) GROUP BY day"""


CHART_SQL_RESULT = f"""
SELECT 1 AS request_no, 1 AS chart_no, 1 AS point_no, 'kpi' AS chart_kind, NULL AS label, sum(revenue)::DOUBLE AS amount
FROM movies
UNION ALL
SELECT 2, 1, row_number() OVER (ORDER BY revenue DESC, id) AS place, 'ranking', title, revenue
FROM movies WHERE revenue IS NOT NULL QUALIFY place <= 5
UNION ALL
SELECT 3, 1, bin_no + 1, 'histogram', bin_no::VARCHAR, n_movies FROM ({METRIC_HISTOGRAMS}) WHERE metric = 'runtime'
UNION ALL {_trend_sql(1, "id", "count(*)")} UNION ALL {_trend_sql(2, "budget", "avg(budget)")} UNION ALL
SELECT 5, 1, row_number() OVER (ORDER BY year(release_date)), 'trend', year(release_date)::VARCHAR, count(*)
FROM movies WHERE release_date IS NOT NULL GROUP BY year(release_date)
UNION ALL
SELECT 6, 1, row_number() OVER (ORDER BY sum(revenue) DESC, name) AS place, 'comparison', name, sum(revenue)
FROM (SELECT DISTINCT * FROM movie_genres) JOIN movies m ON m.id = movie_id JOIN genres g ON g.id = genre_id
WHERE revenue IS NOT NULL GROUP BY name QUALIFY place <= 20
UNION ALL
SELECT 7, 1, 1, 'none', NULL, NULL
UNION ALL
SELECT 3, 1, row_number() OVER (ORDER BY level, mark), 'box', mark, level FROM (
    WITH box AS (
        SELECT quantile_cont(runtime, 0.25) AS q1, median(runtime) AS median, quantile_cont(runtime, 0.75) AS q3
        FROM movies HAVING count(DISTINCT runtime) < 15
    )
    UNPIVOT (
        SELECT q1, median, q3, min(runtime)::DOUBLE AS whisker_low, max(runtime)::DOUBLE AS whisker_high
        FROM movies JOIN box ON runtime BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) GROUP BY ALL
    ) ON COLUMNS(*) INTO NAME mark VALUE level
)
"""

BOX_SUMMARY_BY_GENRE = f"""
WITH {GENRE_MOVIES_CTE}, boxed AS (
    SELECT genre, runtime, quantile_cont(runtime, 0.25) OVER same AS q1, median(runtime) OVER same AS median,
           quantile_cont(runtime, 0.75) OVER same AS q3,
           runtime < q1 - 1.5 * (q3 - q1) OR runtime > q3 + 1.5 * (q3 - q1) AS outlier
    FROM genre_movies WHERE runtime IS NOT NULL WINDOW same AS (PARTITION BY genre)
)
SELECT genre, count(*) AS n_movies, q1, median, q3, min(runtime) FILTER (NOT outlier) AS whisker_low,
       max(runtime) FILTER (NOT outlier) AS whisker_high, count(*) FILTER (outlier) AS n_outliers
FROM boxed GROUP BY ALL
"""

SORTED_METRICS_BY_GENRE = f"WITH {GENRE_MOVIES_CTE} " + " UNION ALL ".join(
    f"""SELECT genre, '{metric}' AS metric, list({metric}::DOUBLE ORDER BY {metric}) AS sorted_values
        FROM genre_movies WHERE isfinite({metric}::DOUBLE) GROUP BY genre"""
    for metric in METRICS
)


def _column_role_sql(column: str) -> str:
    if column in ("title", "overview", "success"):
        return f"(SELECT if(count(DISTINCT {column}) <= 50, 'category', 'none') FROM movies)"
    return {"id": "'none'", "release_date": "'date'"}.get(column, "'numeric'")


_COLUMN_CHOICE_STATS = " UNION ALL ".join(
    f"""SELECT '{",".join(columns)}' AS chart_columns, count(*) AS n_rows, count(DISTINCT {columns[0]}) AS n_distinct,
               list_sort([{", ".join(map(_column_role_sql, columns))}]) AS roles
        FROM measured WHERE {" AND ".join(f"{column} IS NOT NULL" for column in columns)}"""
    for size in (1, 2)
    for columns in combinations(MOVIE_COLUMNS, size)
)
CHOOSE_CHART_KINDS = f"""
WITH {_MOVIE_METRICS_CTE}
SELECT chart_columns, n_rows,
       CASE WHEN n_rows = 0 OR list_contains(roles, 'none') THEN 'none'
            WHEN list_contains(roles, 'date') THEN 'trend'
            WHEN roles = ['category', 'numeric'] THEN 'ranking'
            WHEN roles = ['category'] THEN 'comparison'
            WHEN roles = ['numeric', 'numeric'] THEN 'relationship'
            WHEN roles = ['numeric'] THEN if(n_distinct >= 15, 'histogram', 'box')
            ELSE 'composition' END AS chart_kind
FROM ({_COLUMN_CHOICE_STATS})
"""

_TEXT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) - count(cell) AS n_missing, count(DISTINCT cell) AS n_distinct,
               count(*) FILTER (regexp_full_match(cell, {NUMBER_PATTERN})) AS n_numbers,
               count({strict_cast_sql("cell", DATE_PATTERN, "DATE")}) AS n_dates, count(cell) AS n_present
        FROM (SELECT nullif(trim({column}, ' '), '') AS cell FROM movie_staging)"""
    for column in MOVIE_COLUMNS
)
COLUMN_PROFILE = f"""
SELECT * EXCLUDE (n_present),
       CASE WHEN column_name = 'id' THEN 'id' WHEN column_name = 'release_date' THEN 'date'
            WHEN n_numbers > 0 AND n_numbers >= 0.9 * n_present THEN 'numeric'
            WHEN n_distinct <= 50 THEN 'category' ELSE 'text' END AS column_role
FROM ({_TEXT_COUNTS})
"""

_NUMERIC_CASTS = ", ".join(
    f"if(isfinite(try_cast({metric} AS DOUBLE)), {strict_cast_sql(metric, NUMBER_PATTERN, 'DOUBLE')}, NULL) AS {metric}"
    for metric in METRICS
)
_PADDED_DATE = "release_date || CASE length(release_date) WHEN 4 THEN '-01-01' WHEN 7 THEN '-01' ELSE '' END"
COERCE_RESULT_COLUMNS = f"""
SELECT row_id, {_NUMERIC_CASTS}, {strict_cast_sql(_PADDED_DATE, DATE_PATTERN, "DATE")} AS release_date
FROM (SELECT row_id, trim(COLUMNS(* EXCLUDE (row_id, sent_at)), ' ') FROM movie_staging)
"""
