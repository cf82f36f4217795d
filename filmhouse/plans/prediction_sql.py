"""DuckDB reference queries for the parts of the prediction plans that do not depend on fitted weights."""

from filmhouse.plans.common_sql import NUMBER_PATTERN, json_type_sql, strict_cast_sql

_FEATURES = ("popularity", "vote_average", "runtime", "budget")

COMPLETE_MOVIES = f"""
SELECT id, success, {", ".join(f"{name}::DOUBLE AS {name}" for name in _FEATURES)}
FROM movies WHERE isfinite(popularity) AND vote_average + runtime + budget IS NOT NULL
"""

_Z_SCORES = ", ".join(
    f"""coalesce(({name} - avg({name}) FILTER (success IS NOT NULL) OVER ())
                 / nullif(stddev_samp({name}) FILTER (success IS NOT NULL) OVER (), 0), 0) AS z_{name}"""
    for name in _FEATURES
)
SCALE_FEATURES = f"SELECT id, {_Z_SCORES} FROM ({COMPLETE_MOVIES})"

_VALIDATION_CTE = f"""requests AS MATERIALIZED (
    SELECT DISTINCT request_id, if({json_type_sql("body")} = 'ARRAY', body, NULL) AS body FROM predict_requests
), entries AS (
    SELECT request_id, unnest(range(json_array_length(body)::BIGINT)) AS item_no,
           unnest(json_extract(body, '$[*]')) AS entry
    FROM requests
), faults AS (
    SELECT request_id,
           min(item_no) FILTER (json_type(entry) IS DISTINCT FROM 'OBJECT' OR list_bool_or(
               [isfinite({strict_cast_sql("given", NUMBER_PATTERN, "DOUBLE")}) IS NOT TRUE
                FOR given IN json_extract_string(entry, '$.*')])) AS bad_value,
           min(item_no) FILTER (list_sort(json_keys(entry)) <> {sorted(_FEATURES)}) AS wrong_features
    FROM entries GROUP BY request_id
), verdicts AS (
    SELECT request_id,
           CASE WHEN body IS NULL THEN 'not_a_list' WHEN json_array_length(body) = 0 THEN 'empty'
                WHEN bad_value IS NOT NULL THEN 'bad_value' WHEN wrong_features IS NOT NULL THEN 'wrong_features'
                ELSE 'ok' END AS status,
           json_array_length(body)::INTEGER AS n_entries, coalesce(bad_value, wrong_features)::INTEGER AS first_bad_item
    FROM requests LEFT JOIN faults USING (request_id)
)"""

VALIDATE_PREDICT_REQUESTS = f"WITH {_VALIDATION_CTE} SELECT * FROM verdicts"

REQUESTED_FEATURES = f"""
WITH {_VALIDATION_CTE}
SELECT request_id, item_no, {", ".join(f"try_cast(entry->>'{name}' AS DOUBLE) AS {name}" for name in _FEATURES)}
FROM entries JOIN verdicts USING (request_id) WHERE status = 'ok'
"""

FOLD_BASELINES = f"""
WITH labelled AS (SELECT *, (id % 5 + 5) % 5 AS fold FROM ({COMPLETE_MOVIES}) WHERE success IS NOT NULL)
SELECT fold, (SELECT count(*) FROM labelled) - count(*) AS n_train, count(*) AS n_test,
       count(*) FILTER (success) AS n_positive,
       (SELECT avg((sign(hit.popularity - flop.popularity) + 1) / 2) FROM labelled hit JOIN labelled flop USING (fold)
        WHERE hit.success AND NOT flop.success AND hit.fold = folds.fold) AS baseline_auc
FROM labelled folds GROUP BY fold
"""
