"""DuckDB reference queries for the enrichment plans."""

from filmhouse.plans.common_sql import INTEGER_PATTERN, json_type_sql, strict_cast_sql

_ID_LISTS_CTE = f"""json_files AS MATERIALIZED (
    SELECT request_id, file_text FROM enrich_requests WHERE {json_type_sql("file_text")} = 'ARRAY'
), json_lists AS (
    SELECT request_id,
           [CASE WHEN json_type(entry) = 'DOUBLE' THEN try_cast(trunc(try_cast(entry AS DOUBLE)) AS BIGINT)
                 ELSE {strict_cast_sql("(entry->>'$')", INTEGER_PATTERN, "BIGINT")} END
            FOR entry IN json_extract(file_text, '$[*]') IF json_type(entry) <> 'NULL'] AS json_ids
    FROM json_files
), lists AS (
    SELECT request_id, file_key,
           if(len(actor_ids) > 0, 'inline', regexp_extract(file_key, '[.](json|parquet)$', 1)) AS origin,
           CASE WHEN origin = 'inline' THEN actor_ids
                WHEN origin = 'parquet' THEN file_ids
                WHEN origin = 'json' AND list_count(json_ids) = len(json_ids) THEN json_ids END AS ids
    FROM enrich_requests LEFT JOIN json_lists USING (request_id)
), listed AS (
    SELECT request_id, actor_id, row_number() OVER (PARTITION BY request_id ORDER BY min(place)) - 1 AS item_no, origin
    FROM (SELECT request_id, origin, unnest(ids) AS actor_id, generate_subscripts(ids, 1) AS place FROM lists)
    WHERE actor_id IS NOT NULL GROUP BY request_id, actor_id, origin
)"""


def lookup_outcomes_sql(responses: str) -> str:
    """Return a subquery with the outcome of one lookup for each person in ``responses``."""
    return f"""(
    SELECT person_id AS actor_id, count(*) AS attempts, max(attempt) AS last_attempt,
           arg_max(status, attempt) AS last_status,
           arg_max_null(if(status = '200' AND {json_type_sql("body")} = 'OBJECT', body, NULL), attempt) AS payload,
           CASE WHEN payload IS NOT NULL THEN 'found' WHEN last_status = '404' THEN 'missing'
                ELSE 'error' END AS outcome
    FROM (
        SELECT * FROM {responses}
        WINDOW earlier AS (PARTITION BY person_id ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER earlier < 7
            AND count(*) FILTER (status = 'connect_error') OVER earlier < 4
            AND count(*) FILTER (status = 'read_error') OVER earlier < 4
            AND count(*) FILTER (status NOT SIMILAR TO '429|50[0234]|connect_error|read_error') OVER earlier = 0
    ) GROUP BY person_id
)"""


RECORDS_CTE = f"""{_ID_LISTS_CTE}, records AS (
    SELECT * REPLACE (coalesce(outcome, 'missing') AS outcome, coalesce(attempts, 0)::INTEGER AS attempts)
    FROM (SELECT DISTINCT actor_id FROM listed) LEFT JOIN {lookup_outcomes_sql("person_replies")} USING (actor_id)
)"""

READ_ID_REQUESTS = f"WITH {_ID_LISTS_CTE} SELECT * FROM listed"

LOOKUP_OUTCOMES = f"WITH {RECORDS_CTE} SELECT actor_id, outcome, attempts, last_status, payload FROM records"

ENRICH_REQUEST_REPORT = f"""
WITH {RECORDS_CTE}
SELECT request_id, lists.origin IS NOT DISTINCT FROM 'inline' OR count(actor_id) > 0 AS ok,
       CASE WHEN ok THEN NULL WHEN file_key IS NOT NULL AND ids IS NULL THEN 'unreadable_file'
            ELSE 'no_ids' END AS problem,
       count(actor_id) AS n_ids, count(*) FILTER (outcome = 'found') AS n_found,
       count(*) FILTER (outcome = 'missing') AS n_missing, count(*) FILTER (outcome = 'error') AS n_error
FROM lists LEFT JOIN listed USING (request_id) LEFT JOIN records USING (actor_id)
GROUP BY request_id, lists.origin, file_key, ids IS NULL
"""

_UNREAD_REPLIES = """(
    SELECT person_replies.* FROM person_replies JOIN records ON actor_id = person_id
    WHERE outcome = 'error' AND attempt > last_attempt
)"""
RETRY_FAILED_LOOKUPS = f"""
WITH {RECORDS_CTE}
SELECT actor_id, records.outcome AS first_outcome, coalesce(again.outcome, records.outcome) AS outcome,
       (records.attempts + coalesce(again.attempts, 0))::INTEGER AS attempts,
       coalesce(again.payload, records.payload) AS payload
FROM records LEFT JOIN {lookup_outcomes_sql(_UNREAD_REPLIES)} again USING (actor_id)
"""
