"""Parse enrichment requests, which supply ids inline or in a JSON or Parquet file.

This module expects the file contents in the requests table. ``sources.id_files`` reads such files from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmhouse.functions.json_text import (
    ENTRIES_PER_CHUNK,
    split_json_array,
    parse_chunk_ids,
)
from filmhouse.functions.sql import exprs
from filmhouse.operators.joins import lookup_join
from filmhouse.operators.running import number_rows
from filmhouse.workspace import materialize


def parse_id_lists(
    requests: DataFrame, entries_per_part: int = ENTRIES_PER_CHUNK
) -> DataFrame:
    """Return each ``request_id``'s distinct ``ids`` in first-seen order and their ``origin``, or a ``problem``.

    A non-empty inline list takes precedence over the file. ``problem`` is ``unreadable_file`` for a missing
    or malformed file or an unknown extension, and ``no_ids`` if no file is given or it contains no ids.
    A large JSON file is split into several rows, flagged as ``divided`` and numbered by ``part``, and its
    ids are deduplicated only within each part.
    """
    origin_expr = """CASE WHEN size(actor_ids) > 0 THEN 'inline'
                     WHEN endswith(file_key, '.json') THEN 'json'
                     WHEN endswith(file_key, '.parquet') THEN 'parquet' END"""
    n_json_ids = f"aggregate(pieces, 0L, (n, piece) -> n + array_size({parse_chunk_ids('piece')}))"
    problem_expr = """CASE WHEN origin = 'inline' OR n_ids > 0 THEN NULL
                      WHEN n_ids IS NULL AND file_key IS NOT NULL THEN 'unreadable_file'
                      ELSE 'no_ids' END"""
    return (
        requests.selectExpr("*", f"{origin_expr} AS origin")
        .selectExpr(
            "request_id",
            "origin",
            "file_key",
            "array_compact(CASE origin WHEN 'inline' THEN actor_ids WHEN 'parquet' THEN file_ids END) AS given",
            f"if(origin = 'json', {split_json_array('file_text', entries_per_part)}, NULL) AS pieces",
        )
        .selectExpr(
            "*",
            f"coalesce(array_size(given), {n_json_ids}) AS n_ids",
            "array_size(pieces) > 1 AS divided",
        )
        .selectExpr(
            "*", "posexplode_outer(if(n_ids > 0, pieces, NULL)) AS (part, piece)"
        )
        .selectExpr(
            "request_id",
            "origin",
            "divided IS TRUE AS divided",
            "coalesce(part, 0) AS part",
            f"array_distinct(coalesce(given, {parse_chunk_ids('piece')})) AS ids",
            f"{problem_expr} AS problem",
        )
    )


def explode_id_lists(id_lists: DataFrame) -> DataFrame:
    """Explode materialized ``parse_id_lists`` output to one row per request and id, with a zero-based ``item_no``."""
    entries = _explode_entries(id_lists)
    unsplit = entries.filter("NOT divided").selectExpr(
        "request_id", "actor_id", "bigint(entry) AS item_no", "origin"
    )
    if id_lists.filter("divided").isEmpty():
        return unsplit
    first_seen = entries.filter("divided").groupBy("request_id", "actor_id", "origin")
    first_seen = materialize(
        first_seen.agg(*exprs("min(shiftleft(bigint(part), 32) + entry) AS position"))
    )
    numbered = number_rows(first_seen, ["request_id"], ["position"], "place")
    return unsplit.union(
        numbered.selectExpr("request_id", "actor_id", "place - 1", "origin")
    )


def get_requested_ids(requests: DataFrame) -> DataFrame:
    """Return every requested ``actor_id``. The result may contain duplicates."""
    return _explode_entries(parse_id_lists(requests)).select("actor_id")


def get_rejected_requests(id_lists: DataFrame) -> DataFrame:
    """Return ``request_id`` and ``problem`` for the requests in ``parse_id_lists`` output that yield no ids."""
    return id_lists.filter("problem IS NOT NULL").select("request_id", "problem")


def build_request_report(id_lists: DataFrame, records: DataFrame) -> DataFrame:
    """Report whether each request in ``id_lists`` was accepted, and count its ids by outcome in ``records``."""
    outcome_counts = (
        lookup_join(
            explode_id_lists(id_lists),
            records.select("actor_id", "outcome"),
            ["actor_id"],
            "left",
        )
        .groupBy("request_id")
        .agg(
            *exprs(
                "count(*) AS n_ids",
                "count_if(outcome = 'found') AS n_found",
                "count_if(outcome = 'missing') AS n_missing",
                "count_if(outcome = 'error') AS n_error",
            )
        )
    )
    statuses = id_lists.filter("part = 0").selectExpr(
        "request_id", "problem IS NULL AS ok", "problem"
    )
    return statuses.join(outcome_counts, "request_id", "left").fillna(0)


def _explode_entries(id_lists: DataFrame) -> DataFrame:
    return id_lists.selectExpr(
        "*", "posexplode_outer(ids) AS (entry, actor_id)"
    ).filter("actor_id IS NOT NULL")
