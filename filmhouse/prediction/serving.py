"""Validation and scoring of prediction requests. Each ``body`` is a JSON array of feature objects."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from filmhouse.functions.json_text import parse_json_objects
from filmhouse.functions.parsing import to_number
from filmhouse.functions.sql import exprs, literals
from filmhouse.operators.ranking import first_per_key
from filmhouse.prediction.features import FEATURES
from filmhouse.prediction.model import SuccessModel, predicted_class
from filmhouse.workspace import materialize


class ScoringResult(NamedTuple):
    """One ``predictions`` row per feature row of the valid requests, with the rejected requests in ``refused``."""

    predictions: DataFrame
    refused: DataFrame


def parse_requests(requests: DataFrame) -> DataFrame:
    """Return ``status``, ``n_entries``, ``first_bad_item`` and ``items`` for each distinct ``request_id``.

    In order of precedence, the status is ``not_a_list``, ``empty``, ``bad_value`` (an entry is not an
    object or has a value other than a finite number or numeric string), ``wrong_features`` (an
    object's keys do not exactly match the features) or ``ok``. ``items`` holds the features of ``ok``
    requests and is null otherwise. If an object has duplicate keys, the last value is used.
    """
    feature_map_expr = (
        f"map_from_arrays(entry.key, transform(entry.value, v -> {to_number('v')}))"
    )
    entries_expr = (
        f"transform({parse_json_objects('body')}, entry -> {feature_map_expr})"
    )
    error_expr = f"""CASE WHEN entry IS NULL OR exists(map_values(entry), v -> v IS NULL) THEN 'bad_value'
                     WHEN sort_array(map_keys(entry)) != array({literals(sorted(FEATURES))}) THEN 'wrong_features'
                     ELSE 'none' END"""
    status_expr = """CASE WHEN faults IS NULL THEN 'not_a_list'
                     WHEN size(faults) = 0 THEN 'empty'
                     WHEN array_contains(faults, 'bad_value') THEN 'bad_value'
                     WHEN array_contains(faults, 'wrong_features') THEN 'wrong_features'
                     ELSE 'ok' END"""
    feature_fields = ", ".join(f"entry['{name}'] AS {name}" for name in FEATURES)
    return (
        first_per_key(
            requests.select("request_id", "body"), ["request_id"], "request_id"
        )
        .selectExpr("request_id", f"explode(array({entries_expr})) AS entries")
        .selectExpr("*", f"transform(entries, entry -> {error_expr}) AS faults")
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "request_id",
            "status",
            "array_size(entries) AS n_entries",
            "int(nullif(array_position(faults, status), 0) - 1) AS first_bad_item",
            f"if(status = 'ok', transform(entries, entry -> struct({feature_fields})), NULL) AS items",
        )
    )


def score_requests(requests: DataFrame, model_path: str) -> ScoringResult:
    """Score every feature row with the saved model. If any row is invalid, its entire request is rejected.

    ``y_proba`` holds the probabilities of failure and success, and ``y_pred`` is the predicted class.
    """
    parsed = materialize(parse_requests(requests))
    predictions = (
        SuccessModel.load(model_path)
        .score(_explode_feature_rows(parsed, "posexplode"))
        .selectExpr(
            "* EXCEPT (p_success)",
            "array(1 - p_success, p_success) AS y_proba",
            f"{predicted_class('p_success')} AS y_pred",
        )
    )
    return ScoringResult(predictions, parsed.filter("status != 'ok'").drop("items"))


def build_responses(parsed: DataFrame, model: SuccessModel) -> DataFrame:
    """Return one row per parsed request: an ``ok`` flag, plus ``n_entries``, ``p_success`` and ``y_pred`` if valid."""
    return (
        model.score(_explode_feature_rows(parsed, "posexplode_outer"))
        .groupBy("request_id")
        .agg(
            *exprs(
                "count(item_no) > 0 AS ok",
                "sort_array(collect_list(struct(item_no, p_success))) AS scores",
            )
        )
        .selectExpr("request_id", "ok", "if(ok, scores.p_success, NULL) AS p_success")
        .selectExpr(
            "request_id",
            "ok",
            "array_size(p_success) AS n_entries",
            "p_success",
            f"transform(p_success, p -> {predicted_class('p')}) AS y_pred",
        )
    )


def _explode_feature_rows(parsed: DataFrame, generator: str) -> DataFrame:
    items = parsed.selectExpr("request_id", f"{generator}(items) AS (item_no, item)")
    return items.selectExpr("request_id", "item_no", "item.*")
