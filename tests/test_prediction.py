"""Tests for the success model, checking holdout performance and independently recomputing its outputs."""

import numpy as np
import pytest

from filmhouse.plans import prediction as plans
from filmhouse.plans.prediction_sql import (
    COMPLETE_MOVIES,
    FOLD_BASELINES,
    REQUESTED_FEATURES,
)
from filmhouse.prediction.evaluation import cross_validate, compute_exact_auc, train
from filmhouse.prediction.features import FEATURES, build_movie_features
from filmhouse.prediction.serving import parse_requests
from filmhouse.sources.datasets import read_table
from tests.support import (
    assert_same_rows,
    get_data_folder,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)


def pairwise_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels, dtype=bool)
    return ((np.sign(scores[labels, None] - scores[~labels]) + 1) / 2).mean()


def test_exact_auc_gives_ties_half_weight(spark):
    rng = np.random.default_rng(5)
    scores = rng.integers(0, 40, 300)
    labels = rng.random(300) < 0.3
    rows = [
        (1, bool(label), int(score))
        for label, score in zip(labels, scores, strict=True)
    ] + [(2, True, 1)]
    result_df = compute_exact_auc(
        create_df(spark, "part int, hit boolean, x int", rows),
        "part",
        "hit",
        {"auc": "x"},
    )
    assert collect_sorted_rows(result_df) == [
        (1, pytest.approx(pairwise_auc(scores, labels))),
        (2, None),
    ]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_model_outperforms_single_feature_baselines_on_holdout(spark, size):
    scored_pdf = plans.train_success_model(spark, get_data_folder(size)).toPandas()
    labelled_pdf = (
        connect_duckdb(get_data_folder(size))
        .sql(COMPLETE_MOVIES)
        .filter("success IS NOT NULL")
        .df()
    )
    assert sorted(scored_pdf.id) == sorted(labelled_pdf.id)
    assert (scored_pdf.held_out == (scored_pdf.id % 5 == 0)).all() and (
        scored_pdf.y_pred == (scored_pdf.p_success > 0.5)
    ).all()
    holdout_pdf = scored_pdf[scored_pdf.held_out].merge(
        labelled_pdf[["id", *FEATURES]], on="id"
    )
    best_feature_auc = max(
        pairwise_auc(holdout_pdf[name], holdout_pdf.success) for name in FEATURES
    )
    assert pairwise_auc(holdout_pdf.p_success, holdout_pdf.success) > best_feature_auc


def test_holdout_rows_and_revenue_do_not_leak_into_training(spark, tmp_path):
    movies_df = read_table(spark, get_data_folder("sf0.001"), "movies")
    perturbed_df = movies_df.selectExpr(
        "* EXCEPT (budget, success, revenue)",
        "if(id % 5 = 0, 7, budget) AS budget",
        "if(id % 5 = 0, NOT success, success) AS success",
    )
    original_scores, perturbed_scores = (
        [
            p
            for _, p in collect_sorted_rows(
                train(df, f"{tmp_path}/{i}").score(build_movie_features(movies_df)),
                "id",
                "p_success",
            )
        ]
        for i, df in enumerate([movies_df, perturbed_df])
    )
    assert original_scores == pytest.approx(perturbed_scores, abs=1e-9)


def test_model_scores_are_unchanged_after_save_and_load(spark, odd_dir):
    scored_rows = plans.score_saved_model(spark, odd_dir).collect()
    complete_ids = {
        row[0] for row in connect_duckdb(odd_dir).sql(COMPLETE_MOVIES).fetchall()
    }
    assert (
        len(scored_rows) > len(complete_ids)
        and {row.id for row in scored_rows if row.scorable} == complete_ids
    )
    for row in scored_rows:
        assert row.p_success == row.p_before_saving
        assert (
            0 <= row.p_success <= 1
            if row.scorable
            else (row.p_success, row.y_pred) == (None, None)
        )


def test_cross_validation_auc_exceeds_popularity_baseline(spark):
    data_dir = get_data_folder("sf0.01")
    fold_metrics = plans.evaluate_success_model(spark, data_dir).toArrow()
    baselines = connect_duckdb(data_dir).sql(FOLD_BASELINES).to_arrow_table()
    assert_same_rows(fold_metrics.select(baselines.column_names), baselines)
    assert np.mean(fold_metrics["auc"]) > np.mean(fold_metrics["baseline_auc"])


@pytest.mark.parametrize("ids", [(1, 2), (1, 6)])
def test_cross_validation_handles_single_class_and_single_fold(spark, ids):
    movies_df = create_df(
        spark,
        "movies",
        [(movie_id, "", 1.0, 5, 90, 0, 0, "", None, movie_id == 1) for movie_id in ids],
    )
    assert collect_sorted_rows(
        cross_validate(movies_df), "sum(n_test)", "sum(n_positive)"
    ) == [(2, 1)]


def test_only_valid_requests_are_scored_and_scores_are_deterministic(spark, any_dir):
    predictions = plans.predict_success_requests(spark, any_dir).toArrow()
    expected = connect_duckdb(any_dir).sql(REQUESTED_FEATURES).to_arrow_table()
    assert_same_rows(predictions.select(expected.column_names), expected)
    scores_by_features = {}
    for row in predictions.to_pylist():
        p_failure, p_success = row["y_proba"]
        assert (
            0 <= p_success <= 1
            and p_failure + p_success == pytest.approx(1)
            and row["y_pred"] == (p_success > 0.5)
        )
        assert (
            scores_by_features.setdefault(
                tuple(row[name] for name in FEATURES), p_success
            )
            == p_success
        )


def test_requests_matching_successful_movies_score_higher_on_average(spark):
    data_dir = get_data_folder("sf0.01")
    scored_df = plans.predict_success_requests(spark, data_dir).selectExpr(
        "y_proba[1] AS p", *FEATURES
    )
    labelled_df = read_table(spark, data_dir, "movies").where("success IS NOT NULL")
    join_key_exprs = [f"float({name}) AS {name}" for name in FEATURES]
    matched_df = scored_df.selectExpr("p", *join_key_exprs).join(
        labelled_df.selectExpr("success", *join_key_exprs), list(FEATURES)
    )
    mean_scores = dict(matched_df.groupBy("success").avg("p").collect())
    assert mean_scores[True] > mean_scores[False] + 0.1


def test_duplicate_json_key_uses_last_value(spark):
    all_features = '"popularity": "x", "vote_average": 7, "runtime": "98", "budget": 1e6, "popularity": 2.5'
    bodies = [
        '[{"popularity":1,"popularity":2}]',
        f"[{{{all_features}}}]",
        f'[{{{all_features}, "budget": "s5"}}]',
        "[{}],[1]",
    ]
    parsed_df = parse_requests(
        create_df(
            spark,
            "predict_requests",
            [(i, None, body) for i, body in enumerate(bodies)],
        )
    )
    assert collect_sorted_rows(
        parsed_df, "request_id", "status", "n_entries", "items.popularity"
    ) == [
        (0, "wrong_features", 1, None),
        (1, "ok", 1, [2.5]),
        (2, "bad_value", 1, None),
        (3, "not_a_list", None, None),
    ]
