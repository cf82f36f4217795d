"""Model training, holdout evaluation and cross-validation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from filmhouse.functions.sql import exprs
from filmhouse.operators.reshape import stack_expr
from filmhouse.operators.running import running_totals
from filmhouse.prediction.features import IS_HOLDOUT, get_labelled_movies
from filmhouse.prediction.model import THRESHOLD, SuccessModel
from filmhouse.workspace import materialize, run_concurrently


def train(movies: DataFrame, path: str) -> SuccessModel:
    """Fit the model on the labelled movies, excluding the holdout set, and save it at ``path``."""
    model = SuccessModel.fit(get_labelled_movies(movies).filter(f"NOT ({IS_HOLDOUT})"))
    model.save(path)
    return model


def evaluate_holdout(model: SuccessModel, movies: DataFrame) -> DataFrame:
    """Evaluate a trained model on the holdout set with ``compute_fold_metrics``."""
    return compute_fold_metrics(
        model.score(get_labelled_movies(movies).filter(IS_HOLDOUT))
    )


def cross_validate(movies: DataFrame) -> DataFrame:
    """Return ``n_train`` and the metrics for each fold, using a model trained on the other folds."""
    labelled = materialize(get_labelled_movies(movies))
    fold_sizes = dict(labelled.groupBy("fold").count().collect())

    def score_fold(fold: int) -> DataFrame:
        return SuccessModel.fit(labelled.filter(f"fold != {fold}")).score(
            labelled.filter(f"fold = {fold}")
        )

    if len(fold_sizes) > 1:
        scored_folds = run_concurrently(
            movies.sparkSession, *(partial(score_fold, fold) for fold in fold_sizes)
        )
    else:
        # There is no other fold to train on, so assign both classes equal probability.
        scored_folds = [labelled.selectExpr("*", f"{THRESHOLD}D AS p_success")]
    return compute_fold_metrics(reduce(DataFrame.union, scored_folds)).selectExpr(
        "fold", f"{sum(fold_sizes.values())} - n_test AS n_train", "* EXCEPT (fold)"
    )


def compute_fold_metrics(scored: DataFrame) -> DataFrame:
    """Return the classification counts, ``auc`` and popularity-only ``baseline_auc`` for each ``fold``."""
    scored = materialize(
        scored.selectExpr("fold", "success", "p_success", "popularity")
    )
    counts = scored.groupBy("fold").agg(
        *exprs(
            "count(*) AS n_test",
            "count_if(success) AS n_positive",
            f"count_if(success AND p_success > {THRESHOLD}D) AS true_pos",
            f"count_if(NOT success AND p_success > {THRESHOLD}D) AS false_pos",
        )
    )
    return counts.join(
        compute_exact_auc(
            scored,
            "fold",
            "success",
            {"auc": "p_success", "baseline_auc": "popularity"},
        ),
        "fold",
    )


def compute_exact_auc(
    df: DataFrame, group_col: str, label_col: str, score_cols: Mapping[str, str]
) -> DataFrame:
    """Return the ROC AUC of each named score per group, or null if the group has only one class.

    AUC is the probability that a positive row scores higher than a negative one, with ties counting as half.
    It is computed from the cumulative count of negatives below each distinct score, avoiding a pairwise join.
    """
    score_counts = materialize(
        df.selectExpr(group_col, label_col, stack_expr(score_cols, "scorer", "score"))
        .groupBy(group_col, "scorer", "score")
        .agg(
            *exprs(
                f"count_if({label_col}) AS positives",
                f"count_if(NOT {label_col}) AS negatives",
            )
        )
    )
    u_statistic = "sum(positives * (negatives_up_to - negatives / 2))"
    return (
        running_totals(
            score_counts,
            [group_col, "scorer"],
            ["score"],
            {"negatives_up_to": "negatives"},
        )
        .groupBy(group_col)
        .pivot("scorer", list(score_cols))
        .agg(
            *exprs(
                f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))"
            )
        )
    )
