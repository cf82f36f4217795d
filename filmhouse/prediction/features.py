"""Feature preparation for the success model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmhouse.functions.parsing import finite_or_null
from filmhouse.operators.joins import with_global_aggregates

# Model features, in order. Revenue is excluded to avoid target leakage.
FEATURES = ("popularity", "vote_average", "runtime", "budget")

HAS_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)

# Folds are assigned by movie id, so they stay stable as the catalogue grows. Fold 0 is the holdout set.
N_FOLDS = 5
IS_HOLDOUT = "fold = 0"


def build_movie_features(movies: DataFrame) -> DataFrame:
    """Return each movie's ``id``, ``success``, ``fold`` and features as doubles, null if missing or non-finite."""
    feature_exprs = (
        f"{finite_or_null(f'double({name})')} AS {name}" for name in FEATURES
    )
    return movies.selectExpr(
        "id", "success", f"int(pmod(id, {N_FOLDS})) AS fold", *feature_exprs
    )


def get_labelled_movies(movies: DataFrame) -> DataFrame:
    """Return the rows from ``build_movie_features`` that have a label and no missing features."""
    return build_movie_features(movies).filter(
        f"success IS NOT NULL AND {HAS_FEATURES}"
    )


def compute_z_scores(movies: DataFrame) -> DataFrame:
    """Return ``z_<feature>`` for movies with no missing features, using the labelled movies' mean and stddev.

    A feature with zero variance among the labelled movies gets a z-score of 0.
    """
    stats_exprs = (
        f"struct(avg({name}) AS mean, if(min({name}) < max({name}), stddev({name}), NULL) AS deviation) AS {name}"
        for name in FEATURES
    )
    z_score_exprs = (
        f"coalesce(try_divide({name} - overall.{name}.mean, overall.{name}.deviation), 0) AS z_{name}"
        for name in FEATURES
    )
    complete = build_movie_features(movies).filter(HAS_FEATURES)
    return with_global_aggregates(
        complete, get_labelled_movies(movies), *stats_exprs
    ).selectExpr("id", *z_score_exprs)
