"""Training and scoring jobs for the success model, using the movies in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmhouse.prediction.evaluation import cross_validate, evaluate_holdout, train
from filmhouse.prediction.features import (
    HAS_FEATURES,
    IS_HOLDOUT,
    get_labelled_movies,
    build_movie_features,
    compute_z_scores,
)
from filmhouse.prediction.model import SuccessModel, predicted_class
from filmhouse.prediction.serving import parse_requests, score_requests
from filmhouse.sources.datasets import read_table
from filmhouse.workspace import publish_report, new_scratch_path

_Y_PRED = f"{predicted_class('p_success')} AS y_pred"


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for movies with no missing features, using the labelled movies' mean and stddev."""
    return compute_z_scores(read_table(spark, data_dir, "movies"))


def train_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, publish its holdout metrics, and return a score for each labelled movie."""
    movies = read_table(spark, data_dir, "movies")
    model = train(movies, new_scratch_path(spark, "model"))
    publish_report(evaluate_holdout(model, movies), "held-out-quality")
    scored = model.score(get_labelled_movies(movies))
    return scored.selectExpr(
        "id", f"{IS_HOLDOUT} AS held_out", "success", "p_success", _Y_PRED
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all movies before saving the model and after reloading it, and return both scores."""
    movies = read_table(spark, data_dir, "movies")
    model_path = new_scratch_path(spark, "model")
    scored_before_save = train(movies, model_path).score(
        build_movie_features(movies), "p_before_saving"
    )
    scored = SuccessModel.load(model_path).score(scored_before_save)
    return scored.selectExpr(
        "id", f"{HAS_FEATURES} AS scorable", "p_success", "p_before_saving", _Y_PRED
    )


def evaluate_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and compare the model with a popularity-only baseline."""
    return cross_validate(read_table(spark, data_dir, "movies"))


def validate_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each prediction request against the model's features and return its validation status."""
    return parse_requests(read_table(spark, data_dir, "predict_requests")).drop("items")


def predict_success_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature rows of valid requests with a saved model, and report the rejected requests."""
    model_path = new_scratch_path(spark, "model")
    train(read_table(spark, data_dir, "movies"), model_path)
    predictions, rejected = score_requests(
        read_table(spark, data_dir, "predict_requests"), model_path
    )
    publish_report(rejected, "refused-prediction-requests")
    return predictions
