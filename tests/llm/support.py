"""Helpers for the corpus tests. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from filmhouse.llm.learning import Weights
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's  O'Neil's   café, é ΟΔΟΣ İ 12345\n\n  don't\t ",
    "漢字かな交じり文 😀👍🏽  \u0085\x1c\x00 end",
    "before<|endoftext|>after <|startoftext|>",
    "x" * 5000,
    "same words twice",
    "same words twice",
]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Return words of two to twelve random letters."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 12)))
        for _ in range(n_words)
    ]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential, zero-based document IDs."""
    return create_df(spark, "doc_id long, text string", list(enumerate(texts)))


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal or output columns."""
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in names))


def assert_gradients(
    weights: Weights, gradients: Weights, predict: Callable, labels: np.ndarray
) -> None:
    """Check the gradients of the mean logistic loss against central finite differences in a random direction."""
    rng, epsilon = np.random.default_rng(0), 1e-6
    for name, values in weights.items():
        direction = rng.normal(size=values.shape)
        losses = []
        for sign in (1, -1):
            values += sign * epsilon * direction
            losses.append(
                -np.log(np.where(labels == 1, predict(), 1 - predict())).mean()
            )
            values -= sign * epsilon * direction
        numerical_derivative = (losses[0] - losses[1]) / (2 * epsilon)
        assert (gradients[name] * direction).sum() == pytest.approx(
            numerical_derivative, rel=1e-4
        ), name
