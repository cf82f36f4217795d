"""Tests for the factorization machine and the quality classifier built on it."""

import random
from itertools import combinations

import numpy as np
import pytest

from filmhouse.llm.batches import RaggedArray
from filmhouse.llm.factorization_machine import FactorizationMachine, SparseRows
from filmhouse.llm.learning import sigmoid
from filmhouse.llm.quality import QualityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_gradients,
    create_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"
ROWS = SparseRows(
    RaggedArray.of_sizes(np.array([0, 2, 5, 1, 2, 3, 4]), [3, 0, 1, 3]),
    np.linspace(-1, 2, 7),
)


def random_factorization_machine():
    rng = np.random.default_rng(1)
    shapes = {"bias": 1, "linear": 6, "factors": (3, 6)}
    return FactorizationMachine(
        {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}
    )


def test_sum_of_squares_matches_explicit_pairwise_interactions():
    model = random_factorization_machine()
    bias, linear, factors = model.weights.values()
    expected = []
    for features, values in zip(
        ROWS.features.rows(),
        ROWS.features._replace(values=ROWS.values).rows(),
        strict=True,
    ):
        pairs = combinations(zip(features, values, strict=True), 2)
        interactions = sum(
            factors[:, i] @ factors[:, j] * x * y for (i, x), (j, y) in pairs
        )
        expected.append(bias[0] + linear[features] @ values + interactions)
    assert model.probabilities(ROWS) == pytest.approx(sigmoid(np.array(expected)))


def test_gradients_match_finite_differences():
    model = random_factorization_machine()
    labels = np.array([1, 0, 0, 1])
    assert_gradients(
        model.weights,
        model.gradients(ROWS, labels, 0),
        lambda: model.probabilities(ROWS),
        labels,
    )


def test_learns_interaction_between_words_and_metadata(spark):
    rng = random.Random(2)
    topics = [[f"{letter}{n:02d}" for n in range(12)] for letter in "ab"]
    rows = [
        (n, " ".join(rng.choices(topics[n % 2], k=30)), n // 2 % 2) for n in range(600)
    ]
    labels = [(n, int(n % 2 == site)) for n, _, site in rows]
    docs_df = create_df(spark, "doc_id long, text string, site int", rows)
    model = QualityModel.fit(
        docs_df, create_df(spark, LABELS_SCHEMA, labels[:400]), metadata=["site"]
    )
    actual = collect_sorted_rows(
        model.keep_good(docs_df.filter("doc_id >= 400")), "doc_id"
    )
    assert actual == [(n,) for n, label in labels[400:] if label]


def test_scores_edge_case_rows_and_fit_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    # The low-quality texts are synthetic.
    mixed_quality_texts = [
        (" " if n % 3 else "### ").join(random_words(rng, 40)) for n in range(150)
    ]
    texts = [*EDGE_CASE_TEXTS, *mixed_quality_texts, "word " * 300_000]
    labels = [(n, int("#" not in (text or ""))) for n, text in enumerate(texts)]
    edge_case_labels = [
        labels[20],
        (21, 1 - labels[21][1]),
        (22, None),
        (None, 1),
        (999, 0),
        (23, 7),
    ]
    labels = create_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    docs_df = with_clashing_columns(
        create_documents_df(spark, texts), "id", "label", "inputs", "score", "quality"
    )

    def fit_and_score(df):
        model = QualityModel.fit(df, labels, max_docs=100)
        return [
            score
            for _, score in collect_sorted_rows(df.select("doc_id", model.score()))
        ]

    actual = fit_and_score(docs_df)
    assert all(0 <= score <= 1 for score in actual)
    assert actual[0] == actual[1] and actual[9] == actual[10]
    assert [score >= 0.5 for score in actual[11:-1]] == [
        "#" not in text for text in texts[11:-1]
    ]
    assert fit_and_score(docs_df.repartition(3)) == pytest.approx(actual, abs=1e-6)


def test_keeps_all_documents_when_fitted_without_labels(spark):
    model = QualityModel.fit(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert set(
        collect_sorted_rows(
            create_documents_df(spark, EDGE_CASE_TEXTS).select(model.score())
        )
    ) == {(0.5,)}
    assert model.keep_good(create_documents_df(spark, EDGE_CASE_TEXTS)).count() == len(
        EDGE_CASE_TEXTS
    )
    assert model.keep_good(create_documents_df(spark, [])).isEmpty()
