"""Tests for mixing sources to target weights with Poisson resampling."""

import math
from collections import Counter

import pytest

from filmhouse.llm.mixing import MixConfig, mix_sources, compute_sampling_rates
from tests.llm.support import with_clashing_columns
from tests.support import (
    NO_BROADCAST_SETTINGS,
    create_df,
    max_partition_fraction,
    collect_sorted_rows,
    override_settings,
)

SCHEMA = "doc_id long, source string, text string"
SOURCES = ["hot"] * 12000 + ["small"] * 3000 + [None] * 3000 + ["unwanted"] * 2000
RECIPE = MixConfig({"hot": 1, "small": 2, None: 1, "absent": 5}, epochs=1.5)


@pytest.fixture
def corpus(spark):
    return create_df(
        spark, SCHEMA, [(n, source, "text") for n, source in enumerate(SOURCES)]
    )


def test_copy_counts_follow_poisson_distribution_per_source(corpus):
    actual = collect_sorted_rows(mix_sources(corpus, RECIPE), "doc_id", "copy")
    n_copies = Counter(doc_id for doc_id, _ in actual)
    assert actual == [
        (doc_id, copy)
        for doc_id in sorted(n_copies)
        for copy in range(n_copies[doc_id])
    ]

    source_counts = Counter(SOURCES[doc_id] for doc_id, _ in actual)
    assert source_counts == pytest.approx(
        {"hot": 7500, "small": 15000, None: 7500}, rel=0.04
    )
    for source, rate in (("hot", 0.625), ("small", 5.0)):
        histogram = Counter(
            n_copies[doc_id]
            for doc_id, doc_source in enumerate(SOURCES)
            if doc_source == source
        )
        for n in range(10):
            assert histogram[n] / histogram.total() == pytest.approx(
                math.exp(-rate) * rate**n / math.factorial(n), abs=0.02
            )


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, corpus):
    def collect_shuffle_order(docs_df, config):
        return [
            tuple(row)
            for row in mix_sources(docs_df, config)
            .select("shuffle_key", "doc_id", "copy")
            .collect()
        ]

    baseline = collect_shuffle_order(corpus, RECIPE)
    assert baseline == sorted(baseline)
    assert sum(
        SOURCES[doc_id] == "small" for _, doc_id, _ in baseline[:2000]
    ) == pytest.approx(1000, rel=0.1)
    with override_settings(spark, NO_BROADCAST_SETTINGS):
        assert collect_shuffle_order(corpus.repartition(5), RECIPE) == baseline
        assert max_partition_fraction(mix_sources(corpus, RECIPE)) < 0.15
    assert (
        collect_shuffle_order(corpus, MixConfig(RECIPE.weights, epochs=1.5, seed=1))
        != baseline
    )


def test_temperature_upsamples_small_sources_by_byte_size(spark):
    docs_df = create_df(
        spark,
        SCHEMA,
        [(1, "a", "x" * 900), (2, "b", "é" * 49), (3, "b", None), (4, "b", "")],
    )
    rates = collect_sorted_rows(
        compute_sampling_rates(docs_df, MixConfig(temperature=2))
    )
    assert rates == [("a", 900, 0.75, pytest.approx(750 / 900)), ("b", 100, 0.25, 2.5)]


def test_large_sampling_rate_is_not_truncated(spark):
    mixed_df = mix_sources(
        create_df(spark, SCHEMA, [(1, "a", "x")]), MixConfig(epochs=20000)
    )
    copies = [copy for (copy,) in collect_sorted_rows(mixed_df, "copy")]
    assert copies == list(range(len(copies)))
    assert len(copies) == pytest.approx(20000, rel=0.04)


def test_preserves_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "it's", "x" * 200_000),
        (3, "c", "twice"),
        (3, "c", "twice"),
    ]
    clashing_columns = ("row", "origin", "draw", "rate", "first")
    mixed_df = mix_sources(
        with_clashing_columns(
            create_df(spark, SCHEMA, rows), *clashing_columns, "copy"
        ),
        MixConfig(epochs=30, size="1"),
    )
    assert mixed_df.columns == [
        "doc_id",
        "source",
        "text",
        *clashing_columns,
        "copy",
        "shuffle_key",
    ]
    assert set(
        collect_sorted_rows(mixed_df, "doc_id", "source", "text", *clashing_columns)
    ) == {(*row, *["own"] * 5) for row in rows}
    assert set(
        Counter(collect_sorted_rows(mixed_df.filter("doc_id = 3"), "copy")).values()
    ) == {2}


def test_empty_input_or_weights_return_no_rows_and_negative_weight_raises(
    spark, corpus
):
    assert mix_sources(create_df(spark, SCHEMA, []), RECIPE).isEmpty()
    assert mix_sources(corpus, MixConfig({})).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        MixConfig({"hot": -1})
