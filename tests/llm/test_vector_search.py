"""Tests for quantized and sorted-list vector search against brute force."""

import math

import numpy as np
import pytest

from filmhouse.llm import sorted_list_search
from filmhouse.llm.quantized_search import (
    nearest_neighbours,
    inner_product_bounds,
    quantize,
)
from filmhouse.llm.sorted_list_search import search_sorted_lists, top_inner_products
from filmhouse.llm.vector_tiles import VectorBlock, kth_largest
from tests.llm.support import with_clashing_columns
from tests.support import create_df, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>"


def make_edge_case_vectors():
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(260, 12)) * rng.choice([0.01, 0.3, 5], (260, 1)))
        .astype(np.float32)
        .tolist()
    )
    vectors[100:190] = [vectors[100]] * 90
    invalid_vectors = [None, [None, 1.0], [math.nan] * 12, [1.0, math.inf], [-math.inf]]
    rows = list(
        enumerate(
            [*vectors, *invalid_vectors, [0.0] * 12, [], [2.0, -1.0], [0.5] * 20],
            start=-15,
        )
    )
    return [*rows, rows[3], rows[15], (None, vectors[0]), (2**62 + 1, vectors[1])]


def brute_force_knn(rows, k, convert_component, is_valid=lambda vector: True):
    vectors = {
        vec_id: [convert_component(x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
        and is_valid(vector)
    }
    neighbours = []
    for query_id, query in vectors.items():
        if query_id % 5 == 0:
            products = {
                n: sum(a * b for a, b in zip(query, vector, strict=False))
                for n, vector in vectors.items()
            }
            top_k_ids = sorted(
                (n for n in vectors if n != query_id), key=lambda n: (-products[n], n)
            )[:k]
            neighbours += [
                (query_id, rank, n, products[n]) for rank, n in enumerate(top_k_ids, 1)
            ]
    return sorted(neighbours)


def run_search(spark, search, rows, k, **options):
    vectors_df = with_clashing_columns(
        create_df(spark, SCHEMA, rows), "id", "vector", "score", "rank", "down"
    )
    return collect_sorted_rows(
        search(vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **options)
    )


@pytest.mark.parametrize(("k", "block_rows"), [(7, 40), (400, 8192)])
def test_nearest_neighbours_match_brute_force(spark, k, block_rows):
    expected = brute_force_knn(make_edge_case_vectors(), k, float, any)
    actual = run_search(
        spark, nearest_neighbours, make_edge_case_vectors(), k, block_rows=block_rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


@pytest.mark.parametrize(("k", "block_rows"), [(7, 40), (400, 8192)])
def test_top_inner_products_match_brute_force(spark, k, block_rows):
    expected = brute_force_knn(
        make_edge_case_vectors(), k, lambda x: math.floor(64 * x)
    )
    assert (
        run_search(
            spark,
            top_inner_products,
            make_edge_case_vectors(),
            k,
            block_rows=block_rows,
        )
        == expected
    )


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [
        (0, [2.0**24, 1 / 64]),
        (1, [2.0**24, 1 / 64]),
        (2, [2.0**24, 2 / 64]),
        (3, [-1.0, 0.0]),
    ]
    assert run_search(spark, top_inner_products, rows, 2) == [
        (0, 1, 2, 2**60 + 2),
        (0, 2, 1, 2**60 + 1),
    ]


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(spark, search, rows):
    assert run_search(spark, search, rows, 3) == []


def test_quantized_bounds_contain_exact_products_and_prune_most_pairs():
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(50, 64))
    candidates = rng.normal(size=(4000, 64))
    for query_indices, lower, upper in inner_product_bounds(
        quantize(queries), quantize(candidates)
    ):
        exact = queries[query_indices] @ candidates.T
        assert (lower <= exact).all() and (exact <= upper).all()
        assert (upper >= kth_largest(lower, 20)).mean() < 0.02


def test_sorted_list_search_stops_early_once_top_k_is_final(monkeypatch):
    recorded_reads = []
    original_readings = sorted_list_search._readings
    monkeypatch.setattr(
        sorted_list_search,
        "_readings",
        lambda values: (
            recorded_reads.append(r) or r for r in original_readings(values)
        ),
    )
    values = np.random.default_rng(3).uniform(-1, 1, (4096, 4))
    values[:3] = 9
    [pairs] = search_sorted_lists(
        VectorBlock(np.array([-1]), np.ones((1, 4))),
        VectorBlock(np.arange(4096), values),
        3,
        64,
    )
    assert sorted(pairs.candidates) == [0, 1, 2]
    assert len(recorded_reads) == 1
