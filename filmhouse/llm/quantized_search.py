"""Exact nearest neighbour search using a block matrix join of int8-quantized vectors.

Each vector equals its code times a scale, plus a quantization error of known norm. The product of two
codes therefore bounds the true inner product. Only pairs whose upper bound reaches the query's k-th
largest lower bound are rescored from the original vectors, so no neighbour is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from filmhouse.llm.vector_tiles import (
    BLOCK_ROWS,
    VectorBlock,
    ScoredPairs,
    kth_largest,
    score_pairs,
    search_tiles,
    select_valid_vectors,
)

MAX_CODE = 127

_QUERY_BATCH_SIZE = 32
# Fraction of a vector's norm added to its error bound to cover floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9


class QuantizedMatrix(NamedTuple):
    """An int8 matrix. Each original row has L2 norm ``lengths`` and lies within ``errors`` of ``codes * scales``."""

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all candidates if there are fewer.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision
    inner product. Ties are broken by ascending id, and a candidate with the query's own id is excluded.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are
    zero-padded and other columns are ignored. The result is empty if either input is empty.
    """
    valid_dfs = (
        select_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    nonzero_dfs = (df.filter("exists(vector, x -> x != 0)") for df in valid_dfs)
    return search_tiles(*nonzero_dfs, k, _search_tile, "double", block_rows)


def quantize(matrix: np.ndarray) -> QuantizedMatrix:
    """Quantize a matrix to int8 with a per-row scale. No row may be all zeros."""
    scales = np.abs(matrix).max(axis=1) / MAX_CODE
    scaled = matrix / scales[:, None]
    codes = np.rint(scaled).astype(np.int8)
    norms = np.linalg.norm(scaled, axis=1) * scales
    return QuantizedMatrix(
        codes,
        scales,
        norms,
        np.linalg.norm(scaled - codes, axis=1) * scales + _ROUNDING_TOLERANCE * norms,
    )


def inner_product_bounds(
    left: QuantizedMatrix, right: QuantizedMatrix
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield slices of the left rows with lower and upper bounds on their inner products with all right rows."""
    # BLAS has no integer matrix multiplication, but floats represent these sums of small integers exactly.
    acc_dtype = np.float32 if MAX_CODE**2 * right.codes.shape[1] < 2**24 else np.float64
    right_codes = right.codes.T.astype(acc_dtype)
    right_margins = np.stack([right.errors, right.lengths + right.errors])
    for start in range(0, len(left.codes), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        estimates = (
            (left.codes[batch].astype(acc_dtype) @ right_codes)
            * right.scales
            * left.scales[batch, None]
        )
        margins = (
            np.column_stack([left.lengths[batch], left.errors[batch]]) @ right_margins
        )
        yield batch, estimates - margins, estimates + margins


def _search_tile(
    queries: VectorBlock, candidates: VectorBlock, k: int
) -> Iterator[ScoredPairs]:
    for batch, lower, upper in inner_product_bounds(
        quantize(queries.matrix), quantize(candidates.matrix)
    ):
        is_self_match = queries.ids[batch, None] == candidates.ids
        lower[is_self_match] = -np.inf
        query_indices, candidate_indices = np.nonzero(
            (upper >= kth_largest(lower, k)) & ~is_self_match
        )
        yield score_pairs(
            queries.matrix,
            candidates.matrix,
            batch.start + query_indices,
            candidate_indices,
        )
