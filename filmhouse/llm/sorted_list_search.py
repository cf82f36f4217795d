"""Exact top-k search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Each dimension is a list of a block's candidates, sorted by that component. The lists are scanned from
both ends because query weights can have either sign, and all queries in a tile share one scan. An unread
component lies between the two cursors, which gives lower and upper bounds on every score. A query stops
when no candidate outside its top k can reach its k-th lower bound; only then are exact scores computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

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

# Each scan round divides the number of unread entries by this factor.
_SCAN_FACTOR = 4
_QUERY_BATCH_SIZE = 64


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    scale: float = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by integer score, or all candidates if there are fewer.

    Each component ``x`` is quantized to ``floor(scale * x)``, and the score is the exact inner product of
    these integers, clamped to the 64-bit range. The output columns are ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Ties are broken by ascending id, and a candidate with the query's own id is
    excluded.

    Rows are dropped if the id or vector is null, or a component is null or non-finite. Rows are
    deduplicated by id, keeping the minimum vector. Shorter and empty vectors are zero-padded and other
    columns are ignored. The result is empty if either input is empty.
    """
    valid_dfs = (
        select_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    return search_tiles(
        *valid_dfs, k, partial(search_sorted_lists, scale=scale), "long", block_rows
    )


def search_sorted_lists(
    queries: VectorBlock, candidates: VectorBlock, k: int, scale: float
) -> Iterator[ScoredPairs]:
    """Yield each query's top ``k`` candidates, including ties at rank ``k``, as soon as the bounds determine them."""
    weights, values = _floor_to_integers(
        queries.matrix * scale, candidates.matrix * scale
    )
    pos_weights = np.maximum(weights, 0)
    neg_weights = np.minimum(weights, 0)
    lower_weights = np.hstack([pos_weights, neg_weights])
    upper_weights = np.hstack([neg_weights, pos_weights])

    # Each pending batch holds unresolved queries and the candidates that could still be in their top k.
    splits = range(_QUERY_BATCH_SIZE, len(weights), _QUERY_BATCH_SIZE)
    pending = [
        (query_indices, np.arange(len(values)))
        for query_indices in np.split(np.arange(len(weights)), splits)
    ]
    for component_bounds in _readings(values):
        next_pending = []
        for query_indices, candidate_indices in pending:
            bounds = component_bounds[candidate_indices].T
            lower = lower_weights[query_indices] @ bounds
            upper = upper_weights[query_indices] @ bounds
            is_self_match = (
                queries.ids[query_indices, None] == candidates.ids[candidate_indices]
            )
            lower[is_self_match] = -np.inf
            is_viable = (upper >= kth_largest(lower, k)) & ~is_self_match
            done = (is_viable.sum(axis=1) <= k) | ~(is_viable & (lower < upper)).any(
                axis=1
            )
            if done.any():
                rows, columns = np.nonzero(is_viable[done])
                pairs = score_pairs(
                    weights,
                    values,
                    query_indices[done][rows],
                    candidate_indices[columns],
                )
                yield pairs._replace(
                    scores=np.clip(pairs.scores, 1 - 2**63, 2**63 - 1).astype(np.int64)
                )
            if not done.all():
                next_pending.append(
                    (
                        query_indices[~done],
                        candidate_indices[is_viable[~done].any(axis=0)],
                    )
                )
        pending = next_pending
        if not pending:
            return


def _floor_to_integers(*matrices: np.ndarray) -> list[np.ndarray]:
    """Floor both matrices and cast them to the narrowest dtype in which all inner products are exact."""
    left, right = (np.floor(matrix) for matrix in matrices)
    score_bound = (np.abs(left).sum(axis=1).max() + 1) * (np.abs(right).max() + 1)
    if score_bound >= 2**53:
        return [np.frompyfunc(int, 1, 1)(matrix) for matrix in (left, right)]
    return [
        matrix.astype(np.float32 if score_bound < 2**24 else np.float64)
        for matrix in (left, right)
    ]


def _readings(values: np.ndarray) -> Iterator[np.ndarray]:
    """Scan the lists from both ends, yielding each candidate's ``[lower | upper]`` component bounds per round."""
    n_entries, n_lists = values.shape
    sort_order = np.argsort(values, axis=0)
    sorted_values = np.take_along_axis(values, sort_order, axis=0)
    seen = np.zeros(values.shape, bool)
    seen_values = np.zeros_like(values)
    low, high = 0, n_entries
    while low < high:
        n_unread = (high - low) // _SCAN_FACTOR
        unread_start = (n_entries - n_unread) // 2
        for scan_range in (
            slice(low, unread_start),
            slice(unread_start + n_unread, high),
        ):
            seen[sort_order[scan_range], np.arange(n_lists)] = True
            seen_values[sort_order[scan_range], np.arange(n_lists)] = sorted_values[
                scan_range
            ]
        low, high = unread_start, unread_start + n_unread
        yield np.hstack(
            [
                np.where(seen, seen_values, sorted_values[cursor])
                for cursor in (low, high - 1)
            ]
        )
