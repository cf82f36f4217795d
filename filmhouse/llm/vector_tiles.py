"""Tiling shared by both vector searches: score query blocks against candidate blocks and heap-merge the results."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmhouse.llm.batches import RaggedArray, find_run_boundaries, rebatch_by_key
from filmhouse.operators.joins import get_shuffle_partitions
from filmhouse.operators.ranking import first_per_key

# Rows per side of a tile. Small candidate sets use smaller blocks so that every task has work.
BLOCK_ROWS = 8192
MIN_BLOCK_ROWS = 2048

_PAIR_BATCH_SIZE = 4096
_FINITE = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"


class VectorBlock(NamedTuple):
    """Vectors stored as matrix rows, sorted by ascending id."""

    ids: np.ndarray
    matrix: np.ndarray


class ScoredPairs(NamedTuple):
    """Pairs of row indices into the query and candidate blocks, with their scores."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray


# Yields a superset of each query's top-k pairs. All pairs for a query must be in the same batch.
TileSearch = Callable[[VectorBlock, VectorBlock, int], Iterable[ScoredPairs]]


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return non-null ``id`` and ``vector`` rows with only finite components, keeping the smallest vector per id."""
    vectors = df.select(
        df[id_column].cast("long").alias("id"), df[vector_column].alias("vector")
    )
    return first_per_key(
        vectors.where(f"id IS NOT NULL AND {_FINITE}"), ["id"], "vector"
    )


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    search: TileSearch,
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Run ``search`` on every tile and return each query's top k: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Rows are hash-partitioned into blocks by id, so duplicate vectors do not cause skew. Each tile emits
    one row per query, with at most ``k`` candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    n_queries = queries.count()
    n_candidates = candidates.count()
    n_query_blocks = max(1, math.ceil(n_queries / block_rows))
    min_candidate_blocks = min(
        get_shuffle_partitions(queries.sparkSession) // n_query_blocks,
        n_candidates // MIN_BLOCK_ROWS,
    )
    n_candidate_blocks = max(
        1, min_candidate_blocks, math.ceil(n_candidates / block_rows)
    )
    hash_sql = "int(pmod(xxhash64(id), {}))"
    replicate_sql = "explode(sequence(0, {} - 1))"
    tiled_queries = queries.selectExpr(
        "*",
        f"{hash_sql.format(n_query_blocks)} AS down",
        f"{replicate_sql.format(n_candidate_blocks)} AS across",
    )
    tiled_candidates = candidates.selectExpr(
        "*",
        f"{replicate_sql.format(n_query_blocks)} AS down",
        f"{hash_sql.format(n_candidate_blocks)} AS across",
    )

    top_k_schema = StructType.fromDDL(
        f"query_id long, ids array<long>, scores array<{score_type}>"
    )
    result_schema = StructType.fromDDL(
        f"query_id long, rank int, vec_id long, score {score_type}"
    )
    top_k_arrow_schema = to_arrow_schema(top_k_schema)
    result_arrow_schema = to_arrow_schema(result_schema)

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return top_k_arrow_schema.empty_table()
        blocks = _to_padded_blocks(left, right)
        top_k = (_top_k_per_query(*blocks, pairs, k) for pairs in search(*blocks, k))
        return pa.Table.from_batches(
            [pa.record_batch(columns, top_k_arrow_schema) for columns in top_k],
            top_k_arrow_schema,
        )

    def merge_results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_results in rebatch_by_key(batches, "query_id"):
            yield pa.record_batch(
                list(zip(*_merge_top_k(tile_results, k), strict=True)),
                result_arrow_schema,
            )

    tiles = tiled_queries.groupBy("down", "across").cogroup(
        tiled_candidates.groupBy("down", "across")
    )
    by_query = (
        tiles.applyInArrow(search_tile, top_k_schema)
        .repartition("query_id")
        .sortWithinPartitions("query_id")
    )
    return by_query.mapInArrow(merge_results, result_schema)


def score_pairs(
    left: np.ndarray,
    right: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> ScoredPairs:
    """Score pairs of rows by inner product, summing left to right so that identical vectors tie exactly."""
    scores = np.empty(len(query_idx), left.dtype)
    for start in range(0, len(scores), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        scores[chunk] = np.cumsum(
            left[query_idx[chunk]] * right[candidate_idx[chunk]], axis=1
        )[:, -1]
    return ScoredPairs(query_idx, candidate_idx, scores)


def kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a column vector of each row's ``k``-th largest entry, or its minimum if it has fewer than ``k``."""
    kth_idx = max(scores.shape[1] - k, 0)
    return np.partition(scores, kth_idx, axis=1)[:, kth_idx, None]


def _to_padded_blocks(*tables: pa.Table) -> list[VectorBlock]:
    """Convert tables to vector blocks, zero-padding all vectors to the same dimension."""
    tables = [table.sort_by("id") for table in tables]
    vectors = [RaggedArray.of_lists(table["vector"]) for table in tables]
    dim = max(1, *(rows.sizes.max() for rows in vectors))
    blocks = []
    for table, rows in zip(tables, vectors, strict=True):
        matrix = np.zeros((table.num_rows, dim))
        matrix[np.arange(dim) < rows.sizes[:, None]] = rows.values
        blocks.append(VectorBlock(table["id"].to_numpy(), matrix))
    return blocks


def _top_k_per_query(
    queries: VectorBlock, candidates: VectorBlock, pairs: ScoredPairs, k: int
) -> list:
    order = np.lexsort((pairs.candidates, -pairs.scores, pairs.queries))
    bounds = find_run_boundaries(pairs.queries[order])
    sizes = np.diff(bounds)
    top_k_idx = order[np.arange(len(order)) - np.repeat(bounds[:-1], sizes) < k]
    columns = (candidates.ids[pairs.candidates[top_k_idx]], pairs.scores[top_k_idx])
    query_ids = queries.ids[pairs.queries[order[bounds[:-1]]]]
    return [
        query_ids,
        *(
            RaggedArray.of_sizes(values, np.minimum(sizes, k)).to_arrow()
            for values in columns
        ),
    ]


def _merge_top_k(tile_results: pa.Table, k: int) -> Iterator[tuple]:
    query_ids = tile_results["query_id"].to_numpy()
    ids = RaggedArray.of_lists(tile_results["ids"])
    scores = RaggedArray.of_lists(tile_results["scores"])
    for start, stop in pairwise(find_run_boundaries(query_ids)):
        sorted_runs = (
            zip(-scores.row(i), ids.row(i), strict=True) for i in range(start, stop)
        )
        for rank, (neg_score, vec_id) in enumerate(
            islice(heapq.merge(*sorted_runs), k), 1
        ):
            yield query_ids[start], rank, vec_id, -neg_score
