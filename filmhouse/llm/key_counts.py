"""Map over rows with access to the table-wide count of each of their hash keys.

Exploding a corpus into one Spark row per key, counting and joining back would shuffle many times the
corpus size. Instead, rows are hash-partitioned into blocks. Each block pre-aggregates its keys and sends
them as packed arrays to the partitions that own them. Each partition sums the counts and returns totals
only for repeated keys. A key is shuffled once per block regardless of its frequency, which avoids skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filmhouse.llm.batches import RaggedArray, find_run_boundaries
from filmhouse.operators.joins import get_shuffle_partitions

# Each block is processed in memory. Small tables use smaller blocks to keep all tasks busy.
MAX_BLOCK_BYTES = 4 << 20
MIN_BLOCK_BYTES = 256 << 10

_PACKET_SCHEMA = "block int, part int, keys binary, counts binary"
_MAX_COUNT = 2**32 - 1

CountLookup = Callable[[np.ndarray], np.ndarray]


def map_with_key_counts(
    df: DataFrame,
    row_size_expr: str,
    extract_keys: Callable[[pa.Table], np.ndarray],
    map_block: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``map_block(block, get_counts)`` to every block of ``df``.

    ``extract_keys`` returns a block's uniformly distributed uint64 keys, and ``get_counts`` maps any of
    them to its count across all blocks. Keys are truncated for the shuffle, so collisions occasionally
    inflate a count, but counts are never too low and are consistent across blocks. ``row_size_expr`` is a
    SQL expression for a row's size in bytes. If ``df`` is expensive to recompute, pass ``like`` to sum the
    expression over that DataFrame instead.
    """
    n_bytes = (like or df).selectExpr(f"sum({row_size_expr})").first()[0] or 1
    parallelism = min(
        get_shuffle_partitions(df.sparkSession), math.ceil(n_bytes / MIN_BLOCK_BYTES)
    )
    n_blocks = max(parallelism, math.ceil(n_bytes / MAX_BLOCK_BYTES))
    blocks = df.selectExpr(
        "*", f"int(pmod(xxhash64(*), {n_blocks})) AS _block"
    ).groupBy("_block")

    def count_block_keys(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _encode_partition_keys(extract_keys(block), n_blocks), return_counts=True
        )
        bounds = find_run_boundaries(keys >> 32)
        partition_ids = keys[bounds[:-1]] >> 32
        return _pack_packets(
            np.full(len(partition_ids), block["_block"][0].as_py()),
            partition_ids,
            bounds,
            keys,
            counts,
        )

    def apply_global_counts(block: pa.Table, packets: pa.Table) -> pa.Table:
        packets = packets.sort_by("part")
        keys, counts = _unpack_packets(packets)
        repeated = (
            np.repeat(packets["part"].to_numpy().astype(np.uint64) << 32, keys.sizes)
            | keys.values
        )
        return map_block(
            block.drop_columns("_block"),
            partial(_look_up_counts, repeated, counts, n_blocks),
        )

    global_counts = (
        blocks.applyInArrow(count_block_keys, _PACKET_SCHEMA)
        .groupBy("part")
        .applyInArrow(_aggregate_key_counts, _PACKET_SCHEMA)
    )
    return blocks.cogroup(global_counts.groupBy("block")).applyInArrow(
        apply_global_counts, schema
    )


def _encode_partition_keys(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its partition id."""
    return ((keys >> 32) * np.uint64(n_partitions) >> 32 << 32) | keys.astype(np.uint32)


def _aggregate_key_counts(packets: pa.Table) -> pa.Table:
    keys, counts = _unpack_packets(packets)
    indexed_keys = np.sort(
        keys.values.astype(np.uint64) << 32 | np.arange(len(counts), dtype=np.uint64)
    )
    order, bounds = indexed_keys.astype(np.uint32), find_run_boundaries(
        indexed_keys >> 32
    )
    totals = np.empty(len(counts), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], bounds[:-1], dtype=np.int64), np.diff(bounds)
    )

    repeated = np.flatnonzero(totals > 1)
    packet_idx = keys.owners()[repeated]
    bounds = find_run_boundaries(packet_idx)
    block_ids, partition_ids = (
        packets[name].to_numpy()[packet_idx[bounds[:-1]]] for name in ("block", "part")
    )
    return _pack_packets(
        block_ids,
        partition_ids,
        bounds,
        keys.values[repeated],
        np.minimum(totals[repeated], _MAX_COUNT),
    )


def _look_up_counts(
    repeated: np.ndarray, counts: np.ndarray, n_partitions: int, keys: np.ndarray
) -> np.ndarray:
    if not len(repeated):
        return np.ones(len(keys), np.uint32)
    keys = _encode_partition_keys(keys, n_partitions)
    positions = np.searchsorted(repeated[:-1], keys)
    return np.where(repeated[positions] == keys, counts[positions], np.uint32(1))


def _pack_packets(
    block_ids: np.ndarray,
    partition_ids: np.ndarray,
    bounds: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    offsets = pa.py_buffer((4 * bounds).astype(np.int32))

    def to_binary(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(),
            len(partition_ids),
            [None, offsets, pa.py_buffer(values.astype("<u4"))],
        )

    id_columns = {
        "block": block_ids.astype(np.int32),
        "part": partition_ids.astype(np.int32),
    }
    return pa.table(id_columns | {"keys": to_binary(keys), "counts": to_binary(counts)})


def _unpack_packets(packets: pa.Table) -> tuple[RaggedArray, np.ndarray]:
    keys, counts = (RaggedArray.of_bytes(packets[name]) for name in ("keys", "counts"))
    return RaggedArray(keys.values.view("<u4"), keys.offsets // 4), counts.values.view(
        "<u4"
    )
