"""Shared executor-side utilities: flat views of Arrow batches and per-worker cached state."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

ArrowColumn = pa.Array | pa.ChunkedArray


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously. Row ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Iterable[int]) -> RaggedArray:
        return cls(values, np.append(0, np.cumsum(sizes, dtype=np.int64)))

    @classmethod
    def of_lists(cls, column: ArrowColumn) -> RaggedArray:
        """Build a ragged array from a list column; nulls become empty rows."""
        sizes = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls.of_sizes(
            pc.list_flatten(column).to_numpy(zero_copy_only=False), sizes
        )

    @classmethod
    def of_bytes(cls, column: ArrowColumn) -> RaggedArray:
        """View a string or binary column as rows of bytes; nulls become empty rows."""
        column = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, which may contain duplicates."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return RaggedArray.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``terms``, which has one entry per value."""
        non_empty = self.sizes > 0
        totals = np.zeros(
            (len(non_empty), *terms.shape[1:]),
            np.int64 if terms.dtype == bool else terms.dtype,
        )
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class WorkerLocal:
    """A value that each Python worker initializes lazily and caches across tasks.

    ``build`` is broadcast with its closure, so anything it captures must have a fixed size, like a vocabulary.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Any]) -> None:
        self._state = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Any:
        state = self._state.value
        if "built" not in state:
            state["built"] = pickle.loads(state["build"])()
        return state["built"]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a string column to binary, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def to_valid_utf8(text: Column | str) -> Column:
    """Make a string column decodable in Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to string arrays in chunks of about ``chunk_bytes``."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[chunk])
            for texts in batches
            for chunk in chunk_texts(texts, chunk_bytes)
        )

    return arrow_udf(apply_in_chunks, return_type)


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return a column as one contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[n], starts[n] + sizes[n])`` for every ``n``."""
    indices = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    indices += np.arange(len(indices))
    return indices


def find_run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by ``len(keys)``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose total size is at most ``limit``, excluding the last row of each slice."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_boundaries(starts // limit).tolist())
    )


def chunk_texts(texts: ArrowColumn, chunk_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` each, without splitting any text."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that all rows with the same key are in the same table."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_boundaries(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)
