"""Sample the suffixes that must be sorted to find every repeated substring of a given length.

Sorting a suffix for every byte would shuffle hundreds of times the corpus size. Instead, each *window*
(a substring of that length) selects its minimizer as an *anchor*: one of its leading positions, chosen by
content alone. Identical windows select the same offset, so two windows are equal if and only if both the
suffixes at their anchors and the preceding bytes match. Adjacent windows usually share an anchor, so a
small set of suffixes covers every window. Checksums of the suffixes' leading bytes are then counted across
the corpus to filter out suffixes that are guaranteed to be unique.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from filmhouse.llm.batches import (
    RaggedArray,
    concat_ranges,
    find_run_boundaries,
    chunk_texts,
)
from filmhouse.llm.key_counts import CountLookup, map_with_key_counts
from filmhouse.llm.words import (
    GOLDEN_GAMMA,
    mix64,
    sliding_uint64_view,
    position_weights,
)

# Long texts are distributed across tasks as overlapping pieces of this many windows.
WINDOWS_PER_PIECE = 32 << 10

_CHUNK_BYTES = 48 << 10
_POSITION_MASK = np.uint64(2**32 - 1)
_SAMPLE_SCHEMA = "doc struct<id: long, hash: long>, start long, stop long, anchor long, copies long, context binary"


@dataclass(frozen=True)
class Window:
    """Window layout: ``depth`` bytes starting at the anchor, plus a total of ``flanks`` bytes around them."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 12:
            raise ValueError("Repeats must be at least 12 bytes long.")

    @property
    def depth(self) -> int:
        return 1 << (2 * self.length // 3).bit_length() - 1

    @property
    def flanks(self) -> int:
        return self.length - self.depth


class Anchors(NamedTuple):
    """Anchors as parallel arrays. The windows sharing anchor ``n`` cover bytes ``[starts[n], stops[n])``."""

    starts: np.ndarray
    stops: np.ndarray
    positions: np.ndarray
    checksums: np.ndarray


def sample_suffixes(texts: DataFrame, lengths: DataFrame, window: Window) -> DataFrame:
    """Return the anchors whose windows may be repeated. ``texts`` has a ``doc`` key and a ``bytes`` column.

    The windows of an ``anchor`` cover its ``context``, the byte range ``[start, stop)``. ``copies`` is 2
    if a task saw the same context twice, so all its windows are already known to repeat. Only the first
    such row retains its context, for matching against other tasks, which keeps the output small for
    periodic texts and frequent passages. ``lengths`` provides each text's ``n_bytes``, used to size the tasks.
    """
    pieces = (
        texts.filter(f"length(bytes) >= {window.length}")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(bytes) - {window.length}, {WINDOWS_PER_PIECE})) AS start",
        )
        .selectExpr(
            "doc",
            "start",
            f"substring(bytes, start + 1, {WINDOWS_PER_PIECE + window.length - 1}) AS piece",
        )
    )
    callbacks = (
        partial(_compute_anchor_checksums, window),
        partial(_filter_candidate_anchors, window),
    )
    return map_with_key_counts(
        pieces, "n_bytes", *callbacks, _SAMPLE_SCHEMA, like=lengths
    )


def find_anchors(pieces: RaggedArray, window: Window) -> Anchors:
    """Find the anchors of all windows in ``pieces``, as offsets into their concatenated bytes."""
    min_hashes = sliding_uint64_view(pieces.values) * GOLDEN_GAMMA
    min_hashes &= ~_POSITION_MASK
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    n_covered = 1
    while n_covered <= window.flanks:
        step = min(n_covered, window.flanks + 1 - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step

    window_starts = concat_ranges(pieces.offsets[:-1], pieces.sizes - window.length + 1)
    minimizers = min_hashes[window_starts]
    bounds = find_run_boundaries(minimizers)
    positions = (minimizers[bounds[:-1]] & _POSITION_MASK).view(np.int64)
    prefixes = sliding_window_view(pieces.values, window.depth)[positions].view(
        np.uint64
    )
    checksums = mix64(mix64(prefixes) @ position_weights(prefixes.shape[1]))
    return Anchors(
        window_starts[bounds[:-1]],
        window_starts[bounds[1:] - 1] + window.length,
        positions,
        checksums,
    )


def _compute_anchor_checksums(window: Window, block: pa.Table) -> np.ndarray:
    piece_batches = (
        RaggedArray.of_bytes(block["piece"][chunk])
        for chunk in chunk_texts(block["piece"], _CHUNK_BYTES)
    )
    return np.concatenate(
        [find_anchors(pieces, window).checksums for pieces in piece_batches]
    )


def _filter_candidate_anchors(
    window: Window, block: pa.Table, lookup_counts: CountLookup
) -> pa.Table:
    rows: list[dict] = []
    first_rows: dict[tuple[int, bytes], dict] = {}
    for chunk in chunk_texts(block["piece"], _CHUNK_BYTES):
        pieces = RaggedArray.of_bytes(block["piece"][chunk])
        anchors = find_anchors(pieces, window)
        positions = np.column_stack(anchors[:3])[lookup_counts(anchors.checksums) > 1]
        piece_idx = np.searchsorted(pieces.offsets, positions[:, 0], "right") - 1
        shifts = (block["start"][chunk].to_numpy() - pieces.offsets[:-1])[piece_idx]
        data = pieces.values.tobytes()
        for start, stop, anchor, piece, shift in np.column_stack(
            [positions, chunk.start + piece_idx, shifts]
        ).tolist():
            row = {
                "piece": piece,
                "start": start + shift,
                "stop": stop + shift,
                "anchor": anchor + shift,
                "copies": 2,
            }
            context = data[start:stop]
            first_row = first_rows.setdefault((anchor - start, context), row)
            first_row.update(copies=1 if first_row is row else 2, context=context)
            if first_row is not row and _can_merge(rows[-1], row):
                rows[-1]["stop"] = row["stop"]
            else:
                rows.append(row)

    int_fields = [
        (name, pa.int64()) for name in ("piece", "start", "stop", "anchor", "copies")
    ]
    candidates = pa.Table.from_pylist(
        rows, pa.schema([*int_fields, ("context", pa.binary())])
    )
    return candidates.set_column(0, "doc", block["doc"].take(candidates["piece"]))


def _can_merge(prev_row: dict, row: dict) -> bool:
    return (
        "context" not in prev_row
        and prev_row["piece"] == row["piece"]
        and prev_row["stop"] >= row["start"]
    )
