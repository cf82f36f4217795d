"""Cache the token ids of text pieces so that a worker does not re-encode repeated pieces."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmhouse.llm.batches import RaggedArray, chunk_texts

# Above this size, the cache evicts everything except the pieces of the latest batch.
MAX_BYTES = 64 << 20

_ENCODE_BATCH_SIZE = 64 << 10


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | 32) - np.uint8(ord("a")) < 26


def split_texts(
    texts: pa.Array, may_cut: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split texts into pieces before each byte where ``may_cut(previous, byte, next)`` is true, without copying."""
    data, offsets = RaggedArray.of_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = may_cut(data[:-2], data[1:-1], data[2:])
    # Never split before a text's last byte, because its lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
    return pa.ListArray.from_arrays(np.searchsorted(bounds, offsets), pieces)


def as_single_pieces(texts: pa.Array) -> pa.ListArray:
    """Wrap each text in a single-piece list."""
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)


class CachedPieceEncoder:
    """Encodes pre-split texts, caching token ids by piece. A piece's ids must not depend on its neighbours."""

    def __init__(self, encode_pieces: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> RaggedArray:
        """Return the token ids of each text, given as a list of pieces."""
        dict_encoded = texts.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = texts.offsets.to_numpy()
        return RaggedArray(
            ids.values.to_numpy(), ids.offsets.to_numpy()[offsets - offsets[0]]
        )

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits

        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, misses])
        new_ids = [
            self._encode_pieces(misses[chunk])
            for chunk in chunk_texts(misses, _ENCODE_BATCH_SIZE)
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])

        ids = self._ids.take(cache_indices)
        if self._pieces.nbytes + self._ids.nbytes > MAX_BYTES:
            self._pieces, self._ids = pieces, ids
        return ids
