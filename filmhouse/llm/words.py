"""Vectorized 64-bit hashing of words and word shingles for batches of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. ASCII letters are lowercased before hashing.
"""

from __future__ import annotations

import numpy as np

from filmhouse.llm.batches import ArrowColumn, RaggedArray, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def position_weights(n_positions: int) -> np.ndarray:
    """Return odd pseudorandom multipliers that make a sum of hashes order-sensitive."""
    return mix64(np.arange(1, n_positions + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes starting at each position as a uint64, zero-padding past the end of the data."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(texts: ArrowColumn) -> RaggedArray:
    """Return the word hashes of each text, in order."""
    data, offsets = RaggedArray.of_bytes(texts)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    is_upper = data - np.uint8(ord("A")) < 26
    lowercased = sliding_uint64_view(
        data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))
    )

    def hash_blocks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        blocks = lowercased[positions] & _LOW_BYTES[np.minimum(n_remaining, 8)]
        return mix64(blocks + n_remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_idx] - 1) // 8
    block_offsets = RaggedArray.of_sizes(
        8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks), n_extra_blocks
    )
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    hashes[long_word_idx] += block_offsets.sums(
        hash_blocks(
            starts[word_idx] + block_offsets.values,
            lengths[word_idx] - block_offsets.values,
        )
    )
    return RaggedArray(hashes, np.searchsorted(starts, offsets))


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` consecutive words. Shorter texts produce one shingle, or none if empty."""
    n_words = words.sizes
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    n_starts = max(len(padded) - width + 1, 0)
    sums = sum(
        padded[i : i + n_starts] * weight
        for i, weight in enumerate(position_weights(width))
    )
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    row_starts = words.offsets[:-1] + (width - 1) * np.arange(len(n_words))
    return RaggedArray.of_sizes(
        mix64(sums[concat_ranges(row_starts, n_shingles)]), n_shingles
    )


def distinct(rows: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct values in ascending order, along with their counts within the row."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.offsets)
    for row in sorted_rows.rows():
        row.sort()
    is_run_start = np.ones(len(sorted_rows.values) + 1, bool)
    is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_run_start[rows.offsets] = True
    bounds = np.flatnonzero(is_run_start)
    return RaggedArray(
        sorted_rows.values[bounds[:-1]], np.searchsorted(bounds, rows.offsets)
    ), np.diff(bounds)
