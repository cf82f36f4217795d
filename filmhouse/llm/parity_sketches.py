"""Parity sketches of shingle sets, and bounds for filtering candidate pairs without false negatives.

Each shingle is XORed into one bucket of a sketch. Shingles common to two sets cancel out, so the number
of differing buckets is at most the size of the symmetric difference. There are two kinds of sketch:

* A *word sketch* has 64-bit buckets. It has more words than two similar sets can differ in, so by the
  pigeonhole principle they share one and can be found by an equi-join. Its length depends on a size *band*
  between two powers of two; a set is sketched for each band that a larger similar set could fall in.
* A *bit sketch* has one-bit buckets. Its Hamming distance prunes pairs without reading their sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from filmhouse.llm.batches import ArrowColumn, RaggedArray, concat_ranges
from filmhouse.llm.words import GOLDEN_GAMMA, distinct, mix64, hash_shingles, hash_words

MIN_BAND = 5
# Minimum number of sketch words per shingle in the allowed symmetric difference.
WORDS_PER_DIFFERENCE = 1.7
# Longer bit sketches have fewer collisions, so fewer false positives reach verification.
BITS_PER_SHINGLE = 8
MIN_BITS = 2048

_WORD_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words (``shingle_words``) and minimum Jaccard similarity (``percent``) for a match."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    def sets(self, texts: ArrowColumn) -> RaggedArray:
        """Return each text's distinct shingle hashes in ascending order."""
        return distinct(hash_shingles(hash_words(texts), self.shingle_words))[0]

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * 100 // self.percent

    def largest_difference(self, summed_sizes: np.ndarray) -> np.ndarray:
        """Return the symmetric difference limit: two sets are similar if and only if they do not exceed it."""
        return summed_sizes * (100 - self.percent) // (100 + self.percent)

    def slack(self, sizes: np.ndarray, n_unshared: np.ndarray) -> np.ndarray:
        """Return each set's slack, given how many shingles only it has. A similar pair's slacks sum to at least 0."""
        return sizes * (100 - self.percent) - n_unshared * (100 + self.percent)


class WordSketches(NamedTuple):
    """Sketch ``n`` belongs to set ``owners[n]``; a similar set's sketch lacks at most ``allowances[n]`` of its words."""

    owners: np.ndarray
    allowances: np.ndarray
    words: RaggedArray


def build_word_sketches(
    sets: RaggedArray, similarity: SimilarityConfig
) -> WordSketches:
    """Build a sketch for each band of each non-empty set. Words are returned as hashes salted with the band."""
    non_empty = np.flatnonzero(sets.sizes)
    sizes = sets.sizes[non_empty]
    min_band, max_band = (
        np.maximum(_ceil_log2(n), MIN_BAND)
        for n in (sizes, similarity.largest_partner(sizes))
    )
    set_indices = np.repeat(non_empty, max_band - min_band + 1)
    bands = concat_ranges(min_band, max_band - min_band + 1)
    shingles = sets.take(set_indices)
    max_match_sizes = np.minimum(similarity.largest_partner(shingles.sizes), 2**bands)
    max_differences = similarity.largest_difference(shingles.sizes + max_match_sizes)

    # Shingles are sorted and bucketed by their leading bits, so each bucket's shingles are contiguous.
    n_words = WORDS_PER_DIFFERENCE * np.maximum(
        similarity.largest_difference(2 * 2**bands), 1
    )
    buckets = shingles.values >> np.repeat(
        (64 - _ceil_log2(n_words)).astype(np.uint8), shingles.sizes
    )
    is_start = np.ones(len(buckets), bool)
    is_start[1:] = buckets[1:] != buckets[:-1]
    is_start[shingles.offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    parities = RaggedArray(
        np.bitwise_xor.reduceat(shingles.values, starts),
        np.searchsorted(starts, shingles.offsets),
    )

    # Every sketch has empty buckets. Emit a single zero word for them only if all other words could differ.
    is_sparse = parities.sizes <= max_differences
    n_emitted = parities.sizes + is_sparse
    emitted = np.insert(parities.values, parities.offsets[1:][is_sparse], 0)
    words = mix64(
        emitted + np.repeat(bands.astype(np.uint64) * GOLDEN_GAMMA, n_emitted)
    )
    return WordSketches(
        set_indices, max_differences, RaggedArray.of_sizes(words, n_emitted)
    )


def build_bit_sketch(shingles: np.ndarray) -> bytes:
    """Build the bit sketch of one non-empty set. Its length in bits is a power of two."""
    n_bits = max(MIN_BITS, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    bucket_counts = np.bincount(
        shingles.view(np.int64) & (n_bits - 1), minlength=n_bits
    )
    return np.packbits(bucket_counts.astype(np.uint8) & 1).tobytes()


def hamming_distances(
    sketches: Sequence[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return distances between the sketches at indices ``left`` and ``right``, XOR-folded to the shortest length."""
    n_words = min(map(len, sketches)) // 8
    folded = np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, n_words))
            for bits in sketches
        ]
    )
    distances = np.empty(len(left), np.int64)
    batch_size = _WORD_BATCH_SIZE // n_words + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.bitwise_count(
            folded[left[batch]] ^ folded[right[batch]]
        ).sum(axis=1)
    return distances


def _ceil_log2(counts: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(counts)).astype(np.int64)
