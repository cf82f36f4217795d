"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap rank queue.

A pre-token is a linked list of symbols, initially its bytes. Each adjacent pair in the vocabulary is queued
in the bucket for its rank. A two-level bitmap tracks non-empty buckets, so two find-first-set operations
locate the next merge. Entries invalidated by a merge stay in the queue and are skipped when popped (lazy
deletion). Running time is therefore roughly linear in pre-token length, even for very long pre-tokens.
Short pre-tokens are batched through one queue, which fills its buckets and amortizes the overhead.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from filmhouse.llm.batches import (
    RaggedArray,
    WorkerLocal,
    chunk_by_size,
    find_run_boundaries,
    make_text_udf,
    to_valid_utf8,
)
from filmhouse.llm.piece_memo import (
    CachedPieceEncoder,
    split_texts,
    as_single_pieces,
    is_letter,
)

# GPT-2 pre-tokens: English contractions; letters, digits or other symbols after an optional space; whitespace.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = -1
_CHUNK_BYTES = 4 << 20
_IDS_PER_CHUNK = 1 << 19


class RankQueue:
    """A bucket queue of positions keyed by rank.

    Bit ``r % 256`` of leaf ``r // 256`` marks bucket ``r`` as non-empty; each root bit marks a non-empty leaf.
    """

    def __init__(self, n_ranks: int) -> None:
        self._root = 0
        self._leaves = [0] * ((n_ranks >> 8) + 1)
        self._buckets: dict[int, list[int]] = {}
        self._lowest = 0

    def bucket(self, rank: int) -> list[int]:
        """Return the bucket to append positions to for ``rank``, creating it if needed."""
        bucket = self._buckets.get(rank)
        if bucket is None:
            bucket = self._buckets[rank] = []
            self._leaves[rank >> 8] |= 1 << (rank & 255)
            self._root |= 1 << (rank >> 8)
            self._lowest = min(self._lowest, rank)
        return bucket

    def drain(self, current_ranks: Sequence[int]) -> Iterator[int]:
        """Yield positions by rank, then left to right, skipping stale entries that differ from ``current_ranks``.

        Positions may be added during iteration, at any rank except the one being drained.
        """
        while self._root:
            leaf = _lowest_set_bit(self._root)
            rank = self._lowest = (leaf << 8) + _lowest_set_bit(self._leaves[leaf])
            bucket = self._buckets[rank]
            bucket.sort(reverse=True)
            while bucket:
                position = bucket.pop()
                if current_ranks[position] == rank:
                    yield position
                    if self._lowest < rank:
                        break
            if not bucket:
                del self._buckets[rank]
                self._leaves[leaf] ^= 1 << (rank & 255)
                if not self._leaves[leaf]:
                    self._root ^= 1 << leaf


class BpeMerger:
    """Encodes pre-tokens by applying BPE merges. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._rank_of = ranks.get
        self._n_ranks = max(ranks.values()) + 1
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pair_ranks = np.array(
            [ranks.get(pair.to_bytes(2), _NO_RANK) for pair in range(256**2)], np.int32
        )

    def encode(self, pre_tokens: RaggedArray) -> RaggedArray:
        """Return the token ids for each row of bytes. Symbols are indexed by the position of their first byte."""
        get_rank = self._rank_of
        queue = RankQueue(self._n_ranks)
        data = pre_tokens.values.tobytes()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[pre_tokens.offsets] = True
        # Track the rank of each symbol and of the pair it forms with the next symbol.
        symbol_ranks = self._byte_ranks[pre_tokens.values].tolist()
        pair_ranks = self._first_pairs(pre_tokens, is_boundary, queue)
        next_pos = list(range(1, len(data) + 1))
        prev_pos = list(range(-1, len(data)))
        is_boundary = is_boundary.tobytes()

        for position in queue.drain(pair_ranks):
            removed = next_pos[position]
            right = next_pos[position] = next_pos[removed]
            prev_pos[right] = position
            symbol_ranks[position] = pair_ranks[position]
            symbol_ranks[removed] = pair_ranks[removed] = pair_ranks[position] = (
                _NO_RANK
            )
            if not is_boundary[right]:
                rank = pair_ranks[position] = get_rank(
                    data[position : next_pos[right]], _NO_RANK
                )
                if rank != _NO_RANK:
                    queue.bucket(rank).append(position)
            if not is_boundary[position]:
                left = prev_pos[position]
                rank = pair_ranks[left] = get_rank(data[left:right], _NO_RANK)
                if rank != _NO_RANK:
                    queue.bucket(rank).append(left)

        ids = np.array(symbol_ranks, np.int32)
        # A pre-token in the vocabulary encodes as a single token, even if no merge sequence produces it.
        for start, stop in pairwise(pre_tokens.offsets.tolist()):
            if start < stop and (rank := get_rank(data[start:stop])) is not None:
                ids[start], ids[start + 1 : stop] = rank, _NO_RANK
        token_starts = np.flatnonzero(ids != _NO_RANK)
        return RaggedArray(
            ids[token_starts], np.searchsorted(token_starts, pre_tokens.offsets)
        )

    def _first_pairs(
        self, pre_tokens: RaggedArray, is_boundary: np.ndarray, queue: RankQueue
    ) -> list[int]:
        """Enqueue the initial byte pairs, and return their ranks by position."""
        pairs = pre_tokens.values.astype(np.intp) << 8 | np.roll(pre_tokens.values, -1)
        ranks = np.where(is_boundary[1:], _NO_RANK, self._pair_ranks[pairs])
        positions = np.argsort(ranks, kind="stable")[
            np.count_nonzero(ranks == _NO_RANK) :
        ]
        for start, stop in pairwise(find_run_boundaries(ranks[positions]).tolist()):
            queue.bucket(int(ranks[positions[start]])).extend(
                positions[start:stop].tolist()
            )
        return ranks.tolist()


class ByteBpe:
    """Column functions for BPE encoding and decoding with a rank table, without special tokens.

    They run row by row with no shuffle, so duplicate rows, extra columns and empty tables need no special handling.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = GPT2_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Every single byte must have a rank.")
        splitter = regex.compile(pattern)
        if pattern == GPT2_PATTERN:
            # Splitting at guaranteed boundaries is much faster than the regex, which then runs only on cache misses.
            self._cut, split = partial(
                split_texts, may_cut=_is_gpt2_pre_token_boundary
            ), partial(_find_all_matches, splitter)
        else:
            self._cut, split = partial(_find_all_matches, splitter), as_single_pieces
        self._memo = WorkerLocal(
            spark,
            lambda: CachedPieceEncoder(
                partial(_encode_pieces, BpeMerger(ranks), split)
            ),
        )
        self._tokens = WorkerLocal(spark, partial(_build_token_lookup, ranks))

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = GPT2_PATTERN
    ) -> ByteBpe:
        """Load a file with one Base64-encoded token and its rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in lines},
            pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or empty text gives no ids; invalid UTF-8 becomes U+FFFD."""
        split_pieces, encoder = self._cut, self._memo

        def encode_texts(texts: pa.Array) -> pa.Array:
            return encoder.get().encode(split_pieces(texts)).to_arrow()

        return make_text_udf(encode_texts, "array<int>", _CHUNK_BYTES)(
            to_valid_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
        token_lookup = self._tokens

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _decode_token_ids(id_lists, token_lookup.get()) for id_lists in batches
            )

        return arrow_udf(decode_batches, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` bytes, using one worker where separate calls need two."""
        split_pieces = self._cut
        encoder = self._memo
        token_lookup = self._tokens

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.get().encode(split_pieces(texts)).to_arrow()
            return pa.StructArray.from_arrays(
                [ids, _decode_token_ids(ids, token_lookup.get())], ["ids", "decoded"]
            )

        return make_text_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: binary>", _CHUNK_BYTES
        )(to_valid_utf8(text))


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _is_gpt2_pre_token_boundary(
    prev_byte: np.ndarray, byte: np.ndarray, next_byte: np.ndarray
) -> np.ndarray:
    """Flag guaranteed pre-token starts: a space before a visible character, or an ASCII non-letter after a letter."""
    # No UTF-8 whitespace character starts with a byte from ! to ~, or from 0xC3 to 0xE0.
    is_visible = (next_byte - np.uint8(ord("!")) <= ord("~") - ord("!")) | (
        next_byte - np.uint8(0xC3) <= 0xE0 - 0xC3
    )
    return (byte == ord(" ")) & is_visible | is_letter(prev_byte) & (
        byte < 128
    ) & ~is_letter(byte)


def _find_all_matches(pattern: regex.Pattern, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        map(pattern.findall, texts.to_numpy(zero_copy_only=False)),
        pa.list_(pa.string()),
    )


def _encode_pieces(
    merger: BpeMerger, split: Callable[[pa.Array], pa.ListArray], pieces: pa.Array
) -> pa.ListArray:
    pre_tokens = split(pieces)
    ids = merger.encode(RaggedArray.of_bytes(pre_tokens.values))
    return ids._replace(offsets=ids.offsets[pre_tokens.offsets.to_numpy()]).to_arrow()


def _build_token_lookup(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )


def _decode_token_ids(id_lists: pa.ListArray, token_lookup: pa.Array) -> pa.Array:
    chunks = chunk_by_size(np.diff(id_lists.offsets.to_numpy()), _IDS_PER_CHUNK)
    return pa.concat_arrays(
        [
            token_lookup[:0],
            *(_join_tokens(id_lists[chunk], token_lookup) for chunk in chunks),
        ]
    )


def _join_tokens(id_lists: pa.ListArray, token_lookup: pa.Array) -> pa.Array:
    offsets = id_lists.offsets.to_numpy()
    ids = id_lists.values[offsets[0] : offsets[-1]]
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_lookup))), ids, None
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets - offsets[0], token_lookup.take(valid_ids), mask=id_lists.is_null()
        ),
        b"",
    )
