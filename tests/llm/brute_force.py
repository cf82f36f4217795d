"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import base64
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from filmhouse.llm.byte_bpe import GPT2_PATTERN
from filmhouse.llm.plans import BYTE_RANKS_FILE, get_tokenizer_path


def shingle_set(text: str | None, shingle_size: int) -> frozenset[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force_duplicate_groups(
    texts: Mapping[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple[int, int, int]]:
    """Cluster near-duplicates by Jaccard similarity, comparing every pair of documents that share a shingle.

    Returns (document ID, shingle count, smallest ID in its connected component) for each document.
    """
    shingle_sets = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    parents = {doc_id: doc_id for doc_id in shingle_sets}
    postings = defaultdict(list)

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, shingles in shingle_sets.items():
        for other_id, n_shared in Counter(
            other_id for shingle in shingles for other_id in postings[shingle]
        ).items():
            if 100 * n_shared >= threshold_pct * (
                len(shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                min_root, max_root = sorted([find_root(doc_id), find_root(other_id)])
                parents[max_root] = min_root
        for shingle in shingles:
            postings[shingle].append(doc_id)
    return sorted(
        (doc_id, len(shingles), find_root(doc_id))
        for doc_id, shingles in shingle_sets.items()
    )


def brute_force_repeated_spans(
    texts: Sequence[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by sliding windows that occur more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    spans_per_text = []
    for data in encoded:
        spans = []
        for start in range(len(data) - window_size + 1):
            if counts[data[start : start + window_size]] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + window_size))
        spans_per_text.append(spans)
    return spans_per_text


def remove_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del data[start:stop]
    return bytes(data)


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def load_multilingual_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(get_tokenizer_path(BYTE_RANKS_FILE)).read_bytes().splitlines()
    )
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def build_expected_token_rows(
    name: str, eos_id: int, rows: Iterable[tuple[int | None, str | None]]
) -> list[tuple]:
    """Return (token offset, document ID, token IDs) for each row, encoding each text without chunking."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    offset = 0
    expected_rows = []
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        expected_rows.append((offset, doc_id, token_ids))
        offset += len(token_ids)
    return expected_rows
