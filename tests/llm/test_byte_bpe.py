"""Tests for the rank-queue BPE tokenizer, using tiktoken as the reference implementation."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmhouse.llm import piece_memo
from filmhouse.llm.batches import RaggedArray
from filmhouse.llm.byte_bpe import ByteBpe, BpeMerger, RankQueue
from filmhouse.llm.plans import load_byte_bpe
from tests.llm.brute_force import build_tiktoken_encoding, load_multilingual_encoding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def test_encoding_matches_tiktoken_and_round_trips(spark):
    rng = random.Random(1)
    alphabet = "ab 'st\n\t\r1٣.é́漢😀\x1c\x1f\x85\xa0 ᠎​"
    samples = ["".join(rng.choices(alphabet, k=60)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *samples,
        "".join(random_words(rng, 4000)),
        "ab" * 9000,
        " ".join(random_words(rng, 9000)),
    ]
    tokenizer = load_byte_bpe(spark)
    df = with_clashing_columns(create_documents_df(spark, texts), "ids").withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = sorted(df.select("doc_id", "ids", tokenizer.decode("ids")).collect())
    assert [ids for _, ids, _ in actual] == [
        load_multilingual_encoding().encode_ordinary(text or "") for text in texts
    ]
    assert [decoded for _, _, decoded in actual] == [
        (text or "").encode() for text in texts
    ]
    assert (
        create_documents_df(spark, [])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .collect()
        == []
    )


def test_unknown_ids_decode_to_null(spark):
    tokenizer = ByteBpe(spark, {token: rank for rank, token in enumerate(SINGLE_BYTES)})
    ids_df = create_df(
        spark,
        "ids array<int>",
        [([104, 105],), (None,), ([],), ([256],), ([-1],), ([104, None],)],
    )
    decoded = ids_df.coalesce(1).select(tokenizer.decode("ids")).collect()
    assert [row[0] for row in decoded] == [b"hi", None, b"", None, None, None]
    with pytest.raises(ValueError, match="single byte"):
        ByteBpe(spark, {b"a": 0})


def test_custom_pattern_is_applied_to_full_text(spark):
    ranks = {token: rank for rank, token in enumerate([*SINGLE_BYTES, b"a ", b"a b"])}
    encoded_df = create_documents_df(spark, ["a b;a b"]).select(
        ByteBpe(spark, ranks, "[^;]+(?=;)|.").encode("text")
    )
    assert encoded_df.first()[0] == [257, *b";a b"]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=60)),
)
def test_merger_handles_arbitrary_ranks_and_breaks_ties_leftmost(tokens, words):
    ranks = {
        token: 37 * i
        for i, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    ids = BpeMerger(ranks).encode(RaggedArray.of_bytes(pa.array(words, pa.string())))
    assert ids.to_arrow().to_pylist() == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, words)
    )


@given(st.lists(st.integers(0, 70_000)))
def test_queue_sorts_by_rank_then_position_and_skips_stale_entries(current_ranks):
    queue = RankQueue(70_002)
    for position, rank in reversed(list(enumerate(current_ranks))):
        queue.bucket(rank + 1).append(position)
        queue.bucket(rank).append(position)
    assert list(queue.drain(current_ranks)) == sorted(
        range(len(current_ranks)), key=current_ranks.__getitem__
    )


@pytest.mark.parametrize(
    ("max_bytes", "encoded"), [(1000, ["a", "bb", "ccc"]), (0, ["a", "bb", "ccc", "a"])]
)
def test_pieces_are_encoded_once_until_cache_is_full(monkeypatch, max_bytes, encoded):
    monkeypatch.setattr(piece_memo, "MAX_BYTES", max_bytes)
    cache_misses = []

    def encode_pieces(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [list(piece.encode()) for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    encoder = piece_memo.CachedPieceEncoder(encode_pieces)
    for batch in ([["a", "bb", "a"], []], [["ccc"], ["bb"]], [["ccc", "a"]]):
        assert encoder.encode(pa.array(batch)).to_arrow().to_pylist() == [
            list("".join(doc).encode()) for doc in batch
        ]
    assert cache_misses == encoded
