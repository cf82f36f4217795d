"""Round-trip tests for the token store."""

import random

import numpy as np
import pytest
import zstandard

from filmhouse.llm.plans import WORD_TOKENIZER_FILE, get_tokenizer_path
from filmhouse.llm.text_encoder import TextEncoder
from filmhouse.llm.token_store import TokenStore
from tests.llm.brute_force import build_expected_token_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows


def read_token_rows(spark, store, predicate="true"):
    rows = collect_sorted_rows(store.read(spark, predicate), "start", "doc_id", "ids")
    return [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in rows
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, get_tokenizer_path(WORD_TOKENIZER_FILE), 1, by_word=True)


@pytest.mark.parametrize(
    ("name", "end_id", "by_word"),
    [(WORD_TOKENIZER_FILE, 1, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_edge_case_documents_round_trip_in_order(
    spark, tmp_path, name, end_id, by_word
):
    rng = random.Random(1)
    rows = [(None, "no id"), (-7, "twice"), (-7, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + n, "".join(rng.choices("abİΣé\u0301漢 's.,\n\t\xa01", k=40)))
        for n in range(200)
    ]
    rows.append((2**62 + 1, " ".join(random_words(rng, 30_000))))
    docs_df = create_df(spark, "doc_id long, text string", rng.sample(rows, len(rows)))
    encoder = TextEncoder(spark, get_tokenizer_path(name), end_id, by_word=by_word)
    store = TokenStore.write(
        with_clashing_columns(docs_df, "shard", "frame"),
        str(tmp_path / "a b"),
        encoder,
        n_shards=3,
    )
    assert read_token_rows(spark, store) == build_expected_token_rows(
        name, end_id, rows
    )


def test_compresses_short_documents_reads_by_id_and_detects_corruption(
    spark, tmp_path, encoder
):
    rng = random.Random(2)
    words = random_words(rng, 300)
    texts = [" ".join(rng.choices(words, k=25)) for _ in range(1500)]
    TokenStore.write(create_documents_df(spark, texts), str(tmp_path), encoder)
    store = TokenStore.open(spark, str(tmp_path))

    expected = build_expected_token_rows(WORD_TOKENIZER_FILE, 1, enumerate(texts))
    assert read_token_rows(spark, store, "doc_id IN (3, 4, 9, 1499)") == [
        expected[n] for n in (3, 4, 9, 1499)
    ]
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes()))
        for _, _, ids in expected
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*.bin"))
        < 0.7 * size_without_dictionary
    )
    assert zstandard.ZstdCompressionDict(store.dictionary).dict_id() != 0

    # Simulate corruption of a shard file, then of the dictionary.
    shard_path = next(tmp_path.glob("*.bin"))
    shard_path.write_bytes(b"?" + shard_path.read_bytes()[1:])
    with pytest.raises(Exception, match="not written with this store's dictionary"):
        store.read(spark).count()
    (tmp_path / "dictionary.zdict").write_bytes(store.dictionary[:-1])
    with pytest.raises(ValueError, match="does not match"):
        TokenStore.open(spark, str(tmp_path))


def test_empty_store_round_trips_and_rejects_overwrite(spark, tmp_path, encoder):
    assert (
        read_token_rows(
            spark,
            TokenStore.write(create_documents_df(spark, []), str(tmp_path), encoder),
        )
        == []
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(create_documents_df(spark, ["text"]), str(tmp_path), encoder)


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="each word on its own"):
        TextEncoder(spark, get_tokenizer_path("byte_bpe_50k.json"), 1, by_word=True)
