"""Tests for prefix-doubling substring deduplication against a brute-force count of every window."""

import random

import pytest

from filmhouse.llm.suffix_dedup import (
    drop_repeated_passages,
    bytes_outside_spans,
    rank_suffixes,
    with_repeated_spans,
)
from filmhouse.llm.suffix_sample import WINDOWS_PER_PIECE
from tests.llm.brute_force import brute_force_repeated_spans, remove_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    create_df,
    collect_sorted_rows,
    override_settings,
)


def generate_corpus(rng, min_length):
    """Generate repeats around the minimum length, a shared passage, periodic texts, and repeats across chunk boundaries."""

    def random_text(n, alphabet="abcdefghijklmnopqrstuvwxyz "):
        return "".join(rng.choices(alphabet, k=n))

    texts = list(EDGE_CASE_TEXTS)
    for n in (min_length - 1, min_length, min_length + 1, 3 * min_length):
        for _ in range(8):
            passage = random_text(n)
            texts += [
                f"{random_text(rng.randrange(min_length))}{k}{passage}{k}{random_text(rng.randrange(3))}"
                for k in range(2)
            ]
        texts += [random_text(n)] * 2
    shared_passage = random_text(2 * min_length)
    for _ in range(120):
        substring = shared_passage[
            rng.randrange(min_length // 2) : -rng.randrange(1, min_length)
        ]
        texts.append(
            random_text(min_length, "ab\0") + substring + random_text(min_length, "éè")
        )
    for period in (1, 2, 7, min_length // 2):
        pattern = random_text(period, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        texts += [
            (pattern * 9 * min_length)[: min_length + period - 1],
            (pattern.lower() * 9 * min_length)[: 5 * min_length],
        ]
    long_text = random_text(3 * WINDOWS_PER_PIECE)
    texts += [
        long_text,
        long_text[WINDOWS_PER_PIECE - 3 :][: min_length + 5],
        long_text[2 * WINDOWS_PER_PIECE :][:min_length],
        long_text[-min_length:],
    ]
    return [*texts, random_text(600_000), random_text(3000, "01")]


@pytest.mark.parametrize(
    ("length", "max_variants", "overrides"),
    [(400, 3, {}), (20, 50_000, NO_BROADCAST_SETTINGS)],
)
def test_repeated_spans_match_brute_force(spark, length, max_variants, overrides):
    texts = generate_corpus(random.Random(length), length)
    with override_settings(spark, overrides):
        spans_df = with_repeated_spans(
            create_documents_df(spark, texts), length, max_variants=max_variants
        )
        actual = sorted(
            spans_df.select(
                "doc_id", "spans", bytes_outside_spans("text", "spans")
            ).collect()
        )
    expected = brute_force_repeated_spans(texts, length)
    assert [[tuple(span) for span in spans] for _, spans, _ in actual] == expected
    assert [remaining_bytes for _, _, remaining_bytes in actual] == list(
        map(remove_spans, texts, expected)
    )


def test_suffix_ranks_follow_lexicographic_order(spark):
    rng = random.Random(1)
    prefixes = [bytes(rng.choices(b"\x00\xff", k=8)) for _ in range(300)]
    rows = [
        (n, n % 3, b"?" * (n % 3) + prefix + bytes([n % 256]))
        for n, prefix in enumerate(prefixes)
    ]
    ranked = collect_sorted_rows(
        rank_suffixes(
            create_df(spark, "suffix long, lead int, context binary", rows), 8
        ),
        "rank",
        "suffix",
    )
    shared_prefix_ids = [
        n for n, prefix in enumerate(prefixes) if prefixes.count(prefix) > 1
    ]
    assert [suffix for _, suffix in ranked] == sorted(
        shared_prefix_ids, key=prefixes.__getitem__
    )
    assert len({rank for rank, _ in ranked}) == len(
        {prefixes[n] for n in shared_prefix_ids}
    )


def test_passage_removal_preserves_character_boundaries_and_columns(spark):
    passage = " a passage that two documents have in common "
    duplicate_row = (3, "a row that is delivered twice")
    rows = [
        (1, f"one{passage}é!"),
        (None, f"two{passage}è?"),
        duplicate_row,
        duplicate_row,
        (1, "same id"),
        (4, None),
        (5, ""),
    ]
    clashing_columns = ("spans", "row", "doc", "bytes")
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id long, text string", rows), *clashing_columns
    )
    trimmed_df = drop_repeated_passages(docs_df, 20)
    assert trimmed_df.columns == docs_df.columns
    expected = [(None, "two?"), (1, "one!"), (1, "same id"), (4, None), (5, "")]
    assert collect_sorted_rows(trimmed_df) == [(*row, *["own"] * 4) for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert with_repeated_spans(create_documents_df(spark, []), 400).isEmpty()
