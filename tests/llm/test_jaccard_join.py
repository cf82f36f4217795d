"""Tests for the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from filmhouse.llm import jaccard_join
from filmhouse.llm.jaccard_join import (
    drop_near_duplicates,
    find_linking_pairs,
    find_similarity_groups,
)
from filmhouse.llm.parity_sketches import (
    SimilarityConfig,
    build_bit_sketch,
    hamming_distances,
    build_word_sketches,
)
from tests.llm.brute_force import brute_force_duplicate_groups, shingle_set
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    create_df,
    collect_sorted_rows,
    override_settings,
)


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return words


def generate_corpus(rng):
    """Generate near-duplicates of varied length and edit distance, chains, shared passages, and pairs at the threshold."""
    texts = []
    for n_words in (3, 7, 8, 12, 30, 36, 68, 130, 500):
        base = random_words(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + n_words // 20))
            for _ in range(25)
        ]
        texts += [
            base[: 4 + (n_words - 4) * 3 // 4],
            base[: 3 + (n_words - 4) * 9 // 16],
        ]
    chain = random_words(rng, 400)
    texts += [chain[start : start + 74] for start in range(0, 300, 10)]
    passage = random_words(rng, 80)
    texts += [random_words(rng, rng.randint(5, 60)) + passage for _ in range(60)]
    long_doc = random_words(rng, 60_000)
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 1500),
        apply_random_edits(rng, long_doc, 9000),
        *[random_words(rng, 20)] * 150,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "SAME\tWords\n twice",
        "sÉ",
        "sé",
        *(" ".join(words) for words in texts),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("similarity", "tile_nodes", "overrides"),
    [
        (SimilarityConfig(), 4, NO_BROADCAST_SETTINGS),
        (SimilarityConfig(2, 55), 512, {}),
    ],
)
def test_similarity_groups_match_brute_force(spark, similarity, tile_nodes, overrides):
    texts = generate_corpus(random.Random(tile_nodes))
    with override_settings(spark, overrides):
        actual = collect_sorted_rows(
            find_similarity_groups(
                create_documents_df(spark, texts), similarity, tile_nodes=tile_nodes
            )
        )
    assert actual == brute_force_duplicate_groups(
        dict(enumerate(texts)), similarity.shingle_words, similarity.percent
    )


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_sketches_have_no_false_negatives(percent):
    rng = random.Random(percent)
    similarity = SimilarityConfig(1, percent)
    for _ in range(400):
        base = random_words(rng, rng.choice([1, 2, 3, 4, 6, 25, 32, 50, 64, 100]))
        texts = [
            " ".join(base),
            " ".join(
                apply_random_edits(
                    rng, base, rng.randint(0, len(base) * (110 - percent) // 100 + 1)
                )
            ),
        ]
        left, right = (shingle_set(text, 1) for text in texts)
        if 100 * len(left & right) < percent * len(left | right):
            continue
        shingle_sets = similarity.sets(pa.array(texts))
        distances = hamming_distances(
            [build_bit_sketch(row) for row in shingle_sets.rows()],
            np.array([0]),
            np.array([1]),
        )
        assert distances[0] <= len(left ^ right)
        probes = [set(), set()]
        sketches = build_word_sketches(shingle_sets, similarity)
        for set_index, allowance, words in zip(
            sketches.owners, sketches.allowances, sketches.words.rows(), strict=True
        ):
            probes[set_index].update(sorted(words)[: allowance + 1])
        assert probes[0] & probes[1]


def test_large_cluster_and_shared_passage_produce_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(3)
    base = random_words(rng, 120)
    passage = random_words(rng, 100)
    near_duplicates = [
        apply_random_edits(rng, base, 1) + random_words(rng, 1) for _ in range(1500)
    ]
    shared_passage_docs = [passage + random_words(rng, 25) for _ in range(1500)]
    candidate_counts = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    groups_df = find_similarity_groups(
        create_documents_df(spark, map(" ".join, near_duplicates + shared_passage_docs))
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (n, n if n >= 1500 else 0) for n in range(3000)
    ]
    assert sum(candidate_counts) < 4 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(4), 50))
    rows = [
        (9, text),
        (2**62, text),
        *[(5, f"{text} more")] * 2,
        (None, text),
        (1, None),
        (2, ""),
        (3, ""),
    ]
    clashing_columns = ("component_id", "n_shingles", "digest", "_block")
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id long, text string", rows), *clashing_columns
    )
    expected = [(None, text), (1, None), (2, ""), (3, ""), (5, f"{text} more")]
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (*row, *["own"] * 4) for row in expected
    ]


def test_linking_pairs_connect_group_members_with_similarity_scores(spark):
    words = random_words(random.Random(5), 94)
    texts = [" ".join(words[start : start + 74]) for start in (20, 0, 10, 0)]
    pairs_df = find_linking_pairs(
        create_documents_df(spark, [*texts, "unrelated", None, ""])
    )
    assert collect_sorted_rows(pairs_df) == [(0, 2, 0.75), (1, 2, 0.75), (1, 3, 1.0)]


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(create_documents_df(spark, [])).isEmpty()
