"""Tests for every corpus plan on a full dataset, against brute force, a reference library or held-out labels."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from filmhouse.llm import plans, plans_sql
from filmhouse.sources.datasets import dataset_path
from tests.llm.brute_force import (
    brute_force_duplicate_groups,
    load_multilingual_encoding,
    brute_force_repeated_spans,
    build_expected_token_rows,
    remove_spans,
)
from tests.support import assert_same_rows, get_data_folder, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_key(data_dir, "documents", "doc_id", "text")


def read_column_by_key(data_dir, table_name, key_column, value_column):
    rows = (
        pq.read_table(dataset_path(data_dir, table_name))
        .sort_by(key_column)
        .to_pylist()
    )
    return {row[key_column]: row[value_column] for row in rows}


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.embedding_neighbours, plans_sql.EMBEDDING_NEIGHBOURS),
        (plans.embedding_top_scores, plans_sql.EMBEDDING_TOP_SCORES),
    ],
    ids=["neighbours", "top scores"],
)
def test_vector_search_matches_reference_sql(spark, data_dir, plan, sql):
    connection = duckdb.connect()
    connection.read_parquet(dataset_path(data_dir, "embeddings")).create_view(
        "embeddings"
    )
    assert_same_rows(
        plan(spark, data_dir).toArrow(), connection.sql(sql).to_arrow_table()
    )


def test_shards_are_balanced_by_byte_size(spark, data_dir, texts):
    rows = sorted(plans.document_shards(spark, data_dir).collect())
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert [row[:3] for row in rows] == [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    for shard in range(plans.N_SHARDS):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            sum(row.size for row in rows) / plans.N_SHARDS, rel=0.05
        )


def test_mixing_resamples_whole_documents(spark, data_dir, texts):
    rows = plans.mixed_documents(spark, data_dir).collect()
    assert all(row.text == texts[row.doc_id] for row in rows)
    assert len(rows) == pytest.approx(len(texts), rel=0.15)


def test_page_text_matches_article_element(spark, data_dir):
    def extract_article_text(page):
        article_html = re.search(
            "<article>(.*)</article>", page or "<article></article>", re.DOTALL
        )[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in read_column_by_key(
            data_dir, "pages", "page_id", "html"
        ).items()
    ]
    actual = collect_sorted_rows(
        plans.page_texts(spark, data_dir), "page_id", "text", "n_chars"
    )
    assert actual == [(page_id, text, len(text)) for page_id, text in expected]


def test_quality_classifier_is_accurate_on_held_out_labels(spark, data_dir, texts):
    labels = read_column_by_key(data_dir, "labels", "doc_id", "quality")
    rows = sorted(plans.document_quality(spark, data_dir).collect())
    assert [(row.doc_id, row.held_out) for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in texts
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    match_counts = Counter(
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and labels.get(row.doc_id) is not None
    )
    assert match_counts[True] / match_counts.total() > 0.93


def test_near_duplicate_groups_match_brute_force(spark, data_dir, texts):
    assert collect_sorted_rows(
        plans.near_duplicate_groups(spark, data_dir)
    ) == brute_force_duplicate_groups(texts, 5, 75)


def test_repeated_passages_match_brute_force(spark, data_dir, texts):
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(),
        brute_force_repeated_spans(list(texts.values()), 400),
        strict=True,
    ):
        n_bytes = len((text or "").encode())
        remaining_bytes = remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining_bytes),
                len(spans),
                sha256(remaining_bytes).hexdigest(),
            )
        )
    assert collect_sorted_rows(plans.repeated_passages(spark, data_dir)) == expected


def test_byte_bpe_token_ids_match_reference_tokenizer(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = load_multilingual_encoding().encode_ordinary(text or "")
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(plans.byte_bpe_round_trip(spark, data_dir)) == expected


def test_stored_token_ids_match_reference_tokenizer(spark, data_dir, texts):
    token_rows = build_expected_token_rows(
        plans.WORD_TOKENIZER_FILE, plans.EOS_TOKEN_ID, texts.items()
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for start, doc_id, ids in token_rows
    ]
    assert collect_sorted_rows(plans.stored_token_ids(spark, data_dir)) == expected
