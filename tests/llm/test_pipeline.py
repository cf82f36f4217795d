"""Stage-by-stage tests for the corpus pipeline on a dataset with injected synthetic documents."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from filmhouse.llm.plans import TABLES
from filmhouse.sources.datasets import dataset_path
from filmhouse.workspace import materialize
from tests.llm.brute_force import load_multilingual_encoding, brute_force_repeated_spans
from tests.llm.support import random_words, with_clashing_columns
from tests.support import get_data_folder, create_df, collect_sorted_rows

CLEAN, ORIGINAL, COPY, NEAR_COPY, QUOTING, ALSO_QUOTING, JUNK, NULL = range(
    10_000, 10_008
)


def write_corpus(output_dir, extra_documents, n_given=None):
    for name in ("documents", "labels"):
        base_table = pq.read_table(dataset_path(get_data_folder("sf0.01"), name))[
            :n_given
        ]
        extra_table = pa.Table.from_pylist(
            extra_documents if name == "documents" else [], base_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), dataset_path(output_dir, name)
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted():
    """Return synthetic texts by document ID, using words sampled from the dataset's high-quality German documents."""
    documents, labels = (
        pq.read_table(dataset_path(get_data_folder("sf0.01"), name))
        for name in ("documents", "labels")
    )
    labelled_docs = documents.join(labels, "doc_id").sort_by("doc_id").to_pylist()
    words = [
        word
        for doc in labelled_docs
        if doc["quality"] and doc["lang"] == "de"
        for word in doc["text"].split(" ")
    ]
    rng = random.Random(1)
    clean, original, passage, prefix, suffix = (
        " ".join(rng.choices(words, k=n)) for n in (200, 200, 55, 150, 150)
    )
    return {
        CLEAN: clean,
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: f"{original} und so weiter.",
        QUOTING: f"{prefix} {passage}",
        ALSO_QUOTING: f"{passage} {suffix}",
        JUNK: "### ".join(rng.choices(words, k=200)),
        NULL: None,
    }


def test_each_stage_transforms_previous_stage_output(
    spark, tmp_path, planted, monkeypatch
):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_outputs.append(materialize(df)) or stage_outputs[-1],
    )
    corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, [{"doc_id": n, "text": text} for n, text in planted.items()]
        ),
    )
    assert [df.columns for df in stage_outputs[:-1]] == [
        ["doc_id", "text", "lang", "source", "n_chars"]
    ] * 4
    filtered, deduplicated, trimmed = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_outputs[:3]
    )
    mixed, encoded = (df.collect() for df in stage_outputs[3:])

    assert planted.keys() - filtered.keys() - {NULL} == {JUNK}
    assert (filtered.keys() - deduplicated.keys()) & planted.keys() == {COPY, NEAR_COPY}
    assert [
        trimmed[n] == planted[n] for n in (CLEAN, ORIGINAL, QUOTING, ALSO_QUOTING)
    ] == [True, True, False, False]
    assert [len(trimmed[n].split(" ")) for n in (QUOTING, ALSO_QUOTING)] == [151, 151]
    assert not any(brute_force_repeated_spans(list(trimmed.values()), 400))
    assert all(
        row.text == trimmed[row.doc_id] and row.n_chars == (row.text and len(row.text))
        for row in mixed
        if row.text
    )
    assert (
        len({row.doc_id for row in mixed})
        < len(mixed)
        == pytest.approx(len(trimmed), rel=0.15)
    )
    expected = sorted(
        (row.doc_id, load_multilingual_encoding().encode_ordinary(row.text or ""))
        for row in mixed
    )
    assert sorted((row.doc_id, row.ids) for row in encoded) == expected


def test_each_stage_handles_edge_case_rows_and_clashing_columns(spark):
    long_text = " ".join(random_words(random.Random(2), 100_000))
    rows = [
        (None,),
        (1, ""),
        (2, " \n"),
        (3, long_text, None, "a"),
        (None, "no id"),
        *[(4, "twice", "en", "a", -1)] * 2,
    ]
    clashing_columns = (
        "row",
        "document",
        "n_bytes",
        "copy",
        "shuffle_key",
        "spans",
        "score",
        "component_id",
        "ids",
        "n_tokens",
    )
    docs_df = materialize(
        with_clashing_columns(
            create_df(spark, TABLES["documents"], rows), *clashing_columns
        )
    )
    *stage_outputs, encoded_df = (
        stage(spark, docs_df, get_data_folder("sf0.001"))
        for _, stage in corpus_pipeline.STAGES
    )

    assert [df.columns for df in stage_outputs] == [docs_df.columns] * 4
    input_rows, filtered, deduplicated, trimmed, mixed = (
        collect_sorted_rows(df.drop("n_chars")) for df in (docs_df, *stage_outputs)
    )
    assert set(filtered) <= set(input_rows) and set(mixed) <= set(input_rows)
    assert deduplicated == input_rows[:-1] and trimmed == input_rows
    assert collect_sorted_rows(
        encoded_df, "doc_id", "n_tokens > 0"
    ) == collect_sorted_rows(docs_df, "doc_id", "(text != '') IS TRUE")


def test_empty_corpus_returns_no_token_ids(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], n_given=0)).isEmpty()
