"""Tests that each streaming job matches its batch equivalent after a restart and micro-batch replay."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq

from filmhouse.catalog.store import Catalog
from filmhouse.ingest.load import quarantine
from filmhouse.plans import enrichment_sql, ingest_sql, search_sql
from filmhouse.plans.enrichment import create_enrichment
from filmhouse.prediction.evaluation import train
from filmhouse.prediction.serving import score_requests
from filmhouse.sources.datasets import dataset_path, read_table
from filmhouse.streaming import jobs
from filmhouse.streaming.feed import FileStreamSource
from filmhouse.workspace import materialize
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows


def run_stream_with_restart(source_path, work_dir, start_query):
    """Stream a Parquet file in two micro-batches, then replay the second as if the job crashed before committing it."""
    table = pq.read_table(source_path)
    input_dir = work_dir / "inbox"
    input_dir.mkdir()
    for batch_id, batch in enumerate(
        [table.slice(0, len(table) // 2), table.slice(len(table) // 2)]
    ):
        pq.write_table(batch, input_dir / f"{batch_id}.parquet")
        start_query(
            FileStreamSource(str(input_dir), f"{work_dir}/progress")
        ).awaitTermination()

    def ignore_last_commit(directory, names):
        return ["1", ".1.crc"] if directory.endswith("commits") else []

    shutil.copytree(
        work_dir / "progress",
        work_dir / "progress-at-failure",
        ignore=ignore_last_commit,
    )
    query = start_query(
        FileStreamSource(str(input_dir), f"{work_dir}/progress-at-failure")
    )
    query.awaitTermination()
    assert [
        progress.batchId
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ] == [1]


def test_micro_batch_cleans_up_temp_files(spark, odd_dir, tmp_path):
    temp_files = []

    def start_query(source):
        return source.start(
            source.read(spark, "questions"),
            lambda batch_df: temp_files.extend(materialize(batch_df).inputFiles()),
        )

    run_stream_with_restart(dataset_path(odd_dir, "questions"), tmp_path, start_query)
    assert temp_files and not any(
        Path(file.removeprefix("file:")).parent.exists() for file in temp_files
    )


def test_movie_stream_matches_batch(spark, odd_dir, tmp_path):
    catalog = Catalog.copy_of(spark, odd_dir)
    source_path = dataset_path(odd_dir, "movie_staging")
    run_stream_with_restart(
        source_path, tmp_path, lambda source: jobs.start_movie_load(source, catalog)
    )
    expected = connect_duckdb(odd_dir).sql(ingest_sql.INSERT_IF_ABSENT).to_arrow_table()
    assert_same_rows(catalog.read("movies", "source_row_id").toArrow(), expected)
    invalid_sql = f"WITH {ingest_sql.STAGED_MOVIES_CTE} SELECT row_id FROM typed WHERE NOT blank AND NOT valid ORDER BY 1"
    assert (
        collect_sorted_rows(quarantine(catalog, "movies").read(), "source_row_id")
        == connect_duckdb(odd_dir).sql(invalid_sql).fetchall()
    )


def test_credit_stream_matches_batch(spark, odd_dir, tmp_path):
    catalog = Catalog.copy_of(spark, odd_dir)
    source_path = dataset_path(odd_dir, "cast_staging")
    run_stream_with_restart(
        source_path, tmp_path, lambda source: jobs.start_credit_load(source, catalog)
    )
    inserted_sql = f"SELECT movie_id, actor_id FROM ({ingest_sql.LOAD_CAST_LINKS_QUARANTINE}) WHERE outcome = 'inserted'"
    expected = (
        connect_duckdb(odd_dir)
        .sql(f"SELECT * FROM movie_actors UNION ALL {inserted_sql}")
        .to_arrow_table()
    )
    assert_same_rows(catalog.read("movie_actors").toArrow(), expected)


def test_enrichment_stream_matches_batch(spark, odd_dir, tmp_path):
    enrichment = create_enrichment(spark, odd_dir)
    source_path = dataset_path(odd_dir, "enrich_requests")
    run_stream_with_restart(
        source_path,
        tmp_path,
        lambda source: jobs.start_enrichment(spark, source, enrichment),
    )
    expected = (
        connect_duckdb(odd_dir).sql(enrichment_sql.LOOKUP_OUTCOMES).to_arrow_table()
    )
    assert_same_rows(
        enrichment.records().select(expected.column_names).toArrow(), expected
    )


def test_prediction_stream_matches_batch(spark, odd_dir, tmp_path):
    model_path = f"{tmp_path}/model"
    responses_table = jobs.get_prediction_responses_table(spark, f"{tmp_path}/answers")
    train(read_table(spark, odd_dir, "movies"), model_path)
    source_path = dataset_path(odd_dir, "predict_requests")
    run_stream_with_restart(
        source_path,
        tmp_path,
        lambda source: jobs.start_predictions(source, model_path, responses_table),
    )
    predictions_df, rejected_df = score_requests(
        read_table(spark, odd_dir, "predict_requests"), model_path
    )
    streamed_df = responses_table.read().selectExpr(
        "*", "posexplode(p_success) AS (item_no, p)"
    )
    assert collect_sorted_rows(
        streamed_df, "request_id", "item_no", "p", "y_pred[item_no]"
    ) == collect_sorted_rows(
        predictions_df, "request_id", "item_no", "y_proba[1]", "y_pred"
    )
    assert collect_sorted_rows(
        responses_table.read().filter("NOT ok")
    ) == collect_sorted_rows(rejected_df, "request_id", "false", "NULL", "NULL", "NULL")


def test_genre_demand_stream_matches_batch(spark, odd_dir, tmp_path):
    genres_df = read_table(spark, odd_dir, "genres")
    demand_table = jobs.get_genre_demand_table(spark, f"{tmp_path}/demand")
    source_path = dataset_path(odd_dir, "questions")
    run_stream_with_restart(
        source_path,
        tmp_path,
        lambda source: jobs.start_genre_demand(source, genres_df, demand_table),
    )
    expected_sql = f"""WITH {search_sql.REQUESTED_GENRES_CTE}
        SELECT asked_at::DATE AS asked_on, coalesce(genre, 'unanswerable') AS genre, count(*) AS n_questions
        FROM asked_genres GROUP BY ALL"""
    assert_same_rows(
        demand_table.read().toArrow(),
        connect_duckdb(odd_dir).sql(expected_sql).to_arrow_table(),
    )
