"""Streaming jobs with idempotent writes, so micro-batches are safe to replay.

No job uses a watermark: late rows are never dropped, and duplicates are detected regardless of
how old the original is.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filmhouse.catalog.store import Catalog
from filmhouse.enrichment.id_requests import get_requested_ids
from filmhouse.enrichment.job import EnrichmentJob
from filmhouse.functions.sql import exprs
from filmhouse.functions.text import normalize_name
from filmhouse.ingest.credits import load_staged_credits
from filmhouse.ingest.movies import load_staged_movies
from filmhouse.prediction.model import SuccessModel
from filmhouse.prediction.serving import build_responses, parse_requests
from filmhouse.search.genres import GenreWords
from filmhouse.sources.table import Table
from filmhouse.streaming.feed import FileStreamSource
from filmhouse.workspace import materialize, materialize_if_large


def start_movie_load(source: FileStreamSource, catalog: Catalog) -> StreamingQuery:
    """Start a query that inserts staged movies with new IDs and quarantines invalid rows.

    Earlier batches take precedence, so if rows arrive in ``row_id`` order the result does not depend
    on batch boundaries.
    """
    return source.start(
        source.read(catalog.spark, "movie_staging"),
        partial(load_staged_movies, catalog),
    )


def start_credit_load(source: FileStreamSource, catalog: Catalog) -> StreamingQuery:
    """Start a query that inserts new credits, validating each batch against the movies and actors loaded so far."""
    return source.start(
        source.read(catalog.spark, "cast_staging"),
        partial(load_staged_credits, catalog),
    )


def start_enrichment(
    spark: SparkSession, source: FileStreamSource, enrichment_job: EnrichmentJob
) -> StreamingQuery:
    """Start a query that enriches the requested IDs, skipping those that already have a record."""
    return source.start(
        get_requested_ids(source.read(spark, "enrich_requests")), enrichment_job.run
    )


def get_prediction_responses_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_predictions``."""
    columns = {
        "request_id": "bigint",
        "ok": "boolean",
        "n_entries": "int",
        "p_success": "array<double>",
        "y_pred": "array<int>",
    }
    return Table(spark, path, columns)


def start_predictions(
    source: FileStreamSource, model_path: str, responses_table: Table
) -> StreamingQuery:
    """Start a query that scores each request once with the saved model. Invalid requests also get a response."""
    model = SuccessModel.load(model_path)

    def write_batch(requests_df: DataFrame) -> None:
        parsed_df = materialize_if_large(parse_requests(requests_df))
        responses_table.append(
            build_responses(responses_table.unseen(parsed_df, ["request_id"]), model)
        )

    return source.start(
        source.read(responses_table.spark, "predict_requests"), write_batch
    )


def get_genre_demand_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``start_genre_demand``."""
    return Table(
        spark, path, {"asked_on": "date", "genre": "string", "n_questions": "bigint"}
    )


def start_genre_demand(
    source: FileStreamSource, genres_df: DataFrame, demand_table: Table
) -> StreamingQuery:
    """Count distinct genre questions per day and genre, using ``unanswerable`` when no genre matches.

    Counts per day and term are kept in streaming state. Each batch maps them to genres and overwrites the table.
    """
    genre_resolver = GenreWords(genres_df)

    def write_batch(term_counts_df: DataFrame) -> None:
        resolved_df = genre_resolver.resolve(materialize(term_counts_df))
        exploded_df = resolved_df.selectExpr(
            "*", "explode(coalesce(genres.genre, array('unanswerable'))) AS genre"
        )
        demand_table.replace(
            exploded_df.groupBy("asked_on", "genre").agg(
                *exprs("sum(count) AS n_questions")
            )
        )

    df = (
        source.read(demand_table.spark, "questions")
        .filter("topic = 'genre'")
        .select("question_id", "asked_at", "term")
    )
    group_keys = exprs(
        "date(asked_at) AS asked_on", f"{normalize_name('term')} AS term"
    )
    return source.start(
        df.dropDuplicates(["question_id"]).groupBy(*group_keys).count(),
        write_batch,
        mode="complete",
    )
