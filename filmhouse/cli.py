"""Run a catalogue job from the command line."""

from __future__ import annotations

import argparse
import datetime
import logging
import os
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmhouse.answers.replies import chart_answers, text_answers
from filmhouse.catalog.changes import (
    ConstraintViolation,
    Delete,
    Insert,
    Statement,
    Update,
    execute,
    seed,
)
from filmhouse.catalog.export import build_movie_documents
from filmhouse.catalog.films import FilmTables
from filmhouse.catalog.schema import TABLES
from filmhouse.catalog.sql import Refused, SqlGateway, UnanswerableQueryError
from filmhouse.catalog.store import Catalog
from filmhouse.charts.from_sql import SqlCharts
from filmhouse.enrichment.job import EnrichmentJob, read_stored_records
from filmhouse.enrichment.services import LiveService, RecordedService, open_http_client
from filmhouse.ingest.actors import load_person_records, extract_person_records
from filmhouse.ingest.credits import load_credit_files
from filmhouse.ingest.load import count_quarantine_reasons
from filmhouse.ingest.movie_files import MovieFiles
from filmhouse.ingest.refresh import refresh
from filmhouse.prediction.evaluation import evaluate_holdout, train
from filmhouse.prediction.serving import score_requests
from filmhouse.session import build_session
from filmhouse.sources.datasets import read_table, read_tables
from filmhouse.sources.id_files import IdInputError, read_ids
from filmhouse.sources.json_lines import write_json_lines
from filmhouse.sources.table import WriteConflict
from filmhouse.streaming.feed import FileStreamSource
from filmhouse.streaming.jobs import start_credit_load, start_movie_load
from filmhouse.workspace import publish_report

# Environment variable holding the bearer token for the person service.
TOKEN_ENV_VAR = "PERSON_SERVICE_TOKEN"
# Row limit for the terminal preview. Results that can exceed it are saved in full.
MAX_DISPLAY_ROWS = 50

_STREAMS = {"movies": start_movie_load, "credits": start_credit_load}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | str]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print a preview of its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("filmhouse").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (
        ConstraintViolation,
        Refused,
        UnanswerableQueryError,
        IdInputError,
        WriteConflict,
        TimeoutError,
    ) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=80)
    else:
        print(result)
    return 0


def _create(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create any missing catalogue tables and describe all five."""
    catalog = Catalog(spark, args.catalog)
    catalog.create(clean_first=args.clean_first)
    return catalog.describe()


def _seed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Seed the catalogue from a data directory, loading parent tables first."""
    catalog = Catalog(spark, args.catalog)
    outcomes = seed(
        catalog, {name: read_table(spark, args.data_dir, name) for name in args.tables}
    )
    for outcome in outcomes.values():
        if isinstance(outcome, ConstraintViolation):
            raise outcome
    return catalog.row_counts()


def _sanitize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite CSV files with cleaned, fully quoted fields and a consistent column count."""
    return MovieFiles(spark, args.files).sanitize(args.output).groupBy("repair").count()


def _load_movies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load movie CSV files and save the full report in the catalogue directory."""
    catalog = Catalog(spark, args.catalog)
    files = MovieFiles(spark, args.files)
    if args.quarantine:
        return _save_and_summarize_report(
            files.load_good_rows(catalog).outcomes(), "load-movies", catalog, "outcome"
        )
    return _save_and_summarize_report(
        files.load(catalog), "load-movies", catalog, "status"
    )


def _load_credits(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files of movie and actor ids and save the full report in the catalogue directory."""
    catalog = Catalog(spark, args.catalog)
    return _save_and_summarize_report(
        load_credit_files(catalog, args.files), "load-credits", catalog, "ok"
    )


def _save_and_summarize_report(
    report: DataFrame, name: str, catalog: Catalog, status_column: str
) -> DataFrame:
    path = publish_report(report, name, catalog.root)
    return catalog.spark.read.json(path, report.schema).groupBy(status_column).count()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load staged movies, person responses and staged credits, and count quarantined rows by reason."""
    catalog = Catalog(spark, args.catalog)
    movies, responses, credits = read_tables(
        spark, args.data_dir, "movie_staging", "person_replies", "cast_staging"
    )
    refresh(catalog, movies, extract_person_records(responses), credits, args.today)
    reason_counts = count_quarantine_reasons(catalog).orderBy("n_rows", ascending=False)
    publish_report(reason_counts, "refresh", catalog.root)
    return reason_counts


def _load_incremental(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load the staged movies or credits added to a directory since the last run."""
    catalog = Catalog(spark, args.catalog)
    source = FileStreamSource(
        args.folder, args.checkpoint, keep_running=args.keep_running
    )
    _STREAMS[args.stream](source, catalog).awaitTermination()
    return catalog.row_counts()


def _enrich(spark: SparkSession, args: argparse.Namespace) -> str:
    """Fetch a person record for each actor id that does not have one yet."""
    if args.replies:
        service = RecordedService(spark.read.parquet(args.replies))
    else:
        token = os.environ.get(TOKEN_ENV_VAR)
        service = LiveService(
            partial(
                open_http_client,
                args.url,
                {"Authorization": f"Bearer {token}"} if token else {},
            )
        )
    job = EnrichmentJob(spark, args.records, service)
    progress = job.run(
        read_ids(spark, args.ids, args.id_file),
        waves=args.waves,
        max_seconds=args.seconds,
    )
    n_retried = job.retry_errors() if args.retry_errors else 0
    return f"Run {progress.run_no}: {progress.written} written, {progress.remaining} remaining, {n_retried} retried"


def _curate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the person records found by the enrichment job into the actors table."""
    found = read_stored_records(spark, args.records).filter("outcome = 'found'")
    return (
        load_person_records(Catalog(spark, args.catalog), found, args.today)
        .outcomes()
        .groupBy("outcome")
        .count()
    )


def _insert(spark: SparkSession, args: argparse.Namespace) -> str:
    """Atomically insert the rows of a Parquet dataset."""
    return _apply_statement(
        spark, args, Insert(args.table, spark.read.parquet(args.rows))
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> str:
    """Update columns in the rows that match a condition."""
    return _apply_statement(spark, args, Update(args.table, dict(args.set), args.where))


def _delete(spark: SparkSession, args: argparse.Namespace) -> str:
    """Delete the rows that match a condition, cascading to link tables."""
    return _apply_statement(spark, args, Delete(args.table, args.where))


def _apply_statement(
    spark: SparkSession, args: argparse.Namespace, statement: Statement
) -> str:
    result = execute(Catalog(spark, args.catalog), statement)
    return f"{result.statement_type} {result.affected}"


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a read-only query and write the result as JSON lines."""
    return SqlGateway(Catalog(spark, args.catalog)).export(
        args.text, args.output, args.seconds
    )


def _chart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a read-only query and write chart data for the given goal as JSON lines."""
    return write_json_lines(
        SqlCharts(Catalog(spark, args.catalog)).draw(args.text, args.goal), args.output
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each movie with its genres and cast as a JSON document."""
    return write_json_lines(
        build_movie_documents(FilmTables(Catalog(spark, args.catalog).read)),
        args.output,
    )


def _answer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a Parquet table of questions, and write the answers as JSON lines."""
    answer_fn = chart_answers if args.charts else text_answers
    films = FilmTables(Catalog(spark, args.catalog).read)
    return write_json_lines(
        answer_fn(spark.read.parquet(args.questions), films), args.output
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save the success model, and show its holdout metrics."""
    movies = Catalog(spark, args.catalog).read("movies")
    return evaluate_holdout(train(movies, args.model), movies)


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a Parquet table of requests, and write the predictions and rejected requests as JSON lines."""
    predictions, rejected = score_requests(
        spark.read.parquet(args.requests), args.model
    )
    write_json_lines(rejected, f"{args.output}/refused")
    return write_json_lines(predictions, f"{args.output}/predictions")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmhouse", description=__doc__)
    parser.add_argument(
        "--today", type=datetime.date.fromisoformat, default=datetime.date.today()
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        options = {
            "files": {"nargs": "+"},
            "table": {"choices": list(TABLES)},
            "stream": {"choices": list(_STREAMS)},
        }
        for positional in positionals:
            subparser.add_argument(positional, **options.get(positional, {}))
        return subparser

    create = add_command("create", _create, "catalog")
    create.add_argument(
        "--clean-first", action="store_true", help="drop all five tables before"
    )
    seed_parser = add_command("seed", _seed, "catalog", "data_dir")
    seed_parser.add_argument(
        "--tables", nargs="+", choices=list(TABLES), default=list(TABLES)
    )
    add_command("sanitize", _sanitize, "output", "files")
    movies = add_command("load-movies", _load_movies, "catalog", "files")
    movies.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad rows aside instead of refusing their file",
    )
    add_command("load-credits", _load_credits, "catalog", "files")
    add_command("refresh", _refresh, "catalog", "data_dir")
    follow = add_command(
        "follow", _load_incremental, "catalog", "stream", "folder", "checkpoint"
    )
    follow.add_argument(
        "--keep-running",
        action="store_true",
        help="wait for further files instead of ending",
    )

    enrich = add_command("enrich", _enrich, "records")
    enrich.add_argument("--ids", nargs="+", type=int)
    enrich.add_argument(
        "--id-file", help="a .json array or a .parquet file, used if there are no --ids"
    )
    service_group = enrich.add_mutually_exclusive_group(required=True)
    service_group.add_argument(
        "--url",
        help=f"a URL in which {{id}} stands for the id; the token is ${TOKEN_ENV_VAR}",
    )
    service_group.add_argument("--replies", help="Parquet data with recorded replies")
    enrich.add_argument(
        "--waves",
        type=int,
        help="store the records in this many steps, not as the service asks",
    )
    enrich.add_argument(
        "--seconds", type=float, help="start no further wave after this time"
    )
    enrich.add_argument(
        "--retry-errors",
        action="store_true",
        help="then look up the failed ids once more",
    )
    add_command("curate", _curate, "catalog", "records")

    add_command("insert", _insert, "catalog", "table", "rows")
    update = add_command("update", _update, "catalog", "table")
    update.add_argument(
        "--set",
        nargs=2,
        action="append",
        required=True,
        metavar=("COLUMN", "EXPRESSION"),
    )
    update.add_argument("--where", required=True)
    add_command("delete", _delete, "catalog", "table").add_argument(
        "--where", required=True
    )

    add_command("sql", _sql, "catalog", "text", "output").add_argument(
        "--seconds", type=float, help="the time limit"
    )
    add_command("chart", _chart, "catalog", "text", "goal", "output")
    add_command("export", _export, "catalog", "output")
    answer = add_command("answer", _answer, "catalog", "questions", "output")
    answer.add_argument(
        "--charts", action="store_true", help="give chart data instead of prose"
    )
    add_command("train", _train, "catalog", "model")
    add_command("predict", _predict, "model", "requests", "output")
    return parser
