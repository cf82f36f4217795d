"""Schemas and readers for a data directory: the five catalog tables and the raw job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmhouse.catalog.schema import MOVIES, TABLES
from filmhouse.sources.table import to_ddl

RAW_INPUTS = {
    "movie_csv": {"record_id": "bigint", "file_name": "string", "raw_record": "string"},
    "movie_staging": {
        "row_id": "bigint",
        "sent_at": "timestamp_ntz",
        **dict.fromkeys(MOVIES.columns, "string"),
    },
    "cast_staging": {
        "row_id": "bigint",
        "file_name": "string",
        "movie_id": "string",
        "actor_id": "string",
    },
    "enrich_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "actor_ids": "array<bigint>",
        "file_key": "string",
        "file_text": "string",
        "file_ids": "array<bigint>",
    },
    "person_replies": {
        "person_id": "bigint",
        "attempt": "int",
        "status": "string",
        "body": "string",
    },
    "questions": {
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        "endpoint": "string",
        "question": "string",
        "topic": "string",
        "term": "string",
    },
    "analytic_questions": {
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        "question": "string",
    },
    "predict_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "body": "string",
    },
}

COLUMNS = {name: spec.columns for name, spec in TABLES.items()} | RAW_INPUTS


def dataset_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(to_ddl(COLUMNS[name])).parquet(
        dataset_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir`` and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]
