"""Utilities for shared scratch storage, fault-tolerant lineage truncation and concurrent Spark jobs."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from filmhouse.operators.joins import is_broadcastable
from filmhouse.sources.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

_RUN_NAME = f"filmhouse-{uuid.uuid4().hex}"
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "passing_folder", default=None
)
_log = logging.getLogger(__name__)

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the process or the enclosing ``scratch_scope`` exits."""
    return f"{_scoped_scratch_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a temporary directory that is deleted when the context exits."""
    with Storage(spark, _get_run_folder(spark)).passing_subfolder() as temp_dir:
        token = _scoped_scratch_folder.set(temp_dir)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def write_parquet(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame backed by the written files."""
    df.write.options(**_NO_SUCCESS_FILE, **(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so that it is computed only once.

    Unlike a cache, the files survive executor loss, support column pruning in later steps, and give
    Spark accurate size statistics for choosing a join strategy.
    """
    return write_parquet(df, new_scratch_path(df.sparkSession, "rows"))


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its input is small enough that recomputing is cheaper."""
    return df if is_broadcastable(df) else materialize(df)


def run_and_materialize(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step ``job``, materialize its result and discard the intermediate data.

    Shuffle files are deleted after each step and scratch data when the job ends, so peak disk usage
    depends on the largest step rather than the sum of all steps.
    """
    path = new_scratch_path(spark, "rows")
    original_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            return write_parquet(job(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_cleanup)


def publish_report(
    report_df: DataFrame, name: str, output_dir: str | None = None
) -> str:
    """Write a job's full report as JSON Lines, then log and return its path.

    The report is written to a new directory under ``reports/`` in ``output_dir`` (by default the shared
    directory) and is retained after the run.
    """
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = f"{output_dir or get_shared_folder(report_df.sparkSession)}/reports/{name}-{suffix}"
    report_df.write.json(path, ignoreNullFields=False)
    _log.info("The report %s is at %s", name, path)
    return path


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def _get_run_folder(spark: SparkSession) -> str:
    run_dir = f"{get_shared_folder(spark)}/{_RUN_NAME}"
    Storage(spark, run_dir).make_temporary()
    return run_dir
