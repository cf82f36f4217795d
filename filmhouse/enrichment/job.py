"""Resumable enrichment job. The stored records are its only state."""

from __future__ import annotations

import logging
import math
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from filmhouse.enrichment.services import LOOKUP_COLUMNS, PersonService
from filmhouse.functions.sql import exprs
from filmhouse.sources.table import Table
from filmhouse.workspace import materialize

RECORD_COLUMNS = {**LOOKUP_COLUMNS, "run_no": "int"}
RECORDS_PER_FILE = 5000

_log = logging.getLogger(__name__)


class Progress(NamedTuple):
    """Progress of a run: the number of records written and ids remaining."""

    run_no: int
    written: int
    remaining: int

    @property
    def completed(self) -> bool:
        """Whether every id now has a record."""
        return self.remaining == 0


def read_stored_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the enrichment records stored at ``path``."""
    return Table(spark, path, RECORD_COLUMNS).read()


class EnrichmentJob:
    """Fetches one record per actor id from ``service`` and stores them at ``path`` as Snappy Parquet files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        service: PersonService,
        *,
        records_per_file: int = RECORDS_PER_FILE,
    ) -> None:
        options = {"compression": "snappy", "maxRecordsPerFile": str(records_per_file)}
        self._table = Table(spark, path, RECORD_COLUMNS, write_options=options)
        self._service = service

    def records(self) -> DataFrame:
        """Return all stored records, regardless of outcome."""
        return self._table.read()

    def files(self) -> DataFrame:
        """Return the record count ``n_records`` per ``run_no`` and ``file``."""
        record_files = self.records().selectExpr("run_no", "input_file_name() AS file")
        return record_files.groupBy("run_no", "file").agg(
            *exprs("count(*) AS n_records")
        )

    def run(
        self,
        ids: DataFrame,
        *,
        waves: int | None = None,
        max_waves: int | None = None,
        max_seconds: float | None = None,
    ) -> Progress:
        """Look up each distinct ``actor_id`` that has no record yet. A rerun resumes where the last run stopped.

        Use ``sources.id_files.read_ids`` to get ``ids`` from an inline list or a JSON or Parquet file.
        The ids are hash-partitioned into ``waves`` batches, sized by default from the service's ``ids_per_wave``.
        Each batch is written before the next starts, so a failure loses at most one batch of calls. The run
        stops early after ``max_waves`` batches, or after the batch during which ``max_seconds`` elapses.
        """
        deadline = math.inf if max_seconds is None else time.monotonic() + max_seconds
        requested_ids = ids.select("actor_id").dropna().distinct()
        pending = materialize(self._table.unseen(requested_ids, ["actor_id"]))
        n_pending = pending.count()
        run_no = self._next_run_no()
        waves = waves or math.ceil(n_pending / self._service.ids_per_wave) or 1
        bucketed = pending.selectExpr(
            "actor_id", f"pmod(xxhash64(actor_id), {waves}) AS wave"
        )
        if waves > 1:
            # Sort by wave so that data skipping lets each batch read only its own rows.
            bucketed = materialize(bucketed.orderBy("wave"))
        written = 0
        for batch_no in range(waves)[:max_waves]:
            if written == n_pending:
                break
            batch = bucketed.filter(f"wave = {batch_no}").selectExpr(
                "actor_id", "int(NULL) AS last_attempt"
            )
            written += self._table.append(
                self._service.look_up(batch).selectExpr("*", f"{run_no} AS run_no")
            ).count()
            if time.monotonic() >= deadline:
                break
        _log.info(
            "Run %d stored %d of the %d missing records", run_no, written, n_pending
        )
        return Progress(run_no, written, n_pending - written)

    def retry_errors(self) -> int:
        """Retry each failed lookup once, replace its record, and return the number of records replaced.

        Retry limits are reset, while ``attempts`` accumulates across lookups. If the service has no
        further response for an id, its error record is kept.
        """
        stored = self.records()
        failed = materialize(
            stored.filter("outcome = 'error'").select(
                "actor_id", "last_attempt", "attempts"
            )
        )
        retried = materialize(
            self._service.look_up(failed.drop("attempts"))
            .filter("attempts > 0")
            .join(failed.selectExpr("actor_id", "attempts AS earlier"), "actor_id")
            .selectExpr(
                "* EXCEPT (attempts, earlier)",
                "attempts + earlier AS attempts",
                f"{self._next_run_no()} AS run_no",
            )
        )
        if n_retried := retried.count():
            self._table.replace(
                stored.join(retried, "actor_id", "left_anti").unionByName(retried)
            )
        return n_retried

    def _next_run_no(self) -> int:
        if not self._table.exists():
            return 1
        return self.records().selectExpr("coalesce(max(run_no), 0) + 1").first()[0]
