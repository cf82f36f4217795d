"""Plans that enrich requested actor IDs using the recorded service responses in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmhouse.enrichment.id_requests import (
    parse_id_lists,
    explode_id_lists,
    get_rejected_requests,
    build_request_report,
    get_requested_ids,
)
from filmhouse.enrichment.job import EnrichmentJob
from filmhouse.enrichment.services import RecordedService
from filmhouse.sources.datasets import read_table
from filmhouse.workspace import materialize, publish_report, new_scratch_path


def create_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> EnrichmentJob:
    """Create an enrichment job that replays recorded responses and writes to ``output_dir`` or a new scratch path."""
    service = RecordedService(read_table(spark, data_dir, "person_replies"))
    return EnrichmentJob(
        spark, output_dir or new_scratch_path(spark, "records"), service
    )


def read_id_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's distinct IDs in first-seen order and publish a report of rejected requests."""
    id_lists = materialize(
        parse_id_lists(read_table(spark, data_dir, "enrich_requests"))
    )
    publish_report(get_rejected_requests(id_lists), "refused-id-requests")
    return explode_id_lists(id_lists)


def enrich_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every requested ID once, with retries, and return the stored records."""
    job = create_enrichment(spark, data_dir)
    job.run(_read_requested_ids(spark, data_dir))
    return job.records().drop("last_attempt", "run_no")


def enrich_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request was accepted, with counts of found, missing and failed IDs."""
    id_lists = materialize(
        parse_id_lists(read_table(spark, data_dir, "enrich_requests"))
    )
    job = create_enrichment(spark, data_dir)
    job.run(explode_id_lists(id_lists))
    return build_request_report(id_lists, job.records())


def resume_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an enrichment job halfway, resume it using only its stored records, and return all records."""
    output_dir = new_scratch_path(spark, "records")
    ids = _read_requested_ids(spark, data_dir)
    create_enrichment(spark, data_dir, output_dir).run(ids, waves=2, max_waves=1)
    resumed_job = create_enrichment(spark, data_dir, output_dir)
    resumed_job.run(ids)
    return resumed_job.records().selectExpr("actor_id", "outcome", "payload", "run_no")


def retry_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the requested IDs, retry failed lookups once, and return the initial and final outcomes."""
    job = create_enrichment(spark, data_dir)
    job.run(_read_requested_ids(spark, data_dir))
    first_outcomes = job.records().selectExpr("actor_id", "outcome AS first_outcome")
    job.retry_errors()
    return first_outcomes.join(
        job.records().selectExpr("actor_id", "outcome", "attempts", "payload"),
        "actor_id",
    )


def _read_requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_requested_ids(read_table(spark, data_dir, "enrich_requests"))
