"""Tests for enrichment lookups, retries and resumed runs. The service, responses and auth token are fake."""

import time
from collections import defaultdict
from contextlib import contextmanager
from email.utils import formatdate
from functools import partial

import pyarrow.parquet as pq
import pytest
import requests

from filmhouse.enrichment.id_requests import (
    parse_id_lists,
    explode_id_lists,
    get_rejected_requests,
)
from filmhouse.enrichment.job import EnrichmentJob
from filmhouse.enrichment.services import (
    LiveService,
    RecordedService,
    RetryPolicy,
    open_http_client,
)
from filmhouse.plans import enrichment as plans
from filmhouse.plans.enrichment_sql import LOOKUP_OUTCOMES
from filmhouse.sources.datasets import read_table
from tests.support import (
    assert_same_rows,
    get_data_folder,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)

RECORD = '{"name": "Ada"}'

# Actor ID -> (response statuses, (outcome, attempts) after the first run, (outcome, total attempts) after a retry).
SCENARIOS = {
    1: (["200"], ("found", 1), ("found", 1)),
    2: (["429", "404", "200"], ("missing", 2), ("missing", 2)),
    3: (["500"] * 6 + ["200"], ("found", 7), ("found", 7)),
    4: (["503"] * 7 + ["200"], ("error", 7), ("found", 8)),
    5: (["connect_error"] * 4 + ["404"], ("error", 4), ("missing", 5)),
    6: (["read_error", "connect_error"] * 3 + ["200"], ("found", 7), ("found", 7)),
    7: (["401", *["read_error"] * 4, "200"], ("error", 1), ("error", 5)),
    8: (["not json", "not json"], ("error", 1), ("error", 2)),
}
MOCK_RESPONSES = {
    actor_id: [
        ("200", "[NaN") if status == "not json" else (status, RECORD)
        for status in statuses
    ]
    for actor_id, (statuses, _, _) in SCENARIOS.items()
}


def make_mock_connect(responses_by_id):
    @contextmanager
    def connect():
        pending = defaultdict(
            list,
            {
                actor_id: list(responses)
                for actor_id, responses in responses_by_id.items()
            },
        )
        yield lambda actor_id: pending[actor_id].pop(0)

    return connect


@pytest.fixture
def recorded(spark):
    rows = [
        (actor_id, n, *response)
        for actor_id, responses in MOCK_RESPONSES.items()
        for n, response in enumerate(responses)
    ]
    return RecordedService(create_df(spark, "person_replies", rows))


def create_ids_df(spark, ids):
    return create_df(spark, "actor_id bigint", [(actor_id,) for actor_id in ids])


def outcomes(job):
    return {
        row.actor_id: (row.outcome, row.attempts) for row in job.records().collect()
    }


def test_live_and_recorded_services_return_same_records(spark, recorded, tmp_path):
    live = LiveService(
        make_mock_connect(MOCK_RESPONSES), RetryPolicy(backoff_seconds=0)
    )
    results = []
    for name, service in (("recorded", recorded), ("live", live)):
        job = EnrichmentJob(spark, f"{tmp_path}/{name}", service)
        job.run(create_ids_df(spark, [*SCENARIOS, *SCENARIOS, None]))
        assert outcomes(job) == {
            actor_id: scenario[1] for actor_id, scenario in SCENARIOS.items()
        }
        results.append(collect_sorted_rows(job.records().drop("last_attempt")))
    assert results[0] == results[1]


def test_lookup_exception_is_recorded_as_error_row(spark, tmp_path):
    job = EnrichmentJob(spark, str(tmp_path), LiveService(make_mock_connect({})))
    job.run(create_ids_df(spark, [2**62 + 1]))
    (record,) = job.records().collect()
    assert (record.actor_id, record.outcome) == (
        2**62 + 1,
        "error",
    ) and "IndexError" in record.exception


def test_retry_resumes_from_first_unconsumed_response(spark, recorded, tmp_path):
    job = EnrichmentJob(spark, str(tmp_path), recorded)
    job.run(create_ids_df(spark, SCENARIOS))
    assert job.retry_errors() == 4
    assert job.records().count() == len(SCENARIOS)
    assert outcomes(job) == {
        actor_id: scenario[2] for actor_id, scenario in SCENARIOS.items()
    }


def test_resumed_run_skips_processed_ids(spark, recorded, tmp_path):
    requested_ids = []

    class SpyService:
        ids_per_wave = 1000

        def look_up(self, ids_df):
            requested_ids.extend(row.actor_id for row in ids_df.collect())
            return recorded.look_up(ids_df)

    ids_df = create_ids_df(spark, range(60))
    create_job = partial(
        EnrichmentJob, spark, str(tmp_path), SpyService(), records_per_file=7
    )
    first_run = create_job().run(ids_df, waves=3, max_seconds=0)
    second_run = create_job().run(ids_df, waves=2)
    files = sorted(tmp_path.rglob("*.parquet"))
    third_run = create_job().run(ids_df)

    assert not first_run.completed and 0 < first_run.written == 60 - first_run.remaining
    assert (second_run.run_no, second_run.written, second_run.completed) == (
        2,
        first_run.remaining,
        True,
    )
    assert (third_run.written, third_run.completed) == (0, True)
    assert sorted(requested_ids) == list(range(60))
    assert (
        sorted(tmp_path.rglob("*.parquet")) == files
        and len(files) == create_job().files().count()
    )
    for footer in map(pq.read_metadata, files):
        assert (
            footer.num_rows <= 7
            and footer.row_group(0).column(0).compression == "SNAPPY"
        )


def test_failed_run_preserves_completed_batches(spark, recorded, tmp_path):
    batches = []

    class FailingService:
        ids_per_wave = 25

        def look_up(self, ids_df):
            batches.append(collect_sorted_rows(ids_df, "actor_id"))
            return recorded.look_up(
                ids_df
                if len(batches) < 3
                else ids_df.filter("raise_error('lost') IS NULL")
            )

    job = EnrichmentJob(spark, str(tmp_path), FailingService())
    with pytest.raises(Exception, match="lost"):
        job.run(create_ids_df(spark, range(100)))
    assert collect_sorted_rows(job.records(), "actor_id") == sorted(
        batches[0] + batches[1]
    )
    assert all(10 < len(batch) < 40 for batch in batches)


def test_run_without_valid_ids_writes_no_files(spark, recorded, tmp_path):
    assert (
        EnrichmentJob(spark, str(tmp_path), recorded)
        .run(create_ids_df(spark, [None]))
        .completed
    )
    assert list(tmp_path.iterdir()) == []


def test_retry_policy_uses_exponential_backoff():
    assert [RetryPolicy().pause(attempts) for attempts in (1, 2, 3, 4)] == [
        0,
        1.2,
        2.4,
        4.8,
    ]


def test_retry_policy_respects_retry_after_header():
    retry_at = formatdate(time.time() + 60, usegmt=True)
    delays = [
        RetryPolicy().pause(2, header)
        for header in (" 30", retry_at, formatdate(0, usegmt=True), "soon")
    ]
    assert delays == [30, pytest.approx(60, abs=2), 0, 1.2]


def test_http_client_classifies_connect_and_read_errors(monkeypatch):
    def mock_send(adapter, request, **kwargs):
        error_type = {"2": requests.ConnectTimeout, "3": requests.ReadTimeout}.get(
            request.url[-1]
        )
        if error_type:
            raise error_type
        response = requests.Response()
        response.status_code, response._content = (
            200,
            f"é {request.headers['Authorization']}".encode(),
        )
        response.headers["Retry-After"] = "7"
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", mock_send)
    with open_http_client(
        "https://people.example/person/{id}", {"Authorization": "made-up"}
    ) as fetch:
        responses = [fetch(n) for n in (1, 2, 3)]
    assert responses == [
        ("200", "é made-up", "7"),
        ("connect_error", None, None),
        ("read_error", None, None),
    ]


def test_rejected_requests_include_reason(spark, odd_dir):
    rejected = dict(
        get_rejected_requests(
            parse_id_lists(read_table(spark, odd_dir, "enrich_requests"))
        ).collect()
    )
    unreadable = dict.fromkeys([4, 5, *range(13, 20)], "unreadable_file")
    assert rejected == unreadable | dict.fromkeys([6, 11, 12], "no_ids")


def test_chunked_json_file_is_parsed_as_single_list(spark):
    texts = [
        '[null, null, 9, "7", 9, -5.9, 7e0, 1e2]',
        "[1,2,3,4,true]",
        "[1,2,3,]",
        "[null, null, null]",
        " [4] ",
    ]
    requests_df = create_df(
        spark,
        "enrich_requests",
        [(n, None, None, "ids.json", text) for n, text in enumerate(texts)],
    )
    id_lists_df = parse_id_lists(requests_df, entries_per_part=2)
    id_rows = collect_sorted_rows(
        explode_id_lists(id_lists_df), "request_id", "item_no", "actor_id"
    )
    assert id_rows == [(0, 0, 9), (0, 1, 7), (0, 2, -5), (0, 3, 100), (4, 0, 4)]
    assert collect_sorted_rows(get_rejected_requests(id_lists_df)) == [
        (1, "unreadable_file"),
        (2, "unreadable_file"),
        (3, "no_ids"),
    ]


def test_enrich_actors_matches_reference_sql(spark, any_dir):
    records_df = plans.enrich_actors(spark, any_dir)
    assert_same_rows(
        records_df.drop("exception").toArrow(),
        connect_duckdb(any_dir).sql(LOOKUP_OUTCOMES).to_arrow_table(),
    )
    assert records_df.filter("(exception IS NOT NULL) != (outcome = 'error')").isEmpty()


def test_resumed_enrichment_matches_single_run(spark):
    data_dir = get_data_folder("sf0.001")
    records_df = plans.resume_enrichment(spark, data_dir)
    expected = (
        connect_duckdb(data_dir)
        .sql(LOOKUP_OUTCOMES)
        .select("actor_id, outcome, payload")
    )
    assert_same_rows(records_df.drop("run_no").toArrow(), expected.to_arrow_table())
    assert collect_sorted_rows(records_df.select("run_no").distinct()) == [(1,), (2,)]
