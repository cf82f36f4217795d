"""Person service implementations, backed by recorded responses or a live HTTP service."""

from __future__ import annotations

import json
import sys
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime
from functools import partial
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmhouse.functions.json_text import is_json_object
from filmhouse.functions.sql import literal, literals
from filmhouse.operators.joins import lookup_join
from filmhouse.operators.ranking import first_per_key, top_per_group
from filmhouse.sources.table import to_ddl

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``outcome`` is ``found`` (with a ``payload``), ``missing`` or ``error`` (with an ``exception``).
# ``last_attempt`` is the number of the most recent attempt; a later lookup resumes after it.
LOOKUP_COLUMNS = {
    "actor_id": "bigint",
    "outcome": "string",
    "attempts": "int",
    "last_status": "string",
    "payload": "string",
    "exception": "string",
    "last_attempt": "int",
}

# Statuses that indicate a transient failure.
RETRYABLE_STATUSES = ("429", "500", "502", "503", "504", "connect_error", "read_error")

_NO_RECORD_MESSAGE = "No record in the last reply, with status "


class ServiceResponse(NamedTuple):
    """``status`` is an HTTP code, ``connect_error`` or ``read_error``; ``retry_after`` is the Retry-After header."""

    status: str
    body: str | None
    retry_after: str | None = None


# A function that looks up one id, and a factory for context managers that yield such a function.
LookupFn = Callable[[int], ServiceResponse | tuple[str, str | None]]
ClientFactory = Callable[[], AbstractContextManager[LookupFn]]


@dataclass(frozen=True)
class RetryPolicy:
    """Stops a lookup after ``max_attempts`` calls, or when a status reaches its count in ``status_limits``."""

    max_attempts: int = 7
    status_limits: Mapping[str, int] = field(
        default_factory=lambda: {"connect_error": 4, "read_error": 4}
    )
    backoff_seconds: float = 0.6

    def pause(self, attempts: int, retry_after: str | None = None) -> float:
        """Return the retry delay in seconds after ``attempts`` failed calls.

        A valid ``retry_after`` (seconds or an HTTP date) takes precedence. Otherwise the first retry is
        immediate and later ones use exponential backoff.
        """
        value = (retry_after or "").strip()
        try:
            return (
                int(value)
                if value.isdigit()
                else max(parsedate_to_datetime(value).timestamp() - time.time(), 0.0)
            )
        except ValueError:
            return 0.0 if attempts == 1 else self.backoff_seconds * 2 ** (attempts - 1)


class PersonService(Protocol):
    """Interface for looking up actor ids. The enrichment job writes records in batches of about ``ids_per_wave``."""

    ids_per_wave: int

    def look_up(self, ids: DataFrame) -> DataFrame:
        """Return ``LOOKUP_COLUMNS`` for each distinct ``actor_id``, resuming after its ``last_attempt``."""


@dataclass(frozen=True)
class RecordedService:
    """Replays the responses in ``replies``, with columns ``person_id``, ``attempt``, ``status`` and ``body``."""

    replies: DataFrame
    policy: RetryPolicy = field(default_factory=RetryPolicy)
    # Batches are large because each is one join against all responses and is cheap to rerun.
    ids_per_wave: int = 50_000_000

    def look_up(self, ids: DataFrame) -> DataFrame:
        """Replay each id's responses in order, following the retry policy. An id with no responses is ``missing``."""
        responses = self.replies.withColumnRenamed("person_id", "actor_id")
        unread = lookup_join(responses, ids, ["actor_id"]).where(
            "last_attempt IS NULL OR attempt > last_attempt"
        )
        window = "OVER (PARTITION BY actor_id ORDER BY attempt)"
        stop_conditions = [
            f"status NOT IN ({literals(RETRYABLE_STATUSES)})",
            f"lead(attempt) {window} IS NULL",
            *(
                f"count_if(status = {literal(status)}) {window} >= {limit}"
                for status, limit in self.policy.status_limits.items()
            ),
        ]
        within_limit = top_per_group(
            unread, ["actor_id"], "attempt", self.policy.max_attempts, "attempts"
        )
        terminal_responses = within_limit.selectExpr(
            "*", f"{' OR '.join(stop_conditions)} AS stops"
        ).where("stops")
        final_responses = first_per_key(
            terminal_responses, ["actor_id"], "attempt"
        ).selectExpr(
            "actor_id",
            "attempts",
            "attempt",
            "status",
            "body",
            f"status = '200' AND {is_json_object('body')} AS found",
        )
        is_error = "NOT found AND status != '404'"
        return ids.join(final_responses, "actor_id", "left").selectExpr(
            "actor_id",
            f"CASE WHEN found THEN 'found' WHEN {is_error} THEN 'error' ELSE 'missing' END AS outcome",
            "coalesce(attempts, 0) AS attempts",
            "status AS last_status",
            "if(found, body, NULL) AS payload",
            f"if({is_error}, concat('{_NO_RECORD_MESSAGE}', status), NULL) AS exception",
            "coalesce(attempt, last_attempt) AS last_attempt",
        )


@dataclass(frozen=True)
class LiveService:
    """Calls a remote service from the executors, with at most ``tasks * threads`` concurrent calls.

    ``connect`` opens one client per task, for example ``partial(open_http_client, url, headers)``. A task
    that is retried repeats its calls, so they must have no side effects.
    """

    connect: ClientFactory
    policy: RetryPolicy = field(default_factory=RetryPolicy)
    tasks: int = 4
    threads: int = 3
    ids_per_wave: int = 5000

    def look_up(self, ids: DataFrame) -> DataFrame:
        """Call the service for each id, following the retry policy. A call that raises produces an error row."""
        schema = StructType.fromDDL(to_ddl(LOOKUP_COLUMNS))
        partitioned = ids.select("actor_id", "last_attempt").repartition(
            self.tasks, "actor_id"
        )
        partition_fn = partial(
            _look_up_batches,
            self.connect,
            self.policy,
            self.threads,
            to_arrow_schema(schema),
        )
        return partitioned.mapInArrow(partition_fn, schema)


@contextmanager
def open_http_client(
    url: str, headers: Mapping[str, str] | None = None, timeout: float = 30.0
) -> Iterator[LookupFn]:
    """Open a pooled HTTP client for a ``url`` template with an ``{id}`` placeholder for the actor id.

    Requires the ``requests`` package on the executors.
    """
    import requests

    def fetch_person(actor_id: int) -> ServiceResponse:
        try:
            response = session.get(url.format(id=actor_id), timeout=timeout)
        except requests.ConnectionError:
            return ServiceResponse("connect_error", None)
        except (requests.Timeout, requests.exceptions.ChunkedEncodingError):
            return ServiceResponse("read_error", None)
        body = response.content.decode("utf-8", errors="replace")
        return ServiceResponse(
            str(response.status_code), body, response.headers.get("Retry-After")
        )

    with requests.Session() as session:
        session.headers.update({"Accept": "application/json", **(headers or {})})
        yield fetch_person


def _look_up_batches(
    connect: ClientFactory,
    policy: RetryPolicy,
    threads: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with connect() as lookup_fn, ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            records = pool.map(
                partial(_look_up_one, lookup_fn, policy), *batch.to_pydict().values()
            )
            yield pa.RecordBatch.from_pylist(list(records), schema)


def _look_up_one(
    lookup_fn: LookupFn, policy: RetryPolicy, actor_id: int, last_attempt: int | None
) -> dict:
    status_counts: Counter[str] = Counter()
    status = body = exception = None
    for attempts in range(1, policy.max_attempts + 1):
        try:
            status, body, retry_after = ServiceResponse(*lookup_fn(actor_id))
        except Exception as error:
            status, exception = None, repr(error)
            break
        status_counts[status] += 1
        exhausted = attempts == policy.max_attempts or status_counts[
            status
        ] == policy.status_limits.get(status)
        if exhausted or status not in RETRYABLE_STATUSES:
            break
        time.sleep(policy.pause(attempts, retry_after))

    record = {
        "actor_id": actor_id,
        "attempts": attempts,
        "last_status": status,
        "last_attempt": (last_attempt or 0) + attempts,
    }
    if status == "200" and _is_json_object(body):
        return record | {"outcome": "found", "payload": body}
    if status == "404":
        return record | {"outcome": "missing"}
    return record | {
        "outcome": "error",
        "exception": exception or _NO_RECORD_MESSAGE + status,
    }


def _is_json_object(body: str | None) -> bool:
    try:
        # ``int`` raises on NaN and Infinity, which Python would otherwise accept as valid JSON.
        return isinstance(json.loads(body or "", parse_constant=int), dict)
    except (ValueError, RecursionError):
        return False
