"""Run user-supplied SQL against the catalogue as a single read-only query with an optional timeout."""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from filmhouse.catalog.store import Catalog
from filmhouse.sources.json_lines import read_json_lines, write_json_lines

# The sentinel a text-to-SQL front end sends when the catalogue cannot answer a question, and the
# health check query that runs for an empty request.
UNANSWERABLE_MARKER = "SQL_IMPOSIBLE"
HEALTH_CHECK = "SELECT 1 AS ok"

_SETTINGS = {
    # User joins are not salted, so adaptive skew join handling must always be enabled.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use ANSI SQL identifier quoting.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    # Block access to files, configuration values and environment variables.
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}

# Query plan nodes that execute external code.
_CODE_EXECUTION_NODES = (
    ".ScriptTransformation",
    ".CallMethodViaReflection",
    ".TryReflect",
)

_UNRESOLVED_NAME_ERRORS = (
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNRESOLVED_",
    "CANNOT_RESOLVE_STAR_EXPAND",
    "FIELD_NOT_FOUND",
)


class UnanswerableQueryError(LookupError):
    """The query requires a table, column or function that is not in the catalogue."""


class Refused(PermissionError):
    """The SQL was rejected before execution because it is not a single valid read-only query."""


class SqlGateway:
    """Runs user queries in an isolated session against a snapshot of the five catalogue tables.

    Queries are validated with Spark's parser and analyzer. The gateway restricts what a query can
    read and modify; the timeout is the only limit on resource usage.
    """

    def __init__(self, catalog: Catalog) -> None:
        self._callers_session = catalog.spark
        self._session = catalog.spark.newSession()
        for key, value in (catalog.spark.conf.getAll | _SETTINGS).items():
            if self._session.conf.isModifiable(key):
                self._session.conf.set(key, value)
        catalog.in_session(self._session).register_views()

    def query(self, sql_text: str | None) -> DataFrame:
        """Return a lazy DataFrame for ``sql_text``, or raise ``Refused`` or ``UnanswerableQueryError``."""
        statement = _strip_trailing_semicolon((sql_text or "").strip() or HEALTH_CHECK)
        if statement == UNANSWERABLE_MARKER:
            raise UnanswerableQueryError(
                "The question cannot be answered from the catalogue."
            )
        try:
            # Spark executes commands eagerly, so validate first: only a query parses inside parentheses.
            self._session.sql(f"({statement}\n)")
            result_df = self._session.sql(statement)
        except ParseException as error:
            raise Refused(
                f"The text is not a single valid query: {error.getMessage().strip()}"
            ) from error
        except AnalysisException as error:
            error_cls = (
                UnanswerableQueryError
                if (error.getCondition() or "").startswith(_UNRESOLVED_NAME_ERRORS)
                else Refused
            )
            raise error_cls(error.getMessage()) from error
        plan_nodes = _collect_plan_nodes(result_df)
        if any(
            node.get("class", "").endswith(_CODE_EXECUTION_NODES) for node in plan_nodes
        ):
            raise Refused("A query may not run scripts or call Java methods.")
        # Only this session's temp views are unqualified; anything else, such as a metastore table, has a qualifier.
        if any(
            node.get("product-class", "").endswith(".AliasIdentifier")
            and node["qualifier"]
            for node in plan_nodes
        ):
            raise UnanswerableQueryError(
                "A query may read only the catalogue's tables."
            )
        return result_df

    def export(
        self, sql_text: str | None, output_dir: str, seconds: float | None = None
    ) -> DataFrame:
        """Write the query result to a new directory as JSON Lines, then read it back and return it.

        Query errors propagate. Raises ``TimeoutError`` if the query runs longer than ``seconds``.
        """
        result_df = self.query(sql_text)
        with time_limit(self._session, seconds):
            written_df = write_json_lines(
                result_df.toDF(*_deduplicate_column_names(result_df.columns)),
                output_dir,
            )
        return read_json_lines(self._callers_session, output_dir, written_df.schema)


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel Spark jobs started by this thread inside the block once ``seconds`` have elapsed."""
    if seconds is None:
        yield
        return
    sc = spark.sparkContext
    job_tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # Keep cancelling: a query runs several jobs, and the timeout may expire between two of them.
        while not finished.wait(0.1 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(
                f"The query was cancelled after {seconds} seconds."
            ) from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


def _strip_trailing_semicolon(sql_text: str) -> str:
    return re.sub(r";(?:\s*+--[^\n'\"`]*+)*+\Z", "", sql_text).rstrip()


def _collect_plan_nodes(df: DataFrame) -> list[dict]:
    """Return all operators, expressions and identifiers in the analyzed plan, including subqueries."""
    nodes: list[dict] = []
    json.loads(df._jdf.queryExecution().analyzed().toJSON(), object_hook=nodes.append)
    return nodes


def _deduplicate_column_names(columns: list[str]) -> list[str]:
    """Add a numeric suffix to duplicate column names, since JSON object keys must be unique."""
    unique_names: list[str] = []
    for column in columns:
        candidate, suffix = column, 1
        while candidate.lower() in map(str.lower, unique_names):
            suffix += 1
            candidate = f"{column}_{suffix}"
        unique_names.append(candidate)
    return unique_names
