"""Parquet tables with atomic writes and snapshot reads.

Each write goes to a new directory under ``data/`` and becomes visible only once an empty marker file
under ``commits/`` references it. As a result, a failed write leaves the table unchanged, a table can
be rewritten from its own rows, and a DataFrame always reads the snapshot it was created from. Files
are never overwritten or deleted. A rewrite fails if another writer has committed since the last read.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from filmhouse.operators.joins import anti_join
from filmhouse.operators.ranking import first_per_key
from filmhouse.sources.storage import Storage
from filmhouse.workspace import write_parquet

APPEND = "append"
REPLACE = "replace"
DROP = "drop"


class WriteConflict(RuntimeError):
    """Raised when a concurrent commit conflicts with a rewrite. The rewrite has no effect and can be retried."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


class Table:
    """A Parquet table at ``path`` with the given column names and types.

    If ``origin`` is set, the table starts as a shallow clone of that Parquet dataset. The source
    files are shared and never modified, so the clone uses no extra storage until it is written to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        *,
        origin: str | None = None,
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = dict(columns)
        self._origin = origin
        self._write_options = write_options
        self._commits = Storage(spark, f"{self.path}/commits")
        self._n_commits_known: int | None = None

    def folders(self) -> list[str]:
        """Return the Parquet directories in the current snapshot."""
        return self._folders_after(self._commits.names())

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded, empty and uncommitted writes, for a retention job to delete."""
        data_dir = f"{self.path}/data"
        return sorted(
            {f"{data_dir}/{name}" for name in Storage(self.spark, data_dir).names()}
            - set(self.folders())
        )

    def exists(self) -> bool:
        """Return whether the table has been created or written to, and not dropped since."""
        return bool(self.folders())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        commits = self._commits.names()
        self._n_commits_known = len(commits)
        paths = self._folders_after(commits)
        return (
            self.spark.read.schema(to_ddl(self.columns)).parquet(*paths)
            if paths
            else self._no_rows()
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(self._no_rows())

    def drop(self) -> None:
        """Mark the table as dropped without deleting its files."""
        self._commit(DROP, "all")

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows. Columns are matched by name; missing columns are null."""
        return self._write(df, APPEND)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself, and return the written rows.

        Raises ``WriteConflict`` to prevent lost updates if others have committed since this instance's last ``read``.
        """
        return self._write(df, REPLACE)

    def compact(self, *sort_by: str) -> None:
        """Compact the small files left by repeated appends. Sorting enables data skipping on ``sort_by``."""
        df = self.read()
        self.replace(df.orderBy(*sort_by) if sort_by else df.hint("rebalance"))

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table."""
        return anti_join(df, self.read(), keys) if self.exists() else df

    def insert_new(
        self, df: DataFrame, keys: Sequence[str], order_by: str | None = None
    ) -> DataFrame:
        """Idempotently insert the first row, ordered by ``order_by``, for each key not already in the table.

        Omit ``order_by`` if rows with the same key are exact duplicates.
        """
        return self.append(
            self.unseen(first_per_key(df, keys, order_by or keys[0]), keys)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, dropping extra columns and filling missing ones with nulls."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )

    def _folders_after(self, commits: Sequence[str]) -> list[str]:
        active_paths = [self._origin] if self._origin else []
        for commit in commits:
            _, action, write_id = commit.split("-")
            if action != APPEND:
                active_paths = []
            if action != DROP:
                active_paths.append(f"{self.path}/data/{write_id}")
        return active_paths

    def _no_rows(self) -> DataFrame:
        return self.conform(self.spark.range(0).select()).limit(0)

    def _write(self, df: DataFrame, action: str) -> DataFrame:
        write_id = uuid.uuid4().hex
        written_df = write_parquet(
            self.conform(df), f"{self.path}/data/{write_id}", self._write_options
        )
        if action == REPLACE or not written_df.isEmpty():
            self._commit(action, write_id)
        return written_df

    def _commit(self, action: str, write_id: str) -> None:
        n_commits = len(self._commits.names())
        if self._n_commits_known == n_commits:
            self._n_commits_known += 1
        elif action == REPLACE and self._n_commits_known is not None:
            raise WriteConflict(f"{self.path} has changed since it was read.")
        self._commits.touch(f"{n_commits:010d}-{action}-{write_id}")
