"""Parallel JDBC reads and bulk writes for relational databases."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from filmhouse.workspace import materialize

URL_SETTING = "spark.filmhouse.database.url"
JDBC_BATCH_SIZE = 10_000
MIN_ROWS_PER_CONNECTION = 20_000


class Database:
    """JDBC client for the database at ``url``. Pass credentials in ``properties``.

    Each job opens at most ``connections`` concurrent connections, regardless of cluster size.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        *,
        connections: int = 8,
    ) -> None:
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``URL_SETTING``. Local sessions default to in-memory Derby."""
        url = spark.conf.get(URL_SETTING, None)
        if url is None and not spark.sparkContext._jsc.sc().isLocal():
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that every executor can reach."
            )
        return cls(spark, url or "jdbc:derby:memory:filmhouse;create=true")

    def read_table(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally partitioning the read on the integer column ``split_by``.

        Partition boundaries are the column's quantiles, so partitions stay balanced even if values are sparse.
        """
        reader = self._spark.read.option("fetchsize", JDBC_BATCH_SIZE)
        predicates = (
            self._ranges(table, self._identifier(split_by)) if split_by else None
        )
        return reader.jdbc(
            self._url, table, predicates=predicates, properties=self._properties
        )

    def read_query(self, query: str, split_by: str | None = None) -> DataFrame:
        """Read the result of a query written in the database's SQL dialect."""
        return self.read_table(f"({query}) result_rows", split_by)

    def write_table(self, rows: DataFrame, table: str, key: str) -> None:
        """Create ``table`` and write each row exactly once. ``key`` must be unique in ``rows``."""
        self._insert(rows, table, "errorifexists")
        if self._count(table, "*") > rows.count():
            self.remove_copies(table, key, rows)

    def remove_copies(self, table: str, key: str, rows: DataFrame) -> None:
        """Deduplicate ``table`` on ``key`` by deleting duplicated keys and reinserting them from ``rows``.

        Tasks commit independently, so a task that loses its executor just after committing is retried
        and writes its rows twice.
        """
        quoted_key = self._identifier(key)
        duplicates_query = f"SELECT {quoted_key} FROM {table} GROUP BY {quoted_key} HAVING COUNT(*) > 1"
        while not (
            duplicate_keys_df := materialize(self.read_query(duplicates_query))
        ).isEmpty():
            self.execute(
                f"DELETE FROM {table} WHERE {quoted_key} IN ({duplicates_query})"
            )
            self._insert(
                rows.join(duplicate_keys_df, key, "left_semi"), table, "append"
            )

    def execute(self, statement: str) -> int:
        """Execute a DML or DDL statement and return the number of affected rows."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            return connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    def _insert(self, rows: DataFrame, table: str, mode: str) -> None:
        writer = rows.write.options(
            batchsize=JDBC_BATCH_SIZE, numPartitions=self._connections
        )
        writer.jdbc(self._url, table, mode, self._properties)

    def _count(self, table: str, column: str) -> int:
        return self.read_query(
            f"SELECT COUNT({column}) AS n_rows FROM {table}"
        ).first()[0]

    def _identifier(self, column: str) -> str:
        dialect = getattr(
            self._spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self._url)
        return dialect.quoteIdentifier(column)

    def _ranges(self, table: str, column: str) -> list[str] | None:
        """Return range predicates for evenly sized partitions, or None if one connection is enough."""
        n_rows = self._count(table, column)
        partition_size = max(
            MIN_ROWS_PER_CONNECTION, math.ceil(n_rows / self._connections)
        )
        if n_rows <= partition_size:
            return None
        ordered = f"SELECT {column} AS border FROM {table} WHERE {column} IS NOT NULL ORDER BY 1"
        numbered = (
            f"SELECT border, ROW_NUMBER() OVER () AS place FROM ({ordered}) ordered"
        )
        query = f"SELECT border FROM ({numbered}) numbered WHERE MOD(place, {partition_size}) = 0 AND place < {n_rows}"
        boundaries = sorted({row[0] for row in self.read_query(query).collect()})
        return [
            f"{column} IS NULL OR {column} <= {boundaries[0]}",
            *(
                f"{column} > {low} AND {column} <= {high}"
                for low, high in pairwise(boundaries)
            ),
            f"{column} > {boundaries[-1]}",
        ]


def generate_unique_table_name(prefix: str) -> str:
    """Return a table name with a random suffix to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
