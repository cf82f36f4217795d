"""Storage layer for the catalogue tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from filmhouse.catalog.schema import LINEAGE_COLUMNS, TABLES
from filmhouse.functions.sql import literal, literals
from filmhouse.sources.datasets import dataset_path
from filmhouse.sources.table import Table
from filmhouse.workspace import new_scratch_path, run_concurrently


class Catalog:
    """The five catalogue tables and their quarantined records, stored under one ``root`` directory.

    ``source_paths`` maps table names to the Parquet data used to seed those tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source_paths: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._origins = dict(source_paths or {})

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        data_dir: str,
        table_names: Iterable[str] = tuple(TABLES),
    ) -> Catalog:
        """Return a scratch catalogue seeded from the tables in ``data_dir``, which is never modified."""
        return cls(
            spark,
            new_scratch_path(spark, "catalog"),
            {name: dataset_path(data_dir, name) for name in table_names},
        )

    def in_session(self, spark: SparkSession) -> Catalog:
        """Return the same catalogue bound to another Spark session."""
        return Catalog(spark, self.root, self._origins)

    def table(self, name: str) -> Table:
        """Return a table for writing already validated data; use ``changes`` for writes with validation."""
        columns = {**TABLES[name].columns, **LINEAGE_COLUMNS}
        return Table(
            self.spark, f"{self.root}/{name}", columns, origin=self._origins.get(name)
        )

    def read(self, name: str, *lineage_cols: str) -> DataFrame:
        """Return a table's current rows, including any requested ``LINEAGE_COLUMNS``."""
        return self.table(name).read().selectExpr(*TABLES[name].columns, *lineage_cols)

    def create(self, *, clean_first: bool = False) -> None:
        """Create any missing tables as empty. ``clean_first`` drops all five beforehand, link tables first."""
        if clean_first:
            for name in reversed(TABLES):
                self.table(name).drop()
        run_concurrently(self.spark, *(self.table(name).create for name in TABLES))

    def register_views(self) -> None:
        """Register each table's current snapshot as a temp view with the same name."""
        for name in TABLES:
            self.read(name).createOrReplaceTempView(name)

    def row_counts(self) -> DataFrame:
        """Return each table's current row count as ``table_name`` and ``n_rows``."""
        count_dfs = (
            self.table(name)
            .read()
            .selectExpr(f"{literal(name)} AS table_name", "count(*) AS n_rows")
            for name in TABLES
        )
        return reduce(DataFrame.union, count_dfs)

    def describe(self) -> DataFrame:
        """Return one row per column in each existing table's stored schema, with the table's row count."""
        table_names = [name for name in TABLES if self.table(name).exists()]
        if not table_names:
            raise FileNotFoundError(f"There is no catalogue at {self.root}.")
        return reduce(
            DataFrame.union,
            run_concurrently(
                self.spark, *(partial(self._describe, name) for name in table_names)
            ),
        )

    def _describe(self, name: str) -> DataFrame:
        stored_df = self.spark.read.parquet(*self.table(name).folders()).drop(
            *LINEAGE_COLUMNS
        )
        column_structs = (
            f"({literals([name, column, position, data_type, 'NO' if column in TABLES[name].not_null else 'YES'])})"
            for position, (column, data_type) in enumerate(stored_df.dtypes, start=1)
        )
        return stored_df.selectExpr("count(*) AS n_rows").selectExpr(
            f"inline(array({', '.join(column_structs)})) AS (table_name, column_name, column_no, data_type, is_nullable)",
            "n_rows",
        )
