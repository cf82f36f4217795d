"""Sanitize, stage and load incoming movie CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filmhouse.catalog.schema import MOVIES
from filmhouse.catalog.store import Catalog
from filmhouse.functions.sql import literal, literals
from filmhouse.functions.text import clean_text, strip_whitespace
from filmhouse.ingest.load import LoadResult, load_rows, load_valid_files
from filmhouse.ingest.movie_cells import TEXT_COLUMNS, validate_cells, clean_cells
from filmhouse.operators.joins import lookup_join
from filmhouse.sources.csv_files import CsvFiles, join_cells, write_records
from filmhouse.workspace import materialize, write_parquet

# Columns whose blank values are staged as empty strings. Blanks in other columns become null.
BLANK_PRESERVING_COLUMNS = ("id", *TEXT_COLUMNS)


class MovieFiles:
    """Reads the movie CSV files at ``paths``, resolving columns from each file's own header.

    Header names are trimmed and matched to the movie columns case-sensitively, in any order.
    Unknown columns and extra cells are ignored, and short rows are padded with blanks. A header
    is invalid if it lacks ``id`` or has a duplicate movie column.
    """

    def __init__(self, spark: SparkSession, paths: str | Sequence[str]) -> None:
        self._files = CsvFiles(spark, paths)
        self._records = self._files.records()
        self._headers = materialize(_headers(self._records))

    def headers(self) -> DataFrame:
        """Return each ``file_name`` with its movie columns (``csv_cols``) and a ``header_ok`` flag."""
        return (
            self._files.names()
            .join(self._headers, "file_name", "left")
            .selectExpr(
                "file_name",
                "coalesce(csv_cols, array()) AS csv_cols",
                "header_ok IS TRUE AS header_ok",
            )
        )

    def sanitize(self, output_dir: str) -> DataFrame:
        """Write every file to a new directory as cleaned, fully quoted CSV, even if its header is invalid.

        Rows are resized to the header's column count. Returns ``file_name``, ``row_no`` (0 for the
        header), ``clean_record`` and the ``repair`` applied: ``padded``, ``truncated`` or ``none``.
        """
        resized = (
            "slice(concat(cells, array_repeat('', width - size(cells))), 1, width)"
        )
        cleaned = f"transform({resized}, cell -> if(row_no = 0, {strip_whitespace('cell')}, {clean_text('cell')}))"
        records = materialize(
            self._with_header("width").selectExpr(
                "file_name",
                "row_no",
                """CASE WHEN size(cells) < width THEN 'padded'
                        WHEN size(cells) > width THEN 'truncated'
                        ELSE 'none' END AS repair""",
                f"{join_cells(cleaned)} AS record",
            )
        )
        write_records(records, output_dir)
        return records.withColumnRenamed("record", "clean_record")

    def stage(self, output_dir: str) -> DataFrame:
        """Write rows from files with valid headers to a new Parquet directory as ten cleaned string columns.

        Columns missing from a file are null. Returns the rows as written; use ``headers`` to see which
        files were skipped.
        """
        text_exprs = (
            (
                f"if({name} IS NULL, NULL, text.{name}) AS {name}"
                if name in BLANK_PRESERVING_COLUMNS
                else f"nullif(text.{name}, '') AS {name}"
            )
            for name in MOVIES.columns
        )
        cleaned = clean_cells(self._aligned().filter("header_ok"))
        return write_parquet(
            cleaned.selectExpr("file_name", "row_no", *text_exprs), output_dir
        )

    def load(self, catalog: Catalog) -> DataFrame:
        """Load the files in name order, all-or-nothing per file, and return a report with one row per file.

        ``status`` is ``bad_header``, ``bad_rows`` (a row with a non-blank id is invalid, even if that
        id already exists) or ``loaded``.
        """
        result = load_valid_files(catalog, MOVIES, self._checked())
        return result.file_counts(self.headers()).selectExpr(
            "file_name",
            "CASE WHEN NOT header_ok THEN 'bad_header' WHEN n_bad > 0 THEN 'bad_rows' ELSE 'loaded' END AS status",
            "csv_cols",
            f"filter(csv_cols, name -> name NOT IN ({literals(BLANK_PRESERVING_COLUMNS)})) AS force_null_applied_on",
            "n_rows AS rows_in_csv",
            "if(header_ok, n_blank, NULL) AS blank_ids",
            "if(header_ok, n_bad, NULL) AS bad_rows",
            "inserted",
        )

    def load_good_rows(self, catalog: Catalog) -> LoadResult:
        """Load the valid rows from all files, and quarantine invalid rows."""
        return load_rows(
            catalog, MOVIES, self._checked(), ["source_file", "source_row_id"]
        )

    def _with_header(self, *columns: str) -> DataFrame:
        return lookup_join(
            self._records, self._headers.select("file_name", *columns), ["file_name"]
        )

    def _aligned(self) -> DataFrame:
        cell_exprs = (
            f"if(places[{index}] < 0, NULL, coalesce(get(cells, places[{index}]), '')) AS {name}"
            for index, name in enumerate(MOVIES.columns)
        )
        data_rows = self._with_header("header_ok", "places").filter("row_no > 0")
        return data_rows.selectExpr("file_name", "row_no", "header_ok", *cell_exprs)

    def _checked(self) -> DataFrame:
        aligned = self._aligned().withColumnsRenamed(
            {"file_name": "source_file", "row_no": "source_row_id"}
        )
        validated = validate_cells(
            aligned, known_problem="if(header_ok, NULL, 'bad_header')"
        )
        return validated.selectExpr(
            "* EXCEPT (header_ok, id)", "if(header_ok, id, NULL) AS id"
        )


def _headers(records: DataFrame) -> DataFrame:
    positions = ", ".join(
        f"int(array_position(names, {literal(name)})) - 1" for name in MOVIES.columns
    )
    return (
        records.filter("row_no = 0")
        .selectExpr(
            "file_name",
            f"transform(cells, cell -> {strip_whitespace('cell')}) AS names",
        )
        .selectExpr(
            "file_name",
            "size(names) AS width",
            f"array({positions}) AS places",
            f"filter(names, name -> name IN ({literals(MOVIES.columns)})) AS csv_cols",
        )
        .selectExpr(
            "*",
            "array_contains(csv_cols, 'id') AND csv_cols = array_distinct(csv_cols) AS header_ok",
        )
    )
