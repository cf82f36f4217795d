"""Readers for ID lists supplied inline, as a JSON array, or as the first column of a Parquet dataset.

Each reader drops nulls and returns ``actor_id`` with a sortable ``position`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from filmhouse.functions.json_text import JSON_WHITESPACE, parse_entry_ids
from filmhouse.functions.sql import exprs, quote_identifier
from filmhouse.operators.running import number_rows
from filmhouse.workspace import materialize


class IdInputError(ValueError):
    """Raised when the ID file cannot be read or no IDs are provided."""


def read_ids(
    spark: SparkSession,
    inline_ids: Sequence[int | None] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Load ``inline_ids`` if non-empty, otherwise read IDs from the ``.json`` or ``.parquet`` data at ``path``."""
    if inline_ids:
        return create_ids_df(spark, inline_ids)
    if path is None:
        raise IdInputError("Give either ids or an id file.")
    reader = {"json": read_json_ids, "parquet": read_parquet_ids}.get(
        path.rstrip("/").rpartition(".")[2]
    )
    if reader is None:
        raise IdInputError(f"{path} ends in neither .json nor .parquet.")
    try:
        ids_df = reader(spark, path)
    except AnalysisException as error:
        raise IdInputError(f"{path} cannot be read: {error.getMessage()}") from error
    if ids_df.isEmpty():
        raise IdInputError(f"{path} holds no ids.")
    return ids_df


def create_ids_df(spark: SparkSession, ids: Sequence[int | None]) -> DataFrame:
    """Create a DataFrame from a list of IDs, dropping nulls."""
    id_array = pa.array([int(value) for value in ids if value is not None], pa.int64())
    return spark.createDataFrame(
        pa.table(
            {
                "position": pa.array(range(len(id_array)), pa.int64()),
                "actor_id": id_array,
            }
        )
    )


def read_json_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read IDs from the files at ``path``, each of which must contain one top-level JSON array.

    Commas are used as the line separator so that a file of any size can be split across tasks.
    """
    start_re = rf"\A{JSON_WHITESPACE}\["
    end_re = rf"\]{JSON_WHITESPACE}\z"
    is_empty = rf"value RLIKE r'{start_re}{JSON_WHITESPACE}{end_re}'"
    position = "struct(_metadata.file_path AS file, _metadata.file_block_start, monotonically_increasing_id() AS entry)"
    entries_df = materialize(
        spark.read.text(path, lineSep=",")
        .selectExpr(
            "value",
            "_metadata.file_size",
            f"{position} AS position",
            f"contains(value, '[') AND value RLIKE r'{start_re}' AS opens",
            f"contains(value, ']') AND value RLIKE r'{end_re}' AS closes",
        )
        .selectExpr(
            "*",
            f"if(opens OR closes, regexp_replace(value, r'{start_re}|{end_re}', ''), value) AS entry",
        )
        .selectExpr(
            "* EXCEPT (value, entry)",
            "octet_length(value) + 1 AS n_bytes",
            f"if(opens AND {is_empty}, array(), {parse_entry_ids('entry')}) AS ids",
        )
    )
    # The text reader ignores a trailing comma at the end of a file, so only the byte count can detect it.
    is_array = """every(ids IS NOT NULL) AND sum(n_bytes) = max(file_size) + 1
        AND max(position) FILTER (WHERE opens) = min(position)
        AND min(position) FILTER (WHERE closes) = max(position)"""
    files_df = entries_df.groupBy("position.file").agg(
        *exprs(f"{is_array} AS is_array")
    )
    if invalid_row := files_df.filter("is_array IS NOT TRUE").first():
        raise IdInputError(f"{invalid_row.file} is not a JSON array of ids.")
    return entries_df.selectExpr("position", "explode(ids) AS actor_id")


def read_parquet_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read IDs from the first column of the Parquet dataset at ``path``, regardless of the column's name."""
    df = spark.read.parquet(path)
    return df.selectExpr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS entry) AS position",
        f"bigint({quote_identifier(df.columns[0])}) AS actor_id",
    ).filter("actor_id IS NOT NULL")


def deduplicate_ids(ids_df: DataFrame) -> DataFrame:
    """Deduplicate on ``actor_id`` and assign a zero-based ``item_no`` in order of first occurrence."""
    distinct_df = materialize(
        ids_df.groupBy("actor_id").agg(*exprs("min(position) AS position"))
    )
    return number_rows(distinct_df, [], ["position"], "place").selectExpr(
        "actor_id", "place - 1 AS item_no"
    )
