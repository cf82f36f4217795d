"""Read and write UTF-8 CSV files, plain or gzipped, with per-file headers and multiline cells.

Spark's CSV reader applies one schema to all files and, in multiline mode, reads each file in a single
task. This module reads files as splittable text and numbers the lines in chunks within each
partition. Only chunk summaries and the lines of multiline records are shuffled. Decompressing
a gzipped file still runs in a single task.

A logical file may also be a ``file_name=<name>`` directory of part files ordered by name, which
is how ``write_records`` stores files of any size.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from filmhouse.functions.sql import exprs
from filmhouse.operators.joins import lookup_join
from filmhouse.sources.storage import Storage
from filmhouse.workspace import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_LINES = 10_000

# Output is split only at multiples of this many records, so a small file is written as a single part.
RECORDS_PER_BLOCK = 1000

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# A quote opens a quoted cell only at the start of the cell; anywhere else it is a literal character.
_CELL = rf',(?:"({_QUOTED_TEXT})"?+)?+([^,]*+)'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'

# Parser state is computed for both cases: the chunk starts outside a quoted cell, or inside one.
_LINES_SCHEMA = """path string, offset long, first_line long, line_id long, line string,
    open_if_closed boolean, was_open_if_closed boolean, ended_if_closed long,
    open_if_open boolean, was_open_if_open boolean, ended_if_open long"""


class CsvFiles:
    """Reader for the CSV files at ``paths``, which may be files, directories or glob patterns.

    Raises ``ValueError`` if two files share a name, or if Spark would skip a file as hidden.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        *,
        lines_per_chunk: int = CHUNK_LINES,
    ) -> None:
        paths = [paths] if isinstance(paths, str) else list(paths)
        self._text = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        self._paths = self._text.inputFiles()
        _require_distinct_names(self._paths)
        _require_no_hidden_files(spark, paths, self._paths)
        self._lines_per_chunk = lines_per_chunk

    def names(self) -> DataFrame:
        """Return the ``file_name`` of every file, including empty files."""
        paths = pa.table({"path": pa.array(self._paths, pa.string())})
        paths_df = self._text.sparkSession.createDataFrame(paths)
        return paths_df.selectExpr(f"{_file_name('path')} AS file_name").distinct()

    def records(self) -> DataFrame:
        """Return ``file_name``, ``row_no`` and the ``cells`` array for each record. The header is row 0."""
        lines = materialize(self._lines())
        numbered = lookup_join(
            lines, materialize(_compute_chunk_start_states(lines)), ["first_line"]
        ).selectExpr(
            "file_name",
            "rows_before + if(starts_open, ended_if_open, ended_if_closed) AS n_ended",
            "if(starts_open, open_if_open, open_if_closed) AS ends_in_cell",
            "if(starts_open, was_open_if_open, was_open_if_closed) AS begins_in_cell",
            "struct(chunk_no, line_id, line) AS piece",
        )
        numbered = numbered.selectExpr("*", "n_ended - int(NOT ends_in_cell) AS row_no")
        # Most lines are complete records; only multiline records need a shuffle to be reassembled.
        is_multiline = "(begins_in_cell OR ends_in_cell)"
        single_line = numbered.filter(f"NOT {is_multiline}").selectExpr(
            "file_name", "row_no", "piece.line"
        )
        multiline = (
            numbered.filter(is_multiline)
            .groupBy("file_name", "row_no")
            .agg(*exprs("array_join(sort_array(collect_list(piece)).line, '')"))
        )
        records = single_line.union(multiline).selectExpr(
            "file_name", "row_no", r"trim(TRAILING '\r\n' FROM line) AS record"
        )
        return records.selectExpr(
            "file_name", "row_no", f"{split_record('record')} AS cells"
        )

    def _lines(self) -> DataFrame:
        """Return each line with its line terminator and the cumulative quote state within its chunk."""
        terminated = r"concat(value, '\n')"
        lines = self._text.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS offset",
            rf"explode(if(contains(value, '\r'), split({terminated}, r'(?<=\r)(?!\n)'), array({terminated}))) AS line",
        ).selectExpr(
            "*",
            "monotonically_increasing_id() AS line_id",
            f"""contains(line, '"') AND line RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS open_if_closed""",
            f"""NOT contains(line, '"') OR concat('"', line) RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS open_if_open""",
        )
        return lines.mapInArrow(
            partial(_track_quote_state, self._lines_per_chunk), _LINES_SCHEMA
        )


def split_record(record: str) -> str:
    """Return a SQL expression that splits a CSV record into an array of unquoted cells."""
    quoted, plain = (
        f"regexp_extract_all(concat(',', {record}), r'{_CELL}', {group})"
        for group in (1, 2)
    )
    unquoted = f"""zip_with({quoted}, {plain}, (quoted, plain) -> concat(replace(quoted, '""', '"'), plain))"""
    return f"""if(contains({record}, '"'), {unquoted}, split({record}, ','))"""


def join_cells(cells: str) -> str:
    """Return a SQL expression that joins an array into a CSV record, quoting every cell and writing nulls as empty."""
    escaped = f"""transform({cells}, cell -> replace(cell, '"', '""'))"""
    return f"""concat('"', array_join({escaped}, '","', ''), '"')"""


def write_records(
    records: DataFrame,
    output_dir: str,
    *,
    compression: str = "none",
    kept_together: int = RECORDS_PER_BLOCK,
) -> None:
    """Write ``record`` to a new directory, partitioned by ``file_name``, in ``row_no`` order with LF line endings."""
    (
        records.repartitionByRange(*exprs("file_name", f"row_no div {kept_together}"))
        .sortWithinPartitions("file_name", "row_no")
        .select("file_name", "record")
        .write.partitionBy("file_name")
        .text(output_dir, compression=compression, lineSep="\n")
    )


def _require_distinct_names(paths: Sequence[str]) -> None:
    dir_by_name: dict[str, str] = {}
    for path in paths:
        parent_dir, _, name = path.rpartition("/")
        if partition_match := re.search("/file_name=([^/]+)$", parent_dir):
            name = partition_match[1]
        if dir_by_name.setdefault(name, parent_dir) != parent_dir:
            raise ValueError(
                f"Two files are named {name}, in {dir_by_name[name]} and in {parent_dir}."
            )


def _require_no_hidden_files(
    spark: SparkSession, paths: Sequence[str], input_files: Sequence[str]
) -> None:
    """Reject CSV files whose names start with an underscore or a dot, which Spark treats as hidden and skips."""
    max_depth = max((path.count("/") for path in input_files), default=0)
    for path in paths:
        storage = Storage(spark, path)
        hidden_globs = (
            f"{'*/' * depth}[_.]*"
            for depth in range(max(max_depth - storage.uri.count("/"), 2))
        )
        for candidate in (
            match
            for pattern in (".", *hidden_globs)
            for match in storage.matching(pattern)
        ):
            if re.search(r"/[_.][^/]*\.csv(\.gz)?$", candidate, re.IGNORECASE):
                raise ValueError(
                    f"{candidate} cannot be read, as its name starts with _ or a dot. Rename it."
                )


def _file_name(path: str) -> str:
    """Return a SQL expression for a URI's logical file name: its ``file_name=`` partition value, else its basename."""

    def url_decode(text: str) -> str:
        return f"url_decode(replace({text}, '+', '%2B'))"

    partition_value = f"regexp_extract({path}, '/file_name=([^/]+)/[^/]+$', 1)"
    basename = f"substring_index({path}, '/', -1)"
    return f"coalesce(nullif({url_decode(url_decode(partition_value))}, ''), {url_decode(basename)})"


def _track_quote_state(
    lines_per_chunk: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the quote state before (``was_open``) and after (``open``) each line, and the count of ``ended`` records."""
    for batch in batches:
        split_changed = [
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("path", "offset")
        ]
        boundaries = {
            *range(0, len(batch), lines_per_chunk),
            *np.flatnonzero(pc.or_(*split_changed)) + 1,
            len(batch),
        }
        for start, stop in pairwise(sorted(boundaries)):
            chunk = batch[start:stop]
            columns = [
                chunk["path"],
                chunk["offset"],
                pa.repeat(chunk["line_id"][0], len(chunk)),
            ]
            columns += [chunk["line_id"], chunk["line"]]
            for starts_open in (False, True):
                states = _compute_quote_states(chunk, starts_open)
                columns += [states[1:], states[:-1], np.cumsum(~states[1:])]
            yield pa.record_batch(
                columns, [field.split()[0] for field in _LINES_SCHEMA.split(",")]
            )


def _compute_quote_states(transitions: pa.RecordBatch, starts_open: bool) -> np.ndarray:
    """Return whether a quoted cell is open initially and after each state transition.

    A transition preserves the state, toggles it or resets it to a fixed value, so each state depends only on
    the last reset and the parity of the toggles since then.
    """
    if_closed, if_open = (
        np.append(starts_open, transitions[name])
        for name in ("open_if_closed", "open_if_open")
    )
    toggle_parity = np.logical_xor.accumulate(if_closed & ~if_open)
    last_reset = np.maximum.accumulate(
        np.where(if_closed == if_open, np.arange(len(toggle_parity)), 0)
    )
    return if_open[last_reset] ^ toggle_parity[last_reset] ^ toggle_parity


def _compute_chunk_start_states(lines: DataFrame) -> DataFrame:
    """Return each chunk's ``file_name``, ``chunk_no``, quote state (``starts_open``) and row offset (``rows_before``).

    State propagates across chunks as in ``_compute_quote_states``. Paths are sorted by length first so that
    part 99999 precedes part 100000.
    """
    chunks = lines.groupBy("path", "offset", "first_line").agg(
        *exprs(
            "max_by(open_if_closed, line_id) AS if_closed",
            "max_by(open_if_open, line_id) AS if_open",
            "max(ended_if_closed) AS ended_if_closed",
            "max(ended_if_open) AS ended_if_open",
        )
    )
    window = """OVER (PARTITION BY file_name ORDER BY length(path), path, offset, first_line
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    last_reset = (
        f"last(if(if_closed = if_open, if_open != flipped, NULL)) IGNORE NULLS {window}"
    )
    return (
        chunks.selectExpr("*", f"{_file_name('path')} AS file_name")
        .selectExpr(
            "*", f"count_if(if_closed AND NOT if_open) {window} % 2 = 1 AS flipped"
        )
        .selectExpr("*", f"coalesce({last_reset}, false) != flipped AS starts_open")
        .selectExpr(
            "first_line",
            "file_name",
            "starts_open",
            f"count(*) {window} AS chunk_no",
            f"coalesce(sum(if(starts_open, ended_if_open, ended_if_closed)) {window}, 0) AS rows_before",
        )
    )
