"""Exact round-trip tests for readers and writers. Malformed files are synthetic."""

import csv
import gzip
import io
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filmhouse.enrichment.id_requests import parse_id_lists, explode_id_lists
from filmhouse.sources import database
from filmhouse.sources.csv_files import CsvFiles, join_cells, write_records
from filmhouse.sources.database import Database, generate_unique_table_name
from filmhouse.sources.id_files import IdInputError, deduplicate_ids, read_ids
from filmhouse.sources.json_lines import write_json_lines
from filmhouse.sources.table import Table, WriteConflict
from filmhouse.workspace import (
    materialize,
    run_and_materialize,
    get_shared_folder,
    run_concurrently,
)
from tests.support import (
    create_df,
    max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
    override_settings,
)


def test_csv_records_match_stdlib_reader_across_splits_and_chunks(spark, tmp_path):
    rng = random.Random(3)
    file_contents = {
        name: "h1,h2\n"
        + "".join(
            rng.choices(['"', '""', ",", ",", "\n", "\r", "a", "é ", "\\", "#"], k=1500)
        )
        + "z"
        for name in ("a b+%.csv", "plain.csv", "zipped.csv.gz")
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    expected = [
        (name, row_no, cells or [""])
        for name, text in file_contents.items()
        for row_no, cells in enumerate(csv.reader(io.StringIO(text, newline="")))
    ]
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert (
            collect_sorted_rows(
                CsvFiles(spark, str(tmp_path), lines_per_chunk=7).records()
            )
            == expected
        )


def test_csv_handles_line_endings_bom_and_empty_file(spark, tmp_path):
    (tmp_path / "dos.csv").write_bytes(
        '\N{ZERO WIDTH NO-BREAK SPACE}id,t\r\n1,"a\r\nb"\r\n2,\x00\r3,c'.encode()
    )
    (tmp_path / "empty.csv").touch()
    files = CsvFiles(spark, str(tmp_path))
    assert collect_sorted_rows(files.names()) == [("dos.csv",), ("empty.csv",)]
    assert [row[2] for row in collect_sorted_rows(files.records())] == [
        ["id", "t"],
        ["1", "a\r\nb"],
        ["2", "\x00"],
        ["3", "c"],
    ]


def test_duplicate_csv_file_names_are_rejected(spark, tmp_path):
    for folder in ("monday", "tuesday"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "movies.csv").write_text("id\n1\n")
    with pytest.raises(ValueError, match="Two files are named movies.csv"):
        CsvFiles(spark, str(tmp_path))


@pytest.mark.parametrize("pattern", ["", "/*", "/late/*.csv"])
def test_hidden_csv_file_raises_instead_of_being_skipped(spark, tmp_path, pattern):
    (tmp_path / "late").mkdir()
    for name in ("a.csv", "_SUCCESS", "late/c.csv", "late/_b.csv"):
        (tmp_path / name).write_text("id\n1\n")
    with pytest.raises(ValueError, match="_b.csv cannot be read"):
        CsvFiles(spark, f"{tmp_path}{pattern}")


def test_csv_lines_are_numbered_without_a_shuffle(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    assert "Exchange" not in get_physical_plan(CsvFiles(spark, str(tmp_path))._lines())


def test_multipart_csv_round_trips(spark, tmp_path):
    records = [
        (name, row_no, [str(row_no), 'a,"b"\nc', ""])
        for name in ("in/a:b 100%.csv", "c.csv")
        for row_no in range(25)
    ]
    df = create_df(
        spark, "file_name string, row_no bigint, cells array<string>", records
    )
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_records(
            df.selectExpr("*", f"{join_cells('cells')} AS record"),
            f"{tmp_path}/out",
            kept_together=10,
        )
    assert len(list(tmp_path.glob("out/*/part-*"))) == 6
    assert collect_sorted_rows(CsvFiles(spark, f"{tmp_path}/out").records()) == sorted(
        records
    )


def test_table_writes_preserve_existing_snapshots_and_source_file(spark, tmp_path):
    pq.write_table(pa.table({"id": [1]}), tmp_path / "origin.parquet")
    table = Table(
        spark,
        f"{tmp_path}/t",
        {"id": "bigint", "note": "string"},
        origin=f"{tmp_path}/origin.parquet",
    )
    snapshot_df = table.read()
    table.insert_new(
        create_df(spark, "note string, id int", [("old", 1), ("b", 2), ("a", 2)]),
        ["id"],
        "note",
    )
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "a")]
    appended_folder = table.folders()[-1]
    table.compact()
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "a")]
    assert len(table.folders()) == 1 and table.unused_folders() == [appended_folder]
    table.drop()
    assert not table.exists() and table.read().collect() == []
    assert collect_sorted_rows(snapshot_df) == [(1, None)]


def test_compaction_can_sort(spark, tmp_path):
    table = Table(spark, str(tmp_path), {"id": "bigint"})
    for ids_df in (spark.range(9, 0, -2), spark.range(0, 10, 2)):
        table.append(ids_df)
    table.compact("id")
    assert len(table.read().inputFiles()) == 1
    assert [row.id for row in table.read().collect()] == list(range(10))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), {"id": "bigint"})
    table.append(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_rows(
        Table(spark, str(tmp_path), {"id": "bigint"}).read()
    ) == [(0,), (1,)]


def test_replace_does_not_lose_concurrent_append(spark, tmp_path):
    writer, concurrent_writer = (
        Table(spark, str(tmp_path), {"id": "bigint"}) for _ in range(2)
    )
    writer.append(spark.range(1))
    updated_df = writer.read().selectExpr("id + 10 AS id")
    concurrent_writer.append(spark.range(1, 2))
    with pytest.raises(WriteConflict):
        writer.replace(updated_df)
    assert collect_sorted_rows(
        writer.replace(writer.read().selectExpr("id + 10 AS id"))
    ) == [(10,), (11,)]


def test_run_and_materialize_deletes_intermediate_files(spark):
    intermediate_files = []

    def run_pipeline():
        (intermediate_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert collect_sorted_rows(run_and_materialize(spark, run_pipeline)) == [(1,), (2,)]
    assert intermediate_files and not any(
        Path(file.removeprefix("file:")).exists() for file in intermediate_files
    )


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_large_json_id_file_is_read_in_parallel(spark, tmp_path):
    ids = random.Random(4).sample(range(10**11, 10**12), 1100)
    path = tmp_path / "ids.json"
    path.write_text(json.dumps([actor_id for actor_id in ids for _ in range(10_000)]))
    assert path.stat().st_size > 128 << 20

    ids_df = read_ids(spark, path=str(path))
    assert len(ids_df.inputFiles()) > 1
    assert collect_sorted_rows(deduplicate_ids(ids_df), "item_no", "actor_id") == list(
        enumerate(ids)
    )
    text_df = spark.read.text(str(path), wholetext=True)
    request_df = text_df.selectExpr(
        "1L AS request_id", "'ids.json' AS file_key", "value AS file_text"
    )
    id_lists_df = materialize(
        parse_id_lists(
            request_df.unionByName(
                create_df(spark, "enrich_requests", []), allowMissingColumns=True
            )
        )
    )
    assert collect_sorted_rows(
        explode_id_lists(id_lists_df), "item_no", "actor_id"
    ) == list(enumerate(ids))


@pytest.mark.parametrize(
    "text", ["[1],", "[1],[2]", "[1,]", "[,1]", "1,2", "[[1]]", '["1,2"]', "[01]"]
)
def test_malformed_json_id_arrays_are_rejected(spark, tmp_path, text):
    (tmp_path / "ids.json").write_text(text)
    with pytest.raises(IdInputError, match="not a JSON array"):
        read_ids(spark, path=f"{tmp_path}/ids.json")


def test_deduplicate_ids_preserves_first_seen_order(spark, tmp_path):
    (tmp_path / "ids.json").write_text('[3, "7", null,\n 3, 5.9]')
    pq.write_table(
        pa.table({"any name": [3, 7, None, 3, 5], "other": [0] * 5}),
        tmp_path / "ids.parquet",
    )
    expected = [(0, 3), (1, 7), (2, 5)]
    for ids_df in (
        read_ids(spark, [3, 7, None, 3, 5], "ignored.txt"),
        read_ids(spark, [], f"{tmp_path}/ids.json"),
        read_ids(spark, None, f"{tmp_path}/ids.parquet"),
    ):
        assert (
            collect_sorted_rows(deduplicate_ids(ids_df), "item_no", "actor_id")
            == expected
        )


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("a.json", '{"ids": [1]}'),
        ("a.json", "[null]"),
        ("a.txt", "[1]"),
        ("lost.parquet", None),
    ],
)
def test_invalid_or_missing_id_files_are_rejected(spark, tmp_path, name, content):
    if content:
        (tmp_path / name).write_text(content)
    with pytest.raises(IdInputError):
        read_ids(spark, None, str(tmp_path / name))


def test_json_lines_serializes_scalar_and_nested_types(spark, tmp_path):
    df = spark.sql(
        """SELECT 9007199254740993L AS big, string(NULL) AS nothing, '' AS empty,
                  TIMESTAMP_NTZ '2024-01-02 03:04:05.000006' AS moment, TIMESTAMP '2024-01-02 03:04:05' AS instant,
                  array(named_struct('vote', 7.1BD, 'day', date(NULL), 'days', array(DATE '2024-02-29')), NULL) AS list,
                  map('k', 1.5BD) AS `odd name`"""
    )
    round_trip_df = write_json_lines(df, f"{tmp_path}/out")
    (line,) = [
        line
        for part_file in Path(tmp_path).glob("out/part-*")
        for line in part_file.read_text().splitlines()
    ]
    expected = {
        "big": 9007199254740993,
        "nothing": None,
        "empty": "",
        "moment": "2024-01-02T03:04:05.000006",
        "instant": "2024-01-02T03:04:05+00:00",
        "list": [{"vote": 7.1, "day": None, "days": ["2024-02-29"]}, None],
        "odd name": {"k": 1.5},
    }
    assert json.loads(line) == expected
    assert round_trip_df.first().asDict(recursive=True) == expected


def test_database_read_is_evenly_partitioned_with_sparse_ids(spark, monkeypatch):
    monkeypatch.setattr(database, "MIN_ROWS_PER_CONNECTION", 5)
    rows = [
        (key, text)
        for key, text in zip(
            [None, -(2**63), 2**62, *range(37)], [None, "", " Ж🎬 ", "x"] * 10
        )
    ]
    db = Database.of_session(spark)
    table = generate_unique_table_name("sparse")
    db.write_table(create_df(spark, "id bigint, name string", rows), table, key="id")
    result_df = db.read_table(table, split_by="id")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        create_df(spark, "id bigint, name string", rows)
    )
    assert max_partition_fraction(result_df) <= 6 / 40
    assert collect_sorted_rows(
        db.read_query(f'SELECT "id" FROM {table} WHERE "id" > 35')
    ) == [(36,), (2**62,)]


def test_removes_duplicates_written_by_task_retry(spark):
    df = create_df(spark, "id bigint, name string", [(1, "a"), (2, None), (3, "c")])
    db = Database.of_session(spark)
    table = generate_unique_table_name("twice")
    db.write_table(df, table, key="id")
    assert db.execute(f'INSERT INTO {table} SELECT * FROM {table} WHERE "id" < 3') == 2
    db.remove_copies(table, "id", df)
    assert collect_sorted_rows(db.read_table(table)) == collect_sorted_rows(df)
