"""Tests for ingestion from files on disk and staged rows. Malformed inputs are synthetic."""

import datetime
import gzip
import json
from decimal import Decimal

import pytest

from filmhouse.catalog.changes import ConstraintViolation
from filmhouse.catalog.store import Catalog
from filmhouse.ingest.actors import load_person_records, extract_person_records
from filmhouse.ingest.load import quarantine
from filmhouse.ingest.movie_files import MovieFiles
from filmhouse.ingest.movies import (
    validate_staged_movies,
    insert_movies_strictly,
    load_staged_movies,
    update_from_staged,
)
from filmhouse.ingest.refresh import refresh
from filmhouse.sources.datasets import read_tables
from tests.support import create_df, collect_sorted_rows

TODAY = datetime.date(2025, 8, 15)

MOVIE_FILES = {
    "a.csv.gz": 'id, title ,runtime\n3,Short\n4,Long,90,x,y\n,No id,bad\n5,"a\r\nb ""q"""\n03,Again,1\n1,Stored,1\n',
    "b.csv": "vote_average,tagline,id\n7.25,x,6\n10.05,x,1\n",
    "c.csv": "ID,title\n7,Wrong case\n",
    "d.csv": "id,title,title\n7,Twice,Twice\n",
    "e.csv": "id\n6\n4\n",
    "f.csv": "id,success\n",
    "g.csv": "",
}


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


@pytest.fixture(scope="module")
def movie_files(spark, tmp_path_factory):
    return MovieFiles(
        spark, write_files(tmp_path_factory.mktemp("delivery"), MOVIE_FILES)
    )


def test_each_movie_file_loads_atomically(catalog, movie_files):
    assert collect_sorted_rows(movie_files.load(catalog)) == [
        ("a.csv.gz", "loaded", ["id", "title", "runtime"], ["runtime"], 6, 1, 0, 3),
        ("b.csv", "bad_rows", ["vote_average", "id"], ["vote_average"], 2, 0, 1, 0),
        ("c.csv", "bad_header", ["title"], [], 1, None, None, 0),
        ("d.csv", "bad_header", ["id", "title", "title"], [], 1, None, None, 0),
        ("e.csv", "loaded", ["id"], [], 2, 0, 0, 1),
        ("f.csv", "loaded", ["id", "success"], ["success"], 0, 0, 0, 0),
        ("g.csv", "bad_header", [], [], 0, None, None, 0),
    ]
    assert collect_sorted_rows(
        catalog.read("movies", "source_file"),
        "id",
        "title",
        "runtime",
        "success",
        "source_file",
    ) == [
        (1, "One", 5, None, None),
        (2, "Two", None, None, None),
        (3, "Short", None, False, "a.csv.gz"),
        (4, "Long", 90, False, "a.csv.gz"),
        (5, 'a\nb "q"', None, False, "a.csv.gz"),
        (6, "", None, False, "e.csv"),
    ]
    folders_before_reload = catalog.table("movies").folders()
    assert collect_sorted_rows(movie_files.load(catalog), "sum(inserted)") == [(0,)]
    assert catalog.table("movies").folders() == folders_before_reload


def test_loads_valid_rows_and_quarantines_invalid_rows_once(catalog, movie_files):
    outcomes_df = movie_files.load_good_rows(catalog).outcomes()
    assert dict(outcomes_df.groupBy("outcome").count().collect()) == {
        "inserted": 4,
        "repeated": 3,
        "already_stored": 1,
        "blank_id": 1,
        "out_of_range": 1,
        "bad_header": 2,
    }
    assert collect_sorted_rows(
        catalog.read("movies").filter("id = 6"), "vote_average"
    ) == [(Decimal("7.3"),)]
    assert movie_files.load_good_rows(catalog).inserted.isEmpty()
    quarantined_df = quarantine(catalog, "movies").read()
    assert collect_sorted_rows(
        quarantined_df,
        "source_file",
        "problem",
        "bad_columns",
        "get_json_object(cells, '$.vote_average')",
    ) == [
        ("b.csv", "out_of_range", ["vote_average"], "10.05"),
        ("c.csv", "bad_header", [], ""),
        ("d.csv", "bad_header", [], ""),
    ]


def test_staging_distinguishes_missing_from_blank(movie_files, tmp_path):
    first_rows_df = movie_files.stage(f"{tmp_path}/staging").filter("row_no = 1")
    assert collect_sorted_rows(
        first_rows_df, "file_name", "id", "title", "runtime", "vote_average"
    ) == [
        ("a.csv.gz", "3", "Short", None, None),
        ("b.csv", "6", None, None, "7.25"),
        ("e.csv", "6", None, None, None),
    ]


def test_sanitize_is_idempotent(spark, movie_files, tmp_path):
    first_pass_df = movie_files.sanitize(f"{tmp_path}/once")
    assert collect_sorted_rows(
        first_pass_df.filter("file_name = 'a.csv.gz' AND row_no < 3"),
        "row_no",
        "repair",
        "clean_record",
    ) == [
        (0, "none", '"id","title","runtime"'),
        (1, "padded", '"3","Short",""'),
        (2, "truncated", '"4","Long","90"'),
    ]
    (part_file,) = tmp_path.glob("once/file_name=e.csv/part-*")
    assert part_file.read_bytes() == b'"id"\n"6"\n"4"\n'
    second_pass_df = MovieFiles(spark, f"{tmp_path}/once").sanitize(f"{tmp_path}/twice")
    assert collect_sorted_rows(second_pass_df.drop("repair")) == collect_sorted_rows(
        first_pass_df.drop("repair")
    )


def test_strict_insert_is_atomic(spark, catalog):
    def insert_movies(*ids):
        staged_df = create_df(
            spark,
            "movie_staging",
            [{"row_id": i, "id": raw_id} for i, raw_id in enumerate(ids)],
        )
        return insert_movies_strictly(catalog, validate_staged_movies(staged_df))

    for ids, expected_kind in ((["3", "x", "1"], "check"), (["3", "03"], "unique")):
        with pytest.raises(ConstraintViolation) as exc_info:
            insert_movies(*ids)
        assert exc_info.value.kind == expected_kind
    assert insert_movies("3", "4").affected == 2


def test_update_from_staged_is_idempotent(spark, catalog):
    later_ts = datetime.datetime(2025, 1, 2)
    earlier_ts = datetime.datetime(2025, 1, 1)
    rows = [
        {"row_id": 1, "sent_at": later_ts, "id": "1", "revenue": "7"},
        {"row_id": 2, "sent_at": earlier_ts, "id": "1", "revenue": "8"},
        {"row_id": 3, "sent_at": later_ts, "id": "1", "revenue": "-9"},
        {"row_id": 4, "sent_at": later_ts, "id": "2"},
    ]
    staged_df = create_df(spark, "movie_staging", rows)
    assert collect_sorted_rows(
        update_from_staged(catalog, staged_df), "id", "old_revenue", "new_revenue"
    ) == [(1, None, 7)]
    assert collect_sorted_rows(catalog.read("movies"), "id", "title", "revenue") == [
        (1, "One", 7),
        (2, "Two", None),
    ]
    assert update_from_staged(catalog, staged_df).isEmpty()


def test_person_records_with_invalid_types_are_quarantined(spark, catalog):
    payloads = {
        10: {"name": "Stored"},
        20: {"name": "Cy", "gender": 3},
        21: {"name": "Di", "gender": "1"},
        22: {"name": []},
    }
    records_df = create_df(
        spark,
        "actor_id bigint, payload string",
        [(actor_id, json.dumps(payload)) for actor_id, payload in payloads.items()],
    )
    outcomes_df = load_person_records(catalog, records_df, TODAY).outcomes()
    assert collect_sorted_rows(outcomes_df, "id", "outcome") == [
        (10, "already_stored"),
        (20, "inserted"),
        (21, "bad_gender"),
        (22, "bad_name"),
    ]
    assert collect_sorted_rows(quarantine(catalog, "actors").read(), "cells") == [
        (json.dumps(payloads[actor_id]),) for actor_id in (21, 22)
    ]


def test_interrupted_refresh_can_be_rerun(spark, odd_dir):
    movies_df, responses_df, credits_df = read_tables(
        spark, odd_dir, "movie_staging", "person_replies", "cast_staging"
    )
    baseline = Catalog.copy_of(spark, odd_dir)
    interrupted = Catalog.copy_of(spark, odd_dir)
    load_staged_movies(interrupted, movies_df)
    for catalog in (baseline, interrupted):
        refresh(
            catalog, movies_df, extract_person_records(responses_df), credits_df, TODAY
        )
    for table_name in ("movies", "actors", "movie_actors"):
        json_expr = "to_json(struct(*))"
        assert collect_sorted_rows(
            interrupted.read(table_name), json_expr
        ) == collect_sorted_rows(baseline.read(table_name), json_expr)
        assert collect_sorted_rows(
            quarantine(interrupted, table_name).read()
        ) == collect_sorted_rows(quarantine(baseline, table_name).read())
    assert all(
        load.inserted.isEmpty()
        for load in refresh(
            baseline, movies_df, extract_person_records(responses_df), credits_df, TODAY
        )
    )
