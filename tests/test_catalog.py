"""Tests for catalog DML, constraint enforcement and the SQL gateway."""

import time

import pytest
from pyspark.errors import PySparkException

from filmhouse.catalog.changes import (
    ConstraintViolation,
    Delete,
    Insert,
    Update,
    execute,
    seed,
)
from filmhouse.catalog.schema import TABLES
from filmhouse.catalog.sql import Refused, SqlGateway, UnanswerableQueryError
from filmhouse.catalog.store import Catalog
from tests.support import create_df, collect_sorted_rows


def folders(catalog):
    return {name: catalog.table(name).folders() for name in TABLES}


def test_create_is_idempotent_and_clean_first_truncates_tables(spark, tiny_dir):
    catalog = Catalog.copy_of(spark, tiny_dir, ["movies"])
    catalog.create()
    folders_before = folders(catalog)
    catalog.create()
    assert folders(catalog) == folders_before
    assert dict(catalog.row_counts().collect()) == dict.fromkeys(TABLES, 0) | {
        "movies": 2
    }
    catalog.create(clean_first=True)
    assert collect_sorted_rows(
        catalog.describe().select("table_name", "n_rows").distinct()
    ) == [(n, 0) for n in sorted(TABLES)]


@pytest.mark.parametrize(
    ("table", "rows", "kind"),
    [
        ("movies", [(3, "Good"), (4, None)], "not_null"),
        ("actors", [(12, "Old", 151)], "check"),
        ("actors", [(12, "Cy", None, "female")], "check"),
        ("movies", [(2, "Taken")], "unique"),
        ("movies", [(3, "Twice"), (3, "Twice")], "unique"),
        ("genres", [(8, "Drama")], "unique"),
        ("movie_actors", [(2, 10), (2, 99)], "foreign_key"),
    ],
)
def test_insert_violating_constraint_writes_nothing(spark, catalog, table, rows, kind):
    folders_before = folders(catalog)
    with pytest.raises(ConstraintViolation) as exc_info:
        execute(catalog, Insert(table, create_df(spark, table, rows)))
    assert exc_info.value.kind == kind
    assert folders(catalog) == folders_before


@pytest.mark.parametrize(
    ("statement", "kind"),
    [
        (Update("movies", {"title": "NULL"}, "id = 2"), "not_null"),
        (Update("movies", {"runtime": "runtime - 10"}), "check"),
        (Update("movies", {"id": "1"}, "id = 2"), "unique"),
        (Update("movies", {"id": "3"}, "id = 1"), "foreign_key"),
        (Update("movie_actors", {"actor_id": "99"}), "foreign_key"),
    ],
)
def test_update_violating_constraint_writes_nothing(catalog, statement, kind):
    folders_before = folders(catalog)
    with pytest.raises(ConstraintViolation) as exc_info:
        execute(catalog, statement)
    assert exc_info.value.kind == kind
    assert folders(catalog) == folders_before


def test_update_uses_old_values_and_skips_rows_with_null_predicate(catalog):
    change = execute(
        catalog,
        Update(
            "movies",
            {"runtime": "runtime * 2", "title": "title || runtime"},
            "runtime > 0",
        ),
    )
    assert (change.statement_type, change.affected) == ("UPDATE", 1)
    assert collect_sorted_rows(change.rows, "id", "title") == [(1, "One5")]
    assert collect_sorted_rows(catalog.read("movies"), "id", "title", "runtime") == [
        (1, "One5", 10),
        (2, "Two", None),
    ]


def test_update_rejects_unknown_column(catalog):
    with pytest.raises(ValueError, match="no column height"):
        execute(catalog, Update("actors", {"height": "1"}))


def test_delete_cascades_only_to_link_tables(catalog):
    change = execute(catalog, Delete("movies", "runtime < 10"))
    assert (change.affected, collect_sorted_rows(change.rows, "id")) == (1, [(1,)])
    expected = {
        "movies": 1,
        "actors": 2,
        "genres": 1,
        "movie_actors": 0,
        "movie_genres": 0,
    }
    assert dict(catalog.row_counts().collect()) == expected


def test_seed_loads_parents_first_and_isolates_table_failures(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    seed_data = {
        "movie_actors": [(1, 5)],
        "movie_genres": [(1, 7)],
        "movies": [(1, "")],
        "genres": [(7, "War")],
    }
    outcomes = seed(
        catalog,
        {name: create_df(spark, name, rows) for name, rows in seed_data.items()},
    )
    assert outcomes["movie_actors"].kind == "foreign_key"
    assert outcomes["movie_genres"].affected == 1


@pytest.fixture(scope="module")
def gateway(spark, tiny_dir):
    spark.range(1).createOrReplaceTempView("private_view")
    spark.range(1).createOrReplaceGlobalTempView("shared_view")
    spark.range(1).write.mode("ignore").saveAsTable("salaries")
    return SqlGateway(Catalog.copy_of(spark, tiny_dir))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (None, [(1,)]),
        ("  ", [(1,)]),
        ("select name from genres where name <> ';drop' ; -- done", [("Drama",)]),
        (
            "WITH c AS (SELECT actor_id FROM movie_actors) SELECT name FROM actors a JOIN c ON a.id = actor_id;",
            [("Ada",)],
        ),
        (
            "SELECT id FROM movies m WHERE NOT EXISTS (SELECT 1 FROM movie_actors WHERE movie_id = m.id)",
            [(2,)],
        ),
        ("SELECT title FROM movies WHERE title ILIKE '%t%O%'", [("Two",)]),
        (
            'SELECT count(*) AS "Total" FROM movies WHERE "release_date" >= CURRENT_DATE - INTERVAL \'7 days\'',
            [(0,)],
        ),
        ("SELECT '${env:HOME}', '{x}'", [("${env:HOME}", "{x}")]),
    ],
)
def test_valid_query_returns_expected_rows(gateway, text, expected):
    assert collect_sorted_rows(gateway.query(text)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "SQL_IMPOSIBLE",
        "SELECT height FROM actors",
        "SELECT * FROM awards",
        "SELECT * FROM private_view",
        "SELECT * FROM global_temp.shared_view",
        "SELECT (SELECT max(id) FROM salaries)",
        "WITH s AS (SELECT * FROM IDENTIFIER('salaries')) SELECT * FROM s",
        "SELECT * FROM text.`/etc/hostname`",
    ],
)
def test_rejects_queries_for_data_outside_catalog(gateway, text):
    with pytest.raises(UnanswerableQueryError):
        gateway.query(text)


@pytest.mark.parametrize(
    "text",
    [
        "DROP VIEW genres",
        "SELECT 1; DROP VIEW genres;",
        "WITH c AS (SELECT 1) INSERT INTO salaries SELECT * FROM c",
        "SET spark.sql.ansi.enabled = false",
        "BEGIN DROP VIEW genres; END",
        "SELECT 1 WHERE EXISTS (SELECT reflect('java.lang.System', 'getenv', 'HOME'))",
        "SELECT TRANSFORM(id) USING 'cat' FROM genres",
        "SELECT 1) UNION (SELECT 2",
        ";",
    ],
)
def test_rejects_unsafe_or_malformed_sql(gateway, text):
    with pytest.raises(Refused):
        gateway.query(text)
    assert gateway.query("TABLE genres").columns == ["id", "name"]


def test_rejection_includes_parser_error(gateway):
    with pytest.raises(Refused, match='Unsupported data type "TEXT"'):
        gateway.query("SELECT id::text FROM genres")


def test_export_renames_duplicate_columns(gateway, tmp_path):
    result_df = gateway.export(
        "SELECT a.name, g.name FROM actors a, genres g WHERE a.id = 10",
        f"{tmp_path}/out",
    )
    assert result_df.first().asDict() == {"name": "Ada", "name_2": "Drama"}


def test_export_propagates_query_errors(gateway, tmp_path):
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        gateway.export(
            "SELECT 1 / (id - 1) AS x FROM movies", f"{tmp_path}/out", seconds=60
        )


def test_export_cancels_query_on_timeout(gateway, tmp_path):
    start_time = time.monotonic()
    with pytest.raises(TimeoutError):
        gateway.export(
            "SELECT max(xxhash64(id)) AS m FROM range(300000000000)",
            f"{tmp_path}/out",
            seconds=0.5,
        )
    assert gateway.query("").count() == 1
    assert time.monotonic() - start_time < 30
