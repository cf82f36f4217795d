"""End-to-end CLI tests for the catalog lifecycle."""

import json

from filmhouse.cli import main
from filmhouse.sources.datasets import dataset_path


def test_create_load_and_query_catalog(spark, odd_dir, tmp_path, capsys):
    root = f"{tmp_path}/catalog"
    records_dir = f"{tmp_path}/records"
    (tmp_path / "movies.csv").write_text("id,title,runtime\n1,One,90\n2,Two,0\n")
    (tmp_path / "credits.csv").write_text("movie_id,actor_id\n1,100\n2,100\n")
    query = """SELECT title, runtime, name
        FROM movies m JOIN movie_actors ON m.id = movie_id JOIN actors a ON a.id = actor_id"""
    for command in (
        ["create", root],
        ["seed", root, odd_dir, "--tables", "genres"],
        ["load-movies", root, f"{tmp_path}/movies.csv"],
        [
            "enrich",
            records_dir,
            "--ids",
            "100",
            "999",
            "--replies",
            dataset_path(odd_dir, "person_replies"),
        ],
        ["--today", "2025-08-15", "curate", root, records_dir],
        ["load-credits", root, f"{tmp_path}/credits.csv"],
        [
            "update",
            root,
            "movies",
            "--set",
            "runtime",
            "NULL",
            "--where",
            "runtime = 0",
        ],
        ["delete", root, "movies", "--where", "id = 1"],
        ["sql", root, query, f"{tmp_path}/result"],
        ["chart", root, "SELECT * FROM movies", "how many movies", f"{tmp_path}/chart"],
    ):
        assert main(command) == 0
    lines = [
        line
        for path in tmp_path.glob("result/part-*")
        for line in path.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {"title": "Two", "runtime": None, "name": "New Face"}
    ]

    assert main(["sql", root, "DELETE FROM movies", f"{tmp_path}/refused"]) == 1
    assert "Refused" in capsys.readouterr().err


def test_load_report_includes_every_input_file(spark, tmp_path):
    for n in range(60):
        (tmp_path / f"{n}.csv").write_text(f"id,title\n{n},Film\n")
    assert main(["load-movies", f"{tmp_path}/catalog", f"{tmp_path}/*.csv"]) == 0
    part_files = tmp_path.glob("catalog/reports/load-movies-*/part-*")
    reported_files = [
        json.loads(line)["file_name"]
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert sorted(reported_files) == sorted(f"{n}.csv" for n in range(60))
