"""Edge-case test datasets. All names, text and malformed values are synthetic."""

from __future__ import annotations

import datetime
import json
import math
import random
from collections.abc import Iterator
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from filmhouse.catalog.schema import GENDERS
from filmhouse.sources.datasets import COLUMNS, dataset_path
from filmhouse.sources.table import to_ddl
from tests.support import create_arrow_table

LARGE_ID = 2**62
NOON = datetime.datetime(2025, 3, 1, 12)

TITLES = [
    "",
    " ",
    "Harbor",
    "HARBOR",
    "harbor  lights",
    "100% a_b\\c",
    "Zó: zó: ZÓ",
    "Пристань",
    "🎬 Up",
    "It",
    "Up",
]
NAMES = [
    "Ann Lee",
    "ann  lee",
    "Ann Leer",
    "Lee Ann",
    "Jo",
    "",
    "Ñu Ño",
    "Анна Ли",
    "Al_ 1%",
    "Bradley Pitman",
]
MISSPELT = ["an lee", " ANN LEE ", "nu no", "ана ли", "harbr"]
TERMS = [*MISSPELT, "lee", "n e", "ann ann", "_", "%", "x", "🎬 u", "", " ", None]
GENRE_TERMS = [
    "Drama",
    " TERROR / sci-fi",
    "ciencia  ficción",
    "ciencia ficcion",
    "drama/",
    "crimen",
    "",
    None,
]
POPULARITIES = [None, math.nan, math.inf, -math.inf, 0.0, 0.5, 0.5, 7.25]

CELLS = {
    "id": [
        "900",
        "0900",
        "+901",
        " 902\n",
        "3",
        "5",
        str(LARGE_ID + 7),
        str(2**63),
        "9.0",
        "",
        None,
    ],
    "title": [
        "New",
        " padded\t",
        "a\r\nb\rc",
        "\x00x\x1f",
        "\N{LINE SEPARATOR}y\N{NO-BREAK SPACE}",
        "",
        None,
    ],
    "popularity": [".75", "12.", "2.5e-2", "-1", "", None] * 3
    + ["1e40", "NaN", "1.5d", "7,5"],
    "vote_average": ["7.25", "10.04", "-0.04", "1e1", "", None] * 3
    + ["10.05", "-0.05", "150", "good"],
    "runtime": ["98", "0", "+7", "", None] * 3 + ["98.0", "40000", "-1"],
    "budget": ["0", "5000000000", "", None] * 3 + ["-5", "1.5e6", "12,000"],
    "revenue": ["0", "17", " 4 ", None] * 3 + ["-17"],
    "overview": ["Plain", "two\nlines", "\x85", "", None],
    "release_date": ["2020-02-29", "1500-01-01", "", None] * 4
    + ["2021-02-29", "2020-03", "2020", "2020-01-01 x"],
    "success": ["t", "YES", "on", "0", "of", "N", "", None] * 2 + ["o", "1.0"],
}
HEADERS = {
    "full.csv.gz": list(CELLS),
    "_Partial 100%.csv": [" title ", "tag,\r\nline\rend", "id\t"],
    "año/ids.csv": ["id"],
    "no id.csv": ["ID", "title"],
    "twice.csv.gz": ["id", "title", "title"],
    "header only.csv": ["id", "success"],
}
PERSONS = [
    {"name": "New Face", "birthday": "1990-08-15", "gender": 1, "popularity": 3},
    {
        "name": "",
        "birthday": "1990-08-16",
        "gender": None,
        "popularity": "high",
        "links": {"name": "other"},
    },
    {"name": "Oldest", "birthday": "1874-08-16", "gender": 0},
    {"name": "Too Old", "birthday": "1874-08-15", "gender": 2},
    {"name": "Unborn", "birthday": "2025-08-16", "gender": 3},
    {"name": "No Day", "birthday": "1990-02", "gender": 4},
    {"name": None},
    {"name": 7},
    {},
]
ID_FILES = [
    '[3, "7", null, 3, 5.9]',
    "[]",
    "[null]",
    '["5.9"]',
    "[true]",
    "[1",
    "[1] x",
    '{"ids": [1]}',
    f"[{2**64}]",
    None,
]
FEATURES = {"popularity": 1.5, "vote_average": 7, "runtime": "98", "budget": 1e6}
REQUEST_BODIES = [
    [FEATURES, dict(reversed(FEATURES.items()))],
    [FEATURES | {"popularity": -1e308, "vote_average": 1e308}],
    [FEATURES, {}, FEATURES | {"budget": None}],
    [FEATURES, FEATURES | {"Budget": 1}],
    [FEATURES | {"runtime": True}],
    [FEATURES | {"runtime": [1]}],
    [FEATURES | {"runtime": "1e999"}],
    [json.dumps(FEATURES)],
    [None],
    [],
    FEATURES,
]


def write_data_folder(folder: Path, **tables: list) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        pq.write_table(
            create_arrow_table(to_ddl(columns), tables.get(name, [])),
            dataset_path(str(folder), name),
        )
    return str(folder)


def _generate_csv_records(rng: random.Random) -> Iterator[tuple[str, str]]:
    """Yield (file name, CSV record) pairs: all headers first, then interleaved rows with varying field counts."""

    def quote_cell(cell: str) -> str:
        return (
            '"' + cell.replace('"', '""') + '"' if set(cell) & set('",\r\n') else cell
        )

    for name, header in HEADERS.items():
        yield name, ",".join(map(quote_cell, header))
    for name in rng.choices(list(HEADERS)[:-1], k=60):
        cells = [
            rng.choice(CELLS.get(column.strip(), ['a "b", c\\'])) or ""
            for column in [*HEADERS[name], "surplus"]
        ]
        yield name, ",".join(
            map(quote_cell, cells[: len(cells) - rng.choice([0, 1, 1, 2])])
        ) or " "


def write_edge_case_data(folder: Path) -> str:
    """Write the edge-case tables, using a fixed seed so the output is deterministic."""
    rng = random.Random(7)
    pick = rng.choice
    movie_ids = [-3, LARGE_ID, *range(1, 90)]
    actor_ids = [-8, LARGE_ID, *range(1, 50)]
    genres = [
        (1, "Drama"),
        (2, "Comedy"),
        (3, "Horror"),
        (4, "Thriller"),
        (5, "TV Movie"),
        (6, "Science Fiction"),
    ]
    dates = [
        None,
        datetime.date(1969, 12, 31),
        *(datetime.date(2025, 8, day) for day in (1, 7, 8, 15, 16, 23)),
    ]
    votes = [None, *(Decimal(tenths) / 10 for tenths in range(0, 61, 3))]
    amounts = [None, 0, 0, 10, 10, 3_000_000_000]

    credits = {(movie, 1) for movie in movie_ids[:50]}
    credits |= {(pick(movie_ids[:60]), pick(actor_ids[:25])) for _ in range(170)}
    credits |= {
        (movie, actor) for movie in (61, 62, 63) for actor in (30, 31, 32, movie - 28)
    }
    credits |= {
        (70 + step, actor)
        for step in range(4)
        for actor in (39 + step if step else 2, 40 + step)
    }
    raw_ids = [
        "1",
        "2",
        " 3 ",
        "+4",
        "005",
        "900",
        "101",
        "777",
        str(LARGE_ID),
        "1.0",
        " ",
        "",
        None,
    ]
    statuses = ["200", "200", "404", "401", "429", "503", "connect_error", "read_error"]
    payloads = [json.dumps(person) for person in PERSONS] + [
        '{"name": "Cut',
        "[]",
        "<html>",
        None,
    ]
    failures = {
        201: ["500"] * 9,
        202: ["read_error"] * 5,
        203: ["connect_error"] * 4,
        204: ["429"] * 6,
    }

    questions = [
        (topic, term)
        for topic, terms in (("actor", TERMS), ("title", TERMS), ("genre", GENRE_TERMS))
        for term in terms
    ]
    questions = [
        (n, NOON, "text", f"films with {term}", topic, term)
        for n, (topic, term) in enumerate(questions)
    ]
    request_bodies = [json.dumps(body) for body in REQUEST_BODIES] + [
        "",
        "[{",
        json.dumps([FEATURES]) + " x",
        None,
    ]
    return write_data_folder(
        folder,
        movies=[
            (
                n,
                pick(TITLES),
                pick(POPULARITIES),
                pick(votes),
                pick([None, 0, 30, 90, 95, 100, 900]),
            )
            + (
                pick(amounts),
                pick(amounts),
                pick([None, "", 'a "b"\r\nHarbor']),
                pick(dates),
                pick([None, True, False]),
            )
            for n in movie_ids
        ],
        actors=[
            (
                n,
                pick(NAMES),
                pick([None, 0, 40, 100]),
                pick([None, *GENDERS]),
                pick(POPULARITIES),
            )
            for n in actor_ids
        ],
        genres=[*genres, (9, "Western")],
        movie_actors=sorted(credits),
        movie_genres=sorted({(pick(movie_ids), pick(genres)[0]) for _ in range(150)}),
        movie_csv=[
            (3 * n, *record) for n, record in enumerate(_generate_csv_records(rng))
        ],
        movie_staging=[
            (
                n,
                NOON + datetime.timedelta(days=pick([0, 1])),
                *map(pick, CELLS.values()),
            )
            for n in range(200)
        ],
        cast_staging=[
            (n, f"{n // 3}.csv", pick(raw_ids), pick(raw_ids)) for n in range(150)
        ],
        enrich_requests=[
            (1, NOON, [None], "lost.json"),
            (2, NOON, [*range(100, 140), *failures, 100, None, LARGE_ID], "unused.txt"),
            (3, NOON, [], "ids.parquet", None, [5, None, 5, 101]),
            (4, NOON, None, "lost.parquet"),
            (5, NOON, None, "ids.txt", "[1]"),
            (6, NOON, []),
            *(
                (10 + n, NOON, None, "ids.json", text)
                for n, text in enumerate(ID_FILES)
            ),
        ],
        person_replies=[
            *((100 + n, 1, "200", body) for n, body in enumerate(payloads)),
            *(
                (n, 3 * attempt, pick(statuses), pick(payloads))
                for n in (3, *range(115, 135))
                for attempt in range(3)
            ),
            *(
                (n, i, status, payloads[0])
                for n, errors in failures.items()
                for i, status in enumerate([*errors, "200"])
            ),
        ],
        questions=questions + questions[::3],
        predict_requests=[(n, NOON, body) for n, body in enumerate(request_bodies)] * 2,
    )
