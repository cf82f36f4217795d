"""Test each report against hand-computed results on a synthetic catalog with ties, nulls and duplicate names."""

import math
from datetime import date
from decimal import Decimal

import pytest

from filmhouse.analytics.actors import find_versatile_actors
from filmhouse.catalog.films import FilmTables
from filmhouse.plans import analytics
from tests.odd_data import write_data_folder
from tests.support import collect_sorted_rows

MOVIES = [
    (1, "Up: Again", 2.0, Decimal(8), 130, 10, 30, "abc", date(2020, 1, 5), True),
    (2, "Twin", 2.0, Decimal(8), 59, 0, 10, None, date(2020, 1, 12), False),
    (3, "Twin", math.nan, Decimal(2), None, None, None, "", date(2020, 1, 13), None),
    (4, "Undated", 5.0, Decimal(6), 60, 4, 2, None, None, True),
    (5, "Later", None, None, 90, 5, 20, None, date(2021, 6, 1), False),
    (6, "Alone", 1.0, Decimal(6), 0, 1, 1, None, date(1999, 1, 1), None),
]
ACTORS = [
    (1, "Ann Lee", 30, "Female", 1.0),
    (2, "Ann Lee", None, "Female", 1.0),
    (3, "Bo", 50, "Male", math.inf),
    (4, "Cy", 20, None, 0.5),
    (5, "Di", None, "Not set", None),
    (6, "Idle"),
]
CASTS = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1], 4: [3, 4], 5: [4, 5]}
GENRES = {"Drama": [1, 2, 3, 5], "Comedy": [1, 6], "War": []}

# Maps each report to the SQL expressions to compare and their expected rows.
EXPECTED = {
    analytics.movies_with_genres: (
        ["movie_id", "genre"],
        [
            (1, "Comedy"),
            (1, "Drama"),
            (2, "Drama"),
            (3, "Drama"),
            (5, "Drama"),
            (6, "Comedy"),
        ],
    ),
    analytics.movie_returns: (
        [
            "id",
            "profit",
            "return_on_budget",
            "decade",
            "release_weekday",
            "full_hours",
            "main_title",
        ],
        [
            (1, 20, 2.0, 2020, 0, 2, "Up"),
            (2, 10, None, 2020, 0, 0, "Twin"),
            (3, None, None, 2020, 1, None, "Twin"),
            (4, -2, -0.5, None, None, 1, "Undated"),
            (5, 15, 3.0, 2020, 2, 1, "Later"),
            (6, 0, 0.0, 1990, 5, 0, "Alone"),
        ],
    ),
    analytics.above_year_average: (
        ["id", "year_mean", "overall_mean"],
        [(1, 6, 6), (2, 6, 6)],
    ),
    analytics.cast_size_by_movie: (
        ["id", "cast_size", "n_female", "mean_age", "star_id"],
        [
            (1, 3, 2, 40, 1),
            (2, 3, 2, 40, 1),
            (3, 1, 1, 30, 1),
            (4, 2, 0, 35, 4),
            (5, 2, 0, 20, 4),
        ]
        + [(6, 0, 0, None, None)],
    ),
    analytics.release_competition: (
        ["movie_id", "genre_id", "n_rivals", "rival_budget"],
        [
            (1, 0, 1, 0),
            (1, 1, 0, 0),
            (2, 0, 2, 10),
            (3, 0, 1, 0),
            (5, 0, 0, 0),
            (6, 1, 0, 0),
        ],
    ),
    analytics.unlinked_entities: (
        ["gap", "id"],
        [
            ("actor_without_movie", 6),
            ("cast_but_no_genre", 4),
            ("genre_without_movie", 2),
            ("movie_without_cast", 6),
        ],
    ),
    analytics.catalog_kpis: (
        ["place", "metric", "amount"],
        [
            (1, "total_runtime", 339),
            (2, "total_revenue", 63),
            (3, "total_budget", 20),
            (4, "n_credits", 11),
            (5, "n_actors", 6),
            (6, "n_movies", 6),
            (7, "n_successful", 2),
        ],
    ),
    analytics.actor_filmographies: (
        ["actor_id", "film_no", "movie_id"],
        [
            (1, 1, 1),
            (1, 2, 2),
            (1, 3, 3),
            (2, 1, 1),
            (2, 2, 2),
            (3, 1, 1),
            (3, 2, 2),
            (3, 3, 4),
        ]
        + [(4, 1, 5), (4, 2, 4), (5, 1, 5)],
    ),
    analytics.actor_career_progress: (
        ["actor_id", "movie_id", "running_revenue", "moving_vote"],
        [
            (1, 1, 30, 8),
            (1, 2, 40, 8),
            (1, 3, 40, 6),
            (2, 1, 30, 8),
            (2, 2, 40, 8),
            (3, 1, 30, 8),
            (3, 2, 40, 8),
        ]
        + [(4, 5, 20, None), (5, 5, 20, None)],
    ),
    analytics.actor_genre_profile: (
        ["actor_id", "genre", "n_movies", "total_revenue", "mean_vote", "career_share"],
        [
            (1, "Comedy", 1, 30, 8, 1 / 3),
            (1, "Drama", 3, 40, 6, 1),
            (2, "Comedy", 1, 30, 8, 1 / 2),
            (2, "Drama", 2, 40, 8, 1),
            (3, "Comedy", 1, 30, 8, 1 / 3),
            (3, "Drama", 2, 40, 8, 2 / 3),
            (4, "Drama", 1, 20, None, 1 / 2),
            (5, "Drama", 1, 20, None, 1),
        ],
    ),
    analytics.genre_statistics: (
        ["*"],
        [
            ("Comedy", 2, 11, 31, 7, 1.5, 0, 130, 1),
            ("Drama", 4, 15, 60, 6, 2, 59, 130, 1 / 3),
        ],
    ),
    analytics.genre_year_subtotals: (
        ["*"],
        [
            ("genre", None, None, 1, 2),
            ("genre", "Comedy", None, 2, 31),
            ("genre", "Drama", None, 4, 60),
            ("genre_year", None, None, 1, 2),
            ("genre_year", "Comedy", 1999, 1, 1),
            ("genre_year", "Comedy", 2020, 1, 30),
            ("genre_year", "Drama", 2020, 3, 40),
            ("genre_year", "Drama", 2021, 1, 20),
            ("total", None, None, 6, 63),
            ("year", None, None, 1, 2),
            ("year", None, 1999, 1, 1),
            ("year", None, 2020, 3, 40),
            ("year", None, 2021, 1, 20),
        ],
    ),
    analytics.top_movies_per_genre: (
        ["genre", "release_year", "place", "movie_id", "vote_rank", "dense_vote_rank"],
        [("Comedy", 1999, 1, 6, 1, 1), ("Comedy", 2020, 1, 1, 1, 1)]
        + [
            ("Drama", 2020, 1, 1, 1, 1),
            ("Drama", 2020, 2, 2, 1, 1),
            ("Drama", 2020, 3, 3, 3, 2),
        ],
    ),
    analytics.genre_revenue_year_on_year: (
        [
            "genre",
            "release_year",
            "revenue",
            "previous_year",
            "next_year",
            "growth",
            "first_revenue",
        ],
        [
            ("Comedy", 1999, 1, None, 2020, None, 1),
            ("Comedy", 2020, 30, 1999, None, None, 1),
            ("Drama", 2020, 40, None, 2021, None, 40),
            ("Drama", 2021, 20, 2020, None, -0.5, 40),
        ],
    ),
    analytics.approx_distinct_actors: (
        ["*"],
        [("Comedy", 2020, 3, 3), ("Drama", 2020, 9, 5)],
    ),
    analytics.costar_pairs: (
        ["actor_a", "actor_b", "n_movies", "day(first_release)", "day(last_release)"],
        [(1, 2, 2, 5, 12), (1, 3, 2, 5, 12), (2, 3, 2, 5, 12)],
    ),
    analytics.movies_sharing_cast: (["*"], [(1, 2, 3, 1)]),
    analytics.costar_distance: (
        ["*"],
        [(1, 0, None), (2, 1, 1), (3, 1, 1), (4, 2, 3), (5, 3, 4), (6, None, None)],
    ),
    analytics.costar_groups: (
        ["*"],
        [*((actor_id, 1, 5, 5) for actor_id in range(1, 6)), (6, 6, 1, 0)],
    ),
}


def write_catalogue(folder, duplicate_credits=()):
    return write_data_folder(
        folder,
        movies=MOVIES,
        actors=ACTORS,
        genres=list(enumerate(GENRES)),
        movie_actors=[
            *((movie, actor) for movie, cast in CASTS.items() for actor in cast),
            *duplicate_credits,
        ],
        movie_genres=[
            (movie, genre_id)
            for genre_id, movies in enumerate(GENRES.values())
            for movie in movies
        ],
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_catalogue(tmp_path_factory.mktemp("reported"))


@pytest.mark.parametrize("report", EXPECTED)
def test_report_returns_expected_rows(spark, data_dir, report):
    columns, expected = EXPECTED[report]
    assert collect_sorted_rows(report(spark, data_dir), *columns) == expected


def test_versatile_actors_with_same_name_are_not_merged(spark, data_dir):
    assert collect_sorted_rows(
        find_versatile_actors(FilmTables.in_folder(spark, data_dir), min_genres=2)
    ) == [
        (1, "Ann Lee", 2, "Comedy,Drama", 3, 1, 1),
        (2, "Ann Lee", 2, "Comedy,Drama", 2, 1, 1),
        (3, "Bo", 2, "Comedy,Drama", 3, 2, 1),
    ]


def test_genre_actor_set_and_multiset_operations(spark, data_dir):
    counts_by_op = {
        "except": [0, 0, 0, 1, 1],
        "except_all": [2, 1, 1, 1, 1],
        "intersect": [1, 1, 1, 0, 0],
        "intersect_all": [1, 1, 1, 0, 0],
        "union": [1, 1, 1, 1, 1],
        "union_all": [4, 3, 3, 1, 1],
    }
    expected = [
        (op, actor_id, n)
        for op, counts in counts_by_op.items()
        for actor_id, n in enumerate(counts, 1)
        if n
    ]
    assert (
        collect_sorted_rows(
            analytics.genre_actor_sets(spark, data_dir, "Drama", "Comedy")
        )
        == expected
    )


def test_career_progress_deduplicates_credits(spark, tmp_path):
    columns, expected = EXPECTED[analytics.actor_career_progress]
    assert (
        collect_sorted_rows(
            analytics.actor_career_progress(spark, write_catalogue(tmp_path, [(1, 1)])),
            *columns
        )
        == expected
    )
