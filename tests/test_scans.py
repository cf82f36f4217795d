"""Tests for predicate pushdown and column pruning in Parquet scans."""

import re

import pytest

from filmhouse.plans import analytics, charts, search
from tests.support import get_data_folder, get_physical_plan, override_settings


def get_parquet_scans(spark, plan):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        physical_plan = get_physical_plan(plan(spark, get_data_folder("sf0.001")))
    return re.findall(
        r"movies\.parquet.*PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>",
        physical_plan,
    )


@pytest.mark.parametrize(
    ("plan", "condition"),
    [
        (search.most_popular_this_year, "GreaterThanOrEqual(release_date,2025-01-01)"),
        (search.recent_releases, "GreaterThanOrEqual(release_date,2025-08-08)"),
        (search.filter_movies, "GreaterThanOrEqual(vote_average,7.0)"),
        (search.filter_movies, "LessThanOrEqual(runtime,120)"),
    ],
)
def test_filters_are_pushed_down(spark, plan, condition):
    scans = get_parquet_scans(spark, plan)
    assert scans and all(condition in filters for filters, _ in scans)


@pytest.mark.parametrize(
    "plan",
    [
        search.movies_in_genres,
        analytics.genre_statistics,
        analytics.versatile_actors,
        charts.result_summary,
    ],
)
def test_reports_prune_overview_column(spark, plan):
    scans = get_parquet_scans(spark, plan)
    assert scans and not any("overview" in columns for _, columns in scans)
