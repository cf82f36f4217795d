"""Tests for chart selection thresholds and the error bounds of approximate aggregations."""

import datetime
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from filmhouse.catalog.schema import TABLES
from filmhouse.catalog.store import Catalog
from filmhouse.charts.auto import build_auto_charts
from filmhouse.charts.distributions import (
    QUARTILES,
    compute_box_plot_stats,
    compute_histograms,
)
from filmhouse.charts.from_sql import SqlCharts
from filmhouse.charts.relationships import fit_regression_lines, sample_points
from filmhouse.charts.trends import compute_time_trend
from filmhouse.plans import analytics, charts
from filmhouse.plans.analytics_sql import EXACT_ACTORS_BY_DECADE
from filmhouse.plans.charts_sql import SORTED_METRICS_BY_GENRE
from filmhouse.plans.common_sql import FINITE_POPULARITY
from tests.support import (
    get_data_folder,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("span", "grain", "first"), [(90, "day", 15), (91, "month", 1)]
)
def test_trend_uses_monthly_grain_beyond_90_days(spark, span, grain, first):
    start = datetime.date(2024, 1, 15)
    end = start + datetime.timedelta(span)
    df = create_df(
        spark, "at date, x double", [(start, 1), (start, None), (end, None), (None, 9)]
    )
    assert collect_sorted_rows(compute_time_trend(df, "at", ["x"]))[0] == (
        "all",
        start.replace(day=first),
        grain,
        2,
        1.0,
    )


def test_histogram_requires_15_distinct_values(spark):
    df = spark.range(100).selectExpr(
        "id % 14 AS few", "id % 15 AS enough", f"id * {2**56} AS huge", "1 AS constant"
    )
    totals = compute_histograms(df, df.columns).groupBy("metric").sum("n_rows")
    assert collect_sorted_rows(totals) == [("enough", 100), ("huge", 100)]


def test_box_plot_stats_for_continuous_values(spark):
    values = np.random.default_rng(1).standard_cauchy(501).round(1)
    df = create_df(
        spark, "kind int, x double", [(1, x) for x in [*values, float("nan"), None]]
    )
    q1, median, q3 = np.quantile(values, list(QUARTILES.values()))
    inliers = values[
        (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
    ]
    expected = (
        1,
        501,
        q1,
        median,
        q3,
        inliers.min(),
        inliers.max(),
        501 - len(inliers),
    )
    assert tuple(compute_box_plot_stats(df, "kind", "x").first()) == pytest.approx(
        expected
    )


def test_correlation_is_null_for_constant_and_all_null_metrics(spark):
    df = spark.range(30, numPartitions=7).selectExpr(
        "0.1D AS a", "id AS b", "0.7D AS c", "double(NULL) AS d"
    )
    regressions = {
        (x, y): stats for x, y, *stats in fit_regression_lines(df, df.columns).collect()
    }
    assert regressions["a", "b"] == [30, None, None, None]
    assert regressions["b", "c"] == [30, pytest.approx(0), pytest.approx(0.7), None]
    assert regressions["b", "d"] == [0, None, None, None]


def test_scatter_sample_is_representative_and_order_independent(spark):
    data_dir = get_data_folder("sf0.01")
    points = connect_duckdb(data_dir).sql("SELECT id, budget, revenue FROM movies")
    population = points.filter("budget + revenue IS NOT NULL").fetchall()
    sample = collect_sorted_rows(charts.scatter_sample(spark, data_dir))
    assert len(set(sample)) == 1000 and set(sample) <= set(population)
    assert (
        collect_sorted_rows(
            sample_points(
                create_df(spark, "a bigint, b bigint, c bigint", population[::-1])
            )
        )
        == sample
    )
    for sample_col, population_col in zip(
        np.sort(sample, axis=0).T, np.sort(population, axis=0).T, strict=True
    ):
        cdfs = [
            np.searchsorted(col, population_col, "right") / len(col)
            for col in (sample_col, population_col)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.08


@pytest.mark.parametrize(
    ("size", "columns", "goal", "expected"),
    [
        (0, ["id AS x"], "", []),
        (1, ["7 AS total"], "", [("kpi", 1)]),
        (1, ["1 AS a", "3.5 AS b", "'2' AS `c d`"], "", [("ranking", 3)]),
        (99, ["id AS movie_id"], "distribution", []),
        (99, ["id AS movie_id"], "¿Cuántas hay?", [("kpi", 1)]),
        (99, ["id % 14 AS x"], "", [("box", 5)]),
        (99, ["string(id % 15) AS x"], "", [("histogram", 20), ("box", 5)]),
        (
            99,
            ["concat('2024-0', id % 9 + 1) AS date", "id AS x"],
            "",
            [("trend", 9), ("trend", 9)],
        ),
        (99, ["md5(string(id)) AS title", "id AS x"], "", [("ranking", 20)]),
        (1001, ["id AS x", "id * 2 AS y"], "", [("relationship", 1002)]),
        (
            1001,
            ["id AS x", "id * 2 AS y"],
            "the spread of y",
            [("histogram", 20), ("box", 5)],
        ),
        (
            1001,
            ["id AS x", "id * 2 AS y"],
            "the spread",
            [("histogram", 20), ("histogram", 20)],
        ),
        (
            99,
            ["id < 9 AS a", "chr(65 + id % 9) AS b"],
            "share per kind",
            [("composition", 18), ("heat_map", 18)],
        ),
        (
            99,
            ["id < 9 AS a", "chr(65 + id % 9) AS b"],
            "compare them",
            [("comparison", 12)],
        ),
    ],
)
def test_auto_charts(spark, size, columns, goal, expected):
    auto_charts = build_auto_charts(spark.range(size).selectExpr(*columns), goal)
    assert [(chart.kind, chart.points.count()) for chart in auto_charts] == expected


def test_lowest_average_goal_ranks_by_ascending_mean(spark):
    df = create_df(spark, "name string, x int", [("a", 2), ("a", 2), ("b", 3)])
    (chart,) = build_auto_charts(df, "lowest average")
    assert collect_sorted_rows(chart.points, "x", "label", "y") == [
        (1, "a", 2),
        (2, "b", 3),
    ]


FILM_COLUMNS = [
    "id",
    "if(id < 98, md5(string(id)), 'Twin') AS title",
    "float(id % 3) AS popularity",
    "1000 - id AS budget",
    "id div 2 AS revenue",
    "id % 20 AS runtime",
    "if(id < 10, 'Drama', 'War') AS genre",
    "2000 + id % 2 AS release_year",
]


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "reversed"])
@pytest.mark.parametrize(
    ("goal", "kind", "points"),
    [
        ("top 2 movies by revenue", "ranking", [("Twin", 49), ("Twin", 49)]),
        ("la película con menos presupuesto, top 1", "ranking", [("Twin", 901)]),
        ("distribution of runtime", "histogram", [(str(n), 5) for n in range(20)]),
        ("total revenue", "kpi", [(None, 2450)]),
        ("average length", "kpi", [(None, 9.5)]),
        ("how many movies", "kpi", [(None, 100)]),
        ("releases per year", "trend", [("2000", 50), ("2001", 50)]),
        ("maximum budget per year", "trend", [("2000", 1000), ("2001", 999)]),
        ("ingresos por género", "comparison", [("War", 2430), ("Drama", 20)]),
    ],
)
def test_goal_selects_columns_regardless_of_column_order(
    spark, goal, kind, points, step
):
    (chart,) = build_auto_charts(
        spark.range(100, numPartitions=2).selectExpr(*FILM_COLUMNS[::step]), goal
    )
    assert (
        chart.kind,
        [(point.label, point.y) for point in chart.points.orderBy("x").collect()],
    ) == (kind, points)


@pytest.mark.parametrize(
    ("text", "goal", "kind"),
    [
        ("SELECT count(*) AS n, max(id) AS newest FROM movies", "", "ranking"),
        (
            "SELECT id * 2 AS budget, id AS revenue FROM movies",
            "revenue against budget",
            "relationship",
        ),
        ("SELECT title, runtime FROM movies", "top movies by revenue", "none"),
        ("SELECT runtime FROM movies WHERE id < 0", "total runtime", "empty"),
        ("SELECT id div 0 AS x FROM movies", "total", "failed"),
        ("DELETE FROM movies", "total", "failed"),
    ],
)
def test_sql_query_returns_chart_or_failure_status(spark, tiny_dir, text, goal, kind):
    assert set(
        collect_sorted_rows(
            SqlCharts(Catalog.copy_of(spark, tiny_dir)).draw(text, goal), "kind"
        )
    ) == {(kind,)}


def test_dashboard_covers_all_chart_types(spark):
    data_dir = get_data_folder("sf0.001")
    totals = (
        charts.auto_chart_data(spark, data_dir)
        .filter("chart_no = 1")
        .groupBy("kind")
        .sum("y")
    )
    totals = dict(totals.collect())
    counts = (
        connect_duckdb(data_dir)
        .sql("SELECT count(*), count(release_date), count(runtime) FROM movies")
        .fetchall()
    )
    assert set(totals) == {
        "kpi",
        "trend",
        "ranking",
        "comparison",
        "relationship",
        "histogram",
        "composition",
    }
    assert [(totals["kpi"], totals["trend"], totals["histogram"])] == counts


def test_approx_quartiles_are_within_tolerance(spark, any_dir):
    exact = {
        (genre, metric): values
        for genre, metric, values in connect_duckdb(any_dir)
        .sql(SORTED_METRICS_BY_GENRE)
        .fetchall()
    }
    estimates = charts.approx_metric_quartiles(spark, any_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        values = exact[row.genre, row.metric]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in QUARTILES.items():
            assert bisect_left(values, row[name]) <= (quantile + 0.01) * len(values) + 1
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.01) * len(values) - 1
            )


def test_approx_actors_per_decade_are_within_tolerance(spark):
    data_dir = get_data_folder("sf0.1")
    exact = sorted(connect_duckdb(data_dir).sql(EXACT_ACTORS_BY_DECADE).fetchall())
    for estimate, expected in zip(
        collect_sorted_rows(analytics.approx_distinct_actors(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=3)


def test_approx_cardinalities_are_within_tolerance(spark, odd_dir):
    for data_dir in (get_data_folder("sf0.1"), odd_dir):
        estimates = charts.approx_column_distincts(spark, data_dir).collect()
        assert len(estimates) == sum(len(spec.columns) for spec in TABLES.values())
        connection = connect_duckdb(data_dir)
        for table, column, n_rows, n_nulls, estimate in estimates:
            expr = FINITE_POPULARITY if column == "popularity" else column
            query = f"SELECT count(*), count(*) - count({expr}), count(DISTINCT {expr}) FROM {table}"
            (expected,) = connection.sql(query).fetchall()
            assert (n_rows, n_nulls, estimate) == (
                *expected[:2],
                pytest.approx(expected[2], rel=0.05, abs=1),
            )
