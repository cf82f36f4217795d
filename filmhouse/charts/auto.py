"""Automatically select and compute up to two charts for a query result and a goal."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegralType, StringType

from filmhouse.catalog.schema import METRICS
from filmhouse.charts.categories import compare_categories, composition
from filmhouse.charts.distributions import (
    MIN_DISTINCT_FOR_HISTOGRAM,
    compute_box_plot_stats,
    compute_histograms,
)
from filmhouse.charts.figures import ranked_figures
from filmhouse.charts.goals import PLAIN_HISTOGRAM_PATTERN, Goal
from filmhouse.charts.profile import (
    MAX_CATEGORY_VALUES,
    coerce_text_columns,
    infer_role_from_field,
    nullify_non_finite,
    is_mostly_numeric,
)
from filmhouse.charts.relationships import sample_points
from filmhouse.charts.trends import compute_time_trend
from filmhouse.functions.parsing import to_number
from filmhouse.functions.sketches import count_distinct_low_cardinality
from filmhouse.functions.sql import exprs, literal, quote_identifier
from filmhouse.operators.ranking import top_rows
from filmhouse.operators.reshape import stack_expr

# Matches the names of integer columns that hold years.
_YEAR_NAME = re.compile(r"(?:^|_)(?:year|año|decade)(?:$|\()", re.IGNORECASE)


class Chart(NamedTuple):
    """A chart's kind, title and small ``points`` DataFrame: ``series``, ``x`` (position), ``label`` and ``y``."""

    kind: str
    title: str
    points: DataFrame


@dataclass(frozen=True)
class _ProfiledResult:
    """A query result with positional column aliases grouped by role, with columns ``named`` in the goal first.

    ``numbers`` holds the numeric columns the goal mentions or, if there are none, all that it does not exclude.
    """

    rows: DataFrame
    goal: Goal
    n_rows: int
    names: dict[str, str]
    named: list[str]
    n_distinct: dict[str, int]
    dates: list[str]
    years: list[str]
    numbers: list[str]
    categories: list[str]
    labels: list[str]


def build_auto_charts(result: DataFrame, goal: str = "") -> list[Chart]:
    """Return up to two charts for ``result``, or an empty list if it has no rows or no chart applies.

    ``goal`` is free text that selects the chart kind, columns, statistic, sort direction and number of bars.
    Anything unspecified is inferred from the columns. ``result`` is scanned a few times, a few columns per scan.
    """
    profiled = _profile_result(result, Goal(goal))
    is_metric_missing = not profiled.numbers and any(
        map(profiled.goal.rules_out, result.columns)
    )
    if profiled.n_rows == 0 or is_metric_missing:
        return []
    requested_builders = [_BUILDERS[kind] for kind in profiled.goal.kinds]
    builders = [
        *requested_builders,
        _build_single_row_charts,
        _build_trend_charts,
        _build_ranking_charts,
        _build_relationship_charts,
        _build_distribution_charts,
        _build_composition_charts,
        _build_comparison_charts,
    ]
    return next((charts for builder in builders if (charts := builder(profiled))), [])


def build_placeholder_chart(
    spark: SparkSession,
    kind: str = "none",
    reason: str = "No chart suits the rows and goal.",
) -> Chart:
    """Return a placeholder chart with a single all-null point and ``reason`` as its title."""
    return _build_chart(
        kind, reason, spark.range(1, numPartitions=1), x="NULL", y="NULL"
    )


def charts_to_dataframe(charts: Sequence[Chart]) -> DataFrame:
    """Union the points of one or more charts, adding ``chart_no``, ``kind``, ``title`` and ``point_no``."""
    chart_dfs = (
        points_df.selectExpr(
            f"{chart_no} AS chart_no",
            f"{literal(kind)} AS kind",
            f"{literal(title)} AS title",
            "*",
        )
        for chart_no, (kind, title, points_df) in enumerate(charts, start=1)
    )
    point_no_expr = "row_number() OVER (PARTITION BY chart_no ORDER BY series, x, label, y) AS point_no"
    return reduce(DataFrame.union, chart_dfs).selectExpr("*", point_no_expr)


def build_point_columns(
    x: str, y: str, label: str = "NULL", series: str = "NULL"
) -> list[str]:
    """Return SQL expressions for a point's ``series``, ``x``, ``label`` and ``y`` columns."""
    return [
        f"string({series}) AS series",
        f"double({x}) AS x",
        f"string({label}) AS label",
        f"double({y}) AS y",
    ]


def _profile_result(result: DataFrame, goal: Goal) -> _ProfiledResult:
    """Infer each column's role in one pass, and coerce string columns that hold numbers or dates."""
    fields = {f"c{index}": field for index, field in enumerate(result.schema)}
    df = nullify_non_finite(result.toDF(*fields))
    roles = {
        column: infer_role_from_field(field)
        for column, field in fields.items()
        if infer_role_from_field(field)
        or isinstance(field.dataType, StringType | BooleanType)
    }
    string_cols = [
        column for column in roles if isinstance(fields[column].dataType, StringType)
    ]
    stats = df.selectExpr(
        "count(*) AS n_rows",
        *(f"{count_distinct_low_cardinality(column)} AS {column}" for column in roles),
        *(
            is_mostly_numeric(
                f"count({to_number(f'trim({column})')})",
                f"count_if(trim({column}) != '')",
            )
            + f" AS numeric_{column}"
            for column in string_cols
        ),
    ).first()
    for column, role in roles.items():
        if role is None and column in string_cols and stats[f"numeric_{column}"]:
            roles[column] = "numeric"
        elif role is None:
            roles[column] = (
                "category" if stats[column] <= MAX_CATEGORY_VALUES else "text"
            )
        elif isinstance(fields[column].dataType, IntegralType) and _YEAR_NAME.search(
            fields[column].name
        ):
            roles[column] = "year"

    def get_columns_by_role(*target_roles: str) -> list[str]:
        candidates = {
            column: fields[column].name
            for column, role in roles.items()
            if role in target_roles and stats[column]
        }
        return list(dict.fromkeys([*goal.named(candidates), *candidates]))

    original_names = {column: field.name for column, field in fields.items()}
    numeric_cols = get_columns_by_role("numeric")
    date_cols = get_columns_by_role("date")
    label_cols = get_columns_by_role("category", "text")
    named_numeric_cols, *other_named_cols = (
        goal.named({c: original_names[c] for c in cols})
        for cols in (numeric_cols, label_cols, get_columns_by_role("year"))
    )
    return _ProfiledResult(
        rows=coerce_text_columns(
            df, set(numeric_cols) & set(string_cols), set(date_cols) & set(string_cols)
        ),
        goal=goal,
        n_rows=stats.n_rows,
        names=original_names,
        named=sum(other_named_cols, named_numeric_cols),
        n_distinct={column: stats[column] for column in roles},
        dates=date_cols,
        years=get_columns_by_role("year"),
        numbers=named_numeric_cols
        or [
            column
            for column in numeric_cols
            if not goal.rules_out(original_names[column])
        ],
        categories=get_columns_by_role("category"),
        labels=label_cols,
    )


def _build_chart(kind: str, title: str, rows: DataFrame, **point_exprs: str) -> Chart:
    return Chart(kind, title, rows.selectExpr(*build_point_columns(**point_exprs)))


def _build_single_row_charts(result: _ProfiledResult) -> list[Chart]:
    if result.n_rows != 1 or not result.numbers:
        return []
    alias_by_name = {result.names[column]: column for column in result.numbers}
    ranked_df = ranked_figures(
        result.rows.selectExpr(
            *(
                f"double({c}) AS {quote_identifier(name)}"
                for name, c in alias_by_name.items()
            )
        )
    )
    kind = "kpi" if len(alias_by_name) == 1 else "ranking"
    return [
        _build_chart(
            kind,
            ", ".join(alias_by_name),
            ranked_df,
            x="place",
            y="amount",
            label="metric",
        )
    ]


def _get_measure_columns(result: _ProfiledResult) -> list[str]:
    """Return the numeric columns to aggregate: those in the goal, or the only one. Empty means count rows."""
    is_row_count = result.goal.statistic == "count" and any(
        result.names[c] in METRICS for c in result.numbers
    )
    if len(result.numbers) == 1 and not is_row_count:
        return result.numbers
    return [column for column in result.numbers if column in result.named]


def _resolve_aggregate(result: _ProfiledResult, measure: str | None) -> tuple[str, str]:
    """Return the title and SQL expression for the requested aggregate, defaulting to sum."""
    if measure is None:
        return "rows", "count(*)"
    statistic = (
        "sum" if result.goal.statistic in (None, "count") else result.goal.statistic
    )
    # Sum integers as decimals so that overflow and rounding cannot affect the ranking.
    is_integer_sum = statistic == "sum" and isinstance(
        result.rows.schema[measure].dataType, IntegralType
    )
    cast_expr = f"CAST({measure} AS {'decimal(20,0)' if is_integer_sum else 'double'})"
    return f"{statistic} of {result.names[measure]}", f"{statistic}({cast_expr})"


def _build_kpi_charts(result: _ProfiledResult) -> list[Chart]:
    measures = _get_measure_columns(result) or [None] * (
        result.goal.statistic == "count"
    )
    agg_exprs = {
        title: f"double({expr})"
        for title, expr in (_resolve_aggregate(result, measure) for measure in measures)
    }
    if not agg_exprs:
        return []
    ranked_df = ranked_figures(
        result.rows.selectExpr(
            *(
                f"{expr} AS {quote_identifier(title)}"
                for title, expr in agg_exprs.items()
            )
        )
    )
    return [
        _build_chart(
            "kpi",
            ", ".join(agg_exprs),
            ranked_df,
            x="place",
            y="amount",
            label="metric" if measures[1:] else "NULL",
        )
    ]


def _build_trend_charts(result: _ProfiledResult) -> list[Chart]:
    measures = _get_measure_columns(result)
    if result.years and (result.years[0] in result.named or not result.dates):
        return [_build_yearly_chart(result, result.years[0], measures)]
    if not result.dates:
        return []
    date_col = result.dates[0]

    def build_series(
        rows: DataFrame, metrics: list[str], y: str, series: str | None
    ) -> DataFrame:
        point_exprs = build_point_columns(
            "unix_date(period_start)", y, "period_start", literal(series)
        )
        return compute_time_trend(rows, date_col, metrics).selectExpr(*point_exprs)

    charts = [
        Chart(
            "trend",
            f"rows by {result.names[date_col]}",
            build_series(result.rows, [], "n_rows", None),
        )
    ]
    if measures:
        mean_dfs = (
            build_series(
                result.rows.dropna(subset=[m]), [m], f"mean_{m}", result.names[m]
            )
            for m in measures
        )
        title = f"mean {' and '.join(result.names[measure] for measure in measures)} by {result.names[date_col]}"
        charts.append(Chart("trend", title, reduce(DataFrame.union, mean_dfs)))
    return charts


def _build_yearly_chart(
    result: _ProfiledResult, year_col: str, measures: Sequence[str]
) -> Chart:
    agg_exprs = dict(
        _resolve_aggregate(result, measure) for measure in measures or [None]
    )
    yearly_df = result.rows.groupBy(year_col).agg(
        *exprs(
            *(
                f"double({expr}) AS {quote_identifier(alias)}"
                for alias, expr in agg_exprs.items()
            )
        )
    )
    series_df = yearly_df.selectExpr(
        year_col,
        stack_expr(
            {title: quote_identifier(title) for title in agg_exprs}, "line", "amount"
        ),
    ).dropna()
    title = f"{' and '.join(agg_exprs)} by {result.names[year_col]}"
    return _build_chart(
        "trend", title, series_df, x=year_col, y="amount", label=year_col, series="line"
    )


def _build_ranking_charts(result: _ProfiledResult) -> list[Chart]:
    is_count = result.goal.statistic == "count"
    measures = _get_measure_columns(result) or (
        [None] if is_count else result.numbers[:1]
    )
    return [
        _build_bar_chart("ranking", result, label, measure)
        for label in result.labels[:1]
        for measure in measures[:2]
    ]


def _build_comparison_charts(result: _ProfiledResult) -> list[Chart]:
    category_cols = [
        column for column in result.categories if column in result.named
    ] or result.categories
    measures = _get_measure_columns(result) or [None]
    if len(category_cols) < 2 or result.goal.statistic in ("mean", "min", "max"):
        label_cols = category_cols or [
            column for column in result.labels if column in result.named
        ]
        return [
            _build_bar_chart("comparison", result, label, measure)
            for label in label_cols
            for measure in measures
        ][:2]
    category_col, subcategory_col = category_cols[:2]
    charts = []
    point_exprs = {
        "x": "category_place",
        "y": "amount",
        "label": category_col,
        "series": subcategory_col,
    }
    for measure in measures[:2]:
        amounts_df = result.rows.selectExpr("*", f"{measure or 1} AS amount").dropna(
            subset=["amount", subcategory_col]
        )
        comparison_df = compare_categories(amounts_df, category_col, subcategory_col)
        title = f"{result.names.get(measure, 'rows')} by {result.names[category_col]} and {result.names[subcategory_col]}"
        charts.append(_build_chart("comparison", title, comparison_df, **point_exprs))
    return charts


def _build_bar_chart(
    kind: str, result: _ProfiledResult, label: str, measure: str | None
) -> Chart:
    """Rank labels by their aggregate. Duplicate labels are keyed by ID, or by row values for titles with no ID."""
    title, agg_expr = _resolve_aggregate(result, measure)
    label_name = result.names[label]
    id_names = {"title": ("movie_id", "id"), "name": ("id", "actor_id")}.get(
        label_name, [f"{label_name.removesuffix('_name')}_id"]
    )
    id_cols = [
        column
        for id_name in id_names
        for column, original_name in result.names.items()
        if original_name == id_name
    ]
    group_key = (
        id_cols[0]
        if id_cols
        else (
            f"struct({label}, {', '.join(result.n_distinct)})"
            if label_name == "title"
            else label
        )
    )
    non_null_df = result.rows.dropna(subset=[label, measure or label])
    aggregated_df = non_null_df.groupBy(*exprs(f"{group_key} AS identity", label)).agg(
        *exprs(f"{agg_expr} AS amount")
    )
    bars_df = top_rows(
        aggregated_df, f"amount {result.goal.direction}, identity", result.goal.n_bars
    )
    return _build_chart(
        kind, f"{title} by {label_name}", bars_df, x="place", y="amount", label=label
    )


def _build_relationship_charts(result: _ProfiledResult) -> list[Chart]:
    if len(result.numbers) < 2:
        return []
    x, y = result.numbers[:2]
    if y in result.named:
        # A goal such as "revenue against budget" mentions the y-axis first.
        x, y = y, x
    non_null_df = result.rows.dropna(subset=[x, y])
    # Hash the other columns too, so that rows with the same coordinates are sampled independently.
    row_hash_expr = f"xxhash64({', '.join(result.n_distinct)}) AS identity"
    sample_df = sample_points(non_null_df.selectExpr(x, y, row_hash_expr)).selectExpr(
        *build_point_columns(x, y, series="'sample'")
    )
    regression_df = (
        non_null_df.selectExpr(
            f"regr_slope({y}, {x}) AS slope",
            f"regr_intercept({y}, {x}) AS intercept",
            f"array(min({x}), max({x})) AS ends",
        )
        .filter("ends[0] < ends[1]")
        .selectExpr("*", "explode(ends) AS end")
        .selectExpr(
            *build_point_columns("end", "intercept + slope * end", series="'fit'")
        )
    )
    return [
        Chart(
            "relationship",
            f"{result.names[y]} against {result.names[x]}",
            sample_df.union(regression_df),
        )
    ]


def _build_distribution_charts(result: _ProfiledResult) -> list[Chart]:
    measures = _get_measure_columns(result) or result.numbers[:2]
    histogram_cols = [
        measure
        for measure in measures
        if result.n_distinct[measure] >= MIN_DISTINCT_FOR_HISTOGRAM
    ]
    charts = [
        (
            _build_histogram(result, measure)
            if measure in histogram_cols
            else _build_box_plot(result, measure)
        )
        for measure in measures[:2]
    ]
    if len(measures) == len(histogram_cols) == 1 and not result.goal.asks_for(
        PLAIN_HISTOGRAM_PATTERN
    ):
        charts.append(_build_box_plot(result, measures[0]))
    return charts


def _build_histogram(result: _ProfiledResult, measure: str) -> Chart:
    bins_df = compute_histograms(result.rows, [measure])
    return _build_chart(
        "histogram",
        result.names[measure],
        bins_df,
        x="bin_low",
        y="n_rows",
        label="bin_no",
    )


def _build_box_plot(result: _ProfiledResult, measure: str) -> Chart:
    stat_exprs = {
        stat: f"double({stat})"
        for stat in ("whisker_low", "q1", "median", "q3", "whisker_high")
    }
    stats_df = compute_box_plot_stats(
        result.rows.selectExpr("0 AS whole", measure), "whole", measure
    )
    unpivoted_df = stats_df.selectExpr(stack_expr(stat_exprs, "mark", "level"))
    return _build_chart(
        "box", result.names[measure], unpivoted_df, x="level", y="level", label="mark"
    )


def _build_composition_charts(result: _ProfiledResult) -> list[Chart]:
    # A goal such as "share of successes in each genre" mentions the subgroup before the group.
    named_cols = [
        column for column in reversed(result.categories) if column in result.named
    ]
    if not named_cols and len(result.categories) + bool(result.numbers) < 2:
        return []
    df = result.rows.selectExpr("*", "'all' AS whole")
    group_col, subgroup_col = ["whole", *(named_cols or result.categories[:2])][-2:]
    composition_df = composition(
        df, group_col, subgroup_col, *_get_measure_columns(result)[:1]
    )
    title = (
        f"{result.names[subgroup_col]} within {result.names.get(group_col, 'all rows')}"
    )
    return [
        _build_chart(
            "composition",
            f"share of {title}",
            composition_df,
            x="NULL",
            y="share",
            label=group_col,
            series=subgroup_col,
        ),
        _build_chart(
            "heat_map",
            title,
            composition_df,
            x="NULL",
            y="amount",
            label=group_col,
            series=subgroup_col,
        ),
    ]


_BUILDERS: dict[str, Callable[[_ProfiledResult], list[Chart]]] = {
    "kpi": _build_kpi_charts,
    "trend": _build_trend_charts,
    "ranking": _build_ranking_charts,
    "relationship": _build_relationship_charts,
    "distribution": _build_distribution_charts,
    "composition": _build_composition_charts,
    "comparison": _build_comparison_charts,
}
