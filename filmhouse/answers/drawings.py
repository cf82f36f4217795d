"""Build data for up to two charts from each parsed query and its result rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmhouse.answers.findings import Findings, metric_named
from filmhouse.charts.auto import build_point_columns
from filmhouse.charts.distributions import BINS
from filmhouse.charts.relationships import MAX_POINTS
from filmhouse.functions.sql import exprs
from filmhouse.operators.ranking import collect_top_k
from filmhouse.workspace import materialize

_CHART_KIND_EXPR = """CASE WHEN intent = 'share' THEN 'composition'
                WHEN intent = 'cast' THEN 'list'
                WHEN endswith(intent, 'ranking') THEN 'ranking'
                WHEN group_by = 'genre' THEN 'comparison'
                WHEN group_by IS NOT NULL THEN 'trend'
                ELSE 'kpi' END"""
_CHART_TITLE_EXPR = """concat_ws(' ', statistic, coalesce(array_join(measures, ' and '), replace(intent, '_', ' ')),
                      concat('by ', group_by), concat('of ', subject_name))"""


def attach_charts(findings: Findings) -> DataFrame:
    """Return the parsed queries with their ``rows`` and ``charts`` (structs of ``kind``, ``title`` and ``points``).

    The main chart shows the result rows. It follows a histogram for distributions or a scatter plot for relationships.
    """
    results = materialize(findings.rows())
    answered = results.filter("size(rows) > 0")
    detail_charts = _build_histograms(
        findings, answered.filter("intent = 'distribution'")
    ).union(
        _build_scatter_plots(
            findings, answered.filter("intent = 'relationship'").drop("rows")
        )
    )
    row_points = f"transform(rows, (row, n) -> {_build_point_struct('n + 1', 'row.value', 'coalesce(string(row.day), row.label)')})"
    chart_exprs = (
        f"if({condition}, struct({kind} AS kind, {_CHART_TITLE_EXPR} AS title, {points} AS points), NULL)"
        for condition, kind, points in (
            ("detail IS NOT NULL", "detail", "points"),
            ("size(rows) > 0", _CHART_KIND_EXPR, row_points),
        )
    )
    joined = results.join(materialize(detail_charts), "reading_id", "left")
    return joined.selectExpr(
        *results.columns, f"array_compact(array({', '.join(chart_exprs)})) AS charts"
    )


def _build_histograms(findings: Findings, queries: DataFrame) -> DataFrame:
    """Build a histogram per distribution query. Expects ``rows`` to hold the maximum, mean and minimum, in order."""
    ranges = queries.selectExpr(
        "* EXCEPT (rows)",
        "get(rows, 2).value AS low",
        "get(rows, 0).value - low AS span",
    )
    bin_counts = (
        findings.chosen(ranges.filter("span > 0"))
        .selectExpr(
            "reading_id", "low", "span", f"{metric_named('measures[0]')} AS value"
        )
        .filter("value IS NOT NULL")
        .groupBy(
            *exprs(
                "reading_id",
                "low",
                "span",
                f"least(int({BINS} * (value - low) / span), {BINS - 1}) AS bin",
            )
        )
        .count()
        .groupBy("reading_id", "low", "span")
        .agg(*exprs("map_from_entries(collect_list(struct(bin, count))) AS counts"))
    )
    bin_point = _build_point_struct(
        f"low + bin * span / {BINS}", "coalesce(counts[bin], 0)", "bin"
    )
    points = f"transform(sequence(0, {BINS - 1}), bin -> {bin_point})"
    return bin_counts.selectExpr(
        "reading_id", "'histogram' AS detail", f"{points} AS points"
    )


def _build_scatter_plots(findings: Findings, queries: DataFrame) -> DataFrame:
    """Build a scatter plot of sampled movies per query, with a regression line fitted to the unsampled data."""
    pairs = findings.paired_values(queries)
    sample_point = _build_point_struct("x", "y", series="'sample'")
    sample = collect_top_k(
        pairs, ["reading_id"], "xxhash64(id), id", MAX_POINTS, sample_point, "dots"
    )
    fit_template = "regr_intercept(y, x) + regr_slope(y, x) * {}"
    endpoints = (
        _build_point_struct(x, fit_template.format(x), series="'fit'")
        for x in ("min(x)", "max(x)")
    )
    fit_lines = pairs.groupBy("reading_id").agg(
        *exprs(f"array({', '.join(endpoints)}) AS line")
    )
    return sample.join(fit_lines, "reading_id").selectExpr(
        "reading_id", "'relationship'", "concat(dots, line)"
    )


def _build_point_struct(
    x: str, y: str, label: str = "NULL", series: str = "NULL"
) -> str:
    return f"struct({', '.join(build_point_columns(x, y, label, series))})"
