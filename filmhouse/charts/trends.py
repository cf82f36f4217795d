"""Time series of counts and means for line charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filmhouse.functions.parsing import finite_or_null
from filmhouse.functions.sql import exprs, quote_identifier

MAX_DAILY_SPAN = 90


def compute_time_trend(
    df: DataFrame,
    date_col: str,
    metrics: Sequence[str] = (),
    series_expr: str = "array('all')",
) -> DataFrame:
    """Return ``series``, ``period_start``, ``grain``, ``n_rows`` and a ``mean_<metric>`` per metric.

    ``series_expr`` is a SQL expression for the array of series names that a ``day`` belongs to. Series
    spanning more than 90 days use a monthly grain, others a daily grain. Empty periods are not filled.
    The input is scanned once and pre-aggregated by day, which bounds later steps by the date range.
    """
    metric_exprs = [
        finite_or_null(f"double({quote_identifier(metric)})") for metric in metrics
    ]
    daily_df = (
        df.filter(f"{quote_identifier(date_col)} IS NOT NULL")
        .groupBy(*exprs(f"date({quote_identifier(date_col)}) AS day"))
        .agg(
            *exprs(
                "count(*) AS n",
                *(
                    f"struct(sum({expr}) AS total, count({expr}) AS n) AS m{i}"
                    for i, expr in enumerate(metric_exprs)
                ),
            )
        )
    )
    span_expr = "datediff(max(day) OVER (PARTITION BY series), min(day) OVER (PARTITION BY series))"
    mean_exprs = (
        f"try_divide(sum(m{i}.total), sum(m{i}.n)) AS {quote_identifier(f'mean_{m}')}"
        for i, m in enumerate(metrics)
    )
    return (
        daily_df.selectExpr("*", f"explode({series_expr}) AS series")
        .selectExpr("*", f"if({span_expr} > {MAX_DAILY_SPAN}, 'month', 'day') AS grain")
        .groupBy(
            *exprs(
                "series",
                "if(grain = 'month', trunc(day, 'month'), day) AS period_start",
                "grain",
            )
        )
        .agg(*exprs("sum(n) AS n_rows", *mean_exprs))
    )
