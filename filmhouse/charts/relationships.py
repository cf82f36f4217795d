"""Regression lines and point sampling for scatter plots."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from filmhouse.functions.parsing import finite_or_null
from filmhouse.functions.sql import exprs, quote_identifier
from filmhouse.operators.reshape import literal_table

MAX_POINTS = 1000


def fit_regression_lines(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Fit a least-squares line to every pair of metrics in one pass, using the earlier metric as x.

    Returns ``x_metric``, ``y_metric``, ``n_rows`` (rows with both values), ``slope``, ``intercept`` and
    Pearson's ``r``. The last three are null if x is constant; ``r`` is also null if y is constant.
    """
    pairs = list(combinations(metrics, 2))
    metrics_df = df.selectExpr(
        *(
            f"{finite_or_null(f'double({quote_identifier(name)})')} AS {quote_identifier(name)}"
            for name in metrics
        )
    )
    stack_args = ", ".join(
        f"{i}, {quote_identifier(x)}, {quote_identifier(y)}"
        for i, (x, y) in enumerate(pairs)
    )
    # Rounding error can give a constant column a tiny variance, so detect constants with min and max.
    stats_df = (
        metrics_df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "avg(x) AS mean_x",
                "avg(y) AS mean_y",
                "if(min(x) < max(x), var_pop(x), NULL) AS var_x",
                "if(min(y) < max(y), var_pop(y), NULL) AS var_y",
                "covar_pop(x, y) AS covariance",
            )
        )
    )
    pairs_df = literal_table(
        df.sparkSession,
        ((i, *pair) for i, pair in enumerate(pairs)),
        "pair int, x_metric string, y_metric string",
    )
    return pairs_df.join(stats_df, "pair", "left").selectExpr(
        "x_metric",
        "y_metric",
        "coalesce(n_rows, 0) AS n_rows",
        "try_divide(covariance, var_x) AS slope",
        "mean_y - slope * mean_x AS intercept",
        "try_divide(covariance, sqrt(var_x) * sqrt(var_y)) AS r",
    )


def sample_points(df: DataFrame, limit: int = MAX_POINTS) -> DataFrame:
    """Return a uniform sample of at most ``limit`` rows, excluding rows that contain nulls.

    Rows with the lowest hashes are selected, so the sample does not depend on row order.
    """
    columns = [quote_identifier(name) for name in df.columns]
    return (
        df.dropna()
        .orderBy(*exprs(f"xxhash64({', '.join(columns)})", *columns))
        .limit(limit)
    )
