"""Histograms and box-plot statistics. Null, NaN and infinite values are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ByteType, ShortType

from filmhouse.functions.parsing import finite_or_null
from filmhouse.functions.sketches import count_distinct_low_cardinality
from filmhouse.functions.sql import exprs, literal
from filmhouse.operators.joins import lookup_join
from filmhouse.operators.reshape import stack_expr
from filmhouse.operators.running import running_totals
from filmhouse.workspace import materialize

BINS = 20
MIN_DISTINCT_FOR_HISTOGRAM = 15
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 1000


def compute_histograms(
    df: DataFrame, metrics: Sequence[str], n_bins: int = BINS
) -> DataFrame:
    """Return ``metric``, ``bin_no``, ``bin_low``, ``bin_high`` and ``n_rows`` for equal-width bins.

    Empty bins are included, and the last bin includes the maximum. Metrics with fewer than 15 distinct
    values are omitted. Decimals are scaled to integers before binning, so that floating-point rounding
    cannot move a value across a bin edge.
    """
    scale_factors = {
        name: 10 ** getattr(df.schema[name].dataType, "scale", 0) for name in metrics
    }
    scaled_df = df.selectExpr(
        *(
            f"{finite_or_null(f'double({name} * {scale_factors[name]})')} AS {name}"
            for name in metrics
        )
    )
    ranges_df = materialize(
        scaled_df.selectExpr(
            *(
                f"struct(min({m}) AS low, max({m}) - min({m}) AS span, {count_distinct_low_cardinality(m)} AS n) AS {m}"
                for m in metrics
            )
        )
    )
    bin_exprs = {
        m: f"int(try_divide({n_bins} * ({m} - ranges.{m}.low), ranges.{m}.span))"
        for m in metrics
    }
    counts_df = (
        scaled_df.withColumn("ranges", ranges_df.selectExpr("struct(*)").scalar())
        .selectExpr(stack_expr(bin_exprs, "metric", "place"))
        .groupBy(*exprs("metric", f"place - int(place = {n_bins}) AS bin_no"))
        .agg(*exprs("count(*) AS n_rows"))
    )
    stack_args = ", ".join(
        f"{literal(name)}, {name}, {scale_factors[name]}D" for name in metrics
    )
    return (
        ranges_df.selectExpr(
            f"stack({len(metrics)}, {stack_args}) AS (metric, range, unit)"
        )
        .filter(f"range.n >= {MIN_DISTINCT_FOR_HISTOGRAM}")
        .selectExpr("*", f"explode(sequence(0, {n_bins - 1})) AS bin_no")
        .join(counts_df, ["metric", "bin_no"], "left")
        .selectExpr(
            "metric",
            "bin_no",
            f"(range.low + bin_no * range.span / {n_bins}) / unit AS bin_low",
            f"(range.low + (bin_no + 1) * range.span / {n_bins}) / unit AS bin_high",
            "coalesce(n_rows, 0) AS n_rows",
        )
    )


def compute_box_plot_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's ``n_rows``, exact quartiles, whiskers and ``n_outliers``.

    Quartiles use linear interpolation. Outliers lie more than 1.5 interquartile ranges below Q1 or
    above Q3, and the whiskers are the minimum and maximum of the remaining values.
    """
    counts_df = (
        df.filter(
            f"{group_col} IS NOT NULL AND {finite_or_null(value_col)} IS NOT NULL"
        )
        .groupBy(*exprs(group_col, f"{value_col} AS value"))
        .agg(*exprs("count(*) AS n"))
    )
    if isinstance(df.schema[value_col].dataType, ByteType | ShortType):
        # These types have bounded cardinality, so each window partition stays small.
        counts_df = counts_df.selectExpr(
            "*", f"sum(n) OVER (PARTITION BY {group_col} ORDER BY value) AS n_up_to"
        )
    else:
        counts_df = running_totals(
            materialize(counts_df), [group_col], ["value"], {"n_up_to": "n"}
        )
    counts_df = materialize(counts_df)

    def build_quantile_expr(probability: float) -> str:
        rank_expr = f"({probability}D * (n_rows - 1))"
        lower, upper = (
            f"double(min(if(n_up_to > {round_fn}{rank_expr}, value, NULL)))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({rank_expr} - floor{rank_expr})"

    group_sizes_df = counts_df.groupBy(group_col).agg(*exprs("sum(n) AS n_rows"))
    quartiles_df = (
        lookup_join(counts_df, group_sizes_df, [group_col])
        .groupBy(group_col, "n_rows")
        .agg(
            *exprs(
                *(
                    f"{build_quantile_expr(probability)} AS {name}"
                    for name, probability in QUARTILES.items()
                )
            )
        )
    )
    is_inlier = f"value BETWEEN q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1) AND q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    return (
        lookup_join(counts_df, quartiles_df, [group_col])
        .groupBy(group_col, "n_rows", *QUARTILES)
        .agg(
            *exprs(
                f"min(value) FILTER (WHERE {is_inlier}) AS whisker_low",
                f"max(value) FILTER (WHERE {is_inlier}) AS whisker_high",
                f"sum(if({is_inlier}, 0, n)) AS n_outliers",
            )
        )
    )


def compute_approx_quartiles(
    df: DataFrame, group_col: str, metrics: Sequence[str]
) -> DataFrame:
    """Return approximate quartiles and the exact count, minimum and maximum per group and ``metric``."""
    unpivot_expr = stack_expr(
        {name: finite_or_null(f"double({name})") for name in metrics}, "metric", "value"
    )
    probabilities = ", ".join(f"{probability}D" for probability in QUARTILES.values())
    return (
        df.selectExpr(group_col, unpivot_expr)
        .filter("value IS NOT NULL")
        .groupBy(group_col, "metric")
        .agg(
            *exprs(
                "count(*) AS n_values",
                "min(value) AS min_value",
                "max(value) AS max_value",
                f"approx_percentile(value, array({probabilities}), {QUANTILE_ACCURACY}) AS quartiles",
            )
        )
        .selectExpr(
            "* EXCEPT (quartiles)",
            *(f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
        )
    )
