"""Skew-tolerant row numbers, running totals and moving sums within groups.

A window partitioned by key processes each group in a single task. Here the rows are range-partitioned
into roughly equal slices at sampled boundaries, and the window runs within each slice. The few groups
that span a boundary are then adjusted with the carryover from their preceding slices. Sampling only
affects load balancing; the result is exact for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType

from filmhouse.functions.sql import exprs, literals, quote_identifier
from filmhouse.operators.joins import get_shuffle_partitions
from filmhouse.operators.ranking import collect_top_k

# Target a few slices per shuffle partition, limited by the row count and clamped to these bounds.
MIN_SLICES = 32
MAX_SLICES = 8192
SMALL_SLICE_ROWS = 5000
SAMPLES_PER_SLICE = 16


class MovingSum(NamedTuple):
    """Output column names and expressions to sum over the last ``n_rows`` rows, including the current row."""

    n_rows: int
    totals: Mapping[str, str]


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group. See ``running_totals``."""
    return running_totals(df, keys, order_by, {output_col: "1"})


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    moving_sum: MovingSum | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum for each output column name and expression in ``totals``.

    The ``order_by`` expressions sort ascending with nulls first and must uniquely identify each row within
    its group. Nulls are summed as 0. ``df`` is scanned several times, mostly partially, so materialize it
    if it is expensive to compute.
    """
    group_cols = [quote_identifier(key) for key in keys]
    group_expr = _struct_expr(group_cols or ["0"])
    sort_key = ", ".join(order_by)
    sliced = _with_slices(df, group_expr, order_by)
    window = f"PARTITION BY {', '.join([*group_cols, '_slice'])} ORDER BY {sort_key}"

    slice_exprs = [
        f"sum({expr}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {alias}"
        for alias, expr in totals.items()
    ]
    output_exprs = [
        f"coalesce({name}, 0) + coalesce(_before.{name}, 0) AS {name}"
        for name in totals
    ]
    if moving_sum:
        slice_exprs.append(
            f"greatest({moving_sum.n_rows} - row_number() OVER ({window}), 0) AS _n_short"
        )
        for name, expr in moving_sum.totals.items():
            slice_exprs.append(
                f"sum({expr}) OVER ({window} ROWS {moving_sum.n_rows - 1} PRECEDING) AS {name}"
            )
            carryover_terms = (
                f"if(_n_short > {i}, get(_last_rows, {i}).{name}, NULL)"
                for i in range(moving_sum.n_rows - 1)
            )
            output_exprs.append(
                f"{' + '.join(f'coalesce({term}, 0)' for term in (name, *carryover_terms))} AS {name}"
            )

    # Each boundary splits one group, so the broadcast carryover has at most 2 * MAX_SLICES rows.
    split_groups = sliced.filter("_divided").selectExpr("*", f"{group_expr} AS _group")
    return (
        sliced.selectExpr("*", *slice_exprs)
        .selectExpr("*", f"if(_divided, {group_expr}, NULL) AS _group")
        .join(
            _compute_slice_carryover(split_groups, order_by, totals, moving_sum).hint(
                "broadcast"
            ),
            ["_group", "_slice"],
            "left",
        )
        .selectExpr(*map(quote_identifier, df.columns), *output_exprs)
    )


def _struct_expr(field_exprs: Sequence[str]) -> str:
    return (
        f"struct({', '.join(f'{expr} AS f{i}' for i, expr in enumerate(field_exprs))})"
    )


def _with_slices(df: DataFrame, group_expr: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``_divided``, whether the row's group contains a boundary, and ``_slice``, its slice index in sort order."""
    range_key = _struct_expr([group_expr, *order_by])
    n_rows = max(df.count(), 1)
    n_slices = max(
        MIN_SLICES,
        min(
            MAX_SLICES,
            4 * get_shuffle_partitions(df.sparkSession),
            n_rows // SMALL_SLICE_ROWS,
        ),
    )
    sample_fraction = min(1.0, n_slices * SAMPLES_PER_SLICE / n_rows)
    sample = df.selectExpr(f"{range_key} AS point").sample(sample_fraction, seed=0)
    boundaries_json, boundary_group_hashes = (
        sample.selectExpr("sort_array(collect_list(point)) AS points")
        .selectExpr(
            f"filter(points, (point, n) -> (n + 1) % ceil(size(points) / {n_slices}) = 0) AS cuts"
        )
        .selectExpr("to_json(cuts)", "transform(cuts, cut -> xxhash64(cut.f0))")
        .first()
    )

    is_split_expr = (
        f"xxhash64({group_expr}) IN ({literals(sorted(set(boundary_group_hashes)))})"
        if boundary_group_hashes
        else "false"
    )
    sliced = df.withColumn(
        "_cuts",
        from_json(lit(boundaries_json), ArrayType(sample.schema["point"].dataType)),
    )
    sliced = sliced.selectExpr("*", f"{is_split_expr} AS _divided", "0 AS _slice")
    # Binary search for the number of boundaries at or before the row, with one projection per step.
    for step in (
        2**i for i in reversed(range(len(boundary_group_hashes).bit_length()))
    ):
        boundary_predicate = (
            f"_divided AND get(_cuts, _slice + {step - 1}) <= {range_key}"
        )
        sliced = sliced.selectExpr(
            "* EXCEPT (_slice)",
            f"if({boundary_predicate}, _slice + {step}, _slice) AS _slice",
        )
    return sliced.drop("_cuts")


def _compute_slice_carryover(
    split_groups: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, str],
    moving_sum: MovingSum | None,
) -> DataFrame:
    """Return the preceding totals (``_before``) and trailing rows (``_last_rows``) for each slice of a split group."""
    keys = ["_group", "_slice"]
    window_template = "OVER (PARTITION BY _group ORDER BY _slice ROWS BETWEEN {} PRECEDING AND 1 PRECEDING)"
    slice_totals = split_groups.groupBy(*keys).agg(
        *exprs(*(f"sum({expr}) AS {name}" for name, expr in totals.items()))
    )
    preceding_sums = ", ".join(
        f"sum({name}) {window_template.format('UNBOUNDED')} AS {name}"
        for name in totals
    )
    carryover_exprs = [f"struct({preceding_sums}) AS _before"]
    if moving_sum:
        moving_fields = ", ".join(
            f"{expr} AS {name}" for name, expr in moving_sum.totals.items()
        )
        descending_order = ", ".join(f"{expr} DESC" for expr in order_by)
        slice_totals = slice_totals.join(
            collect_top_k(
                split_groups,
                keys,
                descending_order,
                moving_sum.n_rows,
                f"struct({moving_fields})",
                "_own",
            ),
            keys,
        )
        carryover_exprs.append(
            f"flatten(reverse(collect_list(_own) {window_template.format(moving_sum.n_rows)})) AS _last_rows"
        )
    return slice_totals.selectExpr(*keys, *carryover_exprs)
