"""Top-k selection, globally or per group.

``order_by`` is the text of an ORDER BY clause. It should end in a unique column so that ties are
broken deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filmhouse.functions.sql import exprs, quote_identifier
from filmhouse.operators.joins import get_shuffle_partitions

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1 in ``rank_col``.

    A skewed group is never shuffled to one task in full: Spark's window group limit keeps only ``k``
    rows per group in each partition before the shuffle. When ``k`` exceeds the threshold for that
    optimization, a salted first pass has the same effect.
    """
    partition_exprs = [quote_identifier(key) for key in keys]
    spark = df.sparkSession
    if k > int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        salt = f"pmod(xxhash64(*), {get_shuffle_partitions(spark)})"
        df = _rank_and_limit(df, [*partition_exprs, salt], order_by, k, rank_col).drop(
            rank_col
        )
    return _rank_and_limit(df, partition_exprs, order_by, k, rank_col)


def top_rows(
    df: DataFrame, order_by: str, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the global top ``k`` rows, numbered from 1 in ``rank_col``, without a full sort."""
    return top_per_group(df, [], order_by, k, rank_col)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def collect_top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    k: int,
    item_expr: str,
    output_col: str,
) -> DataFrame:
    """Return one row per group, collecting ``item_expr`` for its top ``k`` rows into the ordered array ``output_col``."""
    top_k = top_per_group(df, keys, order_by, k, "_place")
    return top_k.groupBy(*keys).agg(
        *exprs(
            f"array_sort(collect_list(struct(_place, {item_expr} AS item))).item AS {output_col}"
        )
    )


def _rank_and_limit(
    df: DataFrame, partition_exprs: Sequence[str], order_by: str, k: int, rank_col: str
) -> DataFrame:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_exprs)}" if partition_exprs else ""
    )
    ranked = df.selectExpr(
        "*", f"row_number() OVER ({partition_clause} ORDER BY {order_by}) AS {rank_col}"
    )
    return ranked.filter(f"{rank_col} <= {k}")
