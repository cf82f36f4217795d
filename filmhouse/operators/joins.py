"""Joins that choose a strategy based on input size and key skew."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from filmhouse.functions.sql import exprs, literals, quote_identifier

# A key is hot if its rows exceed both half an average shuffle partition and 1 / MAX_HOT_KEYS of the input.
MAX_HOT_KEYS = 1000
MAX_SALTS = 1024

# Salt count expressions by DataFrame and key columns, cached until the DataFrame is garbage collected.
_salt_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], str | None]] = (
    WeakKeyDictionary()
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from file sizes, without triggering a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_broadcastable(df: DataFrame, expansion_factor: int = 1) -> bool:
    """Return whether the input size of ``df`` times ``expansion_factor`` is within the broadcast threshold."""
    return (
        estimate_input_bytes(df) * expansion_factor
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(df: DataFrame, expansion_factor: int) -> DataFrame:
    """Hint a broadcast join for an exploded DataFrame if it is small, otherwise a sort-merge join.

    Spark's own size estimate ignores the rows added by ``explode``. ``expansion_factor`` is an upper
    bound on the number of output rows per input row.
    """
    return df.hint("broadcast" if is_broadcastable(df, expansion_factor) else "merge")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` that has few rows per key.

    The lookup is broadcast if its input is small, so it must not be much larger than its input.
    Otherwise one scan detects the hot keys. Their rows are salted across partitions, and only the
    lookup rows for those keys are replicated for each salt.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and the join keys must have the same
    types on both sides. If ``df`` is expensive to recompute, pass a cheaper DataFrame with the same hot
    keys as ``like`` to use for hot key detection.
    """
    keys = list(keys)
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), keys, how)
    salt_count_expr = (
        None if is_broadcastable(df) else _get_salt_count_expr(like or df, keys)
    )
    if salt_count_expr is None:
        return df.join(lookup, keys, how)
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return (
        _add_salt(df, salt_count_expr)
        .join(replicated_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def cluster_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, salting hot keys to spread them across partitions."""
    salt_count_expr = None if is_broadcastable(df) else _get_salt_count_expr(df, keys)
    if salt_count_expr is None:
        return df.repartition(*keys)
    return _add_salt(df, salt_count_expr).repartition(*keys, "_salt").drop("_salt")


def get_existing_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of ``target``, filtered to those in ``source`` when only ``source`` is broadcastable.

    This checks a small batch against a large table with one scan of the key columns, whereas
    an outer or anti join alone would shuffle all of the table's keys.
    """
    existing_keys = target.select(*keys)
    if is_broadcastable(source) and not is_broadcastable(target):
        return existing_keys.join(
            broadcast(source.select(*keys)), list(keys), "left_semi"
        )
    return existing_keys


def anti_join(df: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``target``. Neither side may have a hot key."""
    # Use an outer join because Spark would push an anti join below the deduplication of ``df``.
    existing_keys = get_existing_keys(target, df, keys).selectExpr(
        "*", "true AS _stored"
    )
    return (
        df.join(existing_keys, list(keys), "left")
        .filter("_stored IS NULL")
        .selectExpr(*map(quote_identifier, df.columns))
    )


def with_global_aggregates(
    df: DataFrame, source: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Add a struct column ``overall`` with aggregates over all of ``source``, as a scalar subquery."""
    return df.withColumn(
        "overall", source.agg(*exprs(*agg_exprs)).selectExpr("struct(*)").scalar()
    )


def _get_salt_count_expr(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return the cached SQL expression for each key's number of salts, or None if there are no hot keys."""
    cached_exprs = _salt_cache.setdefault(df, {})
    if tuple(keys) not in cached_exprs:
        cached_exprs[tuple(keys)] = _detect_hot_keys(df, keys)
    return cached_exprs[tuple(keys)]


def _detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> str | None:
    key_hash = f"xxhash64({', '.join(map(quote_identifier, keys))})"
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_keys = min(MAX_HOT_KEYS, 2 * n_partitions)
    n_rows, top_key_counts = df.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {n_keys}, {8 * n_keys})"
    ).first()
    hot_keys = [key for key, count in top_key_counts if count * n_keys > n_rows]
    return (
        f"if({key_hash} IN ({literals(hot_keys)}), {min(MAX_SALTS, 4 * n_partitions)}, 1)"
        if hot_keys
        else None
    )


def _add_salt(df: DataFrame, salt_count_expr: str) -> DataFrame:
    """Add a ``_salt`` column derived from the row hash, so partitioning is deterministic across task retries."""
    return df.selectExpr(
        "*", f"coalesce(int(pmod(xxhash64(*), {salt_count_expr})), 0) AS _salt"
    )
