"""Range-partition rows into size-balanced shards using sampled splitters. All row processing is Spark SQL.

Keys are sampled in proportion to row size, and the sample quantiles split the key space into many more
ranges than there are shards. Exact range sizes are then computed, and oversized ranges are resampled and
split again. A shard is a sequence of adjacent ranges, and rows are numbered within each range, so no
task ever holds a whole shard.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, from_json, get, lit
from pyspark.sql.types import ArrayType

from filmhouse.functions.sql import exprs, literals
from filmhouse.llm.cargo import PassthroughColumns
from filmhouse.workspace import materialize_if_large

RANGES_PER_SHARD = 128
RANGE_SIZE = 256 << 20
# Limits the sample and the splitters, and therefore the data collected to the driver.
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 8
# A range is oversized if, excluding its largest row, it exceeds this multiple of the target size.
OVERFULL_FACTOR = 2.5

Splitter = tuple[int | str | None, int | str | None]


def assign_shards(
    df: DataFrame, n_shards: int, *, key: str, tiebreak: str, size: str
) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot``, the row's consecutive 0-based position within its shard.

    ``key`` and ``tiebreak`` are integer or string expressions that define the sort order, nulls first. Shards
    follow that order and are balanced by the sum of the ``size`` expression, where nulls and values below 1
    count as 1. Rows with the same key stay together unless they would exceed one range; such a hot key
    is split by ``tiebreak``. Rows with the same key and tiebreak stay together and get consecutive slots.

    Existing ``shard`` and ``slot`` columns are replaced and all others are preserved. Some shards are empty
    if there are too few rows, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    passthrough = PassthroughColumns(df, replaces=("shard", "slot"))
    keyed_df = df.selectExpr(
        *passthrough.loaded(),
        f"struct({key} AS key, {tiebreak} AS tiebreak) AS point",
        f"greatest(bigint({size}), 1) AS size",
    )
    splitters, ranges = _compute_balanced_ranges(
        materialize_if_large(keyed_df.select("point", "size")), n_shards
    )
    offsets = _literal_subquery(
        df.sparkSession,
        _compute_range_offsets(ranges, len(splitters) + 1, n_shards),
        "array<array<long>>",
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY range ORDER BY point.key, point.tiebreak)"
    )
    return (
        _with_range(keyed_df, splitters)
        .selectExpr("*", f"{row_number_expr} AS place")
        .withColumn("start", get(offsets, "range"))
        .selectExpr(
            *passthrough.unloaded(),
            "int(start[0]) AS shard",
            "start[1] + place - 1 AS slot",
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_balanced_ranges(
    keyed_df: DataFrame, n_shards: int
) -> tuple[list[Splitter], list[Row]]:
    """Start from one range and split oversized ranges until none remain or none can be split further."""
    splitters: list[Splitter] = []
    while True:
        ranged_df = _with_range(keyed_df, splitters)
        aggregations = exprs(
            "sum(size) AS size", "max(size) AS largest", "count(*) AS n_rows"
        )
        ranges = sorted(ranged_df.groupBy("range").agg(*aggregations).collect())
        total_size = sum(stats.size for stats in ranges)
        target_size = max(
            min(total_size / (n_shards * RANGES_PER_SHARD), RANGE_SIZE),
            total_size / MAX_RANGES,
        )
        oversized = [
            stats.range
            for stats in ranges
            if stats.size - stats.largest > OVERFULL_FACTOR * target_size
        ]
        if not oversized:
            return splitters, ranges
        new_splitters = set(
            _sample_splitters(
                ranged_df.filter(col("range").isin(oversized)), target_size, splitters
            )
        )
        if new_splitters <= set(splitters):
            return splitters, ranges
        splitters = sorted(new_splitters.union(splitters), key=_nulls_first_key)


def _sample_splitters(
    ranged_df: DataFrame, target_size: float, splitters: Sequence[Splitter]
) -> Iterator[Splitter]:
    """Yield splitters that divide each range into subranges of about ``target_size``."""
    size_per_sample = target_size / SAMPLES_PER_RANGE
    uniform_expr = (
        f"shiftrightunsigned(xxhash64(point, {len(splitters)}), 11) / {2**53}D"
    )
    grouped_sample = ranged_df.filter(
        f"{uniform_expr} * {size_per_sample}D < size"
    ).groupBy("range", "point")
    sample = grouped_sample.agg(
        *exprs(f"sum(greatest(size, {size_per_sample}D)) AS weight")
    ).collect()

    quantiles = []
    for _, range_rows in groupby(
        sorted(sample, key=lambda row: _nulls_first_key(row.point)),
        lambda row: row.range,
    ):
        cumulative_weight = 0.0
        for row in range_rows:
            if cumulative_weight + row.weight / 2 > target_size:
                quantiles.append(tuple(row.point))
                cumulative_weight = 0.0
            cumulative_weight += row.weight

    # A key's first splitter sorts before all its rows, so only keys that span a whole range are split.
    seen_keys = {key for key, _ in splitters}
    for key, tiebreak in quantiles:
        yield key, tiebreak if key in seen_keys else None
        seen_keys.add(key)


def _with_range(keyed_df: DataFrame, splitters: Sequence[Splitter]) -> DataFrame:
    """Add ``range``: the number of splitters less than or equal to the row's ``point``, found by binary search."""
    records = [{"key": key, "tiebreak": tiebreak} for key, tiebreak in splitters]
    splitters_col = _literal_subquery(
        keyed_df.sparkSession, records, ArrayType(keyed_df.schema["point"].dataType)
    )
    steps = literals(2**n for n in reversed(range(max(len(splitters).bit_length(), 1))))
    search_expr = f"aggregate(array({steps}), 0, (n, step) -> if(get(cuts, n + step - 1) <= point, n + step, n))"
    return keyed_df.withColumn("cuts", splitters_col).selectExpr(
        "* EXCEPT (cuts)", f"{search_expr} AS range"
    )


def _literal_subquery(
    spark: SparkSession, value: list, data_type: ArrayType | str
) -> Column:
    """Return a large list as a scalar subquery, so that it is parsed once rather than once per row."""
    return (
        spark.range(1, numPartitions=1)
        .select(from_json(lit(json.dumps(value)), data_type).alias("v"))
        .scalar()
    )


def _compute_range_offsets(
    ranges: Sequence[Row], n_ranges: int, n_shards: int
) -> list[tuple[int, int] | None]:
    """Return each range's shard and first slot, assigning it to the shard that contains its midpoint."""
    total_size = sum(stats.size for stats in ranges)
    offsets: list[tuple[int, int] | None] = [None] * n_ranges
    rows_per_shard: Counter[int] = Counter()
    cumulative_size = 0
    for stats in ranges:
        shard = (2 * cumulative_size + stats.size) * n_shards // (2 * total_size)
        offsets[stats.range] = (shard, rows_per_shard[shard])
        rows_per_shard[shard] += stats.n_rows
        cumulative_size += stats.size
    return offsets


def _nulls_first_key(point: Splitter) -> list[tuple]:
    return [(value is not None, value) for value in point]
