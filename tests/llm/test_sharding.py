"""Tests for range sharding with sampled split points."""

import random
from collections import Counter, defaultdict

import pytest

from filmhouse.llm.sharding import assign_shards, write_shards
from tests.llm.support import with_clashing_columns
from tests.support import (
    create_df,
    max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
    override_settings,
)


def run_assign_shards(spark, rows, n_shards, key_type="long"):
    df = create_df(spark, f"id long, key {key_type}, bytes long", rows)
    df = with_clashing_columns(df, "row", "point", "size", "range", "shard", "slot")
    return assign_shards(df, n_shards, key="key", tiebreak="id", size="bytes")


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_shards_are_balanced_and_sorted_despite_key_skew(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            77 if n % 3 == 0 else rng.randrange(-5000, 5000),
            int(rng.lognormvariate(6, 1)),
        )
        for n in range(30000)
    ]
    sharded_df = run_assign_shards(spark, rows, 5)
    actual = collect_sorted_rows(sharded_df, "shard", "slot", "key", "id", "bytes")

    assert [row[2:] for row in actual] == sorted(
        (key, n, size) for n, key, size in rows
    )
    assert_contiguous_slots([row[:2] for row in actual])
    shard_sizes = Counter()
    shards_by_key = defaultdict(set)
    for shard, _, key, _, size in actual:
        shard_sizes[shard] += size
        shards_by_key[key].add(shard)
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / 5] * 5, rel=0.03
    )
    assert [key for key, shards in shards_by_key.items() if len(shards) > 1] == [77]
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert max_partition_fraction(sharded_df) < 0.2
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "InArrow", "Pandas")
    )


def test_assigns_slots_to_null_duplicate_and_oversized_rows(spark):
    rows = [
        (None, None, None),
        (1, None, 0),
        (None, "b", -4),
        (2, "", 10**12),
        *[(3, "é'\"", 5)] * 40,
        (4, "😀", 1),
    ]
    sharded_df = run_assign_shards(spark, rows, 3, "string")
    assert collect_sorted_rows(sharded_df, "id", "key", "bytes") == collect_sorted_rows(
        create_df(spark, "id long, key string, bytes long", rows)
    )
    assert_contiguous_slots(collect_sorted_rows(sharded_df, "shard", "slot"))
    assert set(collect_sorted_rows(sharded_df, "row", "point", "size", "range")) == {
        ("own",) * 4
    }


def test_string_keys_are_sharded_in_sort_order(spark):
    rows = [(n, None if n < 50 else f"{'aé😀'[n % 3]}{n}", 1) for n in range(600)]
    actual = collect_sorted_rows(
        run_assign_shards(spark, rows, 4, "string"), "shard", "slot", "key"
    )
    assert [key for _, _, key in actual] == [None] * 50 + sorted(
        key for _, key, _ in rows[50:]
    )
    assert Counter(shard for shard, _, _ in actual) == dict.fromkeys(range(4), 150)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    assignments = collect_sorted_rows(
        run_assign_shards(spark, [(n, n, 1) for n in range(n_rows)], 8), "shard", "slot"
    )
    assert len({shard for shard, _ in assignments}) == n_rows
    assert_contiguous_slots(assignments)


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = run_assign_shards(spark, [(n, n % 7, n) for n in range(100)], 2)
    write_shards(sharded_df, str(tmp_path / "shards"))
    columns = ("shard", "slot", "id")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == collect_sorted_rows(sharded_df, *columns)
