"""Tests comparing each operator with a brute-force reference implementation on skewed data."""

import random
import re
from collections import defaultdict
from itertools import combinations, groupby

import pytest

from filmhouse.operators import graph
from filmhouse.operators.joins import (
    cluster_by,
    is_broadcastable,
    lookup_join,
    anti_join,
)
from filmhouse.operators.overlap import find_overlapping_pairs, find_similar_sets
from filmhouse.operators.ranking import collect_top_k, top_per_group, top_rows
from filmhouse.operators.running import MovingSum, number_rows, running_totals
from filmhouse.workspace import materialize
from tests.support import (
    NO_BROADCAST_SETTINGS,
    create_df,
    max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
    override_settings,
)


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return materialize(
        spark.range(20_000).selectExpr("if(id % 2 = 0, 0, id % 997) AS key", "id")
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(target, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def words(rng, count, max_length, alphabet="abé🎬"):
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def add_typos(rng, text, n_edits):
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "x"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def column(spark, name, values):
    return create_df(spark, f"{name} string", [(value,) for value in values])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_df(
        spark,
        "key bigint, n int",
        [(key, n) for n, key in enumerate([1] * 50 + [2, 3, None, None])],
    )
    lookup_df = create_df(
        spark,
        "key bigint, label string",
        [(1, "hot"), (1, "again"), (2, "rare"), (None, "never")],
    )
    expected = collect_sorted_rows(df.join(lookup_df, "key", how))
    with override_settings(spark, NO_BROADCAST_SETTINGS):
        assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"], how)) == expected


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    with override_settings(
        spark, NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        lookup_df = spark.range(1000).toDF("key")
        assert max_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
        assert max_partition_fraction(lookup_join(skewed, lookup_df, ["key"])) < 0.25
        assert max_partition_fraction(cluster_by(skewed, ["key"])) < 0.25


def test_uniform_keys_are_not_salted(spark, skewed):
    with override_settings(spark, NO_BROADCAST_SETTINGS):
        assert "_salt" not in get_physical_plan(
            lookup_join(skewed, spark.range(1000), ["id"])
        )
        assert lookup_join(skewed.filter("id < 0"), spark.range(1000), ["id"]).isEmpty()


def test_anti_join_with_small_batch_avoids_shuffling_all_existing_keys(spark):
    existing_df = spark.range(3_000_000)
    incoming_df = create_df(spark, "id bigint", [(5,), (-5,)])
    assert is_broadcastable(incoming_df) and not is_broadcastable(existing_df)
    unmatched_df = anti_join(incoming_df, existing_df, ["id"])
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(unmatched_df))
    assert collect_sorted_rows(unmatched_df) == [(-5,)]


def test_top_k_limit_is_applied_before_shuffle(skewed):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(top_per_group(skewed, ["key"], "id", 3)),
    )
    assert "TakeOrderedAndProject" in get_physical_plan(top_rows(skewed, "id", 3))


def test_collect_top_k_above_window_group_limit_threshold(skewed):
    (row,) = collect_top_k(
        skewed.filter("key = 0 AND id % 2 = 0"), ["key"], "id DESC", 1500, "id", "ids"
    ).collect()
    assert row.ids == list(range(19_998, 16_998, -2))


def test_running_totals_and_moving_sums(spark, rng):
    keys = ["hot"] * 6 + ["a", "b", None]
    days = [None, 1.5, 2.5]
    rows = [
        (
            rng.choice(keys),
            rng.choice(days),
            n,
            rng.choice([None, 0, rng.randrange(10**6)]),
        )
        for n in range(90)
    ]
    expected = []
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1] or 0, row[2]))
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        values = []
        for _, _, n, value in group:
            values.insert(0, value)
            expected.append(
                (
                    n,
                    len(values),
                    sum(filter(None, values)),
                    sum(filter(None, values[:5])),
                )
            )
    result_df = running_totals(
        create_df(spark, "key string, day double, n int, value int", rows),
        ["key"],
        ["day", "n"],
        {"place": "1", "total": "value"},
        MovingSum(5, {"recent": "value"}),
    )
    assert collect_sorted_rows(result_df, "n", "place", "total", "recent") == sorted(
        expected
    )


def test_number_rows_distributes_hot_key_across_partitions(spark, skewed):
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_fraction(number_rows(skewed, ["key"], ["id"], "place")) < 0.35
        )


def test_number_rows_handles_empty_input(skewed):
    assert number_rows(skewed.limit(0), ["key"], ["id"], "place").collect() == []


@pytest.fixture
def sets(rng):
    """Return skewed sets: element 0 is in most sets, set 0 has most elements, and a few are near-duplicates."""
    base_sets = {
        set_id: {0, *rng.sample(range(1, 40), rng.randint(0, 6))}
        for set_id in range(1, 60)
    }
    base_sets |= {0: set(range(300)), 60: set(range(20, 300)), 61: {1}}
    return base_sets | {
        100 + set_id: base_sets[set_id] ^ {rng.randrange(40)} for set_id in range(1, 20)
    }


def create_memberships_df(spark, sets):
    rows = [
        (set_id, element, element or None)
        for set_id, elements in sets.items()
        for element in elements
    ]
    return create_df(spark, "owner bigint, element bigint, value int", rows + rows[::9])


def test_overlapping_pairs_match_brute_force(spark, sets):
    intersections = {
        (a, b): sets[a] & sets[b] for a, b in combinations(sorted(sets), 2)
    }
    expected = [
        (*pair, len(shared), min(shared - {0}), max(shared))
        for pair, shared in intersections.items()
        if len(shared) >= 2
    ]
    assert (
        collect_sorted_rows(
            find_overlapping_pairs(create_memberships_df(spark, sets), tile_size=3)
        )
        == expected
    )


@pytest.mark.parametrize(("min_shared", "min_jaccard"), [(3, 0.5), (1, 0.3)])
def test_similar_sets_match_brute_force(spark, sets, min_shared, min_jaccard):
    similarities = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    expected = [
        row for row in similarities if row[2] >= min_shared and row[3] >= min_jaccard
    ]
    result_df = find_similar_sets(
        create_memberships_df(spark, sets).drop("value"),
        min_shared,
        min_jaccard,
        tile_size=3,
    )
    assert expected and collect_sorted_rows(result_df) == expected


def build_adjacency(memberships):
    groups = defaultdict(set)
    neighbours = defaultdict(set)
    for node, group in memberships:
        groups[group].add(node)
    for node, group in memberships:
        neighbours[node] |= groups[group]
    return neighbours


def compute_hop_distances(source, neighbours):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - set(distances):
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_bfs_distances_and_predecessors(spark, rng):
    memberships = sorted({(rng.randrange(60), rng.randrange(35)) for _ in range(100)})
    source = memberships[0][0]
    neighbours = build_adjacency(memberships)
    distances = compute_hop_distances(source, neighbours)
    expected = [
        (
            node,
            distance,
            min(
                (
                    neighbour
                    for neighbour in neighbours[node]
                    if distances[neighbour] == distance - 1
                ),
                default=None,
            ),
        )
        for node, distance in sorted(distances.items())
    ]
    sources_df = create_df(spark, "node bigint", [(source,)])
    result_df = graph.bfs_distances(
        create_df(spark, "node bigint, group bigint", memberships), sources_df
    )
    assert max(distances.values()) > 3 and len(distances) < len(neighbours)
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("edges_per_chunk", [5, graph.EDGES_PER_CHUNK])
def test_connected_components_with_long_chain_across_partitions(
    spark, rng, monkeypatch, edges_per_chunk
):
    monkeypatch.setattr(graph, "EDGES_PER_CHUNK", edges_per_chunk)
    nodes = rng.sample(range(-500, 500), 400)
    chain = [(node, group) for group in range(199) for node in nodes[group : group + 2]]
    memberships = (
        chain
        + [(node, 1000) for node in nodes[200:300]]
        + [(n, 2000 + n % 40) for n in nodes[300:]]
    )
    neighbours = build_adjacency(memberships)
    expected = sorted(
        (node, min(compute_hop_distances(node, neighbours))) for node in nodes
    )
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        assert (
            collect_sorted_rows(
                graph.connected_components(
                    create_df(spark, "node bigint, group bigint", memberships)
                )
            )
            == expected
        )
