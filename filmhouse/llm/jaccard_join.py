"""Group near-duplicate documents with an exact Jaccard similarity join on parity sketches.

1. Sketch every text and count each sketch word across the corpus. If a match may lack *d* of a sketch's
   words, the two must share one of their *d* + 1 rarest words, the *probes* (prefix filtering). Most
   documents have no probe that occurs elsewhere and are pruned here.
2. Deduplicate identical sets into one *node*. A node's *slack* depends on how many shingles are unique to
   it. Nodes with too many are pruned, so a widely quoted passage alone does not produce candidate pairs.
3. Join nodes on their probes. Buckets with the same leader (the member with the most slack) are merged
   into a *cell*, so that a pair is not compared once per shared probe.
4. In each pass, select the nearest neighbours of a cell's members by Hamming distance, verify these
   candidates against the full sets, and merge components along the resulting edges. Only pairs from
   different components are compared, and passes continue until all have been checked. A group of any size
   is thus connected by a few edges per member, without enumerating its pairs, and no edge that would
   merge two groups is missed.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filmhouse.functions.sql import exprs
from filmhouse.llm.batches import (
    RaggedArray,
    find_run_boundaries,
    chunk_texts,
    to_utf8_bytes,
    rebatch_by_key,
)
from filmhouse.llm.key_counts import CountLookup, map_with_key_counts
from filmhouse.llm.parity_sketches import (
    SimilarityConfig,
    build_bit_sketch,
    hamming_distances,
    build_word_sketches,
)
from filmhouse.operators.graph import connected_components_from_edges
from filmhouse.operators.joins import lookup_join
from filmhouse.operators.ranking import first_per_key, top_per_group
from filmhouse.workspace import materialize, run_and_materialize

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, percent=75)
# A cell's pairwise comparisons are split into tiles of about this many nodes per side.
TILE_NODES = 512
# The first pass selects two candidates per node from one tile. Both limits grow by this factor each pass.
PASS_GROWTH_FACTOR = 8

_CHUNK_BYTES = 256 << 10
_SCREENED_SCHEMA = "doc_id long, n_shingles long, digest binary, shingles array<long>, probes array<long>"
_NODE_SCHEMA = (
    "node long, n_shingles long, probes array<long>, slack long, sketch binary"
)


class _JoinResult(NamedTuple):
    """Documents with their set's ``digest``, each node's shingle set, verified edges, and component labels."""

    docs: DataFrame
    sets: DataFrame
    links: DataFrame
    labels: DataFrame


def find_similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text shorter than the shingle size has one shingle. A null, empty or blank text has none and matches
    nothing. Each input row produces one output row, and rows are matched on text alone, even if their ids
    are duplicated or null; a group with only null ids has a null ``component_id``. Other columns are
    ignored, and an empty input produces an empty result.
    """
    run_join = partial(
        _run_similarity_join, docs, similarity, id_column, text_column, tile_nodes
    )
    return run_and_materialize(
        docs.sparkSession, lambda: _assign_component_ids(run_join())
    )


def find_linking_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return enough similar pairs to connect every group found by ``find_similarity_groups``.

    Each pair has a ``doc_id``, a greater ``other_id`` and their ``jaccard`` similarity. Documents with
    identical sets are paired with the smallest id among them, which represents them in all other pairs.
    Rows with a null id are excluded.
    """
    run_join = partial(
        _run_similarity_join, docs, similarity, id_column, text_column, TILE_NODES
    )
    return run_and_materialize(
        docs.sparkSession, lambda: _build_document_pairs(run_join())
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with a null id or no words are kept. Rows with the same id and text are deduplicated.
    """
    groups = find_similarity_groups(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    duplicate_ids = groups.filter("doc_id != component_id").select(
        groups["doc_id"].alias(id_column)
    )
    deduplicated = docs.join(
        duplicate_ids, docs[id_column] == duplicate_ids[id_column], "left_anti"
    )
    return deduplicated.dropDuplicates([id_column, text_column])


def _run_similarity_join(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    tile_nodes: int,
) -> _JoinResult:
    texts = docs.select(
        docs[id_column].cast("long").alias("doc_id"),
        to_utf8_bytes(docs[text_column]).alias("text"),
    )
    callbacks = (
        partial(_extract_sketch_words, similarity),
        partial(_screen_sets, similarity),
    )
    screened = materialize(
        map_with_key_counts(texts, "length(text) + 32", *callbacks, _SCREENED_SCHEMA)
    )

    distinct_sets = first_per_key(
        screened.filter("size(probes) > 0"), ["digest"], "doc_id"
    )
    sets = materialize(
        distinct_sets.selectExpr(
            "monotonically_increasing_id() AS node", "* EXCEPT (doc_id)"
        )
    )
    callbacks = (_flatten_shingles, partial(_filter_by_overlap_bound, similarity))
    nodes = materialize(
        map_with_key_counts(
            sets.drop("digest"), "8 * n_shingles + 32", *callbacks, _NODE_SCHEMA
        )
    )

    edges, labels = _link_components(_assign_cells(nodes), sets, similarity, tile_nodes)
    return _JoinResult(
        screened.select("doc_id", "n_shingles", "digest"), sets, edges, labels
    )


def _extract_sketch_words(similarity: SimilarityConfig, block: pa.Table) -> np.ndarray:
    texts = block["text"]
    set_chunks = (
        similarity.sets(texts[chunk]) for chunk in chunk_texts(texts, _CHUNK_BYTES)
    )
    return np.concatenate(
        [build_word_sketches(sets, similarity).words.values for sets in set_chunks]
    )


def _screen_sets(
    similarity: SimilarityConfig, block: pa.Table, get_counts: CountLookup
) -> pa.Table:
    """Return each set's size and digest. The first occurrence of a set with probes also gets its probes and shingles."""
    sizes, digests, shingles, probes = [], [], [], []
    seen = set()
    for chunk in chunk_texts(block["text"], _CHUNK_BYTES):
        sets = similarity.sets(block["text"][chunk])
        probes_by_set = _select_probes(sets, similarity, get_counts)
        for set_idx, shingle_set in enumerate(sets.rows()):
            digest = hashlib.blake2b(shingle_set, digest_size=16).digest()
            is_candidate = set_idx in probes_by_set and digest not in seen
            seen.add(digest)
            sizes.append(len(shingle_set))
            digests.append(digest)
            shingles.append(shingle_set.view(np.int64) if is_candidate else [])
            probes.append(
                np.concatenate(probes_by_set[set_idx]).view(np.int64)
                if is_candidate
                else []
            )
    list_columns = {
        "shingles": pa.array(shingles, pa.list_(pa.int64())),
        "probes": pa.array(probes, pa.list_(pa.int64())),
    }
    return pa.table(
        {"doc_id": block["doc_id"], "n_shingles": sizes, "digest": digests}
        | list_columns
    )


def _select_probes(
    sets: RaggedArray, similarity: SimilarityConfig, get_counts: CountLookup
) -> dict[int, list[np.ndarray]]:
    """Return each sketch's rarest words, keyed by set index and excluding words that occur only once."""
    set_idx, max_missing, words = build_word_sketches(sets, similarity)
    counts = RaggedArray(get_counts(words.values), words.offsets)
    n_singletons = counts.sums(counts.values == 1)
    probes_by_set = defaultdict(list)
    for i in np.flatnonzero(n_singletons <= max_missing):
        rarest_first = np.lexsort((words.row(i), counts.row(i)))
        probes_by_set[set_idx[i]].append(
            words.row(i)[rarest_first[n_singletons[i] : max_missing[i] + 1]]
        )
    return probes_by_set


def _flatten_shingles(block: pa.Table) -> np.ndarray:
    return RaggedArray.of_lists(block["shingles"]).values.view(np.uint64)


def _filter_by_overlap_bound(
    similarity: SimilarityConfig, block: pa.Table, get_counts: CountLookup
) -> pa.Table:
    """Keep the sets that overlap enough with the union of all other sets, and add their slack and bit sketch."""
    sets = RaggedArray.of_lists(block["shingles"])
    n_unshared = sets.sums(get_counts(sets.values.view(np.uint64)) == 1)
    candidate_idx = np.flatnonzero(
        similarity.largest_partner(sets.sizes - n_unshared) >= sets.sizes
    )
    return (
        block.select(["node", "n_shingles", "probes"])
        .append_column("slack", pa.array(similarity.slack(sets.sizes, n_unshared)))
        .take(candidate_idx)
        .append_column(
            "sketch",
            pa.array(
                [build_bit_sketch(sets.row(i)) for i in candidate_idx], pa.binary()
            ),
        )
    )


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """Return the members of each ``cell``. By the pigeonhole principle, any two similar nodes share a cell."""
    buckets = nodes.selectExpr("node", "slack", "explode(probes) AS word")
    leaders = buckets.groupBy("word").agg(
        *exprs("max(struct(slack, node)) AS leader", "count(*) AS n_members")
    )
    with_leader = lookup_join(
        buckets,
        materialize(leaders.filter("n_members > 1").drop("n_members")),
        ["word"],
    )
    cells = (
        with_leader.filter("slack + leader.slack >= 0")
        .selectExpr("leader.node AS cell", "node")
        .distinct()
    )
    return materialize(cells.join(nodes.drop("probes"), "node"))


def _link_components(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, tile_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the verified edges and the ``component`` of every ``node`` that has an edge."""
    edges = members.selectExpr("node", "node AS other", "1D AS jaccard").limit(0)
    labels = members.selectExpr("node", "node AS component").limit(0)
    members = members.selectExpr("*", "node AS component")
    top_k, n_tiles = 2, 1
    while not (
        active_cells := materialize(_find_multi_component_cells(members, tile_nodes))
    ).isEmpty():
        active_members = materialize(lookup_join(members, active_cells, ["cell"]))
        candidates = materialize(
            _generate_candidate_pairs(active_members, similarity, top_k, n_tiles)
        )
        if not (
            new_edges := materialize(_verified(candidates, sets, similarity))
        ).isEmpty():
            edges = edges.union(new_edges)
            labels = materialize(
                connected_components_from_edges(edges.select("node", "other"))
            )
        if (
            candidates.filter(f"place = {top_k}").isEmpty()
            and active_cells.filter(f"n_across > {n_tiles}").isEmpty()
        ):
            break
        members = (
            active_members.select("cell", "node", "n_shingles", "slack", "sketch")
            .join(labels, "node", "left")
            .selectExpr(
                "* EXCEPT (component)", "coalesce(component, node) AS component"
            )
        )
        top_k = top_k * PASS_GROWTH_FACTOR
        n_tiles = n_tiles * PASS_GROWTH_FACTOR
    return edges, labels


def _find_multi_component_cells(members: DataFrame, tile_nodes: int) -> DataFrame:
    """Return the cells that span multiple components, with the largest (``main``) and the tile grid dimensions."""
    return (
        members.groupBy("cell", "component")
        .count()
        .groupBy("cell")
        .agg(*exprs("sum(count) AS n_members", "max(struct(count, component)) AS main"))
        .filter("n_members > main.count")
        .selectExpr(
            "cell",
            "main.component AS main",
            f"ceil((n_members - main.count) / {tile_nodes}) AS n_down",
            f"ceil(n_members / {tile_nodes}) AS n_across",
        )
    )


def _generate_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig, top_k: int, n_tiles: int
) -> DataFrame:
    """Pair each node outside a cell's main component with its ``top_k`` neighbours in the first ``n_tiles`` tiles."""
    columns = (
        "node",
        "component",
        "n_shingles",
        "slack",
        "sketch",
        "xxhash64(cell, down, across) AS tile",
    )
    queries = members.filter("component != main").selectExpr(
        "*",
        "pmod(xxhash64(node), n_down) AS down",
        f"explode(sequence(0L, least(n_across, {n_tiles}) - 1)) AS across",
    )
    targets = (
        members.selectExpr(
            "*", "if(node = cell, 0L, pmod(xxhash64(node), n_across)) AS across"
        )
        .filter(f"across < {n_tiles}")
        .selectExpr("*", "explode(sequence(0L, n_down - 1)) AS down")
    )
    neighbours = (
        queries.selectExpr(*columns, "true AS seeks")
        .union(targets.selectExpr(*columns, "false AS seeks"))
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_nearest_in_tiles, similarity, top_k),
            "node long, other long, distance double",
        )
        .repartition("node")
        .groupBy("node", "other")
        .agg(*exprs("min(distance) AS distance"))
    )
    return top_per_group(neighbours, ["node"], "distance, other", top_k)


def _find_nearest_in_tiles(
    similarity: SimilarityConfig, top_k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile"):
        columns = ("node", "component", "n_shingles", "slack", "seeks", "tile")
        node, component, size, slack, is_query, tile = (
            tiles[name].to_numpy() for name in columns
        )
        sketches = tiles["sketch"].to_pylist()
        max_match_size = similarity.largest_partner(size)
        results = []
        for start, stop in pairwise(find_run_boundaries(tile).tolist()):
            row_idx = np.arange(start, stop)
            a = row_idx[is_query[start:stop], None]
            b = row_idx[~is_query[start:stop]]
            within_bounds = (
                (size[a] <= max_match_size[b])
                & (size[b] <= max_match_size[a])
                & (slack[a] + slack[b] >= 0)
            )
            query_pos, target_pos = np.nonzero(
                within_bounds & (component[a] != component[b])
            )
            query, target = a[query_pos, 0], b[target_pos]
            max_distance = similarity.largest_difference(size[query] + size[target])
            distance = hamming_distances(
                sketches[start:stop], query - start, target - start
            ) / (max_distance + 1)
            nearest = np.flatnonzero(distance < 1)
            nearest = nearest[np.lexsort((distance[nearest], query[nearest]))]
            nearest = nearest[
                np.arange(len(nearest))
                - np.searchsorted(query[nearest], query[nearest])
                < top_k
            ]
            results.append(
                (node[query[nearest]], node[target[nearest]], distance[nearest])
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*results, strict=True))),
            ["node", "other", "distance"],
        )


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
    pairs = candidates.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    with_left = lookup_join(
        pairs.distinct(),
        sets.selectExpr("node", "shingles AS one"),
        ["node"],
        like=pairs,
    )
    with_both = lookup_join(
        with_left,
        sets.selectExpr("node AS other", "shingles AS two"),
        ["other"],
        like=pairs,
    )
    return (
        with_both.selectExpr(
            "*", "explode(array(size(array_intersect(one, two)))) AS n_shared"
        )
        .selectExpr(
            "node", "other", "n_shared", "size(one) + size(two) - n_shared AS n_united"
        )
        .filter(f"100L * n_shared >= {similarity.percent}L * n_united")
        .selectExpr("node", "other", "n_shared / n_united AS jaccard")
    )


def _group_identical_sets(join_result: _JoinResult) -> DataFrame:
    """Return each non-empty set's ``digest``, document count (``n_docs``) and smallest document id (``first``)."""
    non_empty = join_result.docs.filter("n_shingles > 0")
    return non_empty.groupBy("digest").agg(
        *exprs("min(doc_id) AS first", "count(*) AS n_docs")
    )


def _assign_component_ids(join_result: _JoinResult) -> DataFrame:
    """Label each document with the smallest id in its connected component, including documents with identical sets."""
    exact_groups = _group_identical_sets(join_result)
    linked = materialize(
        exact_groups.join(
            join_result.sets.select("digest", "node").join(join_result.labels, "node"),
            "digest",
        )
    )
    min_ids = linked.groupBy("component").agg(*exprs("min(first) AS first"))
    component_ids = (
        lookup_join(linked.select("digest", "component"), min_ids, ["component"])
        .select("digest", "first")
        .union(exact_groups.filter("n_docs > 1").select("digest", "first"))
        .groupBy("digest")
        .agg(*exprs("min(first) AS first"))
    )
    labelled = lookup_join(
        join_result.docs, materialize(component_ids), ["digest"], "left"
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(first, doc_id) AS component_id"
    )


def _build_document_pairs(join_result: _JoinResult) -> DataFrame:
    exact_groups = materialize(_group_identical_sets(join_result))
    min_ids = materialize(
        exact_groups.join(join_result.sets, "digest").select("node", "first")
    )
    near_pairs = lookup_join(join_result.links, min_ids, ["node"])
    near_pairs = lookup_join(
        near_pairs, min_ids.toDF("other", "doc_id"), ["other"], like=join_result.links
    )
    exact_pairs = lookup_join(
        join_result.docs, exact_groups.filter("n_docs > 1"), ["digest"]
    ).selectExpr("*", "1D AS jaccard")
    columns = (
        "least(first, doc_id) AS doc_id",
        "greatest(first, doc_id) AS other_id",
        "jaccard",
    )
    return (
        near_pairs.selectExpr(*columns)
        .union(exact_pairs.selectExpr(*columns))
        .filter("doc_id < other_id")
        .distinct()
    )
