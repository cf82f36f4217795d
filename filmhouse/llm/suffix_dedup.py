"""Deduplicate repeated passages using distributed prefix doubling over a sparse suffix array.

``suffix_sample`` selects the suffixes. Spark sorts their leading byte blocks and replaces each block with
its rank. Each iteration then pairs the rank at a position with the rank of the next block, and sorts and
re-ranks the pairs, doubling the prefix length that a rank represents. Positions with a unique rank are
pruned immediately. When another doubling would exceed the threshold, a final step ranks each window by
its anchor's rank and the flanking bytes on either side. The result is exact because the actual bytes are
compared; only full-text duplicates are identified by SHA-256.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, size, struct, when, xxhash64

from filmhouse.functions.sql import exprs, literals, quote_identifier
from filmhouse.llm.batches import (
    ArrowColumn,
    RaggedArray,
    to_utf8_bytes,
    rebatch_by_key,
)
from filmhouse.llm.cargo import PassthroughColumns
from filmhouse.llm.suffix_sample import Window, sample_suffixes
from filmhouse.operators.joins import lookup_join
from filmhouse.workspace import materialize, run_and_materialize

# Maximum distinct flank variants of one rank to compare in a single task. Larger groups are split.
MAX_VARIANTS = 50_000
# Maximum number of buckets that each split divides a suffix's windows into.
_FAN_OUT = 4
_N_DOUBLINGS = 2


def with_repeated_spans(
    docs: DataFrame,
    min_length: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Add a ``spans`` column with the maximal byte ranges covered by repeated ``min_length``-byte substrings.

    Each span has a ``start`` and an exclusive ``stop`` offset into the text's UTF-8 bytes. All occurrences
    are marked. They may be in the same text and may overlap, but never cross text boundaries. Null, empty
    and short texts have no spans. Every row is counted, so duplicate rows are marked in full; ids may be
    duplicated or null. An existing ``spans`` column is replaced and all other columns are preserved.
    Empty input produces an empty result.
    """
    window = Window(min_length)
    text_bytes = to_utf8_bytes(docs[text_column])
    doc_key = struct(
        docs[id_column].cast("long").alias("id"), xxhash64(text_bytes).alias("hash")
    )
    doc_key = doc_key.cast("struct<id: long, hash: long>").alias("doc")

    def compute_spans() -> DataFrame:
        texts = docs.select(doc_key, text_bytes.alias("bytes")).filter(
            f"length(bytes) >= {min_length}"
        )
        digests = materialize(
            texts.selectExpr(
                "doc", "length(bytes) AS n_bytes", "unhex(sha2(bytes, 256)) AS digest"
            )
        )
        duplicates = materialize(_find_exact_duplicates(digests))
        sample = sample_suffixes(
            texts.join(duplicates.filter("doc != witness"), "doc", "left_anti"),
            digests,
            window,
        )
        sample = materialize(
            sample.selectExpr("monotonically_increasing_id() AS suffix", "*")
        )
        suffixes = sample.filter("context IS NOT NULL").selectExpr(
            "*", "int(anchor - start) AS lead"
        )
        repeated = _find_repeated_windows(
            suffixes, rank_suffixes(suffixes, window.depth), window, max_variants
        )
        matched_spans = repeated.join(
            suffixes.select("suffix", "doc", "anchor"), "suffix"
        ).selectExpr(
            "doc",
            "anchor - farthest AS start",
            f"anchor - nearest + {min_length} AS stop",
        )
        known_spans = sample.filter("copies > 1").select("doc", "start", "stop")
        return _merge_spans(
            matched_spans.union(known_spans).union(
                duplicates.selectExpr("doc", "0", "n_bytes")
            )
        )

    passthrough = PassthroughColumns(docs, replaces=["spans"])
    spans = run_and_materialize(docs.sparkSession, compute_spans)
    docs_with_spans = docs.select(*exprs(*passthrough.loaded()), doc_key).join(
        spans, "doc", "left"
    )
    return docs_with_spans.selectExpr(
        *passthrough.unloaded(), "coalesce(spans, array()) AS spans"
    )


def drop_repeated_passages(
    docs: DataFrame,
    min_length: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans``, including characters split by a span boundary.

    Documents covered entirely by a span are dropped. Those without spans are unchanged, even if null or empty.
    """
    passthrough = PassthroughColumns(docs)
    prepared = docs.selectExpr(
        *passthrough.loaded(),
        f"{quote_identifier(id_column)} AS doc_id",
        f"{quote_identifier(text_column)} AS text",
    )
    return (
        with_repeated_spans(prepared, min_length)
        .filter(
            "NOT exists(spans, span -> span.stop - span.start = octet_length(text))"
        )
        .withColumn(
            "rest",
            _cut(
                "text",
                "spans",
                lambda segment: segment.decode(errors="ignore").encode(),
            ),
        )
        .selectExpr(
            *passthrough.unloaded(
                {text_column: "if(size(spans) > 0, string(rest), text)"}
            )
        )
    )


def bytes_outside_spans(text: Column | str, spans: Column | str) -> Column:
    """Return the bytes of ``text`` that are not covered by ``spans``."""
    return _cut(text, spans, bytes)


def rank_suffixes(suffixes: DataFrame, depth: int) -> DataFrame:
    """Return the ``rank`` of each ``suffix`` whose first ``depth`` bytes are not unique.

    A suffix starts ``lead`` bytes into its ``context``. Ranks follow byte order, and equal prefixes share a rank.
    """
    block_size = depth >> _N_DOUBLINGS
    positions = suffixes.selectExpr(
        "*", f"explode(array({literals(range(0, depth, block_size))})) AS offset"
    )
    blocks = positions.selectExpr(
        "suffix",
        "offset",
        f"substring(context, lead + offset + 1, {block_size}) AS block",
    )
    ranked = _rerank(blocks, ["block"])
    while block_size < depth:
        lead_sql = "lead({}) OVER (PARTITION BY suffix ORDER BY offset)"
        pairs = (
            ranked.selectExpr(
                "*",
                f"{lead_sql.format('offset')} AS reached",
                f"{lead_sql.format('rank')} AS second",
            )
            .filter(
                f"offset % {2 * block_size} = 0 AND reached = offset + {block_size}"
            )
            .selectExpr("suffix", "offset", "rank AS first", "second")
        )
        ranked = _rerank(materialize(pairs), ["first", "second"])
        block_size *= 2
    return materialize(ranked.select("suffix", "rank"))


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return full-text duplicates. Only one representative (``witness``) per group needs suffix sorting."""
    digest_counts = digests.groupBy("digest").agg(
        *exprs("min(doc) AS witness", "count(*) AS n_docs")
    )
    return lookup_join(
        digests, materialize(digest_counts.filter("n_docs > 1")), ["digest"]
    )


def _rerank(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``keys`` with their ``rank`` in sort order, dropping positions whose keys are unique."""
    duplicate_keys = positions.groupBy(*keys).count().filter("count > 1")
    ranks = materialize(
        duplicate_keys.orderBy(*keys).selectExpr(
            *keys, "monotonically_increasing_id() AS rank"
        )
    )
    return lookup_join(positions, ranks, keys).select("suffix", "offset", "rank")


def _find_repeated_windows(
    suffixes: DataFrame, ranks: DataFrame, window: Window, max_variants: int
) -> DataFrame:
    """Return rows giving how many bytes before a ``suffix`` its ``nearest`` and ``farthest`` repeated windows start.

    These two windows overlap, so they cover any others between them. Suffixes with the same rank and
    flanks collapse into one variant, all of whose windows are repeated. Distinct variants are compared
    within a ``cell``, a partition key that is initially the rank.
    """
    flanked = suffixes.selectExpr(
        "suffix",
        "copies",
        "substring(context, 1, lead) AS before",
        f"substring(context, lead + {window.depth + 1}) AS after",
    ).join(ranks.selectExpr("*", "rank AS cell"), "suffix")
    range_exprs = (
        "suffix",
        f"{window.flanks} - length(after) AS nearest",
        "length(before) AS farthest",
    )
    compare = partial(_compare_flanks, window.flanks)
    results = []
    bucket_width = 1 << window.flanks.bit_length()
    while True:
        agg_exprs = exprs("sum(copies) AS copies", "min(suffix) AS suffix")
        variants = materialize(
            flanked.groupBy("cell", "rank", "before", "after").agg(*agg_exprs)
        )
        singletons = variants.filter("copies = 1").selectExpr(*range_exprs)
        results.append(
            flanked.selectExpr(*range_exprs).join(
                singletons, ["suffix", "farthest"], "left_anti"
            )
        )

        skewed_cells = materialize(
            variants.groupBy("cell")
            .count()
            .filter(f"count > {max_variants}")
            .select("cell")
        )
        unskewed = (
            lookup_join(variants, skewed_cells, ["cell"], "left_anti")
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        results.append(
            unskewed.mapInArrow(compare, "suffix long, nearest int, farthest int")
        )
        if bucket_width == 1 or skewed_cells.isEmpty():
            return reduce(DataFrame.unionByName, results)
        bucket_width = max(bucket_width // _FAN_OUT, 1)
        flanked = _partition_variants(
            lookup_join(variants, skewed_cells, ["cell"], "left_semi"),
            window.flanks,
            bucket_width,
        )


def _partition_variants(
    variants: DataFrame, flank_length: int, width: int
) -> DataFrame:
    """Split each variant's windows into buckets of ``width``, hashing each bucket's shared bytes to get its cell."""
    buckets = variants.selectExpr(
        "*",
        f"explode(sequence(({flank_length} - length(after)) div {width} * {width}, length(before), {width})) AS near",
    ).selectExpr("*", f"least(near + {width - 1}, {flank_length}) AS far")
    left_flank_sql = "substring(before, int(greatest(length(before) - {}, 0)) + 1)"
    right_flank_sql = f"substring(after, 1, int({flank_length} - {{}}))"
    return buckets.selectExpr(
        "suffix",
        "copies",
        "rank",
        f"xxhash64(rank, near, {left_flank_sql.format('near')}, {right_flank_sql.format('far')}) AS cell",
        f"{left_flank_sql.format('far')} AS before",
        f"{right_flank_sql.format('near')} AS after",
    )


def _compare_flanks(
    flank_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for variants in rebatch_by_key(batches, "cell"):
        ranks = variants["rank"].to_numpy()
        rank_left = _build_flank_ranker(
            ranks, pc.binary_reverse(variants["before"]), flank_length
        )
        rank_right = _build_flank_ranker(ranks, variants["after"], flank_length)
        n_before, n_after = (
            pc.binary_length(variants[side]).to_numpy() for side in ("before", "after")
        )
        nearest = np.full(len(ranks), flank_length, np.int32)
        farthest = np.full(len(ranks), -1, np.int32)
        for lead in range(flank_length + 1):
            eligible = np.flatnonzero(
                (lead <= n_before) & (flank_length - lead <= n_after)
            )
            pair_keys = rank_left(lead, eligible) * (len(ranks) + 1) + rank_right(
                flank_length - lead, eligible
            )
            _, inverse, counts = np.unique(
                pair_keys, return_inverse=True, return_counts=True
            )
            repeated = eligible[counts[inverse] > 1]
            nearest[repeated], farthest[repeated] = (
                np.minimum(nearest[repeated], lead),
                lead,
            )
        columns = {
            "suffix": variants["suffix"].to_numpy(),
            "nearest": nearest,
            "farthest": farthest,
        }
        yield pa.record_batch(columns).filter(farthest >= 0)


def _build_flank_ranker(
    ranks: np.ndarray, flank_column: ArrowColumn, width: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Sort once by rank and flank, and return a function that ranks given rows by a flank prefix of any length."""
    flanks = RaggedArray.of_bytes(flank_column)
    keys = np.zeros((len(ranks), 8 + width), np.uint8)
    keys[:, :8] = ranks.astype(">i8").view(np.uint8).reshape(-1, 8)
    keys[:, 8:][np.arange(width) < flanks.sizes[:, None]] = flanks.values
    order = np.argsort(keys.view(f"S{8 + width}").ravel())
    differs = keys[order[1:]] != keys[order[:-1]]
    common_prefix_lengths = np.append(
        -1, np.where(differs.any(axis=1), differs.argmax(axis=1) - 8, width)
    )
    inverse_order = np.argsort(order)
    return lambda n_bytes, rows: np.cumsum(common_prefix_lengths < n_bytes)[
        inverse_order[rows]
    ]


def _merge_spans(spans: DataFrame) -> DataFrame:
    over_clause = "OVER (PARTITION BY doc ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    return (
        spans.selectExpr(
            "*", f"start <= max(stop) {over_clause.format('1 PRECEDING')} AS joins"
        )
        .selectExpr(
            "*",
            f"count_if(joins IS NOT TRUE) {over_clause.format('CURRENT ROW')} AS run",
        )
        .groupBy("doc", "run")
        .agg(*exprs("min(start) AS start", "max(stop) AS stop"))
        .groupBy("doc")
        .agg(*exprs("sort_array(collect_list(struct(start, stop))) AS spans"))
    )


def _cut(
    text: Column | str, spans: Column | str, clean_segment: Callable[[bytes], bytes]
) -> Column:
    """Remove ``spans`` from ``text`` and clean each remaining segment. Only texts with spans are sent to Python."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for data, doc_spans in zip(
            texts.to_pylist(), span_lists.to_pylist(), strict=True
        ):
            bounds = [
                0,
                *(
                    offset
                    for span in doc_spans
                    for offset in (span["start"], span["stop"])
                ),
                None,
            ]
            results.append(
                data
                and b"".join(
                    clean_segment(data[a:b])
                    for a, b in zip(bounds[::2], bounds[1::2], strict=True)
                )
            )
        return pa.array(results, pa.binary())

    return coalesce(
        arrow_udf(remove_spans, "binary")(
            when(size(spans) > 0, to_utf8_bytes(text)), spans
        ),
        to_utf8_bytes(text),
    )
