"""Exact set overlap and set similarity joins.

The input has ``owner`` and ``element`` columns; each owner's distinct elements form its set.
A naive self-join on ``element`` would be quadratic in the frequency of the most common element. Three
optimizations mitigate that without dropping any matching pair:

* Prefix filter. With all sets sorted by ascending element frequency, a pair is found at its rarest
  shared element, so each set's most frequent elements generate no candidates (Xiao, Wang, Lin and Yu,
  "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008).
* Bitmap filter. A 128-bit sketch of each set gives an upper bound on the overlap, so most false
  positives are pruned inside the join and are never shuffled.
* Tiling. The self-join for an element that still has many owners is split across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmhouse.functions.sql import exprs
from filmhouse.operators.joins import lookup_join
from filmhouse.operators.running import number_rows
from filmhouse.workspace import materialize, materialize_if_large

TILE_SIZE = 2000

_BIT = "pmod(xxhash64(element), 128)"
_SKETCH = f"""struct(
    count(*) AS size,
    bit_or(if({_BIT} < 64, shiftleft(1L, {_BIT}), 0)) AS low,
    bit_or(if({_BIT} >= 64, shiftleft(1L, {_BIT} - 64), 0)) AS high
) AS sketch"""

# Each bit set in only one sketch implies at least one element that is not shared.
_OVERLAP_UPPER_BOUND = """least(
    a.sketch.size - bit_count(a.sketch.low & ~b.sketch.low) - bit_count(a.sketch.high & ~b.sketch.high),
    b.sketch.size - bit_count(b.sketch.low & ~a.sketch.low) - bit_count(b.sketch.high & ~a.sketch.high)
)"""


def find_overlapping_pairs(
    memberships: DataFrame, *, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs of owners that share two or more elements.

    ``memberships`` must also have a column ``value`` that depends only on the element. The result has
    ``owner_a`` < ``owner_b``, ``n_shared``, and the ``min_value`` and ``max_value`` of the shared
    elements.
    """
    memberships = materialize(_with_frequency(memberships))
    owner_stats = memberships.groupBy("owner").agg(
        *exprs(_SKETCH, "max(struct(frequency, element)) AS commonest")
    )
    prefixes = lookup_join(memberships, owner_stats, ["owner"]).filter(
        "frequency > 1 AND element != commonest.element"
    )
    prefix_overlaps = (
        _generate_candidate_pairs(
            prefixes.drop("frequency"), f"{_OVERLAP_UPPER_BOUND} >= 2", tile_size
        )
        .selectExpr(
            "a.owner AS owner_a",
            "b.owner AS owner_b",
            "a.value",
            # Of the two elements excluded from the prefixes, only the rarer can be in the other owner's set.
            "least(a.commonest, b.commonest).element AS element",
            "if(a.commonest < b.commonest, b.owner, a.owner) AS owner",
        )
        .groupBy("owner_a", "owner_b", "owner", "element")
        .agg(
            *exprs(
                "count(*) AS n_met",
                "min(value) AS min_value",
                "max(value) AS max_value",
            )
        )
    )
    return (
        lookup_join(
            materialize_if_large(prefix_overlaps),
            memberships,
            ["owner", "element"],
            "left",
        )
        .selectExpr(
            "owner_a",
            "owner_b",
            "n_met + int(frequency IS NOT NULL) AS n_shared",
            "least(min_value, value) AS min_value",
            "greatest(max_value, value) AS max_value",
        )
        .filter("n_shared >= 2")
    )


def find_similar_sets(
    memberships: DataFrame,
    min_shared: int,
    min_jaccard: float,
    *,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``owner_a`` < ``owner_b``, ``n_shared`` and ``jaccard`` for the pairs that meet both thresholds."""

    def threshold_predicate(overlap_size: str, union_size: str) -> str:
        return f"{overlap_size} >= {min_shared} AND {overlap_size} / ({union_size}) >= double({min_jaccard})"

    memberships = materialize(_with_frequency(memberships))
    ranked = number_rows(memberships, ["owner"], ["frequency", "element"], "rank")
    prefixes = (
        lookup_join(
            ranked,
            memberships.groupBy("owner").agg(*exprs(_SKETCH)),
            ["owner"],
            like=memberships,
        )
        .filter("frequency > 1")
        .selectExpr("owner", "element", "sketch", "sketch.size - rank + 1 AS n_left")
        .filter(threshold_predicate("n_left", "sketch.size"))
    )
    max_overlap = f"least(a.n_left, b.n_left, {_OVERLAP_UPPER_BOUND})"
    candidates = materialize(
        _generate_candidate_pairs(
            prefixes,
            threshold_predicate(
                max_overlap, f"a.sketch.size + b.sketch.size - {max_overlap}"
            ),
            tile_size,
        )
        .selectExpr(
            "a.owner AS owner_a",
            "b.owner AS owner_b",
            "a.sketch.size + b.sketch.size AS n_both",
        )
        .distinct()
    )
    return (
        lookup_join(
            memberships.selectExpr("owner AS owner_a", "element"),
            candidates,
            ["owner_a"],
        )
        .join(
            memberships.selectExpr("owner AS owner_b", "element"),
            ["owner_b", "element"],
        )
        .groupBy("owner_a", "owner_b", "n_both")
        .agg(*exprs("count(*) AS n_shared"))
        .filter(threshold_predicate("n_shared", "n_both - n_shared"))
        .selectExpr(
            "owner_a",
            "owner_b",
            "n_shared",
            "n_shared / (n_both - n_shared) AS jaccard",
        )
    )


def _with_frequency(memberships: DataFrame) -> DataFrame:
    frequencies = memberships.groupBy("element").agg(*exprs("count(*) AS frequency"))
    return lookup_join(memberships, frequencies, ["element"]).distinct()


def _generate_candidate_pairs(
    prefixes: DataFrame, condition: str, tile_size: int
) -> DataFrame:
    """Self-join on ``element``, returning structs ``a`` and ``b`` of different owners that meet ``condition``."""
    prefixes = materialize(prefixes)
    member_struct = (
        f"struct({', '.join(name for name in prefixes.columns if name != 'element')})"
    )
    hot_elements = (
        prefixes.groupBy("element")
        .agg(*exprs(f"ceil(count(*) / {tile_size}) AS n_bands"))
        .filter("n_bands > 1")
    )
    tiled = lookup_join(prefixes, hot_elements, ["element"], "left").selectExpr(
        "element",
        f"{member_struct} AS member",
        "pmod(xxhash64(owner), coalesce(n_bands, 1)) AS own_band",
        "explode(sequence(0L, coalesce(n_bands, 1) - 1)) AS other_band",
    )
    left = tiled.selectExpr(
        "element", "member AS a", "own_band AS band_a", "other_band AS band_b"
    )
    right = tiled.selectExpr(
        "element", "member AS b", "other_band AS band_a", "own_band AS band_b"
    )
    pairs = left.join(right.hint("merge"), ["element", "band_a", "band_b"])
    return pairs.filter(f"a.owner < b.owner AND {condition}")
