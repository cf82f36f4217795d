"""Mix the sources of a corpus to target weights by Poisson resampling.

A source's sampling rate is the expected number of copies per document needed to reach its target share.
Each document's copy count is drawn from a Poisson distribution with that mean, using inverse transform
sampling on a hash of its id. Draws are independent of other rows and of the partitioning, so a retried
task produces the same copies in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filmhouse.functions.sql import exprs, literal, quote_identifier
from filmhouse.llm.cargo import PassthroughColumns
from filmhouse.operators.joins import (
    lookup_join,
    get_shuffle_partitions,
    with_global_aggregates,
)
from filmhouse.workspace import materialize

# Copies are generated in bundles of this size. If any rate exceeds it, bundles are repartitioned to avoid skew.
COPIES_PER_BUNDLE = 256
# The CDF covers this many standard deviations on each side of the mean; the tails are below a draw's precision.
_POISSON_TAIL_STDDEVS = 10


@dataclass(frozen=True)
class MixConfig:
    """The target composition and size of a data mix.

    ``weights`` maps each source to its weight; omitted sources get zero, and the key None matches the null
    source. By default, a source's weight is its size to the power ``1 / temperature``. Shares are the
    weights of the sources present, normalized to sum to 1. The expected size of the mix is ``epochs`` times
    that of the corpus. Both are measured by the SQL expression ``size``, where nulls and values below 1
    count as 1.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    size: str = "octet_length(text)"
    source_column: str = "source"
    id_column: str = "doc_id"
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= value < math.inf
            for value in (self.epochs, *(self.weights or {}).values())
        ):
            raise ValueError("Weights and epochs must be finite and not negative.")
        if not self.temperature > 0:
            raise ValueError("The temperature must be positive.")


def compute_sampling_rates(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``source`` with its ``size``, its target ``share`` and the sampling ``rate`` needed to reach it."""
    sizes = docs.groupBy(
        expr(f"string({quote_identifier(config.source_column)}) AS source")
    ).agg(*exprs(f"sum(greatest(bigint({config.size}), 1)) AS size"))
    if config.weights is None:
        weight_expr = f"power(size, {1 / config.temperature}D)"
    else:
        cases = "".join(
            f"WHEN source <=> {literal(name)} THEN {value}D "
            for name, value in config.weights.items()
        )
        weight_expr = f"CASE {cases}ELSE 0D END" if cases else "0D"
    weighted = materialize(sizes).selectExpr("*", f"{weight_expr} AS weight")
    return with_global_aggregates(
        weighted, weighted, "sum(size) AS size", "sum(weight) AS weight"
    ).selectExpr(
        "source",
        "size",
        "coalesce(try_divide(weight, overall.weight), 0D) AS share",
        f"share * {config.epochs}D * overall.size / size AS rate",
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, *, numbered: bool = True
) -> DataFrame:
    """Return a sampled number of copies (possibly zero) of each document, shuffled across all partitions.

    If ``numbered`` is true, the columns ``copy`` (zero-based) and ``shuffle_key`` (the sort key) are added
    or replaced. All other columns are preserved. A null source counts as a separate source, and null or
    empty texts are sampled like any other. Within a source, rows with the same id, including null, get the
    same number of copies. The result is empty if the input is empty or all sources present have zero weight.
    """
    added_columns = ("copy", "shuffle_key") if numbered else ()
    passthrough = PassthroughColumns(docs, replaces=added_columns)
    hashed_docs = docs.selectExpr(
        *passthrough.loaded(),
        f"array(string({quote_identifier(config.source_column)})) AS origin",
        f"xxhash64({config.seed}L, {quote_identifier(config.id_column)}) AS draw",
    )
    cdf_tables = materialize(
        _build_poisson_cdf_tables(compute_sampling_rates(docs, config))
    )
    n_copies_expr = f"least_count + size(filter(cumulative, p -> p <= shiftrightunsigned(draw, 11) / {2**53}D))"
    bundles = (
        lookup_join(hashed_docs, cdf_tables, ["origin"])
        .selectExpr("* EXCEPT (cumulative)", f"{n_copies_expr} AS n_copies")
        .selectExpr(
            "*",
            f"explode(if(n_copies > 0, sequence(0L, n_copies - 1, {COPIES_PER_BUNDLE}L), NULL)) AS first",
        )
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    if not cdf_tables.filter(f"rate > {COPIES_PER_BUNDLE}").isEmpty():
        bundles = bundles.repartition(n_partitions, "draw", "first")
    copies = bundles.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {COPIES_PER_BUNDLE}, n_copies) - 1)) AS copy",
    ).selectExpr("*", "shiftrightunsigned(xxhash64(draw, copy), 1) AS shuffle_key")
    # The keys are uniform, so equal-width ranges give balanced partitions without a global sort's sampling pass.
    partition_id = expr(
        f"int(shiftright(shiftright(shuffle_key, 32) * {n_partitions}, 31))"
    )
    shuffled = copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
    return shuffled.selectExpr(*passthrough.unloaded(), *added_columns)


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Return each source's Poisson CDF as the array ``cumulative``, starting at the count ``least_count``."""
    half_width = f"{_POISSON_TAIL_STDDEVS} * (sqrt(rate) + 2)"
    running_window = "OVER (PARTITION BY source ORDER BY n)"
    return (
        rates.filter("rate > 0")
        .selectExpr(
            "source", "rate", f"greatest(floor(rate - {half_width}), 0) AS least_count"
        )
        .selectExpr(
            "*", f"explode(sequence(least_count, ceil(rate + {half_width}))) AS n"
        )
        .selectExpr(
            "*",
            f"exp(sum(if(n = least_count, 0D, ln(rate / n))) {running_window}) AS mass",
        )
        .selectExpr("*", f"sum(mass) {running_window} AS mass_so_far")
        .groupBy("source", "rate", "least_count")
        .agg(
            *exprs(
                "sort_array(collect_list(mass_so_far)) AS masses",
                "max(mass_so_far) AS total",
            )
        )
        .selectExpr(
            "array(source) AS origin",
            "rate",
            "least_count",
            "transform(masses, m -> m / total) AS cumulative",
        )
    )
