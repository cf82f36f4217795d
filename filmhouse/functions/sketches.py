"""Distinct counts from mergeable sketches, which use fixed memory per group and avoid shuffling the values."""

from __future__ import annotations

# 2^14 registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

# The theta sketch retains every 64-bit hash for up to 2^8 distinct values.
EXACT_COUNT_BITS = 8


def approx_distinct(value: str) -> str:
    """Estimate the number of distinct non-null values with HyperLogLog."""
    return (
        f"hll_sketch_estimate(hll_sketch_agg({_hash_value(value)}, {HLL_LG_CONFIG_K}))"
    )


def count_distinct_low_cardinality(value: str) -> str:
    """Count distinct non-null values. The result is exact up to 256 and a rough estimate above that."""
    return f"theta_sketch_estimate(theta_sketch_agg({_hash_value(value)}, {EXACT_COUNT_BITS}))"


def _hash_value(value: str) -> str:
    """Hash non-null values so that a sketch accepts any type and does not skip empty strings."""
    return f"if({value} IS NULL, NULL, xxhash64({value}))"
