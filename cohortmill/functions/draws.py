"""Deterministic random values. Each depends only on the row key, seed and salt, never on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def random_bits(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return 64 pseudorandom bits per row. Different salts give independent draws from the same seed."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_columns)


def uniform(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1) per row."""
    return shiftrightunsigned(random_bits(seed, salt, *key_columns), 11) / float(2**53)
