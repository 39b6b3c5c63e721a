"""Deterministic pseudorandom values derived from a seed and a row ID.

Unlike `rand()`, these return the same value for a row regardless of partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def random_hash(row_id: Column, seed: int, namespace: str) -> Column:
    """Return a uniformly distributed 64-bit hash, independent across namespaces.

    The last step hashes a single bigint, for which XXH64 is bijective, so distinct IDs never collide.
    """
    return xxhash64(lit(f"{namespace}:{seed}"), row_id.cast("bigint"))


def uniform_index(row_id: Column, seed: int, namespace: str, size: int) -> Column:
    """Return a uniformly distributed integer in [0, `size`)."""
    return pmod(random_hash(row_id, seed, namespace), lit(size))


def uniform_fraction(row_id: Column, seed: int, namespace: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_hash(row_id, seed, namespace), 11) / 2.0**53
