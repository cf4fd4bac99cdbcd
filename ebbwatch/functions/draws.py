"""Deterministic pseudo-random values derived from a hash of the row key.

Unlike `rand()`, they do not depend on row order or partitioning, so they are reproducible across
reruns and task retries. Different namespaces produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def random_bits(key: Column | str, namespace: str, seed: int) -> Column:
    """Hash the seed, namespace and key into 64 pseudo-random bits."""
    return F.xxhash64(F.lit(f"{seed}:{namespace}"), key)


def uniform(key: Column | str, namespace: str, seed: int) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = F.shiftrightunsigned(random_bits(key, namespace, seed), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def random_int(n: int, key: Column | str, namespace: str, seed: int) -> Column:
    """Return a pseudo-random integer from 1 to `n` inclusive."""
    return F.pmod(random_bits(key, namespace, seed), n) + 1
