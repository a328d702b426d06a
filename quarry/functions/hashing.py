"""Seeded, partition-independent pseudo-random values derived from row keys.

``unit_hash(seed, key)`` takes the first eight hex digits of
``md5(seed + ':' + key)`` as an unsigned 32-bit integer and divides by 2^32.
Because it depends only on the seed and the key it gives the same answer
on any number of partitions, in any order and after any retry -- which
``rand()`` and ``randomSplit`` do not promise.  The same definition is easy
to state in SQL, so splits and samples can be checked independently.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def hash_bits(seed: str, key: Column | str) -> Column:
    """First 8 hex digits of md5(seed:key) as a non-negative integer (0 .. 2^32-1)."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def unit_hash(seed: str, key: Column | str) -> Column:
    """Uniform value in [0, 1) from seed and key."""
    return hash_bits(seed, key).cast("double") / F.lit(TWO_32)


def normal_hash(seed_a: str, seed_b: str, key: Column | str) -> Column:
    """Standard normal value by Box-Muller from two independent unit hashes.

    ``a`` is shifted by half a step so the logarithm never sees zero.
    """
    a = (hash_bits(seed_a, key).cast("double") + F.lit(0.5)) / F.lit(TWO_32)
    b = unit_hash(seed_b, key)
    return F.sqrt(F.lit(-2.0) * F.log(a)) * F.cos(F.lit(2.0 * math.pi) * b)


def unit_hash_sql(seed: str, key_sql: str) -> str:
    """The same unit hash written in DuckDB SQL, for reference queries."""
    return (
        f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8)) AS BIGINT) "
        f"/ 4294967296.0)"
    )
