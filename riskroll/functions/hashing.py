"""Seeded, repartition-proof pseudo-random numbers.

``seeded_hash(seed, key)`` is the first eight hex digits of
``md5('<seed>:<key>')`` read as an unsigned 32-bit integer.  It depends only on
the seed and the key, so splits and folds built on it are the same whatever the
partitioning, the row order or the number of executors, and any SQL engine with
``md5`` reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def seeded_hash(seed, key: Column) -> Column:
    """md5-based hash of ``'<seed>:<key>'`` in ``[0, 2**32)``, as a long.

    ``seed`` is a Python value or a column (for one hash per row and seed).
    """
    prefix = F.concat(seed.cast("string"), F.lit(":")) if isinstance(seed, Column) else F.lit(f"{seed}:")
    text = F.concat(prefix, key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def seeded_uniform64(seed: int, *parts: Column) -> Column:
    """A 64-bit hash of ``(seed, parts...)`` for drawing among very many rows."""
    return F.xxhash64(F.lit(seed).cast("long"), *parts)
