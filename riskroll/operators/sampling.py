"""Seeded splits, stratified folds and class-balanced resampling.

All randomness is a hash of (seed, id) or (seed, draw number), so results
depend only on the data and the seed, never on partitioning, task order or
retries after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.columns import col
from riskroll.functions.hashing import HASH_RANGE, seeded_hash, seeded_uniform64
from riskroll.operators.ordering import running_totals


def holdout_flag(key: str, fraction: float = 0.2, seed: int = 666):
    """True for the validation share: ``h(seed, key) < fraction * 2**32``."""
    return seeded_hash(seed, col(key)) < F.lit(fraction * HASH_RANGE)


def holdout_split(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 666,
                  flag: str = "is_valid") -> DataFrame:
    """Add ``flag``: a seeded, unstratified validation marker (``fraction`` in expectation)."""
    return df.withColumn(flag, holdout_flag(key, fraction, seed))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42,
                     fold: str = "fold") -> DataFrame:
    """Add ``fold``: within each label value, rows ordered by ``(h(seed, key), key)`` take
    positions 0, 1, 2, ... and ``fold = position mod k``, so fold sizes per class differ
    by at most one.  Positions come from bucketed running counts, not a class-wide window.
    """
    h = seeded_hash(seed, col(key))
    keyed = df.withColumn("__h", h)
    ranked = running_totals(keyed, [label], ["__h", key], F.col("__h"), position="__pos")
    return ranked.withColumn(fold, ((F.col("__pos") - 1) % k).cast("int")).drop("__h", "__pos")


def class_index(df: DataFrame, key: str, label: str, index: str = "__idx") -> DataFrame:
    """``(label, index, key)`` with a 0-based dense index of the keys within each class."""
    ranked = running_totals(df.select(col(label), col(key)), [label], [key], col(key).cast("double"),
                            position="__pos")
    return ranked.select(col(label), (F.col("__pos") - 1).alias(index), col(key))


def balanced_resample(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    label: str,
    n_batches: int = 1000,
    batch_size: int = 250,
    pos_ratio: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Draw ``n_batches`` batches of ``batch_size`` rows with replacement, with exactly
    ``round(batch_size * pos_ratio)`` label-1 draws per batch and the rest label 0.

    Draw ``(batch, slot)`` picks the member of its class at index
    ``xxhash64(seed, batch, slot) mod class size``; the draws are generated by
    ``spark.range`` and joined to the class index, so nothing is collected.
    Returns ``(batch, slot, key)``.  An empty class is an error.
    """
    return draw_batches(spark, class_index(df, key, label), key, label, n_batches, batch_size, pos_ratio, seed)


def draw_batches(spark: SparkSession, indexed: DataFrame, key: str, label: str, n_batches: int, batch_size: int,
                 pos_ratio: float, seed: int) -> DataFrame:
    """The draws of :func:`balanced_resample` from rows that :func:`class_index` has numbered; many draws can share the numbers."""
    n_pos = int(round(batch_size * pos_ratio))
    sizes = {int(r[0]): int(r[1]) for r in indexed.groupBy(col(label)).count().collect() if r[0] is not None}
    for cls in (0, 1):
        if sizes.get(cls, 0) == 0:
            raise ValueError(f"class {cls} has no rows to draw from")
    draws = spark.range(n_batches * batch_size).select(
        (F.col("id") / batch_size).cast("int").alias("batch"),
        (F.col("id") % batch_size).cast("int").alias("slot"),
    )
    draws = draws.withColumn("__cls", F.when(F.col("slot") < n_pos, 1).otherwise(0))
    u = seeded_uniform64(seed, F.col("batch"), F.col("slot"))
    draws = draws.withColumn(
        "__idx", F.when(F.col("__cls") == 1, F.pmod(u, F.lit(sizes[1]))).otherwise(F.pmod(u, F.lit(sizes[0]))))
    joined = draws.join(indexed.withColumnRenamed(label, "__cls"), ["__cls", "__idx"], "inner")
    return joined.select("batch", "slot", col(key))
