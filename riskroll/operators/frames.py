"""Row-set plumbing: stacking labelled and unlabelled rows, splitting them back,
separating id and label from features, and deterministic head samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.functions.columns import col


def stack_train_test(
    train: DataFrame, test: DataFrame, label: str = "target", flag: str = "is_train"
) -> DataFrame:
    """UNION ALL by column name; the label becomes double and is NULL on test rows.

    ``flag`` records the side each row came from, so the stack can be undone
    without relying on row positions.
    """
    t = train.withColumn(label, col(label).cast("double")).withColumn(flag, F.lit(True))
    u = test.withColumn(flag, F.lit(False))
    if label not in test.columns:
        u = u.withColumn(label, F.lit(None).cast("double"))
    stacked = t.unionByName(u, allowMissingColumns=True)
    return stacked


def split_labelled(df: DataFrame, flag: str = "is_train") -> tuple[DataFrame, DataFrame]:
    """Undo :func:`stack_train_test`: (flag true rows, flag false rows), without the flag."""
    keep = [col(c) for c in df.columns if c != flag]
    return df.filter(col(flag)).select(*keep), df.filter(~col(flag)).select(*keep)


def separate_roles(df: DataFrame, key: str, label: str) -> tuple[DataFrame, DataFrame]:
    """(features with the key, (key, label)); no feature column is the label."""
    features = df.select(*[col(c) for c in df.columns if c != label])
    labels = df.select(col(key), col(label))
    return features, labels


def class_filter(df: DataFrame, label: str, value) -> DataFrame:
    """Rows whose label equals ``value``; NULL labels are never selected."""
    return df.filter(col(label) == F.lit(value))


def head_sample(df: DataFrame, n: int | None, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (all rows when ``n`` is None).

    A bare ``limit`` is not repeatable on a distributed table; ordering first
    makes it so.  Spark plans this as a per-partition top-n followed by a merge
    (``TakeOrderedAndProject``), so only ``n`` rows per partition move.
    """
    if n is None:
        return df
    return df.orderBy(*[col(c).asc_nulls_first() for c in order_by]).limit(n)
