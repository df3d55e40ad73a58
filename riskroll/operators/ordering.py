"""Global running totals and positions without a single-task window.

Several operators need a row's position, or a running sum, over a whole
ordered table: ranks of vocabulary values, fold positions within a class,
cumulative positives and negatives down a score.  A window with no (or a
coarse) partition sends the whole table to one task.  Instead:

1. rows are cut into buckets along a numeric proxy of the sort order, using
   approximate quantiles of the proxy (a bounded sketch, computed in parallel);
2. totals per (group, bucket) are summed -- a table of at most groups x buckets
   rows -- and turned into bucket offsets;
3. a window partitioned by (group, bucket) adds the running sum within each
   bucket, and the offset of the bucket completes it.

Each window partition holds about ``rows_per_bucket`` rows.  The proxy must be
monotone in the sort order (equal proxies may share a bucket; the window sorts
by the full order inside it).  Below ``rows_per_bucket`` rows the plain window
over the group is used, since it is then bounded anyway.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.sources.checkpoint import cut_lineage

DEFAULT_ROWS_PER_BUCKET = 1_000_000


def utf8_prefix_proxy(value: Column, n_bytes: int = 7) -> Column:
    """A long that never decreases as ``value`` grows in byte (code-point) order.

    It reads the first ``n_bytes`` UTF-8 bytes as a big-endian number, padding
    short strings with zero bytes; strings sharing the prefix share the proxy.
    """
    head = F.hex(F.substring(F.encode(value, "UTF-8"), 1, n_bytes))
    return F.conv(F.rpad(head, 2 * n_bytes, "0"), 16, 10).cast("long")


def _bucket_splits(df: DataFrame, proxy: str, n_buckets: int) -> list[float]:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(10_000, 50 * n_buckets)
    row = df.agg(F.percentile_approx(F.col(proxy).cast("double"), probs, accuracy).alias("q")).first()
    cuts = sorted({float(v) for v in (row["q"] or []) if v is not None and math.isfinite(v)})
    return cuts


def _with_bucket(df: DataFrame, proxy: str, cuts: list[float], out: str) -> DataFrame:
    """Add the index of the bucket of ``proxy``: the number of cut points at or below it.

    ``Bucketizer`` binary-searches the cut points inside the JVM.  NaN comes last, as in Spark's own order.
    """
    if not cuts:
        return df.withColumn(out, F.lit(0))
    splits = [-math.inf, *cuts, math.inf]
    df = df.withColumn("__proxy_d", F.col(proxy).cast("double"))
    b = Bucketizer(splits=splits, inputCol="__proxy_d", outputCol="__bucket_d", handleInvalid="keep")
    return b.transform(df).withColumn(out, F.col("__bucket_d").cast("int")).drop("__proxy_d", "__bucket_d")


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    proxy: Column,
    sums: dict[str, Column] | None = None,
    position: str | None = None,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Add inclusive running sums (and a 1-based position) within ``group`` along ``order``.

    ``order`` must be unique within a group.  ``proxy`` is a numeric, non-null
    expression that never decreases along ``order``.  ``sums`` maps output
    names to the value summed.  ``df`` is computed once and stored for the passes over it.
    """
    sums = dict(sums or {})
    if position:
        sums[position] = F.lit(1).cast("long")
    base = df.withColumn("__proxy", proxy)
    for name, value in sums.items():
        base = base.withColumn(f"__v_{name}", value)
    base = cut_lineage(base)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rows_per_bucket = rows_per_bucket or DEFAULT_ROWS_PER_BUCKET
    n = base.count()
    n_buckets = max(1, math.ceil(n / rows_per_bucket))
    if n_buckets == 1:
        w = Window.partitionBy(*group).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
        out = base
        for name in sums:
            out = out.withColumn(name, F.sum(f"__v_{name}").over(w))
        return out.drop("__proxy", *[f"__v_{name}" for name in sums])

    cuts = _bucket_splits(base, "__proxy", n_buckets)
    bucketed = _with_bucket(base, "__proxy", cuts, "__bucket")
    keys = [*group, "__bucket"]
    totals = bucketed.groupBy(*keys).agg(*[F.sum(f"__v_{name}").alias(f"__t_{name}") for name in sums])
    before = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, *[F.coalesce(F.sum(f"__t_{name}").over(before), F.lit(0)).alias(f"__o_{name}") for name in sums]
    )
    within = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    renamed = offsets.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                             *[F.col(f"__o_{name}") for name in sums])
    cond = [bucketed[k].eqNullSafe(renamed[f"__k{i}"]) for i, k in enumerate(keys)]
    out = bucketed.join(renamed, on=cond, how="left").drop(*[f"__k{i}" for i in range(len(keys))])
    for name in sums:
        out = out.withColumn(name, F.col(f"__o_{name}") + F.sum(f"__v_{name}").over(within))
    drop = ["__proxy", "__bucket", *[f"__v_{x}" for x in sums], *[f"__o_{x}" for x in sums]]
    return out.drop(*drop)
