"""Data profiles: shapes, label rate, distinct counts, null shares, input checks.

Each profile is one or two aggregations whatever the number of columns; the
results are small tables (one row per table or column).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.functions.columns import col
from riskroll.operators.encode import long_values


def grade(count: Column, warn: int = 10, drop: int = 100) -> Column:
    """'ok' up to ``warn`` values, 'warn' up to ``drop``, 'drop' above."""
    return F.when(count <= warn, "ok").when(count <= drop, "warn").otherwise("drop")


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """``(table_name, row_count, column_count)`` of one table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Shapes of several tables, one row each, in the given order."""
    frames = [table_shape(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def target_rate(df: DataFrame, label: str) -> DataFrame:
    """Rows, mean of the non-null labels, and number of distinct non-null labels."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(col(label).cast("double")).alias("positive_rate"),
        F.count_distinct(col(label)).alias("classes"),
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact ``(column_name, distinct_count)``; NULL counts as one more value when present.

    Values are compared exactly (case, white space and Unicode form matter).
    Distinct (column, value) pairs are found first, map-side combined, so the
    count never holds a column's rows in one task.
    """
    pairs = long_values(df, columns, missing=None).distinct()
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))


def cardinality_profile(df: DataFrame, columns: Sequence[str], warn: int = 10, drop: int = 100) -> DataFrame:
    """Exact distinct counts per column, graded ok / warn / drop."""
    return distinct_counts(df, columns).select(
        "column_name", "distinct_count", grade(F.col("distinct_count"), warn, drop).alias("level"))


def approx_cardinality_profile(df: DataFrame, columns: Sequence[str], warn: int = 10, drop: int = 100,
                               rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of each column's distinct count (NULL as one value), graded.

    One pass with a fixed-size sketch per column: the cost does not grow with
    the number of distinct values, which suits very large inputs.
    """
    aggs = []
    for c in columns:
        aggs.append((F.approx_count_distinct(col(c), rsd).cast("double")
                     + F.max(col(c).isNull().cast("int")).cast("double")).alias(c))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("approx_distinct"))
                                for c in columns]))
    long = wide.select(stack.alias("x")).select("x.*")
    return long.select("column_name", "approx_distinct", grade(F.col("approx_distinct"), warn, drop).alias("level"))


def _missing(name: str, dtype: T.DataType) -> Column:
    c = col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """``(column_name, null_count, null_ratio)`` for each column with a NULL or NaN."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(_missing(f.name, f.dataType)).alias(f"__n{i}") for i, f in enumerate(fields)])
    stack = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
                                for i, f in enumerate(fields)]))
    long = wide.select("__rows", stack.alias("x")).select("__rows", "x.*")
    return long.filter(F.col("null_count") > 0).select(
        "column_name", "null_count", (F.col("null_count") / F.col("__rows")).cast("double").alias("null_ratio"))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """``(key, n)`` rows per non-null key, combined map-side (safe for hot keys)."""
    return df.filter(col(key).isNotNull()).groupBy(col(key)).agg(F.count(F.lit(1)).alias("n"))


def orphan_rows(history: DataFrame, key: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """One row ``(orphan_rows)``: history rows whose key is absent from ``parents``.

    History rows are counted per key before the anti join, so a key that owns a
    large share of the table is one row in the join, not a skewed partition.
    """
    counts = key_counts(history, key)
    known = parents.select(col(parent_key).alias("__pk")).distinct()
    missing = counts.join(known, counts[f"`{key}`"] == known["__pk"], "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"))


def input_check(df: DataFrame, name: str, key: str, orphans: DataFrame | None) -> DataFrame:
    """Size, null and repeated keys, repeated whole rows and orphans of one table.

    Whole rows are grouped once (combined map-side); every count comes from
    that grouped table, so the table is shuffled a single time.
    """
    grouped = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__c"))
    stats = grouped.agg(
        F.sum("__c").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(col(key).isNull(), F.col("__c"))), F.lit(0)).alias("null_keys"),
        F.count_distinct(col(key)).alias("distinct_keys"),
    ).withColumn("table_name", F.lit(name))
    if orphans is not None:
        stats = stats.join(orphans.withColumn("table_name", F.lit(name)), "table_name")
    else:
        stats = stats.withColumn("orphan_rows", F.lit(None).cast("long"))
    return stats.select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(key).alias("key_column"), F.col("null_keys").cast("long").alias("null_keys"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_keys") - F.col("null_keys"))
        .cast("long").alias("repeated_keys"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        "orphan_rows",
    )


def check_unique_keys(report: DataFrame, tables: Sequence[str]) -> None:
    """Raise when any of ``tables`` repeats its key, naming the offending tables."""
    bad = report.filter(F.col("table_name").isin(list(tables)) & (F.col("repeated_keys") > 0)).collect()
    if bad:
        detail = ", ".join(f"{r['table_name']} ({r['repeated_keys']} repeated {r['key_column']})" for r in bad)
        raise ValueError(f"entity tables must not repeat their key: {detail}")


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
