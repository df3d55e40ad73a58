"""Per-entity roll-ups of history tables.

A roll-up is built from *parts*.  Each part contributes aggregate expressions
and the output expressions that finish them, so any mix of counts, sums,
means, modes, recency-weighted means and latest rows over one history table
runs as a single ``groupBy(key).agg(...)``: one shuffle per table.

Every aggregate here is partially aggregated before the shuffle (sums, counts,
min over structs, mode maps).  That matters because one applicant can own a
large share of a history table: the map-side combine folds its rows into one
partial row per input partition, so no reduce task receives the whole hot
group.  Null group keys are dropped: a history row that names no entity
cannot be attached to one.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.functions.columns import col, nan_as_null, numeric_columns, string_columns

MISSING_CATEGORY = "NULL"

# Sums behind means are taken in whole numbers and joined only at the end: whole
# numbers add up alike in any order, so a mean does not depend on partitioning,
# task order, or how rows were split into stream micro-batches.  Amounts with at
# most three decimals count in thousandths, so their sums are free of binary
# fractions.  Other values are split into these three units, largest first.  Half
# a billion values of any size fit; a greater sum fails loudly (ANSI overflow).
UNITS = (2.0**16, 2.0**-18, 2.0**-52)


def exact_sum(x: Column) -> Column:
    """Order-independent sum of a double expression, as double."""
    thousandths = F.rint(x * 1000.0)
    # Below 10**15 a decimal number and its nearest double stand for each other.
    short = (thousandths / 1000.0 == x) & (F.abs(thousandths) < 1e15)
    total = F.sum(F.when(short, thousandths.cast("long")).when(x.isNotNull(), 0)).cast("double") / 1000.0
    x = F.when(short, 0.0).otherwise(x)
    for unit in UNITS:
        whole = (x / F.lit(unit)).cast("long")
        total = total + F.sum(whole).cast("double") * F.lit(unit)
        x = x - whole.cast("double") * F.lit(unit)
    return total


_ids = itertools.count()


@dataclass
class Part:
    """Aggregates of one roll-up statistic and the expressions that finish them."""

    aggs: list[Column] = field(default_factory=list)
    outputs: list[Column] = field(default_factory=list)


def _tag() -> str:
    return f"__p{next(_ids)}_"


def _dtypes(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def rollup(df: DataFrame, key: str, parts: Sequence[Part]) -> DataFrame:
    """One row per non-null key with the outputs of every part, in part order."""
    aggs = [a for p in parts for a in p.aggs]
    outs = [o for p in parts for o in p.outputs]
    grouped = df.filter(col(key).isNotNull()).groupBy(col(key)).agg(*aggs)
    return grouped.select(col(key), *outs)


# ---------------------------------------------------------------- parts


def count_sum_part(df: DataFrame, amount: str, count_name: str, sum_name: str) -> Part:
    """Row count and total of ``amount``; an all-missing total is 0, not NULL."""
    t = _tag()
    amt = nan_as_null(amount, _dtypes(df)[amount]).cast("double")
    return Part(
        aggs=[F.count(F.lit(1)).alias(t + "n"), exact_sum(amt).alias(t + "s")],
        outputs=[F.col(t + "n").alias(count_name),
                 F.coalesce(F.col(t + "s"), F.lit(0.0)).alias(sum_name)],
    )


def mean_part(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> Part:
    """Mean of the non-missing values of each column, as double (NaN is missing)."""
    t = _tag()
    types = _dtypes(df)
    names = list(names) if names is not None else list(columns)
    aggs = []
    outs = []
    for i, c in enumerate(columns):
        x = nan_as_null(c, types[c]).cast("double")
        aggs += [exact_sum(x).alias(f"{t}s{i}"), F.count(x).alias(f"{t}n{i}")]
        outs.append(F.try_divide(F.col(f"{t}s{i}"), F.col(f"{t}n{i}").cast("double")).alias(names[i]))
    return Part(aggs=aggs, outputs=outs)


def category(name: str, missing: str = MISSING_CATEGORY) -> Column:
    """A string column with NULL replaced by the missing-category text."""
    return F.coalesce(col(name), F.lit(missing))


def mode_part(
    columns: Sequence[str], names: Sequence[str] | None = None, missing: str = MISSING_CATEGORY
) -> Part:
    """Most frequent value per column; NULL counts as ``missing``; ties to the smallest value.

    ``mode`` keeps a value -> count map per group and merges the maps across
    partitions, so its memory is bounded by the number of distinct values,
    not by the group's row count.
    """
    t = _tag()
    names = list(names) if names is not None else list(columns)
    aggs = [F.mode(category(c, missing), True).alias(f"{t}{i}") for i, c in enumerate(columns)]
    return Part(aggs=aggs, outputs=[F.col(f"{t}{i}").alias(n) for i, n in enumerate(names)])


def weighted_mean_part(
    df: DataFrame,
    month: str,
    columns: Sequence[str],
    nulls: str = "propagate",
    names: Sequence[str] | None = None,
) -> Part:
    """Recency-weighted mean ``sum(w*x) / sum(w)`` with ``w = -1 / month``.

    Months count back from the application (negative), so recent months weigh
    more.  With ``nulls="propagate"`` a result is NULL when any of the key's
    rows has ``x`` missing, and every result of the key is NULL when any of its
    rows has month 0 (an infinite weight); a row without a month has no weight
    and drops out of both sums.  With ``nulls="skip"``
    each column uses only its rows with ``x`` present and a usable month, and
    is NULL only when there is no such row.  A constant ``x`` gives exactly that
    constant (the ratio of sums alone can be off in the last bit).
    """
    if nulls not in ("propagate", "skip"):
        raise ValueError("nulls must be 'propagate' or 'skip'")
    t = _tag()
    types = _dtypes(df)
    names = list(names) if names is not None else list(columns)
    m = col(month)
    weight = F.try_divide(F.lit(-1.0), m.cast("double"))
    usable_month = m.isNotNull() & (m != 0)
    aggs: list[Column] = []
    if nulls == "propagate":
        aggs += [F.count(F.lit(1)).alias(t + "rows"),
                 F.count(F.when(m == 0, F.lit(1))).alias(t + "zero")]
    outs = []
    for i, c in enumerate(columns):
        x = nan_as_null(c, types[c]).cast("double")
        ok = (x.isNotNull() & usable_month) if nulls == "skip" else m.isNotNull()
        aggs += [
            exact_sum(F.when(ok, weight * x)).alias(f"{t}wx{i}"),
            exact_sum(F.when(ok, weight)).alias(f"{t}w{i}"),
            F.min(F.when(ok, x)).alias(f"{t}lo{i}"),
            F.max(F.when(ok, x)).alias(f"{t}hi{i}"),
        ]
        lo, hi = F.col(f"{t}lo{i}"), F.col(f"{t}hi{i}")
        value = F.when(lo == hi, lo).otherwise(F.try_divide(F.col(f"{t}wx{i}"), F.col(f"{t}w{i}")))
        if nulls == "propagate":
            aggs.append(F.count(x).alias(f"{t}n{i}"))
            complete = (F.col(f"{t}n{i}") == F.col(t + "rows")) & (F.col(t + "zero") == 0)
            value = F.when(complete, value)
        else:
            value = F.when(F.col(f"{t}w{i}").isNotNull(), value)
        outs.append(value.cast("double").alias(names[i]))
    return Part(aggs=aggs, outputs=outs)


def _descending(name: str, dtype: T.DataType) -> Column:
    """An expression that sorts ascending in the reverse order of the column."""
    c = col(name)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return -c.cast("long")
    if isinstance(dtype, T.LongType):
        return -c.cast("decimal(20,0)")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    raise TypeError(f"the order column must be numeric or temporal, got {dtype}")


def latest_part(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str] | None = None,
    tiebreak: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> Part:
    """Columns of the one whole row per key with the greatest ``order``.

    Ties go to the smallest ``tiebreak`` values, then to the smallest values of
    the remaining columns in table order (NULL first), so the choice never
    depends on file order and exact repeats collapse to one row.  Rows with a
    NULL ``order`` lose to rows with one.  Every value comes from that single
    row.  ``min(struct(...))`` combines map-side, unlike a window, which would
    sort a hot key's rows in one task.  ``columns`` defaults to every column
    but the key, in table order.
    """
    t = _tag()
    types = _dtypes(df)
    rest = [c for c in df.columns if c not in (key, order) and c not in tiebreak]
    slots = {order: "o"}
    slots.update({c: f"t{i}" for i, c in enumerate(tiebreak)})
    slots.update({c: f"r{i}" for i, c in enumerate(rest)})
    fields = [
        col(order).isNull().alias("no_order"),
        _descending(order, types[order]).alias("desc_order"),
        *[col(c).alias(slots[c]) for c in tiebreak],
        *[col(c).alias(slots[c]) for c in rest],
        col(order).alias("o"),
    ]
    columns = list(columns) if columns is not None else [c for c in df.columns if c != key]
    names = list(names) if names is not None else columns
    return Part(
        aggs=[F.min(F.struct(*fields)).alias(t + "best")],
        outputs=[F.col(f"{t}best.{slots[c]}").alias(n) for c, n in zip(columns, names)],
    )


# ---------------------------------------------------------------- one-part roll-ups


def group_count_sum(df: DataFrame, key: str, amount: str,
                    count_name: str = "prev_app_count", sum_name: str = "total_prev_loan_amt") -> DataFrame:
    """Row count and total of ``amount`` per key; an all-missing total is 0."""
    return rollup(df, key, [count_sum_part(df, amount, count_name, sum_name)])


def group_mean(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Mean of each numeric column per key (default: all but the key, ids included)."""
    cols = list(columns) if columns is not None else numeric_columns(df, exclude=[key])
    return rollup(df, key, [mean_part(df, cols)])


def group_mode(df: DataFrame, key: str, columns: Sequence[str] | None = None,
               missing: str = MISSING_CATEGORY) -> DataFrame:
    """Most frequent value of each string column per key (default: all string columns)."""
    cols = list(columns) if columns is not None else string_columns(df, exclude=[key])
    return rollup(df, key, [mode_part(cols, missing=missing)])


def weighted_mean(df: DataFrame, key: str, month: str, columns: Sequence[str] | None = None,
                  nulls: str = "propagate") -> DataFrame:
    """Recency-weighted means per key (default: every numeric column but the key)."""
    cols = list(columns) if columns is not None else numeric_columns(df, exclude=[key])
    return rollup(df, key, [weighted_mean_part(df, month, cols, nulls)])


def latest_row(df: DataFrame, key: str, order: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The latest whole row per key, columns in table order (see :func:`latest_part`)."""
    part = latest_part(df, key, order, tiebreak=tiebreak)
    out = rollup(df, key, [part])
    return out.select(*[col(c) for c in df.columns])
