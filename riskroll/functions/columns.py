"""Column selection by type, and NaN / null normalisation.

The library treats every numeric Spark type as a number and every string as a
category; other types are left alone.  NaN is a float artefact of upstream
systems, and every roll-up treats it as missing, so it is mapped to SQL NULL at
the boundary rather than left to poison averages.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> str:
    """Back-quote a column name so names with spaces or dots resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of numeric columns in table order, minus ``exclude`` (case-insensitive)."""
    skip = {c.lower() for c in exclude}
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name.lower() not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of string columns in table order, minus ``exclude`` (case-insensitive)."""
    skip = {c.lower() for c in exclude}
    return [f.name for f in df.schema.fields if is_string(f.dataType) and f.name.lower() not in skip]


def select_by_type(df: DataFrame, kind: str, keep: Iterable[str] = ()) -> DataFrame:
    """Project the ``keep`` columns plus every column of one kind.

    ``kind`` is ``"string"`` or ``"numeric"``; the choice is by column type, not
    by name, so it follows whatever schema the table has.
    """
    keep = list(keep)
    if kind == "string":
        chosen = string_columns(df, exclude=keep)
    elif kind == "numeric":
        chosen = numeric_columns(df, exclude=keep)
    else:
        raise ValueError(f"kind must be 'string' or 'numeric', not {kind!r}")
    return df.select(*[col(c) for c in keep + chosen])


def nan_as_null(name: str, dtype: T.DataType) -> Column:
    """The column with NaN turned into NULL (only floating types can hold NaN)."""
    c = col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def with_nan_as_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all floating) columns, in one projection."""
    wanted = None if columns is None else set(columns)
    exprs = []
    for f in df.schema.fields:
        if (wanted is None or f.name in wanted) and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(nan_as_null(f.name, f.dataType).alias(f.name))
        else:
            exprs.append(col(f.name))
    return df.select(*exprs)
