"""Headed CSV input with missing-value tokens and per-column type inference.

Files exported from spreadsheets and scripts mark missing values in several
ways.  Every field equal to one of :data:`MISSING_TOKENS` (or empty) is read
as NULL, whatever the column.  Types are then inferred from the remaining
text in one aggregation over all columns: a column is ``long`` when every
present value is an integer, ``double`` when every present value is a number,
and ``string`` otherwise (so placeholders such as ``UNKNOWN`` keep a column
textual).  Text is kept exactly: surrounding spaces, case and non-ASCII
characters survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.functions.columns import col

# Field values read as missing, besides the empty field.
MISSING_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan"]

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_raw_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Every file of the folder (or the file) at ``path``, header first, all columns text.

    Fields are RFC 4180 quoted (a quote inside a field is doubled); quoted
    fields may span lines.  Reading fails if the files' headers differ.
    """
    return (spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False)
            .option("quote", '"').option("escape", '"').option("multiLine", multiline)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").csv(path))


def _present(name: str, tokens: list[str]) -> Column:
    c = col(name)
    return F.when(c.isNull() | (c == "") | c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def infer_types(df: DataFrame, tokens: list[str] = MISSING_TOKENS) -> dict[str, T.DataType]:
    """Column -> long, double or string, from one aggregation over all text columns."""
    aggs = []
    for i, c in enumerate(df.columns):
        v = _present(c, tokens)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.rlike(_INTEGER) & v.try_cast("long").isNotNull()).alias(f"i{i}"),
            F.count_if(v.rlike(_NUMBER) & v.try_cast("double").isNotNull()).alias(f"d{i}"),
        ]
    row = df.agg(*aggs).first()
    types: dict[str, T.DataType] = {}
    for i, c in enumerate(df.columns):
        n, ints, nums = row[f"n{i}"], row[f"i{i}"], row[f"d{i}"]
        if ints == n:
            types[c] = T.LongType()
        elif nums == n:
            types[c] = T.DoubleType()
        else:
            types[c] = T.StringType()
    return types


def read_csv_table(spark: SparkSession, path: str, tokens: list[str] = MISSING_TOKENS,
                   schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files, null the missing tokens and cast each column.

    With ``schema`` the types are taken from it (for a table written earlier
    with a known schema); otherwise they are inferred with :func:`infer_types`.
    """
    raw = read_raw_csv(spark, path)
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else infer_types(raw, tokens)
    return raw.select(*[_present(c, tokens).cast(types[c]).alias(c) for c in raw.columns])
