"""The feature table as numbers, one row per entity and feature, for tree learners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.functions.columns import col, nan_as_null, numeric_columns, string_columns
from riskroll.operators.encode import Vocabulary


def coded_features(features: DataFrame, key: str, label: str, flag: str) -> DataFrame:
    """``(key, flag, label, feature, is_category, is_missing, value)`` for every row and feature.

    Text becomes its rank among the column's distinct texts in code-point order,
    NULL counting as ``'NULL'``.  A number that is NULL or NaN is marked as
    missing and gets the column's minimum less 1, or -1 if the column is empty.
    """
    exclude = [key, label, flag]
    strings, numerics = string_columns(features, exclude=exclude), numeric_columns(features, exclude=exclude)
    types = {f.name: f.dataType for f in features.schema.fields}
    numbers = {c: nan_as_null(c, types[c]).cast("double") for c in numerics}
    lows = features.agg(F.count(F.lit(1)), *[F.min(x) for x in numbers.values()]).first()[1:]
    fills = {c: -1.0 if low is None else low - 1.0 for c, low in zip(numerics, lows, strict=True)}

    def item(name: str) -> Column:
        is_category = name not in numbers
        value = col(name).cast("double") if is_category else F.coalesce(numbers[name], F.lit(fills[name]))
        missing = F.lit(False) if is_category else numbers[name].isNull()
        return F.struct(F.lit(name).alias("feature"), F.lit(is_category).alias("is_category"),
                        missing.alias("is_missing"), value.alias("value"))

    coded = Vocabulary.fit(features, strings).encode(features, strings) if strings else features
    items = F.array(*[item(c) for c in features.columns if c in numbers or c in strings])
    return coded.select(col(key), col(flag), col(label).cast("double").alias(label), F.explode(items).alias("item")).select(
        col(key), col(flag), col(label), "item.*")
