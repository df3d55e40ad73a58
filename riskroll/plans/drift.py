"""How far two sets of rows differ in each of their features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.operators.ordering import running_totals
from riskroll.sources.checkpoint import cut_lineage

DECIMALS = 6


def feature_drift(coded: DataFrame, flag: str) -> DataFrame:
    """Compare the rows of ``coded`` (feature, is_category, is_missing, value; see ``coded_features``) with and without ``flag``.

    ``train_missing`` and ``test_missing`` are the shares of missing values on the
    two sides.  ``distance`` runs from 0 to 1: for categories, the share of rows
    that would have to change theirs to make both sides alike; for numbers, the
    greatest difference between the shares of values up to any number, missing
    ones left out.  It is null where a side has no values.
    """
    on = F.col(flag)
    present = ~F.col("is_missing")
    value = F.round("value", DECIMALS) + F.lit(0.0)  # no negative zero
    counted = cut_lineage(coded.groupBy("feature", "is_category", value.alias("value")).agg(
        *[F.count_if(side & kind).alias(name) for side, kind, name in (
            (on, present, "train"), (~on, present, "test"), (on, ~present, "train_gaps"), (~on, ~present, "test_gaps"))]))
    sides = ("train", "test")
    totals = counted.groupBy("feature", "is_category").agg(
        *[F.sum(s).alias(f"{s}_all") for s in sides], *[F.sum(f"{s}_gaps").alias(f"{s}_gaps") for s in sides])

    def apart(train: str, test: str) -> Column:
        return F.abs(F.try_divide(F.col(train), F.col("train_all")) - F.try_divide(F.col(test), F.col("test_all")))

    of = totals.select("feature", "train_all", "test_all")
    running = running_totals(counted.where("NOT is_category AND train + test > 0"), ["feature"], ["value"], F.col("value"),
                             {"train_up_to": F.col("train"), "test_up_to": F.col("test")})
    numbers = running.join(of, "feature").groupBy("feature").agg(F.max(apart("train_up_to", "test_up_to")).alias("distance"))
    categories = counted.where("is_category").join(of, "feature").groupBy("feature").agg((F.sum(apart("train", "test")) / 2).alias("distance"))
    missing = [F.try_divide(F.col(f"{s}_gaps"), F.col(f"{s}_all") + F.col(f"{s}_gaps")).alias(f"{s}_missing") for s in sides]
    return totals.join(numbers.union(categories), "feature", "left").select(
        "feature", "is_category", *missing, F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"))
