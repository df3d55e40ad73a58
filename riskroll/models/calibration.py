"""What share of positive labels a score stands for."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.functions.columns import col


def add_rates(scored: DataFrame, known: DataFrame, label: str, score: str, out: str) -> DataFrame:
    """Add ``out`` to ``scored``: the share of positive labels at each score, learned from all rows of ``known``.

    The share never falls as the score grows, and over ``known`` its mean is that
    of the labels.  Equal scores get equal shares; scores beyond the known ones
    get that of the nearest.
    """
    pairs = known.select(col(label).cast("double").alias("label"), col(score).cast("double").alias("score")).dropna()
    model = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol=out).fit(pairs)
    # Means of many labels can leave the range by a rounding error.
    return model.transform(scored.withColumn("score", col(score).cast("double"))).withColumn(
        out, F.least(F.greatest(out, F.lit(0.0)), F.lit(1.0))).drop("score")
