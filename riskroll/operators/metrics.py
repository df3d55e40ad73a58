"""Evaluation of a score against a binary label: ROC and precision-recall curves,
exact and histogram AUC, confusion counts and log loss.

Rows are first folded to one row per distinct score (per group) with its
positive and negative counts; the curves are running sums over those rows,
computed with bucketed running totals so that no step needs a global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskroll.functions.columns import col
from riskroll.operators.ordering import running_totals


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, score, pos, neg)``: label-1 and label-0 rows per distinct score."""
    y = col(label)
    return df.filter(y.isNotNull() & col(score).isNotNull()).groupBy(*[col(b) for b in by], col(score).alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))


def _descending_cumulative(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``tp`` / ``fp``: positives and negatives scoring at or above each score."""
    neg_score = -F.col("score").cast("double")
    return running_totals(counts, list(by), [neg_score], neg_score, {"tp": F.col("pos"), "fp": F.col("neg")})


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """``(threshold, tp, fp, tpr, fpr)`` at every distinct score, plus the origin
    (NULL threshold).  A row is positive when its score is at or above the threshold;
    collinear points are kept; a rate is NULL when its class is empty."""
    counts = score_counts(df, label, score)
    cum = _descending_cumulative(counts, [])
    totals = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"), F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))
    points = cum.select(F.col("score").cast("double").alias("threshold"), "tp", "fp")
    origin = points.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"))
    allp = points.unionByName(origin).withColumn("__one", F.lit(1))
    allp = allp.join(totals.withColumn("__one", F.lit(1)), "__one").drop("__one")
    return allp.select(
        "threshold", "tp", "fp",
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
    )


def precision_recall_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """``(threshold, tp, fp, precision, recall)`` at every distinct score, plus the
    end point (NULL threshold, precision 1, recall 0).  Recall is NULL without positives."""
    counts = score_counts(df, label, score)
    cum = _descending_cumulative(counts, [])
    totals = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"))
    points = cum.select(F.col("score").cast("double").alias("threshold"), "tp", "fp")
    end = points.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"))
    allp = points.unionByName(end).withColumn("__one", F.lit(1))
    allp = allp.join(totals.withColumn("__one", F.lit(1)), "__one").drop("__one")
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(F.lit(1.0))
    return allp.select(
        "threshold", "tp", "fp", precision.alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, positives, negatives, auc)``: the share of (positive, negative) pairs in
    which the positive scores higher, ties counting one half; NULL when a class is empty.

    Per distinct score, ``pos * (negatives below + neg / 2)`` is summed; the
    negatives below come from ascending running totals.
    """
    counts = score_counts(df, label, score, by)
    s = F.col("score").cast("double")
    cum = running_totals(counts, list(by), [s], s, {"__neg_le": F.col("neg")})
    pairs = F.col("pos").cast("double") * (F.col("__neg_le") - F.col("neg") + F.col("neg") / 2.0)
    agg = cum.groupBy(*[col(b) for b in by]).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(pairs).alias("__pairs"))
    if not by:
        empty_safe = agg.unionByName(
            df.sparkSession.range(1).select(F.lit(0).cast("long").alias("positives"),
                                            F.lit(0).cast("long").alias("negatives"),
                                            F.lit(0.0).alias("__pairs")))
        agg = empty_safe.agg(F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"),
                             F.sum("__pairs").alias("__pairs"))
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*[col(b) for b in by], F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"),
                      F.when(denom > 0, F.col("__pairs") / denom).alias("auc"))


def approx_roc_auc(df: DataFrame, label: str, score: str, bins: int = 100_000) -> DataFrame:
    """ROC area from a fixed-width score histogram of ``bins`` cells: pairs in
    different cells count exactly, pairs in one cell count one half.  Counts
    are exact; only same-cell pairs are approximated.  The histogram is at most
    ``bins`` rows, so its cumulative sums are a bounded window."""
    y, s = col(label), col(score).cast("double")
    base = df.filter(y.isNotNull() & s.isNotNull()).select(y.alias("y"), s.alias("s"))
    rng = base.agg(F.min("s").alias("lo"), F.max("s").alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    if lo is None:
        cell = F.lit(0)
    else:
        width = (hi - lo) / bins if hi > lo else 1.0
        cell = F.least(F.floor((F.col("s") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    hist = base.groupBy(cell.alias("cell")).agg(F.count_if(F.col("y") == 1).alias("pos"),
                                                F.count_if(F.col("y") == 0).alias("neg"))
    w = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.withColumn("__below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    pairs = F.col("pos").cast("double") * (F.col("__below") + F.col("neg") / 2.0)
    agg = cum.agg(F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
                  F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
                  F.coalesce(F.sum(pairs), F.lit(0.0)).alias("__pairs"))
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select("positives", "negatives", F.when(denom > 0, F.col("__pairs") / denom).alias("auc"))


def confusion_matrix(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """Counts for all four ``(label, predicted)`` cells; predicted is 1 when score > threshold."""
    counts = df.filter(col(label).isNotNull()).groupBy(
        col(label).cast("int").alias("label"),
        F.when(col(score) > F.lit(threshold), 1).otherwise(0).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    spark: SparkSession = df.sparkSession
    cells = spark.range(4).select((F.col("id") / 2).cast("int").alias("label"), (F.col("id") % 2).cast("int").alias("predicted"))
    joined = cells.join(counts, ["label", "predicted"], "left")
    return joined.select("label", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def log_loss(df: DataFrame, label: str, score: str, eps: float = 1e-15) -> DataFrame:
    """``(row_count, log_loss)``: mean cross-entropy with the score clipped to [eps, 1 - eps]."""
    y = col(label).cast("double")
    p = F.least(F.greatest(col(score).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return df.filter(col(label).isNotNull()).agg(F.count(F.lit(1)).alias("row_count"), F.avg(loss).alias("log_loss"))
