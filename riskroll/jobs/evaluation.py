"""Evaluation jobs on the training applications with a fixed external score.

The score ``floor(100 * (1 - ext_source_2)) / 100`` (0.5 when missing) needs
no model, so every metric here has an exact expected value; the same
operators evaluate model scores elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.hashing import seeded_hash
from riskroll.functions.scores import external_score
from riskroll.operators import metrics
from riskroll.models.early_stopping import stop_epoch_report
from riskroll.sources.tables import ENTITY_KEY, LABEL, read_table


def scored_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(sk_id_curr, name_income_type, label, score)`` for every training applicant."""
    train = read_table(spark, data_dir, "application_train")
    return train.select(ENTITY_KEY, "name_income_type", F.col(LABEL).alias("label"),
                        external_score().alias("score"))


SCORE_SQL = "coalesce(floor(100 * (1 - ext_source_2))::DOUBLE / 100, 0.5)"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the external score against the label (ties count one half)."""
    return metrics.roc_auc(scored_training(spark, data_dir), "label", "score")


def _auc_sql(group: str | None) -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    return f"""
WITH s AS (SELECT {g}target AS y, {SCORE_SQL} AS score FROM application_train),
c AS (SELECT {g}score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER ({part}ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS below FROM c)
SELECT {g}sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM r {"GROUP BY " + group if group else ""}
"""


ROC_AUC_SQL = _auc_sql(None)


def roc_auc_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the external score within each income type (NULL is a group)."""
    return metrics.roc_auc(scored_training(spark, data_dir), "label", "score", by=["name_income_type"])


ROC_AUC_BY_GROUP_SQL = _auc_sql("name_income_type")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from a score histogram, for very large scored tables."""
    return metrics.approx_roc_auc(scored_training(spark, data_dir), "label", "score")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive rates of the external score at every distinct score."""
    return metrics.roc_curve(scored_training(spark, data_dir), "label", "score")


_CURVE_BASE = f"""
WITH s AS (SELECT target AS y, {SCORE_SQL} AS score FROM application_train),
c AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY score),
r AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM c),
t AS (SELECT count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N FROM s),
pts AS (SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp FROM r
        UNION ALL SELECT NULL::DOUBLE, 0::BIGINT, 0::BIGINT)
"""

ROC_CURVE_SQL = _CURVE_BASE + """
SELECT threshold, tp, fp, CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr
FROM pts, t
"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the external score at every distinct score."""
    return metrics.precision_recall_curve(scored_training(spark, data_dir), "label", "score")


PRECISION_RECALL_CURVE_SQL = _CURVE_BASE + """
SELECT threshold, tp, fp, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 1.0 END AS precision,
       CASE WHEN P > 0 THEN tp / P END AS recall
FROM pts, t
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of true against predicted class at a probability threshold of 0.5."""
    return metrics.confusion_matrix(scored_training(spark, data_dir), "label", "score", 0.5)


CONFUSION_MATRIX_SQL = f"""
WITH cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, predicted)),
s AS (SELECT target AS label, CASE WHEN {SCORE_SQL} > 0.5 THEN 1 ELSE 0 END AS predicted FROM application_train)
SELECT c.label::INT AS label, c.predicted::INT AS predicted,
       (SELECT count(*) FROM s WHERE s.label = c.label AND s.predicted = c.predicted) AS count
FROM cells c
"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of the external score read as a probability."""
    return metrics.log_loss(scored_training(spark, data_dir), "label", "score")


LOG_LOSS_SQL = f"""
WITH s AS (SELECT target::DOUBLE AS y, least(greatest({SCORE_SQL}, 1e-15), 1 - 1e-15) AS p FROM application_train)
SELECT count(*) AS row_count, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss FROM s
"""


def validation_auc_series(spark: SparkSession, data_dir: str, epochs: int = 30) -> DataFrame:
    """``(epoch, valid_auc)``: ROC area of the external score on a seeded half of the
    training applicants per epoch (``h(epoch, id) mod 2 = 0``).

    Each applicant row is expanded over the epochs once (a fixed fan-out), so
    all epochs are evaluated in one scan and one grouped AUC.
    """
    scored = scored_training(spark, data_dir)
    per_epoch = scored.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))).filter(
        seeded_hash(F.col("epoch"), F.col(ENTITY_KEY)) % 2 == 0)
    auc = metrics.roc_auc(per_epoch, "label", "score", by=["epoch"])
    epoch_ids = spark.range(epochs).select(F.col("id").cast("int").alias("epoch"))
    return epoch_ids.join(auc, "epoch", "left").select("epoch", F.col("auc").alias("valid_auc"))


def early_stopping_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch at which training stops for a series of validation AUCs taken from
    seeded halves of the training applicants."""
    series = validation_auc_series(spark, data_dir)
    return stop_epoch_report(series, "epoch", "valid_auc", max_epochs=30)
