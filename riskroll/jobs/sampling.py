"""Seeded split, folds and balanced batches over the training applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators import sampling
from riskroll.sources.tables import ENTITY_KEY, LABEL, read_table

HOLDOUT_SEED, HOLDOUT_FRACTION = 666, 0.2
FOLD_SEED, FOLDS = 42, 5


def with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applications with ``is_valid`` (seeded 80/20 split)."""
    train = read_table(spark, data_dir, "application_train")
    return sampling.holdout_split(train, ENTITY_KEY, HOLDOUT_FRACTION, HOLDOUT_SEED)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training applicant, whether it belongs to the validation fifth."""
    return with_holdout(spark, data_dir).select(ENTITY_KEY, "is_valid")


HOLDOUT_SPLIT_SQL = """
SELECT sk_id_curr, ('0x' || substr(md5('666:' || sk_id_curr::VARCHAR), 1, 8))::BIGINT < 0.2 * 4294967296 AS is_valid
FROM application_train
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training applicant, one of five folds that keep the class ratio."""
    train = read_table(spark, data_dir, "application_train").select(ENTITY_KEY, LABEL)
    return sampling.stratified_folds(train, ENTITY_KEY, LABEL, FOLDS, FOLD_SEED).select(ENTITY_KEY, "fold")


STRATIFIED_FOLDS_SQL = """
SELECT sk_id_curr, ((row_number() OVER (PARTITION BY target ORDER BY h, sk_id_curr) - 1) % 5)::INT AS fold
FROM (SELECT sk_id_curr, target, ('0x' || substr(md5('42:' || sk_id_curr::VARCHAR), 1, 8))::BIGINT AS h
      FROM application_train)
"""


def balanced_resample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """1,000 batches of 250 draws with replacement from the fit part of the training
    applicants, exactly 125 with payment difficulties and 125 without per batch."""
    fit = with_holdout(spark, data_dir).filter(~F.col("is_valid")).select(ENTITY_KEY, LABEL)
    return sampling.balanced_resample(spark, fit, ENTITY_KEY, LABEL, 1000, 250, 0.5, seed)
