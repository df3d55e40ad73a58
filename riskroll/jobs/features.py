"""Jobs over the applicant feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.plans import drift
from riskroll.plans.coded import coded_features
from riskroll.plans.dense import drop_sparse, fit_dense, sparse_column_report, to_long
from riskroll.plans.features import applicant_features, previous_mode_codes
from riskroll.sources.checkpoint import cut_lineage
from riskroll.sources.tables import ENTITY_KEY, LABEL, read_table

FLAG = "is_train"


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per applicant (training and test) with every history roll-up."""
    return applicant_features(spark, data_dir)


def prev_app_mode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, the code of the modal value of each previous-application text column."""
    return previous_mode_codes(read_table(spark, data_dir, "previous_application"))


def _mode_codes_sql() -> str:
    from riskroll.jobs.rollups import PREV_APP_STRING_COLUMNS as cols
    ctes = []
    for i, c in enumerate(cols):
        ctes.append(
            f"v{i} AS (SELECT v, (row_number() OVER (ORDER BY v) - 1) AS code FROM "
            f"(SELECT DISTINCT coalesce({c}, 'NULL') AS v FROM previous_application)), "
            f"m{i} AS (SELECT sk_id_curr, code::VARCHAR AS {c} FROM (SELECT sk_id_curr, code, row_number() OVER "
            f"(PARTITION BY sk_id_curr ORDER BY n DESC, code) AS rn FROM (SELECT p.sk_id_curr, v{i}.code, count(*) AS n "
            f"FROM previous_application p JOIN v{i} ON v{i}.v = coalesce(p.{c}, 'NULL') "
            f"WHERE p.sk_id_curr IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1)")
    joins = " ".join(f"JOIN m{i} USING (sk_id_curr)" for i in range(1, len(cols)))
    return f"WITH {', '.join(ctes)}\nSELECT sk_id_curr, {', '.join(cols)} FROM m0 {joins}"


PREV_APP_MODE_CODES_SQL = _mode_codes_sql()


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table materialised in the checkpoint folder (it feeds several passes)."""
    return cut_lineage(applicant_features(spark, data_dir))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of each feature column with gaps, and whether it exceeds 80% (dropped)."""
    return sparse_column_report(stored_features(spark, data_dir), [ENTITY_KEY, LABEL])


def features_without_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table without its more-than-80%-null columns."""
    return drop_sparse(stored_features(spark, data_dir), [ENTITY_KEY, LABEL])


def tree_ready_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted trees' input in long form: every feature of every applicant, text as
    codes, missing numbers marked and set below the feature's minimum."""
    return coded_features(stored_features(spark, data_dir), ENTITY_KEY, LABEL, FLAG)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the test applicants differ from the training applicants in every feature of the boosted trees."""
    return drift.feature_drift(cut_lineage(tree_ready_features(spark, data_dir)), FLAG)


def _prepare(spark: SparkSession, data_dir: str, train_only: bool):
    feats = stored_features(spark, data_dir)
    prep = fit_dense(feats, [ENTITY_KEY, LABEL, FLAG], F.col(FLAG) if train_only else None)
    wide = prep.transform(feats, [ENTITY_KEY, FLAG, LABEL])
    return prep, wide


def prepare_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled numeric matrix over all applicants, in long form
    ``(sk_id_curr, is_train, target, feature, value)``; statistics from all rows."""
    prep, wide = _prepare(spark, data_dir, train_only=False)
    return to_long(wide, [ENTITY_KEY, FLAG, LABEL], prep.features)


def prepare_dense_train_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`prepare_dense`, with every statistic learned from training rows only."""
    prep, wide = _prepare(spark, data_dir, train_only=True)
    return to_long(wide, [ENTITY_KEY, FLAG, LABEL], prep.features)
