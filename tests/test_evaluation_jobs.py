import pytest
from pyspark.sql import functions as F

from riskroll.jobs import evaluation as E
from riskroll.operators import metrics
from tests.oracle import assert_matches_sql

CASES = [
    ("roc_auc", E.roc_auc, E.ROC_AUC_SQL, "positives"),
    ("roc_auc_by_group", E.roc_auc_by_group, E.ROC_AUC_BY_GROUP_SQL, "name_income_type"),
    ("roc_curve", E.roc_curve, E.ROC_CURVE_SQL, "threshold"),
    ("precision_recall_curve", E.precision_recall_curve, E.PRECISION_RECALL_CURVE_SQL, "threshold"),
    ("confusion_matrix", E.confusion_matrix, E.CONFUSION_MATRIX_SQL, ["label", "predicted"]),
    ("log_loss", E.log_loss, E.LOG_LOSS_SQL, "row_count"),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_evaluation_job_matches_sql(spark, request, folder, name, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key, rel=1e-9, abs_=1e-12)


def _scores(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 1), (0.3, 0), (0.1, 0)]
    return spark.createDataFrame(rows, "score double, label int")


def test_hand_computed_curve_and_auc(spark):
    df = _scores(spark)
    auc = metrics.roc_auc(df, "label", "score").first()
    assert (auc.positives, auc.negatives) == (3, 3)
    assert auc.auc == pytest.approx(5 / 6)
    roc = {r.threshold: (r.tp, r.fp) for r in metrics.roc_curve(df, "label", "score").collect()}
    assert roc == {None: (0, 0), 0.9: (1, 0), 0.8: (2, 1), 0.5: (3, 1), 0.3: (3, 2), 0.1: (3, 3)}
    pr = {r.threshold: r.precision for r in metrics.precision_recall_curve(df, "label", "score").collect()}
    assert pr[None] == 1.0 and pr[0.5] == pytest.approx(0.75)
    cm = {(r.label, r.predicted): r["count"] for r in metrics.confusion_matrix(df, "label", "score").collect()}
    assert cm == {(1, 1): 2, (0, 1): 1, (1, 0): 1, (0, 0): 2}


def test_auc_with_one_class_is_null(spark):
    df = spark.createDataFrame([(0.2, 1), (0.4, 1)], "score double, label int")
    row = metrics.roc_auc(df, "label", "score").first()
    assert (row.positives, row.negatives, row.auc) == (2, 0, None)


def test_auc_on_many_rows_uses_buckets_and_matches_brute_force(spark, monkeypatch):
    import random
    random.seed(7)
    rows = [(round(random.random(), 3), int(random.random() < 0.3)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "score double, label int")
    from riskroll.operators import ordering
    monkeypatch.setattr(ordering, "DEFAULT_ROWS_PER_BUCKET", 50)
    got = metrics.roc_auc(df, "label", "score").first().auc
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(brute, rel=1e-12)


def test_approx_auc_close_to_exact(spark, sf001):
    exact = E.roc_auc(spark, sf001).first()
    approx = E.approx_roc_auc(spark, sf001).first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert approx.auc == pytest.approx(exact.auc, rel=0.002)
