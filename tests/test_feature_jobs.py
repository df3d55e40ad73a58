import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskroll.jobs import features as J
from riskroll.jobs import rollups as R
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_mode_codes_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(J.prev_app_mode_codes(spark, d), J.PREV_APP_MODE_CODES_SQL, d, "sk_id_curr")


@pytest.fixture(scope="module")
def feats(spark, sf001):
    return J.build_features(spark, sf001).toPandas()


def test_feature_table_keeps_every_applicant_once(spark, sf001, feats):
    n = spark.read.parquet(f"{sf001}/application_train.parquet").count() + \
        spark.read.parquet(f"{sf001}/application_test.parquet").count()
    assert len(feats) == n and feats["sk_id_curr"].is_unique


def _check_against(spark, sf001, feats, job, mapping):
    ref = job(spark, sf001).toPandas().set_index("sk_id_curr")
    got = feats.set_index("sk_id_curr")
    for src, dst in mapping.items():
        joined = got[[dst]].rename(columns={dst: "__got"}).join(ref[[src]].rename(columns={src: "__ref"}), how="left")
        a, b = joined["__got"], joined["__ref"]
        both_null = a.isna() & b.isna()
        close = (a.astype("float64") - b.astype("float64")).abs() <= 1e-9 * b.abs().astype("float64").clip(lower=1)
        assert (both_null | close).all(), (src, dst)


def test_feature_table_columns_equal_single_rollups(spark, sf001, feats):
    _check_against(spark, sf001, feats, R.prev_app_count_sum, {"prev_app_count": "prev_app_count",
                                                                 "total_prev_loan_amt": "total_prev_loan_amt"})
    _check_against(spark, sf001, feats, R.prev_app_means, {"amt_credit": "amt_credit_PAVG", "sk_id_prev": "sk_id_prev"})
    _check_against(spark, sf001, feats, R.card_weighted_means, {"sk_id_prev": "sk_id_prev_CCAVG", "amt_balance": "amt_balance"})
    _check_against(spark, sf001, feats, R.bureau_means, {"amt_annuity": "amt_annuity_BAVG", "days_credit": "days_credit"})
    _check_against(spark, sf001, feats, R.pos_weighted_means, {"sk_dpd": "sk_dpd_CAVG", "cnt_instalment": "cnt_instalment"})
    _check_against(spark, sf001, feats, R.installment_means, {"sk_id_prev": "sk_id_prev_IAVG", "amt_payment": "amt_payment"})
    latest = R.pos_latest_row(spark, sf001).toPandas().set_index("sk_id_curr")["name_contract_status"]
    got = feats.set_index("sk_id_curr")["name_contract_status_CAVG"]
    joined = pd.concat([got, latest.rename("x")], axis=1, join="outer").loc[got.index]
    assert ((joined.iloc[:, 0] == joined["x"]) | (joined.iloc[:, 0].isna() & joined["x"].isna())).all()


def test_sparse_report(spark, sf001, feats):
    rep = J.drop_sparse_columns(spark, sf001).toPandas().set_index("column_name")
    n = len(feats)
    for c in feats.columns:
        nulls = feats[c].isna().sum()
        if nulls == 0:
            assert c not in rep.index
        else:
            assert rep.loc[c, "null_ratio"] == pytest.approx(nulls / n)
            assert bool(rep.loc[c, "dropped"]) == (nulls / n > 0.8 and c not in ("sk_id_curr", "target"))


@pytest.mark.parametrize("train_only", [False, True])
def test_prepare_dense_laws(spark, sf001, feats, train_only):
    job = J.prepare_dense_train_fitted if train_only else J.prepare_dense
    long = job(spark, sf001).toPandas()
    assert list(long.columns) == ["sk_id_curr", "is_train", "target", "feature", "value"]
    assert long["value"].notna().all()
    wide = long.pivot(index="sk_id_curr", columns="feature", values="value")
    flags = long.drop_duplicates("sk_id_curr").set_index("sk_id_curr")["is_train"]
    rows = wide[flags.loc[wide.index]] if train_only else wide
    for c in wide.columns:
        m, v = rows[c].mean(), rows[c].var(ddof=0)
        assert abs(m) < 1e-9, c
        assert abs(v - 1) < 1e-9 or (rows[c].abs() < 1e-12).all(), c
    fit = feats[feats["is_train"]] if train_only else feats
    for c in fit.columns:
        if c in ("sk_id_curr", "target", "is_train"):
            continue
        if fit[c].dtype == object:
            k = fit[c].fillna("NULL").nunique()
            expected = {f"{c}_{i}" for i in range(k)} if k <= 100 else set()
            got = {f for f in wide.columns if f.startswith(c + "_") and f[len(c) + 1:].isdigit()}
            assert got == expected, c
        else:
            ratio = fit[c].isna().mean()
            assert (c in wide.columns) == (ratio <= 0.8), c
