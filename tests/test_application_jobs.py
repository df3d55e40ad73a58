import pytest
from pyspark.sql import functions as F

from riskroll.jobs import applications as A
from tests.oracle import assert_matches_sql, duckdb_frame

CASES = [
    ("stack_train_test", A.stack_train_test, A.STACK_TRAIN_TEST_SQL, ["sk_id_curr", "is_train"]),
    ("split_labelled", A.split_labelled, A.SPLIT_LABELLED_SQL, "sk_id_curr"),
    ("separate_roles", A.separate_roles, A.SEPARATE_ROLES_SQL, "sk_id_curr"),
    ("class_filter", A.class_filter, A.CLASS_FILTER_SQL, "sk_id_curr"),
    ("select_string_columns", A.select_string_columns, A.SELECT_STRING_COLUMNS_SQL, "sk_id_prev"),
    ("head_sample", A.head_sample, A.HEAD_SAMPLE_SQL, "sk_id_prev"),
    ("table_shapes", A.table_shapes, A.TABLE_SHAPES_SQL, "table_name"),
    ("target_rate", A.target_rate, A.TARGET_RATE_SQL, "row_count"),
    ("null_profile", A.null_profile, A.NULL_PROFILE_SQL, "column_name"),
    ("cardinality_profile", A.cardinality_profile, A.CARDINALITY_PROFILE_SQL, "column_name"),
    ("drop_high_cardinality", A.drop_high_cardinality, A.DROP_HIGH_CARDINALITY_SQL, "column_name"),
    ("label_encode", A.label_encode, A.LABEL_ENCODE_SQL, ["column_name", "value"]),
    ("one_hot_encode", A.one_hot_encode, A.ONE_HOT_ENCODE_SQL, ["sk_id_curr", "column_name"]),
    ("one_hot_label", A.one_hot_label, A.ONE_HOT_LABEL_SQL, "sk_id_curr"),
    ("impute_zero", A.impute_zero, A.IMPUTE_ZERO_SQL, "sk_id_curr"),
    ("impute_median", A.impute_median, A.IMPUTE_MEDIAN_SQL, "sk_id_curr"),
    ("standardize", A.standardize, A.STANDARDIZE_SQL, "sk_id_curr"),
    ("left_enrich", A.left_enrich_previous, A.LEFT_ENRICH_SQL, "sk_id_curr"),
    ("join_latest_card", A.join_latest_card, A.JOIN_LATEST_CARD_SQL, "sk_id_curr"),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_application_job_matches_sql(spark, sf001, name, job, sql, key):
    assert_matches_sql(job(spark, sf001), sql, sf001, key, rel=1e-9, abs_=1e-9)


def test_validate_inputs_matches_sql(spark, sf001):
    assert_matches_sql(A.validate_inputs(spark, sf001), A.VALIDATE_INPUTS_SQL, sf001, "table_name")


def test_validate_inputs_fails_on_repeated_application_ids(spark, odd_dir):
    report = A.validate_report(spark, odd_dir)
    expected = duckdb_frame(A.VALIDATE_INPUTS_SQL, odd_dir)
    from tests.oracle import assert_frames_match
    assert_frames_match(report, expected, "table_name")
    repeated = expected.set_index("table_name").loc[["application_train", "application_test"], "repeated_keys"]
    if repeated.sum() > 0:
        with pytest.raises(ValueError, match="repeat"):
            A.validate_inputs(spark, odd_dir)


ODD_CASES = [c for c in CASES if c[0] not in ("table_shapes", "head_sample")]


@pytest.mark.parametrize("name,job,sql,key", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_application_job_on_odd_rows(spark, odd_dir, name, job, sql, key):
    key = [key] if isinstance(key, str) else list(key)
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, key, rel=1e-9, abs_=1e-9, full_sort=True)


def test_approx_cardinality_within_five_percent(spark, sf001):
    exact = {r["column_name"]: r["distinct_count"] for r in A.cardinality_profile(spark, sf001).collect()}
    for r in A.approx_cardinality_profile(spark, sf001).collect():
        assert abs(r["approx_distinct"] - exact[r["column_name"]]) <= 0.05 * exact[r["column_name"]]


def test_approx_median_rank_within_tolerance(spark, sf001):
    est = {r["column_name"]: r["median_estimate"] for r in A.approx_median_impute(spark, sf001).collect()}
    df = A._train_numeric(spark, sf001).toPandas()
    for c, v in est.items():
        vals = sorted(x for x in df[c].tolist() if x == x and x is not None)
        if not vals:
            assert v is None
            continue
        n = len(vals)
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert ranks, c
        import math
        lo, hi = math.floor(n / 2 - 0.001 * n), math.ceil(n / 2 + 0.001 * n)
        assert any(lo - 1 <= r <= hi + 1 for r in ranks), (c, ranks[:3], n)


def test_assemble_features_shape(spark, sf001):
    out = A.assemble_features(spark, sf001)
    assert out.columns == ["sk_id_curr", "features", "label"]
    rows = out.select(F.size("features").alias("n"), F.exists("features", lambda x: x.isNull()).alias("has_null")).distinct().collect()
    assert [(r["n"], r["has_null"]) for r in rows] == [(22, False)]


def test_applications_keep_all_but_wide_text_columns(spark, sf001):
    whole = A.stack_train_test(spark, sf001)
    text = [c for c, kind in whole.dtypes if kind == "string"]
    kept, reduced = A.kept_low_cardinality(whole, text, limit=5)
    wide = set(text) - {r["column_name"] for r in kept.collect()}
    assert wide and reduced.columns == [c for c in whole.columns if c not in wide]
    assert set(A.low_cardinality_applications(spark, sf001).columns) >= set(reduced.columns)


def test_sketch_medians_fill_only_gaps(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/application_train.parquet").toPandas().set_index("sk_id_curr")
    got = A.approx_median_fill(spark, sf0001).toPandas().set_index("sk_id_curr").loc[raw.index]
    for name in A.APP_NUMERICS:
        present = raw[name].dropna().astype(float)
        assert (got[name][present.index] == present).all()
        for value in got[name].drop(present.index).unique():
            slack = 1 + 0.001 * len(present)
            assert (present == value).any()
            assert (present < value).sum() + 1 <= len(present) / 2 + slack and (present <= value).sum() >= len(present) / 2 - slack
