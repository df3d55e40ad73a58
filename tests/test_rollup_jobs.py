import math

import pytest
from pyspark.sql import functions as F

from riskroll.jobs import rollups as R
from riskroll.operators.rollups import exact_sum
from tests.oracle import assert_matches_sql

CASES = [
    ("customer_order_rollup", R.customer_order_rollup, R.CUSTOMER_ORDER_ROLLUP_SQL, "c_custkey"),
    ("prev_app_count_sum", R.prev_app_count_sum, R.PREV_APP_COUNT_SUM_SQL, "sk_id_curr"),
    ("prev_app_means", R.prev_app_means, R.PREV_APP_MEANS_SQL, "sk_id_curr"),
    ("prev_app_modes", R.prev_app_modes, R.PREV_APP_MODES_SQL, "sk_id_curr"),
    ("bureau_means", R.bureau_means, R.BUREAU_MEANS_SQL, "sk_id_curr"),
    ("installment_means", R.installment_means, R.INSTALLMENT_MEANS_SQL, "sk_id_curr"),
    ("card_weighted_means", R.card_weighted_means, R.CARD_WEIGHTED_MEANS_SQL, "sk_id_curr"),
    ("pos_weighted_means", R.pos_weighted_means, R.POS_WEIGHTED_MEANS_SQL, "sk_id_curr"),
    ("pos_weighted_means_skip_nulls", R.pos_weighted_means_skip_nulls, R.POS_WEIGHTED_MEANS_SKIP_NULLS_SQL, "sk_id_curr"),
    ("card_latest_row", R.card_latest_row, R.CARD_LATEST_ROW_SQL, "sk_id_curr"),
    ("pos_latest_row", R.pos_latest_row, R.POS_LATEST_ROW_SQL, "sk_id_curr"),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_rollup_job_matches_sql(spark, request, folder, name, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key, rel=1e-9, abs_=1e-6)


def test_sums_are_the_same_in_any_order_and_of_any_size(spark):
    values = [3e20, 0.1, -7.25, 1e-9, 12345.67, -3e20, 1e15] * 50
    for rows, parts in ((values, 3), (values[::-1], 7)):
        found = spark.createDataFrame([(v,) for v in rows], "x double").repartition(parts).agg(exact_sum(F.col("x"))).first()[0]
        assert found == pytest.approx(math.fsum(values), rel=1e-15)
    large = spark.createDataFrame([(3e20,), (3e20,)], "x double").agg(exact_sum(F.col("x"))).first()[0]
    assert large == 6e20
    cents = spark.createDataFrame([(0.1,), (0.2,), (0.3,), (None,)], "x double").agg(exact_sum(F.col("x"))).first()[0]
    assert cents == 0.6
    assert spark.createDataFrame([(None,)], "x double").agg(exact_sum(F.col("x"))).first()[0] is None
