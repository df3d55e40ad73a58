import pytest

from riskroll.jobs import histories as H
from riskroll.sources.tables import SCHEMAS
from tests.oracle import assert_matches_sql

CASES = [
    (H.payment_behaviour, H.PAYMENT_BEHAVIOUR_SQL, "sk_id_curr"),
    (H.bureau_balance_status_rollup, H.BUREAU_BALANCE_STATUS_ROLLUP_SQL, "sk_id_bureau"),
    (H.status_roll_rates, H.STATUS_ROLL_RATES_SQL, ["from_status", "to_status"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_history_job_matches_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key)


def test_part_payments_and_repeats(spark, scratch):
    nan = float("nan")
    # Made-up payments: one instalment in two parts, one of them sent twice; one early; one never paid; one without an amount.
    rows = [(1, 7, 1.0, 1, -50.0, -52.0, 100.0, 40.0), (1, 7, 1.0, 1, -50.0, -45.0, 100.0, 60.0), (1, 7, 1.0, 1, -50.0, -45.0, 100.0, 60.0),
            (1, 7, 1.0, 2, -20.0, -21.0, 100.0, 100.0), (1, 8, 1.0, 1, -20.0, None, 50.0, nan), (2, 9, 1.0, 1, nan, -3.0, None, 5.0)]
    spark.createDataFrame(rows, SCHEMAS["installments_payments"]).write.parquet(f"{scratch}/installments_payments.parquet")
    found = {r.sk_id_curr: tuple(r)[1:] for r in H.payment_behaviour(spark, scratch).collect()}
    assert found == {7: (2, 1, 5.0, 1.0), 8: (1, 0, 0.0, 0.0), 9: (1, 0, 0.0, None)}


def test_gaps_between_months_are_not_bridged(spark, scratch):
    # Made-up months of two credits, one of them with a gap and a row sent twice.
    rows = [(1, -4, "ok"), (1, -3, "1-30"), (1, -3, "1-30"), (1, -1, "ok"), (1, 0, "ok"), (2, -1, "ok"), (2, 0, "1-30")]
    spark.createDataFrame(rows, SCHEMAS["bureau_balance"]).write.parquet(f"{scratch}/bureau_balance.parquet")
    found = {(r.from_status, r.to_status): (r.transitions, r.share) for r in H.status_roll_rates(spark, scratch).collect()}
    assert found == {("ok", "1-30"): (2, pytest.approx(2 / 3)), ("ok", "ok"): (1, pytest.approx(1 / 3))}
