import pytest

from riskroll.jobs import features as jobs
from riskroll.plans.drift import feature_drift

CODED = "is_train boolean, feature string, is_category boolean, is_missing boolean, value double"


def test_distances_of_small_columns(spark):
    rows = [(True, "word", True, False, v) for v in (0.0, 0.0, 1.0, 2.0)] + [(False, "word", True, False, v) for v in (0.0, 3.0)]
    rows += [(True, "x", False, False, v) for v in (1.0, 2.0, 3.0, 4.0)] + [(False, "x", False, False, v) for v in (3.0, 4.0000000001)]
    rows += [(True, "x", False, True, 0.0), (False, "x", False, True, 0.0), (False, "x", False, True, 0.0)]
    rows += [(True, "gone", False, True, -1.0), (False, "gone", False, False, 5.0)]
    rows += [(side, "same", False, False, -0.0 if side else 0.0) for side in (True, False)]
    df = spark.createDataFrame(rows, CODED)
    got = {r.feature: tuple(r)[2:] for r in feature_drift(df, "is_train").collect()}
    assert got["word"] == (0.0, 0.0, pytest.approx(0.5))
    assert got["x"] == (pytest.approx(0.2), pytest.approx(0.5), pytest.approx(0.5))
    assert got["gone"] == (1.0, 0.0, None) and got["same"] == (0.0, 0.0, 0.0)
    swapped = {r.feature: tuple(r)[2:] for r in feature_drift(df.selectExpr("NOT is_train AS is_train", *df.columns[1:]), "is_train").collect()}
    assert {f: (b, a, d) for f, (a, b, d) in swapped.items()} == got
    train_only = feature_drift(df.where("is_train"), "is_train").collect()
    assert all(r.test_missing is None and r.distance is None for r in train_only)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_every_feature_has_a_distance(spark, request, folder):
    rows = jobs.feature_drift(spark, request.getfixturevalue(folder)).collect()
    assert len(rows) == len({r.feature for r in rows}) == 109
    assert all(r.distance is None or 0 <= r.distance <= 1 for r in rows)
