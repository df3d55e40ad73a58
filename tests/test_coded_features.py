import math

from riskroll.jobs import features as J
from riskroll.plans.coded import coded_features


def test_codes_fills_and_marks(spark):
    rows = [(1, True, 1, "b", 2.0, None), (2, True, 0, None, math.nan, None), (3, False, None, "a", None, None),
            (4, False, None, "b", -5.0, None)]
    df = spark.createDataFrame(rows, "k long, is_train boolean, y int, word string, x double, empty int")
    got = {(r["k"], r["feature"]): tuple(r)[5:] for r in coded_features(df, "k", "y", "is_train").collect()}
    assert [got[k, "word"] for k in (1, 2, 3, 4)] == [(False, 2.0), (False, 0.0), (False, 1.0), (False, 2.0)]
    assert [got[k, "x"] for k in (1, 2, 3, 4)] == [(False, 2.0), (True, -6.0), (True, -6.0), (False, -5.0)]
    assert got[1, "empty"] == (True, -1.0) and len(got) == 12


def test_every_applicant_has_all_features(spark, sf0001):
    rows = J.tree_ready_features(spark, sf0001).groupBy("sk_id_curr").count().select("count").distinct().collect()
    assert [r[0] for r in rows] == [109]
