import random

import pytest
from pyspark.sql import functions as F

from riskroll.operators.ordering import running_totals, utf8_prefix_proxy


@pytest.mark.parametrize("rows_per_bucket", [10**6, 97])
def test_running_totals_match_pandas(spark, rows_per_bucket):
    random.seed(3)
    rows = [(random.choice(["a", "b", None]), random.random(), random.choice([1, 2, 3])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, s double, v long")
    out = running_totals(df, ["g"], ["s"], F.col("s"), {"cv": F.col("v")}, position="pos",
                         rows_per_bucket=rows_per_bucket).toPandas()
    out["g"] = out["g"].fillna("<null>")
    out = out.sort_values(["g", "s"])
    assert (out["pos"] == out.groupby("g").cumcount() + 1).all()
    assert (out["cv"] == out.groupby("g")["v"].cumsum()).all()


def test_string_positions_follow_code_points(spark):
    # Strings chosen to share prefixes, differ past the proxy's bytes, and mix scripts.
    words = ["ab", "ab\x00", "abc", "b", "Zed", "ä", "NULL", "", "a" * 20, "a" * 20 + "b", "B", "a"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    out = running_totals(df, [], ["w"], utf8_prefix_proxy(F.col("w")), position="pos", rows_per_bucket=3)
    got = [r.w for r in out.orderBy("pos").collect()]
    assert got == sorted(words, key=lambda s: s.encode("utf-8"))
