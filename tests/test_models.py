import random

import pytest
from pyspark.sql import functions as F

from riskroll.models import calibration


def made_up(spark, values):
    """Applicants with a planted signal in x1 and in a text column with ``values`` values, a third of them risky."""
    random.seed(11)
    rows = []
    for i in range(900):
        x1 = random.gauss(0, 1)
        x2 = random.random() if random.random() > 0.2 else None
        cat = random.randrange(values)
        z = 0.7 * x1 + (2.5 if cat % 3 == 0 else 0.0) + random.gauss(0, 0.5)
        rows.append((i, x1, x2, f"v{cat * 7919 % 1009}" if cat else None, int(z > 1.5), i % 7 != 0))
    df = spark.createDataFrame(rows, "k long, x1 double, x2 double, cat string, y int, is_train boolean")
    return df.withColumn("y", F.when(F.col("is_train"), F.col("y"))), rows


def test_rates_follow_the_labels(spark):
    random.seed(3)
    known = [(round(random.random(), 2), 0.0) for _ in range(500)]
    known = [(p, float(random.random() < p / 3)) for p, _ in known]
    df = spark.createDataFrame(known, "p double, label double")
    got = calibration.add_rates(df, df, "label", "p", "rate").orderBy("p").collect()
    assert all(a.rate <= b.rate and (a.p < b.p or a.rate == b.rate) for a, b in zip(got, got[1:]))
    assert sum(r.rate for r in got) == pytest.approx(sum(y for _, y in known), abs=0.01)
    negative = df.where("label = 0")
    assert calibration.add_rates(df, negative, "label", "p", "rate").where("rate != 0").count() == 0
