import pytest
from pyspark.sql import functions as F

from riskroll.jobs import sampling as S
from riskroll.operators import sampling
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_holdout_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(S.holdout_split(spark, d), S.HOLDOUT_SPLIT_SQL, d, ["sk_id_curr", "is_valid"], full_sort=True)


def test_hash_known_values(spark):
    from riskroll.functions.hashing import seeded_hash
    got = [r.h for r in spark.range(3).select(seeded_hash(666, F.col("id")).alias("h")).orderBy("id").collect()]
    assert got == [2001090175, 1405553983, 3231119623]


def test_folds_match_sql(spark, sf001):
    assert_matches_sql(S.stratified_folds(spark, sf001), S.STRATIFIED_FOLDS_SQL, sf001, "sk_id_curr")


def test_folds_balanced_with_buckets(spark, monkeypatch):
    from riskroll.operators import ordering
    monkeypatch.setattr(ordering, "DEFAULT_ROWS_PER_BUCKET", 40)
    df = spark.range(503).select(F.col("id").alias("k"), (F.col("id") % 7 == 0).cast("int").alias("y"))
    out = sampling.stratified_folds(df, "k", "y", 5, 42).groupBy("y", "fold").count().collect()
    by = {}
    for r in out:
        by.setdefault(r.y, []).append(r["count"])
    for counts in by.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    assert sum(sum(v) for v in by.values()) == 503


def test_balanced_resample_laws(spark, sf001):
    draws = S.balanced_resample(spark, sf001).cache()
    assert draws.count() == 250_000
    fit = S.with_holdout(spark, sf001).filter(~F.col("is_valid")).select("sk_id_curr", "target")
    per_batch = draws.join(fit, "sk_id_curr").groupBy("batch").agg(
        F.count_if(F.col("target") == 1).alias("pos"), F.count_if(F.col("target") == 0).alias("neg"))
    assert per_batch.count() == 1000
    assert per_batch.filter((F.col("pos") != 125) | (F.col("neg") != 125)).count() == 0
    slots = draws.join(fit, "sk_id_curr").filter(
        ((F.col("slot") < 125) & (F.col("target") != 1)) | ((F.col("slot") >= 125) & (F.col("target") != 0)))
    assert slots.count() == 0
    again = S.balanced_resample(spark, sf001)
    assert again.exceptAll(draws).count() == 0


def test_balanced_resample_empty_class_is_error(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "k long, y int")
    with pytest.raises(ValueError):
        sampling.balanced_resample(spark, df, "k", "y", 2, 4)


def test_balanced_resample_rare_class(spark):
    rows = [(i, 1 if i < 3 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "k long, y int")
    out = sampling.balanced_resample(spark, df, "k", "y", 4, 250).join(df, "k")
    counts = {(r.batch, r.y): r["count"] for r in out.groupBy("batch", "y").count().collect()}
    assert all(counts[(b, c)] == 125 for b in range(4) for c in (0, 1))
