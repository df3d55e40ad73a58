import pytest

from riskroll.jobs.cleaning import CLEAN_APPLICATIONS_SQL, clean_applications, with_one_spelling
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_clean_applications_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(clean_applications(spark, data_dir), CLEAN_APPLICATIONS_SQL, data_dir, ["sk_id_curr", "is_train"], full_sort=True)


def test_each_text_takes_its_most_frequent_spelling(spark):
    # Made-up entries: case, white space of several kinds, a tie, and texts that are too long or empty.
    texts = ["Sales staff", " sales  staff", "sales staff ", "COOK", "Cook", "x" * 51, "x" * 50, " 　", "", None, "café", "cafe"]
    df = spark.createDataFrame(list(enumerate(texts)), "k long, job string")
    found = {r.k: r.job for r in with_one_spelling(df, "job", "k", 50).collect()}
    assert [found[k] for k in range(len(texts))] == [
        "sales staff", "sales staff", "sales staff", "COOK", "COOK", None, "x" * 50, None, None, None, "café", "cafe"]
