"""Applications with their known entry errors mended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.columns import col
from riskroll.jobs.applications import STACK_TRAIN_TEST_SQL, stacked_applications
from riskroll.sources.tables import ENTITY_KEY

#: ``days_employed`` of applicants without employment.
NOT_EMPLOYED = 999_999
#: Incomes from this one on were typed in thousandths.
INCOME_LIMIT, INCOME_UNIT = 10_000_000, 1_000
LONGEST_OCCUPATION = 50


def with_one_spelling(df: DataFrame, column: str, key: str, longest: int) -> DataFrame:
    """``df`` with the hand-typed texts of ``column`` in one spelling each.

    White space at the ends goes, and each run inside becomes one space; texts
    that are then empty or longer than ``longest`` characters become null.  Of
    texts that differ only in case, the most frequent one stands for all, ties
    going to the lowest in code-point order.  ``key`` is unique; it spreads rows
    without a text over the tasks of the join.
    """
    text = F.trim(F.regexp_replace(col(column), r"(?U)\s+", " "))
    tidy = F.when(F.length(text).between(1, longest), text)
    counted = df.select(tidy.alias("text")).filter("text IS NOT NULL").groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    spellings = counted.groupBy(F.lower("text").alias("__folded")).agg(F.min(F.struct(-F.col("n"), "text")).alias("__best"))
    # No tidy text starts with a space.
    folded = F.coalesce(F.lower(tidy), F.concat(F.lit(" "), col(key).cast("string")))
    joined = df.withColumn("__folded", folded).join(spellings, "__folded", "left")
    return joined.select(*[F.col("__best.text").alias(c) if c == column else col(c) for c in df.columns])


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """All applications, with placeholder employment days as null, incomes in one unit and occupations in one spelling each."""
    income = F.col("amt_income_total")
    mended = stacked_applications(spark, data_dir).withColumns({
        "days_employed": F.when(F.col("days_employed") != NOT_EMPLOYED, F.col("days_employed")),
        "amt_income_total": F.when(income >= INCOME_LIMIT, income / INCOME_UNIT).otherwise(income)})
    return with_one_spelling(mended, "occupation_type", ENTITY_KEY, LONGEST_OCCUPATION)


CLEAN_APPLICATIONS_SQL = rf"""
WITH stacked AS ({STACK_TRAIN_TEST_SQL}), spaced AS (
  SELECT *, trim(regexp_replace(occupation_type, '[\s\x0B\x{{85}}\p{{Z}}]+', ' ', 'g')) AS text FROM stacked
), tidy AS (
  SELECT * REPLACE (CASE WHEN length(text) BETWEEN 1 AND 50 THEN text END AS text) FROM spaced
), spellings AS (
  SELECT lower(text) AS folded, text AS best FROM tidy WHERE text IS NOT NULL GROUP BY text
  QUALIFY row_number() OVER (PARTITION BY lower(text) ORDER BY count(*) DESC, text) = 1
)
SELECT tidy.* EXCLUDE (text) REPLACE (
         nullif(days_employed, 999999) AS days_employed, best AS occupation_type,
         CASE WHEN amt_income_total >= 10000000 THEN amt_income_total / 1000 ELSE amt_income_total END AS amt_income_total)
FROM tidy LEFT JOIN spellings ON folded = lower(text)
"""
