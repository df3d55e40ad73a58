"""Credit-history jobs: how instalments were paid, and how credits at other lenders moved between payment statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskroll.functions.columns import nan_as_null
from riskroll.operators.rollups import exact_sum
from riskroll.sources.tables import ENTITY_KEY, SCHEMAS, read_table

#: Payment statuses of a credit month and the columns that count them.
STATUS_COLUMNS = {
    "closed": "months_closed", "unknown": "months_unknown", "ok": "months_ok", "1-30": "months_1_30", "31-60": "months_31_60",
    "61-90": "months_61_90", "91-120": "months_91_120", "120+": "months_over_120",
}
#: What tells one instalment from another; several payments may settle it.
INSTALMENT = [ENTITY_KEY, "sk_id_prev", "num_instalment_version", "num_instalment_number", "days_instalment", "amt_instalment"]


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: instalments, late ones, the longest delay in days and the share of the amount due that was paid.

    Payments are folded into their instalments before anything is grouped by
    applicant, so an applicant with very many payments is spread over all tasks.
    A row that was sent again counts once.  An instalment is as late as its last
    payment; without a due or a payment day it is not late.
    """
    schema = SCHEMAS["installments_payments"]
    payments = read_table(spark, data_dir, "installments_payments").select(
        *[nan_as_null(f.name, f.dataType).alias(f.name) for f in schema.fields]).filter(F.col(ENTITY_KEY).isNotNull()).distinct()
    instalments = payments.groupBy(*INSTALMENT).agg(
        F.max("days_entry_payment").alias("paid_on"), exact_sum(F.col("amt_payment")).alias("paid"))
    delay = F.col("paid_on") - F.col("days_instalment")
    totals = instalments.groupBy(ENTITY_KEY).agg(
        F.count(F.lit(1)).alias("instalments"), F.count_if(delay > 0).alias("late_instalments"),
        F.max(F.when(delay > 0, delay)).alias("longest"), exact_sum(F.col("paid")).alias("paid"),
        exact_sum(F.col("amt_instalment")).alias("due"))
    return totals.select(
        ENTITY_KEY, "instalments", "late_instalments", F.coalesce("longest", F.lit(0.0)).alias("max_days_late"),
        F.when(F.col("due") != 0, F.coalesce("paid", F.lit(0.0)) / F.col("due")).alias("paid_share"))


PAYMENT_BEHAVIOUR_SQL = """
WITH payments AS (
  SELECT DISTINCT sk_id_curr, sk_id_prev, num_instalment_number,
         CASE WHEN isnan(num_instalment_version) THEN NULL ELSE num_instalment_version END AS num_instalment_version,
         CASE WHEN isnan(days_instalment) THEN NULL ELSE days_instalment END AS days_instalment,
         CASE WHEN isnan(days_entry_payment) THEN NULL ELSE days_entry_payment END AS days_entry_payment,
         CASE WHEN isnan(amt_instalment) THEN NULL ELSE amt_instalment END AS amt_instalment,
         CASE WHEN isnan(amt_payment) THEN NULL ELSE amt_payment END AS amt_payment
  FROM installments_payments WHERE sk_id_curr IS NOT NULL
), instalments AS (
  SELECT sk_id_curr, amt_instalment, sum(amt_payment) AS paid, max(days_entry_payment) - days_instalment AS delay
  FROM payments
  GROUP BY sk_id_curr, sk_id_prev, num_instalment_version, num_instalment_number, days_instalment, amt_instalment
)
SELECT sk_id_curr, count(*) AS instalments, count(*) FILTER (WHERE delay > 0) AS late_instalments,
       coalesce(max(delay) FILTER (WHERE delay > 0), 0) AS max_days_late,
       CASE WHEN sum(amt_instalment) <> 0 THEN coalesce(sum(paid), 0) / sum(amt_instalment) END AS paid_share
FROM instalments GROUP BY sk_id_curr
"""


def _credit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per credit and month; a row that was sent again counts once."""
    return read_table(spark, data_dir, "bureau_balance").distinct()


def bureau_balance_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credit at another lender: its applicant (null if unknown), its months, and its months in each payment status.

    Other statuses than those of :data:`STATUS_COLUMNS` count in ``months`` alone.
    """
    counted = _credit_months(spark, data_dir).groupBy("sk_id_bureau").agg(
        F.count(F.lit(1)).alias("months"),
        *[F.count_if(F.col("status") == status).alias(name) for status, name in STATUS_COLUMNS.items()])
    owners = read_table(spark, data_dir, "bureau").groupBy("sk_id_bureau").agg(F.min(ENTITY_KEY).alias(ENTITY_KEY))
    return counted.join(owners, "sk_id_bureau", "left").select("sk_id_bureau", ENTITY_KEY, "months", *STATUS_COLUMNS.values())


BUREAU_BALANCE_STATUS_ROLLUP_SQL = """
SELECT m.sk_id_bureau, any_value(b.sk_id_curr) AS sk_id_curr, count(DISTINCT months_balance) AS months,
       count(DISTINCT months_balance) FILTER (WHERE status = 'closed') AS months_closed,
       count(DISTINCT months_balance) FILTER (WHERE status = 'unknown') AS months_unknown,
       count(DISTINCT months_balance) FILTER (WHERE status = 'ok') AS months_ok,
       count(DISTINCT months_balance) FILTER (WHERE status = '1-30') AS months_1_30,
       count(DISTINCT months_balance) FILTER (WHERE status = '31-60') AS months_31_60,
       count(DISTINCT months_balance) FILTER (WHERE status = '61-90') AS months_61_90,
       count(DISTINCT months_balance) FILTER (WHERE status = '91-120') AS months_91_120,
       count(DISTINCT months_balance) FILTER (WHERE status = '120+') AS months_over_120
FROM bureau_balance m LEFT JOIN bureau b ON b.sk_id_bureau = m.sk_id_bureau
GROUP BY m.sk_id_bureau
"""


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a credit's status of one month is followed by each status in the next month.

    A month without a next one starts no transition; gaps are not bridged.
    ``share`` is the part of all transitions that start in ``from_status``.
    """
    months = Window.partitionBy("sk_id_bureau").orderBy("months_balance")
    steps = _credit_months(spark, data_dir).select(
        F.col("status").alias("from_status"), F.lead("status").over(months).alias("to_status"),
        (F.lead("months_balance").over(months) - F.col("months_balance")).alias("gap"))
    counted = steps.filter("gap = 1").groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    started = F.sum("transitions").over(Window.partitionBy("from_status"))
    return counted.withColumn("share", F.col("transitions") / started)


STATUS_ROLL_RATES_SQL = """
WITH months AS (SELECT DISTINCT sk_id_bureau, months_balance, status FROM bureau_balance), counted AS (
  SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions
  FROM months a JOIN months b ON b.sk_id_bureau = a.sk_id_bureau AND b.months_balance = a.months_balance + 1
  GROUP BY 1, 2
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_status) AS share FROM counted
"""
