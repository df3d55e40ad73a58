"""Roll-up jobs: one row per applicant (or customer) from one history table.

Each job aggregates its history table once (one shuffle on the key); every
aggregate is combined map-side, so an applicant owning a tenth of a table
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators.joins import left_enrich
from riskroll.operators.rollups import (
    count_sum_part, group_mean, group_mode, latest_part, latest_row, mean_part, mode_part,
    rollup, weighted_mean, weighted_mean_part,
)
from riskroll.sources.tables import ENTITY_KEY, read_table

POS_WEIGHTED_COLUMNS = ["cnt_instalment", "cnt_instalment_future", "sk_dpd", "sk_dpd_def"]


def order_month(ts_col: str, base_year: int, base_month_offset: int):
    """Month index of a timestamp relative to a base: ``(year - y0) * 12 + month - k``."""
    c = F.col(ts_col)
    return (F.year(c) - F.lit(base_year)) * 12 + F.month(c) - F.lit(base_month_offset)


def customer_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: order count, total, mean, recency-weighted value, latest status
    and usual priority, from one aggregation of ``orders`` left-joined to ``customer``."""
    customer = read_table(spark, data_dir, "customer").select("c_custkey")
    orders = read_table(spark, data_dir, "orders").select(
        "o_custkey", "o_orderkey", "o_orderstatus", "o_totalprice", "o_orderpriority",
        order_month("o_orderdate", 2001, 9).alias("month"),
    )
    latest_input = orders.select("o_custkey", "month", "o_orderkey", "o_orderstatus")
    per_customer = rollup(orders, "o_custkey", [
        count_sum_part(orders, "o_totalprice", "orders", "total"),
        mean_part(orders, ["o_totalprice"], ["mean"]),
        weighted_mean_part(orders, "month", ["o_totalprice"], names=["weighted_mean"]),
        latest_part(latest_input, "o_custkey", "month", ["o_orderstatus"], ["o_orderkey"], ["latest_status"]),
        mode_part(["o_orderpriority"], ["modal_priority"]),
    ])
    return left_enrich(customer, per_customer, "c_custkey", right_key="o_custkey")


CUSTOMER_ORDER_ROLLUP_SQL = """
WITH o AS (
  SELECT o_custkey, o_orderkey, o_orderstatus, o_totalprice, o_orderpriority,
         (year(o_orderdate) - 2001) * 12 + month(o_orderdate) - 9 AS m
  FROM orders WHERE o_custkey IS NOT NULL
), agg AS (
  SELECT o_custkey, count(*) AS orders, coalesce(sum(o_totalprice), 0) AS total,
         avg(o_totalprice) AS mean,
         CASE WHEN count(o_totalprice) = count(*) AND count(*) FILTER (WHERE m = 0) = 0
              THEN sum(o_totalprice * (-1.0 / nullif(m, 0))) / sum(-1.0 / nullif(m, 0)) END AS weighted_mean
  FROM o GROUP BY o_custkey
), latest AS (
  SELECT o_custkey, o_orderstatus AS latest_status FROM (
    SELECT o_custkey, o_orderstatus,
           row_number() OVER (PARTITION BY o_custkey ORDER BY m DESC, o_orderkey) AS rn FROM o
  ) WHERE rn = 1
), pri AS (
  SELECT o_custkey, p AS modal_priority FROM (
    SELECT o_custkey, p, row_number() OVER (PARTITION BY o_custkey ORDER BY n DESC, p) AS rn
    FROM (SELECT o_custkey, coalesce(o_orderpriority, 'NULL') AS p, count(*) AS n FROM o GROUP BY 1, 2)
  ) WHERE rn = 1
)
SELECT c.c_custkey, a.orders, a.total, a.mean, a.weighted_mean, l.latest_status, p.modal_priority
FROM customer c
LEFT JOIN agg a ON a.o_custkey = c.c_custkey
LEFT JOIN latest l ON l.o_custkey = c.c_custkey
LEFT JOIN pri p ON p.o_custkey = c.c_custkey
"""


def prev_app_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: number of previous applications and total credit asked for."""
    prev = read_table(spark, data_dir, "previous_application").select(ENTITY_KEY, "amt_credit")
    return rollup(prev, ENTITY_KEY, [count_sum_part(prev, "amt_credit", "prev_app_count", "total_prev_loan_amt")])


PREV_APP_COUNT_SUM_SQL = """
SELECT sk_id_curr, count(*) AS prev_app_count,
       coalesce(sum(CASE WHEN isnan(amt_credit) THEN NULL ELSE amt_credit END), 0) AS total_prev_loan_amt
FROM previous_application WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""


def _means_sql(table: str, columns: list[str]) -> str:
    body = ",\n       ".join(
        f"avg(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END) AS {c}" for c in columns
    )
    return f"SELECT sk_id_curr,\n       {body}\nFROM {table} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"


def prev_app_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: plain mean of every numeric previous-application column."""
    return group_mean(read_table(spark, data_dir, "previous_application"), ENTITY_KEY)


PREV_APP_MEAN_COLUMNS = [
    "sk_id_prev", "amt_annuity", "amt_application", "amt_credit", "amt_down_payment", "amt_goods_price",
    "hour_appr_process_start", "rate_down_payment", "rate_interest_primary", "days_decision",
    "sellerplace_area", "cnt_payment", "days_first_due", "days_termination", "nflag_insured_on_approval",
]
PREV_APP_MEANS_SQL = _means_sql("previous_application", PREV_APP_MEAN_COLUMNS)


def bureau_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: mean of every numeric column of credits reported by other lenders."""
    return group_mean(read_table(spark, data_dir, "bureau"), ENTITY_KEY)


BUREAU_MEAN_COLUMNS = [
    "sk_id_bureau", "days_credit", "credit_day_overdue", "days_credit_enddate", "days_enddate_fact",
    "amt_credit_max_overdue", "cnt_credit_prolong", "amt_credit_sum", "amt_credit_sum_debt",
    "amt_credit_sum_limit", "amt_credit_sum_overdue", "days_credit_update", "amt_annuity",
]
BUREAU_MEANS_SQL = _means_sql("bureau", BUREAU_MEAN_COLUMNS)


def installment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: mean of every numeric column of instalment payments."""
    return group_mean(read_table(spark, data_dir, "installments_payments"), ENTITY_KEY)


INSTALLMENT_MEAN_COLUMNS = [
    "sk_id_prev", "num_instalment_version", "num_instalment_number", "days_instalment",
    "days_entry_payment", "amt_instalment", "amt_payment",
]
INSTALLMENT_MEANS_SQL = _means_sql("installments_payments", INSTALLMENT_MEAN_COLUMNS)


def prev_app_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: most frequent value of each previous-application text column."""
    return group_mode(read_table(spark, data_dir, "previous_application"), ENTITY_KEY)


PREV_APP_STRING_COLUMNS = [
    "name_contract_type", "weekday_appr_process_start", "flag_last_appl_per_contract",
    "name_cash_loan_purpose", "name_contract_status", "name_payment_type", "code_reject_reason",
    "name_client_type", "name_goods_category", "name_portfolio", "name_product_type", "channel_type",
    "name_seller_industry", "name_yield_group", "product_combination",
]


def _modes_sql(table: str, columns: list[str]) -> str:
    ctes = []
    for i, c in enumerate(columns):
        ctes.append(
            f"m{i} AS (SELECT sk_id_curr, v AS {c} FROM ("
            f"SELECT sk_id_curr, v, row_number() OVER (PARTITION BY sk_id_curr ORDER BY n DESC, v) AS rn "
            f"FROM (SELECT sk_id_curr, coalesce({c}, 'NULL') AS v, count(*) AS n FROM {table} "
            f"WHERE sk_id_curr IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1)"
        )
    joins = " ".join(f"JOIN m{i} USING (sk_id_curr)" for i in range(1, len(columns)))
    cols = ", ".join(columns)
    return f"WITH {', '.join(ctes)}\nSELECT sk_id_curr, {cols} FROM m0 {joins}"


PREV_APP_MODES_SQL = _modes_sql("previous_application", PREV_APP_STRING_COLUMNS)


def card_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: recency-weighted mean of every numeric credit-card column."""
    card = read_table(spark, data_dir, "credit_card_balance")
    return weighted_mean(card, ENTITY_KEY, "months_balance")


CARD_WEIGHTED_COLUMNS = [
    "sk_id_prev", "months_balance", "amt_balance", "amt_credit_limit_actual", "amt_drawings_atm_current",
    "amt_drawings_current", "amt_drawings_pos_current", "amt_inst_min_regularity", "amt_payment_current",
    "amt_payment_total_current", "amt_receivable_principal", "amt_total_receivable",
    "cnt_drawings_atm_current", "cnt_drawings_current", "cnt_instalment_mature_cum", "sk_dpd", "sk_dpd_def",
]


def _weighted_sql(table: str, columns: list[str], skip: bool) -> str:
    exprs = []
    for c in columns:
        x = f"(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END)"
        w = "(-1.0 / nullif(months_balance, 0))"
        if skip:
            exprs.append(
                f"sum(CASE WHEN {x} IS NOT NULL AND months_balance <> 0 THEN {w} * {x} END) / "
                f"sum(CASE WHEN {x} IS NOT NULL AND months_balance <> 0 THEN {w} END) AS {c}"
            )
        else:
            exprs.append(
                f"CASE WHEN count({x}) = count(*) AND count(*) FILTER (WHERE months_balance = 0) = 0 "
                f"THEN sum({w} * {x}) / sum({w}) END AS {c}"
            )
    body = ",\n       ".join(exprs)
    return f"SELECT sk_id_curr,\n       {body}\nFROM {table} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"


CARD_WEIGHTED_MEANS_SQL = _weighted_sql("credit_card_balance", CARD_WEIGHTED_COLUMNS, skip=False)


def pos_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: recency-weighted instalment counts and days past due of POS loans."""
    pos = read_table(spark, data_dir, "pos_cash_balance")
    return weighted_mean(pos, ENTITY_KEY, "months_balance", POS_WEIGHTED_COLUMNS)


POS_WEIGHTED_MEANS_SQL = _weighted_sql("pos_cash_balance", POS_WEIGHTED_COLUMNS, skip=False)


def pos_weighted_means_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`pos_weighted_means`, leaving out rows with a missing value or month 0."""
    pos = read_table(spark, data_dir, "pos_cash_balance")
    return weighted_mean(pos, ENTITY_KEY, "months_balance", POS_WEIGHTED_COLUMNS, nulls="skip")


POS_WEIGHTED_MEANS_SKIP_NULLS_SQL = _weighted_sql("pos_cash_balance", POS_WEIGHTED_COLUMNS, skip=True)


def card_latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: the most recent monthly credit-card snapshot, as one whole row."""
    card = read_table(spark, data_dir, "credit_card_balance")
    return latest_row(card, ENTITY_KEY, "months_balance", tiebreak=["sk_id_prev"])


def pos_latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: the most recent monthly point-of-sale snapshot, as one whole row."""
    pos = read_table(spark, data_dir, "pos_cash_balance")
    return latest_row(pos, ENTITY_KEY, "months_balance", tiebreak=["sk_id_prev"])


def _latest_sql(table: str, columns: list[str]) -> str:
    rest = [c for c in columns if c not in ("sk_id_curr", "months_balance", "sk_id_prev")]
    order = ", ".join(["months_balance DESC", "sk_id_prev ASC NULLS FIRST"] + [f"{c} ASC NULLS FIRST" for c in rest])
    cols = ", ".join(columns)
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY sk_id_curr ORDER BY {order}) AS rn "
            f"FROM {table} WHERE sk_id_curr IS NOT NULL) WHERE rn = 1")


CARD_LATEST_ROW_SQL = _latest_sql("credit_card_balance", [
    "sk_id_prev", "sk_id_curr", "months_balance", "amt_balance", "amt_credit_limit_actual",
    "amt_drawings_atm_current", "amt_drawings_current", "amt_drawings_pos_current", "amt_inst_min_regularity",
    "amt_payment_current", "amt_payment_total_current", "amt_receivable_principal", "amt_total_receivable",
    "cnt_drawings_atm_current", "cnt_drawings_current", "cnt_instalment_mature_cum", "name_contract_status",
    "sk_dpd", "sk_dpd_def",
])
POS_LATEST_ROW_SQL = _latest_sql("pos_cash_balance", [
    "sk_id_prev", "sk_id_curr", "months_balance", "cnt_instalment", "cnt_instalment_future",
    "name_contract_status", "sk_dpd", "sk_dpd_def",
])
