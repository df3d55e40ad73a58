"""Declared schemas of the credit tables and a reader that enforces them.

Reading with a declared schema keeps a run from silently inferring different
types from a different file, and lets Parquet prune columns before any scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_APPLICATION_FEATURES = (
    ("name_contract_type", _S), ("code_gender", _S), ("flag_own_car", _S),
    ("flag_own_realty", _S), ("cnt_children", _I), ("amt_income_total", _D),
    ("amt_credit", _D), ("amt_annuity", _D), ("amt_goods_price", _D),
    ("name_type_suite", _S), ("name_income_type", _S), ("name_education_type", _S),
    ("name_family_status", _S), ("name_housing_type", _S),
    ("region_population_relative", _D), ("days_birth", _I), ("days_employed", _I),
    ("days_registration", _D), ("days_id_publish", _I), ("own_car_age", _D),
    ("occupation_type", _S), ("cnt_fam_members", _D), ("region_rating_client", _I),
    ("weekday_appr_process_start", _S), ("hour_appr_process_start", _I),
    ("organization_type", _S), ("ext_source_1", _D), ("ext_source_2", _D),
    ("ext_source_3", _D), ("commonarea_avg", _D), ("floorsmax_avg", _D),
    ("days_last_phone_change", _D), ("flag_document_3", _I),
    ("amt_req_credit_bureau_year", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema(("sk_id_curr", _L), ("target", _I), *_APPLICATION_FEATURES),
    "application_test": _schema(("sk_id_curr", _L), *_APPLICATION_FEATURES),
    "previous_application": _schema(
        ("sk_id_prev", _L), ("sk_id_curr", _L), ("name_contract_type", _S),
        ("amt_annuity", _D), ("amt_application", _D), ("amt_credit", _D),
        ("amt_down_payment", _D), ("amt_goods_price", _D),
        ("weekday_appr_process_start", _S), ("hour_appr_process_start", _I),
        ("flag_last_appl_per_contract", _S), ("rate_down_payment", _D),
        ("rate_interest_primary", _D), ("name_cash_loan_purpose", _S),
        ("name_contract_status", _S), ("days_decision", _I), ("name_payment_type", _S),
        ("code_reject_reason", _S), ("name_client_type", _S), ("name_goods_category", _S),
        ("name_portfolio", _S), ("name_product_type", _S), ("channel_type", _S),
        ("sellerplace_area", _I), ("name_seller_industry", _S), ("cnt_payment", _D),
        ("name_yield_group", _S), ("product_combination", _S), ("days_first_due", _D),
        ("days_termination", _D), ("nflag_insured_on_approval", _D),
    ),
    "bureau": _schema(
        ("sk_id_curr", _L), ("sk_id_bureau", _L), ("credit_active", _S),
        ("credit_currency", _S), ("days_credit", _I), ("credit_day_overdue", _I),
        ("days_credit_enddate", _D), ("days_enddate_fact", _D),
        ("amt_credit_max_overdue", _D), ("cnt_credit_prolong", _I),
        ("amt_credit_sum", _D), ("amt_credit_sum_debt", _D), ("amt_credit_sum_limit", _D),
        ("amt_credit_sum_overdue", _D), ("credit_type", _S), ("days_credit_update", _I),
        ("amt_annuity", _D),
    ),
    "bureau_balance": _schema(("sk_id_bureau", _L), ("months_balance", _I), ("status", _S)),
    "pos_cash_balance": _schema(
        ("sk_id_prev", _L), ("sk_id_curr", _L), ("months_balance", _I),
        ("cnt_instalment", _D), ("cnt_instalment_future", _D),
        ("name_contract_status", _S), ("sk_dpd", _L), ("sk_dpd_def", _L),
    ),
    "credit_card_balance": _schema(
        ("sk_id_prev", _L), ("sk_id_curr", _L), ("months_balance", _I),
        ("amt_balance", _D), ("amt_credit_limit_actual", _L),
        ("amt_drawings_atm_current", _D), ("amt_drawings_current", _D),
        ("amt_drawings_pos_current", _D), ("amt_inst_min_regularity", _D),
        ("amt_payment_current", _D), ("amt_payment_total_current", _D),
        ("amt_receivable_principal", _D), ("amt_total_receivable", _D),
        ("cnt_drawings_atm_current", _D), ("cnt_drawings_current", _L),
        ("cnt_instalment_mature_cum", _D), ("name_contract_status", _S),
        ("sk_dpd", _L), ("sk_dpd_def", _L),
    ),
    "installments_payments": _schema(
        ("sk_id_prev", _L), ("sk_id_curr", _L), ("num_instalment_version", _D),
        ("num_instalment_number", _I), ("days_instalment", _D),
        ("days_entry_payment", _D), ("amt_instalment", _D), ("amt_payment", _D),
    ),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
        ("c_mktsegment", _S),
    ),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
        ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", _S),
    ),
}

# The eight raw inputs of a scoring run, in the order reports list them.
CREDIT_INPUTS = (
    "application_train", "application_test", "previous_application", "bureau",
    "bureau_balance", "pos_cash_balance", "credit_card_balance", "installments_payments",
)

ENTITY_KEY = "sk_id_curr"
LABEL = "target"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Tables without a declared schema are read with the schema stored in Parquet.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
