"""Streaming runs over folders of arriving Parquet files.

Each run starts (or restarts, from ``checkpoint``) a query that consumes every
file present, waits for it to finish and returns the current result table.
Calling it again after more files arrive continues from the checkpoint: rows
already counted are not counted again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskroll.functions.columns import numeric_columns
from riskroll.models.trees import TreeModel
from riskroll.operators.rollups import latest_part, mean_part, weighted_mean_part
from riskroll.sources.tables import ENTITY_KEY, SCHEMAS
from riskroll.streaming.results import KeyedResultTable
from riskroll.streaming.rollups import file_stream, run_to_end, start_rollup
from riskroll.streaming.scoring import start_scoring

MONTH = "months_balance"


def _table(out_folder: str, columns) -> KeyedResultTable:
    return KeyedResultTable(out_folder, ENTITY_KEY, columns)


def installment_means_stream(spark: SparkSession, source: str, out_folder: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Running per-applicant means of every numeric instalment column."""
    stream = file_stream(spark, source, SCHEMAS["installments_payments"], files_per_batch)
    cols = numeric_columns(stream, exclude=[ENTITY_KEY])
    table = _table(out_folder, [ENTITY_KEY, *cols])
    run_to_end(start_rollup(stream, ENTITY_KEY, [mean_part(stream, cols)], table, checkpoint))
    return table.current(spark)


def card_weighted_means_stream(spark: SparkSession, source: str, out_folder: str, checkpoint: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Running per-applicant recency-weighted means of every numeric card column."""
    stream = file_stream(spark, source, SCHEMAS["credit_card_balance"], files_per_batch)
    cols = numeric_columns(stream, exclude=[ENTITY_KEY])
    table = _table(out_folder, [ENTITY_KEY, *cols])
    run_to_end(start_rollup(stream, ENTITY_KEY, [weighted_mean_part(stream, MONTH, cols)], table, checkpoint))
    return table.current(spark)


def pos_latest_row_stream(spark: SparkSession, source: str, out_folder: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Each applicant's latest point-of-sale snapshot, kept current as snapshots arrive."""
    schema = SCHEMAS["pos_cash_balance"]
    stream = file_stream(spark, source, schema, files_per_batch)
    part = latest_part(stream, ENTITY_KEY, MONTH, tiebreak=["sk_id_prev"])
    others = [c for c in stream.columns if c != ENTITY_KEY]
    table = _table(out_folder, [ENTITY_KEY, *others])
    run_to_end(start_rollup(stream, ENTITY_KEY, [part], table, checkpoint))
    return table.current(spark).select(*stream.columns)


def scoring_stream(spark: SparkSession, source: str, histories: DataFrame, model: TreeModel, out_folder: str,
                   checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Scores of arriving test applications: ``(sk_id_curr, probability, prediction)``."""
    arrivals = file_stream(spark, source, SCHEMAS["application_test"], files_per_batch)
    table = _table(out_folder, [ENTITY_KEY, "probability", "prediction"])
    run_to_end(start_scoring(arrivals, histories, model, table, checkpoint))
    return table.current(spark)


def run_paths(base: str, name: str) -> tuple[str, str]:
    """``(result folder, checkpoint folder)`` of a named run under ``base``."""
    return os.path.join(base, name, "result"), os.path.join(base, name, "checkpoint")


