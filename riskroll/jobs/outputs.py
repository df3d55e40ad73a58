"""Output jobs: score submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskroll.functions.scores import external_score
from riskroll.sources.sinks import read_scores, run_folder, write_scores
from riskroll.sources.tables import ENTITY_KEY, read_table


def prediction_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    single_file: bool = False) -> DataFrame:
    """Write one probability per test applicant (``1 - ext_source_2``, 0.5 when missing)
    as a headed CSV folder ``sk_id_curr,target`` and return the rows read back from it."""
    test = read_table(spark, data_dir, "application_test")
    scored = test.select(ENTITY_KEY, external_score(decimals=None).alias("target"))
    path = out_dir or run_folder(spark, "prediction_sink")
    write_scores(scored, path, ENTITY_KEY, "target", single_file=single_file)
    return read_scores(spark, path)


PREDICTION_SINK_SQL = """
SELECT sk_id_curr, coalesce(1 - CASE WHEN isnan(ext_source_2) THEN NULL ELSE ext_source_2 END, 0.5) AS target
FROM application_test
"""
