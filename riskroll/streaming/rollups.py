"""Streaming roll-ups: running means, recency-weighted means and latest rows.

The aggregation is the batch roll-up itself (:mod:`riskroll.operators.rollups`)
applied to a streaming DataFrame in ``update`` mode: every sum, count, min and
max is kept as per-key state, so the result after the whole input has arrived
equals the batch result, and late rows for old months are still compared with
the stored latest row (there is no watermark, hence no cut-off).  The state
holds one row per applicant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskroll.operators.rollups import Part, rollup
from riskroll.streaming.results import KeyedResultTable


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files appearing in ``folder``, read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_rollup(stream: DataFrame, key: str, parts: Sequence[Part], table: KeyedResultTable,
                 checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start the keyed roll-up of ``stream`` into ``table``; progress lives in ``checkpoint``."""
    agg = rollup(stream, key, list(parts))
    writer = (agg.writeStream.outputMode("update").foreachBatch(table.write_batch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has consumed everything, re-raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
