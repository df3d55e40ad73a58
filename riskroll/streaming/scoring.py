"""Scoring applications as they stream in, with a fixed fitted model.

An arriving application brings its own values; the roll-ups of the applicant's
credit history come from a stored table.  Both make the same features as in
training.  Scores go to a keyed result table, so an applicant scored again after
a restart or a repeated file still appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskroll.models.trees import TreeModel
from riskroll.streaming.results import KeyedResultTable


def score_applications(applications: DataFrame, histories: DataFrame, model: TreeModel) -> DataFrame:
    """``(key, probability, prediction)`` of each applicant in ``applications``; one without a row in ``histories`` has no history."""
    key, label = model.columns.key, model.columns.label
    rows = applications.dropDuplicates([key]).join(histories, key, "left").withColumn(label, F.lit(None).cast("double"))
    return model.score(model.columns.prepare(rows))


def start_scoring(arrivals: DataFrame, histories: DataFrame, model: TreeModel, table: KeyedResultTable,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score each arriving application; ``histories`` has one row of roll-ups per applicant."""

    def score(batch: DataFrame, epoch_id: int) -> None:
        table.write_batch(score_applications(batch, histories, model), epoch_id)

    writer = arrivals.writeStream.outputMode("append").foreachBatch(score).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
