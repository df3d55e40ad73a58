"""An updatable, keyed result table fed by ``foreachBatch``.

Each micro-batch writes the rows it updated into its own ``epoch=<id>``
partition, replacing that partition if the batch is replayed after a failure,
so no update is lost or applied twice.  The current table keeps, per key, the
row of the latest epoch; it is computed with a map-side-combined ``min`` over
``(-epoch, row)``, so a key updated in every batch never lands whole in one task.
Old epochs can be folded into a compacted base with :meth:`compact`.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.columns import col


class KeyedResultTable:
    def __init__(self, path: str, key: str, columns: Sequence[str]):
        self.path = path
        self.key = key
        self.columns = list(columns)

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` callback: store the batch's rows as epoch ``epoch_id``."""
        target = os.path.join(self.path, "updates", f"epoch={int(epoch_id)}")
        batch.select(*[col(c) for c in self.columns]).write.mode("overwrite").parquet(target)

    def current(self, spark: SparkSession) -> DataFrame:
        """Latest row per key over all stored epochs."""
        updates = spark.read.parquet(os.path.join(self.path, "updates"))
        others = [c for c in self.columns if c != self.key]
        best = updates.groupBy(col(self.key)).agg(
            F.min(F.struct((-F.col("epoch")).alias("__e"), *[col(c) for c in others])).alias("__b"))
        return best.select(col(self.key), *[F.col(f"__b.`{c}`").alias(c) for c in others])

    def compact(self, spark: SparkSession, version: int) -> str:
        """Write the current table as a standalone snapshot and return its path."""
        out = os.path.join(self.path, "snapshots", f"v{int(version)}")
        self.current(spark).write.mode("overwrite").parquet(out)
        return out
