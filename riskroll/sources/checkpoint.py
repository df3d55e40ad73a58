"""Reliable lineage cuts in the cluster's shared checkpoint folder.

Long plans that feed several passes are cut by writing them as a Parquet
table under the folder named by ``spark.checkpoint.dir``, shared by all
executors, so a lost executor never loses the cut.  A written table is
computed once (an RDD checkpoint of an uncached plan runs the plan twice:
once for the action, once to write the files), and later passes read only
the columns and row groups they need.  The setting is read from the session;
a private folder is created only for a local-mode session that has none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="riskroll-checkpoint-")
    sc.setCheckpointDir(configured)
    return configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the checkpoint folder and return a frame reading it
    with the same schema."""
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
