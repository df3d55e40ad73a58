"""Exact deduplication against a persistent digest index.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by the text's digest.  A batch of documents is reduced to its distinct
digests, sort-merge anti-joined with the index (whose side needs no shuffle),
and the digests not seen before are appended.  Only digests and ids move
through shuffles, never texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.sources.checkpoint import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of ``text`` without ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


class DigestIndex:
    """One row per distinct text: its digest and the document that stands for it.

    ``path`` is a folder that all executors share.  Opening the same folder
    again, also in another session, continues the same index; ``buckets`` must
    then be as before.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (text_sha256 STRING, keep_id BIGINT, keep_hash BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        """Add rows whose digests the index does not hold yet."""
        (rows.select("text_sha256", "keep_id", "keep_hash").repartition(self.buckets, "text_sha256")
         .write.insertInto(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text) whether it stays, and extend the index.

    Texts are equal when identical without ASCII white space.  A text that the
    index already holds keeps its earlier document, so running a batch again
    decides the same.  Otherwise the row with the most code points stays, then
    the smallest doc_id (null last).

    Returns one row per input row: ``doc_id``, ``keep_id`` (document that
    stays), ``group_size`` (rows of this batch with the text), ``kept``,
    ``text_sha256`` and ``text_hash`` (64-bit hash of the original text, which
    with doc_id identifies the row).  Null texts count as empty; of rows that
    repeat both doc_id and text exactly one is kept; an empty table gives an
    empty result; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), normalised_digest(F.col("text")).alias("text_sha256"),
        F.xxhash64(text).alias("text_hash"), F.length(text).cast("long").alias("n_code_points"),
    ))
    best = F.min(F.struct(-F.col("n_code_points"), F.col("doc_id").isNull(), "doc_id", "text_hash"))
    groups = rows.groupBy("text_sha256").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = cut_lineage(groups.select(
        "text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.text_hash").alias("keep_hash")))

    index.append(groups.join(index.read().hint("merge"), "text_sha256", "left_anti"))
    # Written out so that both sides of the last join are plain shuffles, which Spark splits when one text is very frequent.
    decided = cut_lineage(groups.drop("keep_id", "keep_hash").join(index.read().hint("merge"), "text_sha256"))

    copies = rows.groupBy("doc_id", "text_sha256", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    stands = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_hash") == F.col("keep_hash"))
    return (
        copies.join(decided, "text_sha256")
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
        .select("doc_id", "keep_id", "group_size", (stands & (F.col("copy") == 1)).alias("kept"), "text_sha256",
                "text_hash")
    )


def kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keep, with all their columns."""
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                      F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("hash"))
    keys = cut_lineage(decisions.groupBy("doc_id", "text_hash").agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("copies")).where(~F.col("kept") | (F.col("copies") > 1)))
    same = row["id"].eqNullSafe(keys["doc_id"]) & (row["hash"] == keys["text_hash"])
    repeated = keys.where("kept")
    once = row.join(keys, same, "left_anti")
    return once.unionByName(row.join(repeated, same, "left_semi").dropDuplicates(["id", "hash"])).select("row.*")
