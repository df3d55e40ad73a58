"""Tokenised corpora in a compact binary form, and their way back.

Token ids are renumbered by frequency, so that common tokens have small
numbers.  Each number takes 1 to 4 bytes; the lengths stand apart, four to a
control byte, two bits each.  Data and control bytes therefore decode without
branches: numpy looks the lengths of four numbers up in a table by their
control byte.

A corpus is a folder with two Parquet tables.  ``documents`` has one row per
document, in files and rows of ascending doc_id, with its control and data
bytes and the number of ids earlier in its part, so no reader has to sort; ``ranks`` lists the token ids by falling frequency.  A third, ``encoded``,
holds the plain ids between the two passes over the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskroll.llm.text_bytes import text_slices
from riskroll.llm.unit_encoder import encoder

_DOCUMENT_COLUMNS = ["part", "earlier", "doc_id", "n_tokens", "checksum", "control", "data"]

#: Lengths of the four numbers of each control byte.
LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1).astype(np.uint8)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of 32-bit numbers."""
    length = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = length - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < length[:, None]
    return control.tobytes(), np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` turned into these bytes."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < length[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def encode(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Token ids of every row of ``docs``, each text ended by ``end_id``.

    ``ids`` holds them in 16 bits each, or in 32 where ``wide``; ``checksum`` is
    the CRC-32 of the 32-bit form.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = encoder(tokenizer_path)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                found = units.encode(data, offsets)
                ends = np.cumsum(found.counts)
                ids = np.insert(found.ids, ends, end_id)
                ends += np.arange(1, len(ends) + 1)
                parts = np.split(ids, ends[:-1])
                wide = [len(x) > 0 and int(x.max()) > 0xFFFF for x in parts]
                raw = [x.astype("<u4" if w else "<u2").tobytes() for x, w in zip(parts, wide, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array(found.counts + 1, pa.int64()), pa.array(wide),
                     pa.array([zlib.crc32(x.astype("<u4")) for x in parts], pa.int64()), pa.array(raw, pa.binary())],
                    ["doc_id", "n_tokens", "wide", "checksum", "ids"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        tokens, "doc_id long, n_tokens long, wide boolean, checksum long, ids binary")


def row_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of each row that ``encode`` made."""
    for wide, raw in zip(batch.column("wide").to_pylist(), batch.column("ids"), strict=True):
        yield np.frombuffer(raw.as_buffer(), "<u4" if wide else "<u2")


def count_ids(encoded: DataFrame) -> DataFrame:
    """``id`` and ``n`` of every token id that occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in row_ids(batch):
                here = np.bincount(ids, minlength=len(total))
                here[: len(total)] += total
                total = here
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["id", "n"])

    return encoded.select("wide", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_corpus(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the corpus to the new folder ``path``.

    Null texts count as empty and hold ``end_id`` alone; null ids come first;
    rows that share an id are ordered by length and checksum.  The vocabulary's
    frequency table (one row per token id) passes through the driver.
    """
    spark = docs.sparkSession
    encode(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(f"{path}/encoded")
    encoded = spark.read.parquet(f"{path}/encoded")
    count_ids(encoded).orderBy(F.desc("n"), "id").coalesce(1).write.parquet(f"{path}/ranks")
    by_rank = _ids_by_rank(spark, path)
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_part = 0
        for batch in batches:
            packed = [pack(rank_of[ids]) for ids in row_ids(batch)]
            part, *columns = [batch.column(name) for name in ("part", "doc_id", "n_tokens", "checksum")]
            sizes = batch.column("n_tokens").to_numpy()
            earlier = in_part + np.cumsum(sizes) - sizes
            in_part += int(sizes.sum())
            packed = [pa.array([x[i] for x in packed], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([part, pa.array(earlier, pa.int64()), *columns, *packed], _DOCUMENT_COLUMNS)

    order = ["doc_id", "n_tokens", "checksum"]
    (encoded.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
     .mapInArrow(compress, "part int, earlier long, doc_id long, n_tokens long, checksum long, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the corpus at ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit numbers) and their ``checksum``, as written (unsigned CRC-32)."""
    by_rank = _ids_by_rank(spark, path).astype("<u4")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name) for name in _DOCUMENT_COLUMNS]
            rows = zip(columns[5], columns[6], columns[3].to_pylist(), strict=True)
            ids = [by_rank[unpack(control.as_buffer(), data.as_buffer(), n)].tobytes() for control, data, n in rows]
            yield pa.RecordBatch.from_arrays([*columns[:5], pa.array(ids, pa.binary())], [*_DOCUMENT_COLUMNS[:5], "ids"])

    stored = spark.read.parquet(f"{path}/documents")
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("part").alias("of"), F.coalesce(F.sum("in_part").over(preceding), F.lit(0)).alias("before"))
    restored = stored.mapInArrow(restore, "part int, earlier long, doc_id long, n_tokens long, checksum long, ids binary")
    return restored.join(F.broadcast(parts), F.col("part") == F.col("of")).select(
        "doc_id", (F.col("before") + F.col("earlier")).alias("start"), "n_tokens", "ids", "checksum")


def _ids_by_rank(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/ranks").orderBy(F.desc("n"), "id").collect()
    return np.array([row["id"] for row in rows], np.int64)
