"""Corpus jobs over the named tables: ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings``.

Each job takes a session and the folder with the tables, applies one operator
to the whole table and returns the full result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.llm import (
    exact_dedup,
    language_id,
    lexical_search,
    main_text,
    near_duplicates,
    packing,
    sentence_pieces,
    source_mixing,
    token_counts,
    token_files,
    top_k,
    toxicity,
)
from riskroll.sources.checkpoint import ensure_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A folder for one run, not made yet, where all executors can read and write."""
    return os.path.join(ensure_checkpoint_dir(spark), kind, uuid.uuid4().hex)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text but for white space, decided against a new index."""
    index = exact_dedup.DigestIndex(spark, new_folder(spark, "digest-index"))
    return exact_dedup.deduplicate(read_table(spark, data_dir, "documents"), index)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of all documents with rare sources read up to four times."""
    docs = read_table(spark, data_dir, "documents")
    readings = source_mixing.mix(docs, source_mixing.plan_mix(docs, max_repeats=4.0))
    return readings.select("row.doc_id", "row.source", "repeat", "position", F.col("weight").alias("source_weight"))


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.count_by_section(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def tokenised_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back and return each document's place, length and checksum."""
    path = new_folder(spark, "token-files")
    token_files.write_corpus(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    corpus = token_files.read_corpus(spark, path)
    return corpus.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each ended by id 0, packed into sequences of 1,024 tokens."""
    docs = token_files.encode(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    pieces = packing.pack(docs.withColumn("loss_from", F.lit(0)))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, on which no classifier learns."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = language_id.learn_dictionaries(docs.where(~is_held_out(F.col("doc_id"))))
    found = language_id.identify(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scores = toxicity.score_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "evidence")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = top_k.to_integers(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def piece_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    path = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = sentence_pieces.decode(sentence_pieces.encode(docs, path), path)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("round_trip"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of at least 3/4 over five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))
