"""From raw documents to training ids in five stages.

Documents in no known language go, of equal and of nearly equal texts one
stays, rare sources are read up to twice, and the result is encoded.  Each
stage takes ``(spark, docs, data_dir)`` and works on all documents that the one
before kept; ``run`` writes every stage's result as Parquet and reads it again,
so a lost executor never repeats more than one stage.  Stages keep the columns
of their input, whatever they are; the last one adds token ids.

Rows with a null text or no letter in it go with the first stage.  Rows that share
a doc_id are told apart by their texts; of rows that repeat both, one stays.  An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.llm import exact_dedup, jobs, language_id, near_duplicates, sentence_pieces, source_mixing

#: How often the rarest source is read at most.
MAX_REPEATS = 2.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that compress equally well in several languages."""
    dictionaries = language_id.learn_dictionaries(docs)
    found = language_id.identify(docs, dictionaries, out="__language")
    return found.where(~F.col("__language.rejected")).drop("__language")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    index = exact_dedup.DigestIndex(spark, jobs.new_folder(spark, "digest-index"))
    return exact_dedup.kept_documents(docs, exact_dedup.deduplicate(docs, index))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, chosen by a hash of its id and text."""
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("key"))
    groups = near_duplicates.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("key"))
    return keyed.join(others, "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of rare sources and put all in the order of the mix, from the first file to the last; none is lost."""
    mixed = source_mixing.mix(docs, source_mixing.plan_mix(docs, max_repeats=MAX_REPEATS))
    return mixed.orderBy("position").select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training ids of every document."""
    ids = sentence_pieces.encode(docs.select("doc_id", "source", "text"), jobs.tokenizer_file("piece_bpe_32k.model"))
    return ids.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.read_table(spark, data_dir, "documents")
    folder = jobs.new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
