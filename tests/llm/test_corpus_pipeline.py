import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, number int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents in two languages with copies, near copies, shared ids and odd texts."""
    rng = random.Random(6)
    words = {"en": "the river and water under our bridge stone light over when evening comes".split(),
             "de": "der fluss und wasser unter unserer brücke stein licht über wenn abend kommt".split()}

    def text(lang, n=80):
        return " ".join(rng.choice(words[lang]) + rng.choice(["", "", "s", "en"]) for _ in range(n)) + "."

    docs = [(i, text(lang), lang, "web" if i % 10 else "books") for i in range(120) for lang in [("en", "de")[i % 2]]]
    first = docs[0][1]
    odd = [(200, first, "en", "web"), (201, "  " + first + "\n", "en", None), (202, first + " End", "en", "web"),
           (5, text("en"), "en", "web"), (5, first.replace("the", "the ", 1) + " Fin", "en", "web"),
           (210, None, None, None), (211, "", "en", "web"), (212, "123 ... 456", "en", "web"), (None, text("de"), "de", "web"),
           (213, "Hello there.", "en", "books"), (214, text("en", 20_000), "en", "web"), docs[7]]
    folder = str(tmp_path_factory.mktemp("pipeline"))
    rows = [(i, t, lang, source, 0, "clash", 1) for i, t, lang, source in docs + odd]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_every_stage_keeps_what_it_should(spark, tables, scratch):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, tables).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == spark.read.parquet(f"{tables}/documents.parquet").columns, name
        kept.append(Counter((r.doc_id, r.text) for r in docs.collect()))
    language, exact, near, mixed = kept
    ids = Counter(i for i, _ in language.elements())
    assert not {210, 211, 212} & set(ids) and sum(language.values()) == 129
    # Equal texts and the repeated row: one of each stays.
    assert sum(exact.values()) == 126 and max(exact.values()) == 1
    # Of the near copies of the first text one is left; the other text with id 5 is no copy.
    assert sum(near.values()) == 124
    clean = {(i, t) for i, t in near if i is None or 0 < i < 200 and " Fin" not in t}
    assert len(clean) == 119 + 2
    # The mix loses nothing and reads the rare sources up to twice.
    assert set(mixed) == set(near) and set(mixed.values()) == {1, 2}


def test_whole_run_ends_in_ids(spark, tables):
    result = corpus_pipeline.run(spark, tables)
    assert result.where(F.size("ids") != F.col("n_tokens")).count() == 0 and result.count() >= 124


def test_empty_table(spark, tables, scratch):
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
