import math
import os
import re

import pytest

from riskroll.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    """Every document scored for every item, straight from the definition."""
    held = [(doc_id, terms_of(text)) for doc_id, text in docs]
    count, words = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    df = {}
    for _, terms in held:
        for t in set(terms):
            df[t] = df.get(t, 0) + 1
    out = []
    for item_id in {i for i, _ in items}:
        query = {t for i, text in items if i == item_id for t in terms_of(text)}
        scores = []
        for doc_id, terms in held:
            m = 10 + 90 * len(terms) * count // max(words, 1)
            score = 0
            for t in query & set(terms):
                tf = terms.count(t)
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


DOCS = [
    (1, "The cat sat on the mat."), (2, "the CAT, the cat; THE cat!"), (3, "dogs and cats"), (4, ""), (5, None), (6, "... --- \x00"),
    (7, "Été été naïve café mat"), (8, "The cat sat on the mat."), (9, "猫が座る mat \U0001f408 x9"),
    (10, "filler " * 5000 + "mat"), (10, "cat"),
]
ITEMS = [(1, "the cat on a mat"), (2, "été \U0001f408"), (3, None), (4, "!!"), (5, "nothing matches here"), (6, "cat cat cat"), (6, "dogs")]


@pytest.mark.parametrize(("slice_postings", "block_terms"), [(1_500_000, 1_000_000), (1, 4)])
def test_equals_brute_force_on_odd_rows(spark, monkeypatch, slice_postings, block_terms):
    monkeypatch.setattr(lexical_search, "SLICE_POSTINGS", slice_postings)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    docs = spark.createDataFrame([(*d, 0) for d in DOCS], "doc_id long, text string, n int").repartition(3)
    items = spark.createDataFrame([(*i, 0) for i in ITEMS], "item_id long, text string, score int")
    for k in (1, 3, 10):
        found = lexical_search.search(docs, items, k)
        assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(DOCS, ITEMS, k)
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_equals_brute_force_on_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    items = spark.read.parquet(os.path.join(sf0001, "benchmark.parquet"))
    found = sorted((tuple(r) for r in lexical_search.search(docs, items, 10).collect()), key=str)
    assert found == brute_force(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 10)


def test_no_new_accumulators_once_they_cannot_win():
    import numpy as np

    # Document 0 alone holds the rare term 0; all hold the common term 1, which is worth little.
    sizes = np.array([2, *[1] * 999])
    term = np.array([0, 1, *[1] * 999])
    postings = lexical_search.Postings(np.arange(1000), np.full(1000, 100), sizes, term, np.ones(1001, np.int64))
    scores, ids = postings.best([(0, 5000), (1, 1)], k=1, bar=0)
    assert ids.tolist() == [0] and np.count_nonzero(postings.scores) == 1
    assert scores[0] == 5001 * (1_000_000_000 // 1800)
