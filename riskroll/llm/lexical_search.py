"""Ranked search of whole texts for many queries at once, term at a time.

Terms are runs of ASCII letters and digits and of all other characters beyond
ASCII, with only A-Z in lower case.  A first pass over the texts keeps, for
each document, the query terms that it holds; from these and each document's
length come the weights.

The second pass scores the documents of a task together.  Each query takes its
terms from the rarest on and adds to one accumulator per document.  Once all
terms that are left could not lift a new document to the k-th best partial
score, no new accumulators are made, and the documents that have one are
updated to their exact scores.  A task keeps its k best per query, so later
documents meet a high bar, and only these reach the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.llm.text_bytes import LOWER, SpanHasher, find_words, group_starts, text_slices
from riskroll.sources.checkpoint import cut_lineage

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Query terms that are worked on together; more queries take several passes.
BLOCK_TERMS = 1_000_000
#: Terms of documents that are scored together.
SLICE_POSTINGS = 1_500_000
#: Parts in which a query's best documents are ranked before the last step.
RANK_PARTS = 32


def terms_of(text: Column) -> Column:
    """All terms of a text, with repeats."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(TERM), F.lit(0))


def find_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and which of ``terms`` (by place) it holds how often: ``term`` and ``tf``."""
    hashes = _hashes(terms)
    by_hash = np.argsort(hashes)
    hashes = hashes[by_hash]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                data = LOWER[data]
                starts, ends, row = find_words(data, offsets, _BETWEEN)
                word = SpanHasher(data)(starts, ends)
                at = np.minimum(np.searchsorted(hashes, word), len(hashes) - 1)
                known = hashes[at] == word
                found, tf = np.unique(row[known] * len(hashes) + by_hash[at[known]], return_counts=True)
                edges = np.searchsorted(found, np.arange(last - first + 1) * len(hashes)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array(np.bincount(row, minlength=last - first)),
                     pa.ListArray.from_arrays(edges, (found % len(hashes)).astype(np.int32)),
                     pa.ListArray.from_arrays(edges, tf.astype(np.int32))], ["doc_id", "n", "term", "tf"])

    return docs.mapInArrow(find, "doc_id long, n long, term array<int>, tf array<int>")


def _hashes(terms: list[str]) -> np.ndarray:
    coded = [t.encode() for t in terms]
    ends = np.cumsum([len(t) for t in coded])
    return SpanHasher(np.frombuffer(b"".join(coded), np.uint8))(np.concatenate([[0], ends[:-1]]), ends)


class Postings:
    """The documents of each term among some documents, with what an occurrence is worth."""

    def __init__(self, doc_ids: np.ndarray, norm: np.ndarray, sizes: np.ndarray, term: np.ndarray, tf: np.ndarray):
        order = np.argsort(doc_ids, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.doc_ids = doc_ids[order]
        doc = np.repeat(place, sizes)
        worth = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(norm, sizes))
        by_term = np.lexsort((doc, term))
        self.doc, self.worth, term = doc[by_term], worth[by_term], term[by_term]
        first = group_starts(term)
        self.of = dict(zip(term[first].tolist(), zip(first.tolist(), [*first[1:].tolist(), len(term)]), strict=True))
        self.most = dict(zip(self.of, np.maximum.reduceat(self.worth, first).tolist() if len(first) else [], strict=True))
        self.scores = np.zeros(len(doc_ids), np.int64)

    def best(self, terms: list[tuple[int, int]], k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that may be among the ``k`` best for ``terms`` (number, weight; rarest first).

        ``bar`` is a score that k other documents reach.  Every document above it
        that is among the k best here is returned, with its exact score.
        """
        terms = [(t, weight) for t, weight in terms if t in self.of and weight > 0]
        left = np.cumsum([0, *(weight * self.most[t] for t, weight in reversed(terms))])[::-1].tolist()
        scores, survivors = self.scores, None
        scores[:] = 0
        for (t, weight), possible in zip(terms, left, strict=False):
            first, last = self.of[t]
            doc = self.doc[first:last]
            if survivors is None and (possible < bar or possible < scores.max() and possible < self._kth(scores, k)):
                survivors = np.flatnonzero(scores)
            if survivors is None:
                scores[doc] += weight * self.worth[first:last]
            else:
                at = np.minimum(np.searchsorted(doc, survivors), len(doc) - 1)
                held = doc[at] == survivors
                scores[survivors[held]] += weight * self.worth[first:last][at[held]]
        least = max(1, bar, self._kth(scores, k))
        found = np.flatnonzero(scores >= least)
        return scores[found], self.doc_ids[found]

    @staticmethod
    def _kth(scores: np.ndarray, k: int) -> int:
        return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def score(found: DataFrame, queries: list[list[tuple[int, int]]], documents: int, words: int, k: int) -> DataFrame:
    """``query`` (its place in ``queries``), ``doc_id`` and ``score`` of each task's best documents in ``found``."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for columns in _slices(batches):
            norm = 10 + 90 * columns[1] * documents // max(words, 1)
            postings = Postings(columns[0], norm, *columns[2:])
            for number, terms in enumerate(queries):
                scores, ids = best[number]
                new_scores, new_ids = postings.best(terms, k, int(scores[-1]) if len(scores) == k else 0)
                scores, ids = np.concatenate([scores, new_scores]), np.concatenate([ids, new_ids])
                order = np.lexsort((ids, -scores))[:k]
                best[number] = scores[order], ids[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(ids) for _, ids in best])),
             pa.array(np.concatenate([ids for _, ids in best])), pa.array(np.concatenate([scores for scores, _ in best]))],
            ["query", "doc_id", "score"])

    return found.mapInArrow(rank, "query int, doc_id long, score long")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of documents with about ``SLICE_POSTINGS`` terms: id, n, number of held terms, these terms and their tf."""
    held, size = [], 0
    for batch in batches:
        term, tf = batch.column("term"), batch.column("tf")
        lengths = np.diff(term.offsets.to_numpy())
        held.append([batch.column("doc_id").to_numpy(), batch.column("n").to_numpy(), lengths,
                     term.flatten().to_numpy(), tf.flatten().to_numpy().astype(np.int64)])
        size += len(held[-1][3])
        if size >= SLICE_POSTINGS:
            yield [np.concatenate(c) for c in zip(*held, strict=True)]
            held, size = [], 0
    if held:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each query of ``items`` (item_id, text).

    With N documents that hold a term, L terms in all and n in one document, a
    term that df documents hold has the weight floor(1000 ln((2N + 2) / (2df + 1))).
    A document that holds it tf times scores the weight times
    1e9 tf div (1000 tf + 8m), where m = 10 + 90nN div L.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    go by doc_id, and documents that share no term with a query are not listed.
    Null texts have no terms.  Rows of ``items`` with one id are one query, with
    the terms of all; repeated rows of ``docs`` are documents of their own;
    documents without an id cannot be named and are left out.  Queries are
    worked on in blocks of about ``BLOCK_TERMS`` terms, which the driver holds.
    """
    docs = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").where("doc_id IS NOT NULL")
    queries = cut_lineage(items.select(F.col("item_id").cast("long"), F.explode(terms_of(F.col("text"))).alias("term")).distinct())
    blocks = -(-queries.count() // BLOCK_TERMS)
    if not blocks:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    best = reduce(DataFrame.union, [_search_block(docs, queries.where(block == b), k) for b in range(blocks)])
    order = F.desc("score"), F.asc("doc_id")
    for parts in (RANK_PARTS, 1):
        among = Window.partitionBy("item_id", F.pmod(F.col("doc_id"), F.lit(parts))).orderBy(*order)
        best = best.withColumn("rank", F.row_number().over(among)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each task's best documents for the queries (item_id, term)."""
    terms_by_item: dict[int | None, list[str]] = {}
    for item_id, term in queries.collect():
        terms_by_item.setdefault(item_id, []).append(term)
    terms = sorted({t for found in terms_by_item.values() for t in found})
    if not terms:
        return docs.selectExpr("doc_id AS item_id", "doc_id", "doc_id AS score").limit(0)
    found = cut_lineage(find_terms(docs, terms))
    documents, words = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(found.select(F.explode("term").alias("term")).groupBy("term").count().collect())
    number = {t: i for i, t in enumerate(terms)}
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for t, i in number.items()}
    plans = [[(number[t], weight[t]) for t in sorted(held, key=lambda t: (holding.get(number[t], 0), t))]
             for held in terms_by_item.values()]
    ids = docs.sparkSession.createDataFrame(list(enumerate(terms_by_item)), "query int, item_id long")
    return score(found.where("n > 0"), plans, documents, words, k).join(F.broadcast(ids), "query").select("item_id", "doc_id", "score")
