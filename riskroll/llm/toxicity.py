"""Toxicity scores from the nearest labelled examples.

Texts and examples are TF-IDF vectors over the terms that mark the toxic
examples: whole words, word beginnings, and runs of characters in scripts that
put no spaces between words.  The nearest examples by exact cosine are found in a block-max
inverted index: examples lie in blocks, and a block is opened only if the
largest weights of its terms allow a better score than those already found.
Their labels vote, nearer ones with more weight, and a calibration table turns
the vote into the share of such texts that are toxic.  Examples with equal
vectors are one entry of the index, and all examples that are as near as the
last one needed vote too, so no order among equals matters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.llm.text_bytes import LOWER, SpanHasher, find_words, group_starts, text_slices
from riskroll.sources.checkpoint import cut_lineage

#: Labelled texts that are learned from at most, those whose texts have the smallest hashes.
MAX_EXAMPLES = 20_000
#: Terms at most, and the least evidence (log-likelihood ratio) that one marks toxic texts.
MAX_TERMS, MIN_EVIDENCE = 1024, 12.0
#: The odds that a text with a term is toxic, at least so many times those of all texts; works at any toxic share.
MIN_ODDS_RATIO = 2.0
#: Terms are whole words, the first so many bytes from where a word or a run of other signs starts (for inflected and
#: masked words), and so many characters from every place in scripts without spaces.
PREFIXES, GRAMS = (4, 5, 6), (1, 2, 3)
#: Kinds of characters: between words, in words, and in scripts without spaces.
BREAK, LETTER, UNSPACED = 0, 1, 2
#: Thai to Tibetan, Myanmar, Khmer, Tai scripts, kana, ideographs and their extensions.
UNSPACED_RANGES = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007),
                   (0x3040, 0x30FF), (0x3100, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF),
                   (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x323AF))
#: Nearest examples that vote at least, and entries in a block of the index.
NEIGHBOURS, BLOCK = 15, 64
#: Blocks opened one by one before all entries are compared at once, with the same result.
SINGLE_BLOCKS = 4
#: Weight of the overall toxic share beside the votes, and steps of the calibration table.
PRIOR_WEIGHT, STEPS = 0.5, 10


@cache
def _character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x32400):
        kinds[code] = LETTER if unicodedata.category(chr(code))[0] in "LMN" else BREAK
    for first, last in UNSPACED_RANGES:
        kinds[first : last + 1] *= UNSPACED
    return kinds


def _byte_kinds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kind of the character at every byte, and starts and ends of the characters in scripts without spaces."""
    table = _character_kinds()
    kinds = np.where(np.arange(256) < 128, table[:256], LETTER).astype(np.uint8)[data]
    at = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
    codes = data[at].astype(np.int64) & (0x7F >> sizes)
    for k in (1, 2, 3):
        more = sizes > k
        codes[more] = codes[more] << 6 | data[at[more] + k] & 0x3F
    found = table[codes]
    for k in range(4):
        more = (sizes > k) & (found != LETTER)
        kinds[at[more] + k] = found[more]
    unspaced = found == UNSPACED
    return kinds, at[unspaced], (at + sizes)[unspaced]


def _find_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every term of each text, repeated ones too."""
    data = LOWER[data]
    kinds, chars, char_ends = _byte_kinds(data)
    starts, ends, row = find_words(np.where(kinds == LETTER, ord("a"), ord(" ")), offsets)
    whole = ~np.isin(ends - starts, PREFIXES)
    spans = [(starts[whole], ends[whole], row[whole])]

    run_starts, run_ends, _ = find_words(data, offsets)
    begins = np.zeros(len(data), bool)
    begins[run_starts] = True
    begins[starts] = True
    begins[chars] = False
    begins = np.flatnonzero(begins)
    room = run_ends[np.searchsorted(run_starts, begins, "right") - 1] - begins
    row = np.searchsorted(offsets, begins, "right") - 1
    for size in PREFIXES:
        fits = room >= size
        spans.append((begins[fits], begins[fits] + size, row[fits]))

    row = np.searchsorted(offsets, chars, "right") - 1
    before = np.concatenate([[0], np.cumsum(char_ends - chars)])
    for size in GRAMS:
        n = max(0, len(chars) - size + 1)
        first, last = chars[:n], char_ends[size - 1 :]
        joined = (last - first == before[size:] - before[:n]) & (row[:n] == row[size - 1 :])
        spans.append((first[joined], last[joined], row[:n][joined]))

    hashes = SpanHasher(data)
    return np.concatenate([row for _, _, row in spans]), np.concatenate([hashes(a, b).view(np.int64) for a, b, _ in spans])


def _count_terms(row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every distinct term of each text."""
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (term[1:] != term[:-1])])) if len(row) else row
    return row[first], term[first], np.diff(np.append(first, len(row)))


def choose_terms(examples: DataFrame) -> list[int]:
    """Up to ``MAX_TERMS`` terms that stand in more of the toxic ``examples`` (text, toxic) than chance explains."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array(batch.column("toxic").to_pylist(), np.int64)
            for first, last, data, offsets in text_slices(batch.column("text")):
                row, term, _ = _count_terms(*_find_terms(data, offsets))
                order = np.argsort(term, kind="stable")
                at = group_starts(term[order])
                if len(at):
                    marked = np.add.reduceat(toxic[first:last][row[order]], at)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(term[order][at]), pa.array(marked), pa.array(np.diff(np.append(at, len(order))))],
                        ["term", "toxic", "texts"])

    n, toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return []
    seen = examples.select("text", F.col("toxic").cast("long").alias("toxic")).mapInArrow(
        count, "term long, toxic long, texts long").groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    share, clean = toxic / n, F.col("texts") - F.col("toxic")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (F.col("texts") * share))
                    + F.when(clean > 0, clean * F.log(clean / (F.col("texts") * (1 - share)))).otherwise(0.0))
    marks = F.col("toxic") * (1 - share) >= clean * share * MIN_ODDS_RATIO
    rows = seen.where(marks & (evidence >= MIN_EVIDENCE)).orderBy(
        evidence.desc(), "term").limit(MAX_TERMS).collect()
    return sorted(row["term"] for row in rows)


def term_vectors(docs: DataFrame, terms: list[int]) -> DataFrame:
    """``doc_id`` and the numbers (places in ``terms``) and counts of the terms in each whole text of ``docs``."""
    known = np.array(terms, np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                row, term = _find_terms(data, offsets)
                at = np.searchsorted(known, term)
                hit = np.flatnonzero(np.append(known, 0)[at] == term)
                hit = hit[at[hit] < len(known)]
                row, at, n = _count_terms(row[hit], at[hit])
                ends = pa.array(np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (at, n)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], *lists], ["doc_id", "terms", "counts"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        find, "doc_id long, terms array<int>, counts array<int>")


@dataclass
class Votes:
    """Distinct vectors of examples in a block-max inverted index, and what is needed to turn their votes into scores."""

    idf: np.ndarray
    #: For each vector, one of its examples, how many there are and how many of them are toxic.
    ids: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    #: Postings of each term: vector and weight, ordered by vector; ``edges[term, block]`` bounds those of a block.
    postings: list[tuple[np.ndarray, np.ndarray]]
    edges: np.ndarray
    #: Largest weight of each term in each block.
    largest: np.ndarray
    share: float
    #: Toxic share of texts without any term, and of those with each step of the vote.
    without: float
    table: np.ndarray

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt((weights**2).sum())

    def _best(self, found: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors that hold ``NEIGHBOURS`` examples, and all that are as near as the last of them."""
        order = np.lexsort((found, -scores))
        found, scores = found[order], scores[order]
        enough = int(np.searchsorted(np.cumsum(self.examples[found]), NEIGHBOURS))
        keep = len(found) if enough >= len(found) else int(np.searchsorted(-scores, -scores[enough], "right"))
        return found[:keep], scores[:keep]

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors with examples and their cosines, best first.  Blocks whose vectors must be farther off stay closed."""
        bounds = weights @ self.largest[terms]
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        for opened, block in enumerate(np.argsort(-bounds, kind="stable")):
            if bounds[block] <= 0 or (self.examples[found].sum() >= NEIGHBOURS and bounds[block] < scores[-1] - 1e-8):
                break
            every = opened == SINGLE_BLOCKS
            first = 0 if every else block * BLOCK
            here = np.zeros(len(self.ids) if every else BLOCK)
            for term, weight in zip(terms, weights, strict=True):
                vector, value = self.postings[term]
                part = slice(None) if every else slice(self.edges[term, block], self.edges[term, block + 1])
                here[vector[part] - first] += weight * value[part]
            hit = np.flatnonzero(here)
            hit = hit[self.examples[hit + first] > 0]
            new, near = hit + first, here[hit].round(9)
            if every:
                return self._best(new, near)
            found, scores = self._best(np.append(found, new), np.append(scores, near))
        return found, scores

    def vote(self, found: np.ndarray, scores: np.ndarray) -> float:
        near = scores**2
        return float(((near * self.toxic[found]).sum() + PRIOR_WEIGHT * self.share) / ((near * self.examples[found]).sum() + PRIOR_WEIGHT))

    def score(self, found: np.ndarray, scores: np.ndarray) -> float:
        """Calibrated score, linear between the steps of the table."""
        return float(np.interp(self.vote(found, scores), np.linspace(0, 1, STEPS + 1), self.table))


def build_index(examples: list, idf: np.ndarray) -> Votes:
    """Index the examples (rows of doc_id, terms, counts, toxic) and calibrate on each one's vote without itself."""
    labels = np.array([row["toxic"] for row in examples], float)
    share = float(labels.mean()) if len(labels) else 0.0
    empty = np.array([not row["terms"] for row in examples], bool)
    without = (labels[empty].sum() + share) / (empty.sum() + 1) if len(labels) else 0.0
    groups: dict[tuple, list] = {}
    for row in examples:
        if row["terms"]:
            groups.setdefault((tuple(row["terms"]), tuple(row["counts"])), []).append(row)
    # Vectors with the same leading term share blocks, which keeps the blocks' bounds tight.
    keys = sorted(groups)
    blocks = -(-len(keys) // BLOCK)
    votes = Votes(idf, np.array([min(-1 if row["doc_id"] is None else row["doc_id"] for row in groups[k]) for k in keys], np.int64),
                  np.array([len(groups[k]) for k in keys], float), np.array([sum(row["toxic"] for row in groups[k]) for k in keys], float),
                  [], np.zeros((len(idf), blocks + 1), np.int64), np.zeros((len(idf), blocks)), share, float(without),
                  np.linspace(0, 1, STEPS + 1))
    vectors = [(np.array(terms), votes.weigh(np.array(terms), np.array(counts))) for terms, counts in keys]
    lists: list[tuple[list, list]] = [([], []) for _ in idf]
    for number, (terms, weights) in enumerate(vectors):
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            lists[term][0].append(number)
            lists[term][1].append(weight)
    votes.postings = [(np.array(a, np.int64), np.array(b)) for a, b in lists]
    for term, (vector, value) in enumerate(votes.postings):
        votes.edges[term] = np.searchsorted(vector, np.arange(blocks + 1) * BLOCK)
        np.maximum.at(votes.largest[term], vector // BLOCK, value)
    raw, label, weight = [], [], []
    for number, vector in enumerate(vectors):
        toxic = votes.toxic[number]
        for y, n in ((1, toxic), (0, votes.examples[number] - toxic)):
            if n:
                votes.examples[number] -= 1
                votes.toxic[number] -= y
                raw.append(votes.vote(*votes.nearest(*vector)))
                votes.examples[number] += 1
                votes.toxic[number] += y
                label.append(y)
                weight.append(n)
    if raw:
        votes.table = _calibrate(np.array(raw), np.array(label, float), np.array(weight))
    return votes


def _calibrate(raw: np.ndarray, labels: np.ndarray, examples: np.ndarray) -> np.ndarray:
    """Toxic share around each step of the vote, never falling; the step itself counts as one example."""
    steps = np.linspace(0, 1, STEPS + 1)
    near = np.rint(raw * STEPS).astype(int)
    n, toxic = np.bincount(near, examples, STEPS + 1), np.bincount(near, labels * examples, STEPS + 1)
    return np.maximum.accumulate((toxic + steps) / (n + 1))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) from the examples in ``labelled`` (doc_id, toxic).

    Examples are found in ``docs`` by doc_id; rows of ``labelled`` with nulls
    are passed over, and of several labels for one id the highest counts.
    Returns ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and
    ``evidence``: for each voting vector an example's doc_id, the similarity, and
    how many examples it stands for and how many toxic ones.  The score depends
    on texts and labels alone, not on ids or the order of rows.  Null, empty
    and other texts without any marking term get the toxic share of such
    examples; without examples every score is 0.
    """
    docs = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    labels = labelled.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("example")).agg(
        F.max("toxic").cast("int").alias("toxic"))
    hashes = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    sample = cut_lineage(labels.join(hashes, F.col("doc_id") == F.col("example")).groupBy("example", "toxic").agg(F.min("hash").alias("hash"))
                         .orderBy("hash", "toxic", "example").limit(MAX_EXAMPLES).select("example", "toxic"))
    # The sample's size is bounded by MAX_EXAMPLES.
    terms = choose_terms(docs.join(F.broadcast(sample), F.col("doc_id") == F.col("example")).select("text", "toxic"))
    vectors = cut_lineage(term_vectors(docs, terms))
    total, known = vectors.count(), np.zeros(len(terms))
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        known[row["term"]] = row["count"]
    examples = vectors.join(F.broadcast(sample), F.col("doc_id") == F.col("example")).drop("example").collect()
    votes = build_index(examples, np.log((total + 1) / (known + 1)) + 1)
    shared = docs.sparkSession.sparkContext.broadcast(votes)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = shared.value

        @lru_cache(maxsize=10_000)
        def one(terms: tuple[int, ...], counts: tuple[int, ...]) -> tuple[float, list[dict]]:
            if not terms or not len(votes.ids):
                return votes.without, []
            terms = np.array(terms)
            found, near = votes.nearest(terms, votes.weigh(terms, np.array(counts)))
            return votes.score(found, near), [
                {"doc_id": i, "similarity": s, "examples": int(n), "toxic": int(y)} for i, s, n, y in
                zip(*(x.tolist() for x in (votes.ids[found], near, votes.examples[found], votes.toxic[found])), strict=True)]

        for batch in batches:
            rows = zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist(), strict=True)
            scores, evidence = zip(*(one(*map(tuple, row)) for row in rows), strict=True) if batch.num_rows else ((), ())
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("examples", pa.int32()), ("toxic", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()),
                 pa.array([int(x >= 0.5) for x in scores], pa.int32()), pa.array(evidence, kind)],
                ["doc_id", "score", "predicted", "evidence"])

    return vectors.mapInArrow(
        decide, "doc_id long, score double, predicted int, "
                "evidence array<struct<doc_id: bigint, similarity: double, examples: int, toxic: int>>")
