"""Exact Jaccard join of word n-gram sets by partitioning their universe.

Two sets of ``n`` shingles with a Jaccard similarity of at least 3/4 differ in
at most ``2 n / 7`` shingles.  A hash deals all possible shingles to parts of
about 100 to 200 shingles of a set, and each part to segments.  Similar sets
differ in no more than their share in at least one part, and that part has more
segments than that, so some of its segments hold exactly the same shingles.  A
set is found by the hashes of its segments' contents:

* The numbers of parts and segments depend on the band of sizes.  A set also
  looks up the next lower band if smaller sets there can be similar to it.
* Very small sets are one segment and may differ in one shingle; larger ones
  look them up by what is left without each of their shingles.
* A set has more segments than it needs and passes over those that most other
  sets share, so passages common to many texts cost little.

Candidates must also be close enough in size and in the shingle parities of the
part where they meet.  As a part is small, its parities tell even sets that
share half of their shingles apart from similar ones, so that few pairs beside
the similar ones are formed and verified on their whole shingle sets.  Texts
with equal sets are one set from the start.  Large groups of near copies are
first tied together by comparing each member with one or two others that share
a segment; pairs are only formed between sets that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.llm.components import connected_components
from riskroll.llm.text_bytes import LOWER, SpanHasher, find_words, mix_bits, text_slices
from riskroll.sources.checkpoint import cut_lineage

WORDS = 5
#: Sets are similar when PART * intersection >= SHARE * union.
SHARE, PART = 75, 100
#: Sizes up to this one are compared as wholes with one deletion.
SMALL = 5
#: Bytes of text worked on at a time; a set's signatures take many times the room of its text.
SLICE_BYTES = 500_000
#: Columns with the parities of a part of a set.
PARITIES = ("parity_0", "parity_1", "parity_2", "parity_3")
#: Times that each set is compared with one other of its segment before pairs are formed.
STAR_ROUNDS = 2
_FACTORS = mix_bits(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ordered by text and hash, and the number of each text's."""
    data = LOWER[data]
    starts, ends, row = find_words(data, offsets)
    word = SpanHasher(data)(starts, ends)
    in_text = np.bincount(row, minlength=len(offsets) - 1)
    first = np.cumsum(in_text) - in_text
    left = in_text[row] - (np.arange(len(row)) - first[row])
    begins = np.flatnonzero((left >= WORDS) | (left == in_text[row]))
    left, row = left[begins], row[begins]
    shingle = np.minimum(left, WORDS).astype(np.uint64)
    for i in range(WORDS):
        at = left > i
        shingle[at] += word[begins[at] + i] * _FACTORS[i]
    shingle = mix_bits(shingle)
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    return shingle[new], np.bincount(row[new], minlength=len(offsets) - 1)


def _set_ids(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit id for each set; equal sets have equal ids."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix_bits(shingles ^ np.uint64(0x5DEECE66D)))])
    ends = np.cumsum(sizes)
    return mix_bits(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def band_of(sizes: np.ndarray) -> np.ndarray:
    """Number of the band of each size: 0 up to ``SMALL``, then doubling."""
    return np.where(sizes <= SMALL, 0, np.floor(np.log2(np.maximum(sizes, 1) / (SMALL + 1))).astype(np.int64) + 1)


def largest_in(band: np.ndarray) -> np.ndarray:
    """The largest size of each band."""
    return (SMALL + 1) * 2 ** np.maximum(band, 0) - 1


def parts_in(band: np.ndarray) -> np.ndarray:
    """Parts in each band: one for sets below 192 shingles, then doubling with the sizes."""
    return 2 ** np.maximum(band - 5, 0)


def segments_in(band: np.ndarray) -> np.ndarray:
    """Segments in each part.

    So many that sets nearly always fill more of them than they may differ in;
    for a set that does not, the chance is below 1e-9.
    """
    return np.array([1, 256, 64, 64, 60, 84])[np.clip(band, 0, 5)]


def _segments(shingles: np.ndarray, band: np.ndarray) -> np.ndarray:
    """The segment of each shingle among those of all parts, one part's after the other's."""
    return (mix_bits(shingles) >> np.uint64(33)).astype(np.int64) % (parts_in(band) * segments_in(band))


def may_differ(sizes: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """In how many shingles sets may differ from a similar one of at most the size ``largest``."""
    return (sizes + largest) * (PART - SHARE) // (PART + SHARE)


def _signatures(shingles: np.ndarray, sizes: np.ndarray, own: bool) -> dict[str, np.ndarray]:
    """Signatures of sets in their own band, or in the next lower one (see ``sign_sets``; ``number`` is the set's)."""
    band = band_of(sizes)
    largest = sizes
    if not own:
        band = band - 1
        largest = np.minimum(sizes, largest_in(band))
    takes_part = (sizes > 0) & (band >= 0) & (PART * largest >= SHARE * sizes)
    number = np.repeat(np.arange(len(sizes)), sizes)
    use = takes_part[number]
    number, shingle = number[use], shingles[use]
    whole = band[number] == 0
    seed = mix_bits(band.astype(np.uint64) + np.uint64(99))

    # Small sets: the whole, to be found, and the whole without each shingle, to find others.
    at = np.flatnonzero(whole)
    total = np.zeros(len(sizes), np.uint64)
    np.add.at(total, number[at], shingle[at])
    small = np.unique(number[at]) if own else np.zeros(0, np.int64)
    at = at[sizes[number[at]] > PART // (PART - SHARE) - 1]
    zeros = np.zeros(len(small) + len(at), np.int64)
    found = [{
        "signature": np.concatenate([mix_bits(total[small] ^ seed[small]), mix_bits((total[number[at]] - shingle[at]) ^ seed[number[at]])]),
        "number": np.concatenate([small, number[at]]), "spare": zeros, "part": zeros, "own": np.arange(len(zeros)) < len(small)}]

    number, shingle = number[~whole], shingle[~whole]
    if len(number):
        segment = _segments(shingle, band[number])
        order = np.argsort(number * (1 << 31) + segment, kind="stable")
        number, segment, shingle = number[order], segment[order], shingle[order]
        first = np.flatnonzero(np.concatenate([[True], (number[1:] != number[:-1]) | (segment[1:] != segment[:-1])]))
        content, number, segment = np.add.reduceat(shingle, first), number[first], segment[first]
        part, parts = segment // segments_in(band[number]), parts_in(band[number])
        starts = np.flatnonzero(np.concatenate([[True], (number[1:] != number[:-1]) | (part[1:] != part[:-1])]))
        filled = np.diff(np.append(starts, len(number)))
        found.append({
            "signature": mix_bits(content ^ seed[number] + mix_bits(segment.astype(np.uint64))), "number": number,
            "spare": np.repeat(filled, filled) - may_differ(sizes, largest)[number] // parts - 1,
            "part": part, "own": np.full(len(number), own)})
    return {name: np.concatenate([f[name] for f in found]) for name in found[0]}


def _parities(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parities of the shingles in 256 classes, for each part in a set's own band.

    Four numbers hold the parities of a part; also returns how many numbers each
    set has.  Two parts differ in at least as many shingles as in parities.
    """
    band = band_of(sizes)
    parts = parts_in(band)
    first = np.cumsum(parts) - parts
    number = np.repeat(np.arange(len(sizes)), sizes)
    band = band[number]
    place = first[number] + _segments(shingles, band) // segments_in(band)
    word = (shingles >> np.uint64(50) & np.uint64(len(PARITIES) - 1)).astype(np.int64)
    out = np.zeros(int(parts.sum()) * len(PARITIES), np.uint64)
    np.bitwise_xor.at(out, place * len(PARITIES) + word, np.uint64(1) << (shingles >> np.uint64(58)))
    return out.view(np.int64), parts * len(PARITIES)


def _part_parities() -> list[Column]:
    """Parities of the part to which a signature belongs: a part of the lower band joins two of the set's own, if it has more."""
    at = [F.get("parities", F.col("part") * len(PARITIES) + i) for i in range(len(PARITIES))]
    other = [F.get("parities", (F.col("part") + F.col("parts")) * len(PARITIES) + i) for i in range(len(PARITIES))]
    alone = F.col("own") | (F.size("parities") == len(PARITIES))
    return [F.when(alone, a).otherwise(a.bitwiseXOR(b)).alias(p) for a, b, p in zip(at, other, PARITIES, strict=True)]


def measure_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``parities`` of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                shingles, sizes = shingle_sets(data, offsets)
                parities, lengths = _parities(shingles, sizes)
                edges = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array(sizes, pa.int64()), pa.array(_set_ids(shingles, sizes)),
                     pa.ListArray.from_arrays(edges, parities)], ["doc_id", "n_shingles", "set_id", "parities"])

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, set_id long, parities array<long>")


def sign_sets(docs: DataFrame) -> DataFrame:
    """``signature``, ``set_id`` and ``facts`` (see ``_unpacked``) for all signatures by which similar sets are found."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                shingles, sizes = shingle_sets(data, offsets)
                ids = _set_ids(shingles, sizes)
                once = np.zeros(len(ids), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                shingles, sizes, ids = shingles[np.repeat(once, sizes)], sizes[once], ids[once]
                for own in (True, False):
                    found = _signatures(shingles, sizes, own)
                    number = found["number"]
                    facts = (sizes[number] << 32) + (found["part"] << 8) + (np.maximum(found["spare"], 0) << 1) + found["own"]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found["signature"].view(np.int64)), pa.array(ids[number]), pa.array(facts)],
                        ["signature", "set_id", "facts"])

    return docs.select("text").mapInArrow(sign, "signature long, set_id long, facts long")


def _unpacked(signed: DataFrame) -> DataFrame:
    """``signed`` with the facts that its signatures carry in one number, as most of them go soon after they are shuffled.

    These are the ``size`` of the set, the ``part`` of the signature out of how
    many ``parts``, how many of the part's signatures are ``spare``, and whether
    it is the set's ``own``, by which it can be found, or only serves to find
    others.
    """
    size, own = F.shiftright("facts", 32).cast("int"), F.col("facts") % 2 == 1
    doublings = F.length(F.bin(F.floor(size / (SMALL + 1)))) - 5 - F.when(own, 0).otherwise(1)
    return signed.select("*", size.alias("size"), own.alias("own"), (F.shiftright("facts", 8) % (1 << 24)).cast("int").alias("part"),
                         F.pow(F.lit(2), F.greatest(doublings, F.lit(0))).cast("int").alias("parts"),
                         (F.shiftright("facts", 1) % (1 << 7)).cast("int").alias("spare")).drop("facts")


def _may_be_similar(a: str, b: str) -> Column:
    """Whether sizes and parities allow that the sets with these column prefixes differ little in the part where they meet."""
    size_a, size_b = F.col(f"{a}size"), F.col(f"{b}size")
    differing = sum((F.bit_count(F.col(a + p).bitwiseXOR(F.col(b + p))) for p in PARITIES), F.lit(0))
    return (PART * F.least(size_a, size_b) >= SHARE * F.greatest(size_a, size_b)) & (
        (PART + SHARE) * F.col(f"{a}parts") * differing <= (PART - SHARE) * (size_a + size_b))


def _unconnected(shared: DataFrame, parities: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of segments whose sets are not all in one component yet, with each set's ``component`` and the part's parities."""
    same = Window.partitionBy("signature")
    known = parities.join(groups.toDF("set_id", "component"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    return shared.join(known, "set_id").select(*shared.columns, "component", *_part_parities()).select(
        "*", F.min("component").over(same).alias("first"), F.max("component").over(same).alias("last")
    ).where("first < last").drop("first", "last")


def verify(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (left, right: set ids) whose whole shingle sets are similar."""
    pairs = cut_lineage(pairs)
    wanted = pairs.select(F.col("left").alias("set_id")).union(pairs.select("right")).distinct()
    chosen = sets.groupBy("set_id").agg(F.min("doc_id").alias("id")).join(wanted, "set_id")

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                shingles, sizes = shingle_sets(data, offsets)
                parts = np.split(shingles, np.cumsum(sizes)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_ids(shingles, sizes)), pa.array([x.tobytes() for x in parts], pa.binary())],
                    ["set_id", "shingles"])

    # Rows that share a doc_id may differ in text; each set is taken once.
    texts = docs.join(chosen, docs["doc_id"] == chosen["id"], "left_semi").select("text")
    contents = cut_lineage(texts.mapInArrow(collect_sets, "set_id long, shingles binary").dropDuplicates(["set_id"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a"), batch.column("b"), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(PART * shared >= SHARE * (len(both) - shared))
            yield batch.select(["left", "right"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.join(contents.toDF("left", "a"), "left").join(contents.toDF("right", "b"), "right")
    return sides.select("left", "right", "a", "b").mapInArrow(compare, "left long, right long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) that are linked by similar shingle sets.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text with fewer than five words is one shingle; a text without
    words has no shingle and no links.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that
    links reach from it.  Null texts count as empty, repeated rows are linked
    with each other, and other columns are ignored.
    """
    docs = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    sets = cut_lineage(measure_sets(docs))

    same, one_part = Window.partitionBy("signature"), Window.partitionBy("set_id", "facts")
    signed = sign_sets(docs).withColumn("alone", F.min("set_id").over(same) == F.max("set_id").over(same)).where("NOT alone").drop("alone")
    # A similar set shares all segments of some part but those in which the two differ, so parts that share fewer have no links.
    # A set may differ more from a larger one, by which it is found, than from a smaller one that it finds.
    by_larger = F.expr(f"size * {PART - SHARE} DIV {SHARE} DIV parts") - F.expr(f"2 * size * {PART - SHARE} DIV {PART + SHARE} DIV parts")
    least = F.col("spare") + 1 - F.when(F.col("own"), by_larger).otherwise(0)
    close = _unpacked(signed.withColumn("shares", F.count(F.lit(1)).over(one_part))).where(F.col("shares") >= least).drop("shares")
    shared = cut_lineage(close.withColumn("sharing", F.count(F.lit(1)).over(same)).where("sharing > 1"))

    # Stars: each set is compared with one other of its segment, with another one each time.
    parities = cut_lineage(sets.dropDuplicates(["set_id"]).select("set_id", "parities"))
    links = tried = cut_lineage(shared.sparkSession.createDataFrame([], "left long, right long"))
    groups = links.toDF("set_id", "component")
    for number in range(STAR_ROUNDS):
        apart = _unconnected(shared, parities, groups)
        hub = F.min(F.struct(F.xxhash64("set_id", F.lit(number)), "set_id", "size", "component", *PARITIES)).over(same)
        star = apart.withColumn("hub", hub).where(
            (F.col("component") != F.col("hub.component")) & _may_be_similar("", "hub.")).select(
                F.least("set_id", "hub.set_id").alias("left"), F.greatest("set_id", "hub.set_id").alias("right"))
        star = cut_lineage(star.distinct().join(tried, ["left", "right"], "left_anti"))
        tried = tried.union(star)
        links = links.union(cut_lineage(verify(star, docs, sets)))
        groups = connected_components(links)

    # What the stars left apart: every pair of unconnected sets that share a segment which the larger one needs.
    costly = Window.partitionBy("set_id", "own", "part").orderBy(F.desc("sharing"), "signature")
    apart = cut_lineage(_unconnected(shared, parities, groups).withColumn("cost_rank", F.row_number().over(costly)))
    asking = apart.where("cost_rank > spare").select("signature", *[F.col(c).alias(f"r_{c}") for c in ("set_id", "size", "component", *PARITIES)])
    pairs = asking.join(apart.where("own"), "signature").where(
        (F.col("r_component") != F.col("component")) & (F.col("size") <= F.col("r_size")) & _may_be_similar("", "r_"))
    pairs = pairs.select(F.least("set_id", "r_set_id").alias("left"), F.greatest("set_id", "r_set_id").alias("right")).distinct()
    found = cut_lineage(verify(pairs.join(tried, ["left", "right"], "left_anti"), docs, sets))
    if not found.isEmpty():
        groups = connected_components(links.union(found))

    member = sets.where("n_shingles > 0").join(groups.toDF("set_id", "component"), "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = cut_lineage(member.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    by_set = cut_lineage(member.select("set_id", "component").distinct().join(smallest, "component").drop("component"))
    return sets.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
