"""Mix the sources of a corpus to target weights by temperature.

With token shares ``p`` a source gets the weight ``p ** exponent``, normalised.
Exponent 1 leaves the mix as it is, 0 gives every source the same weight.  The
exponent is found by bisection, so that the mix reaches a wanted entropy or
repeats no source more often than allowed.

The weights are realised as permutations of each source: a source that is due
2.3 times is read in two whole permutations and in the first 0.3 of a third,
cut by its token budget.  No source is read less than once, so no document is
lost.  A permutation is the order of a seeded hash, so membership in the last
one is a comparison with one cut-off hash per source; texts are not shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.sources.checkpoint import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Halvings of the exponent's range that one pass over the sources settles, and passes.
HALVINGS, PASSES = 6, 5
#: Leading bits of the permutation hash that find a source's cut-off before single rows are ordered.
CUT_BITS = 12


def word_count(text: Column) -> Column:
    """Words of ``text`` between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent in [0, 1] that meets the target, by bisection.

    ``shares`` has one positive ``share`` per source.  ``target_entropy`` is a
    part (0 to 1) of the entropy of equal weights; the largest exponent that
    reaches it is taken.  ``max_repeats`` limits how often the rarest source is
    read while the most frequent one is read once; the smallest exponent that
    keeps to it is taken.  With both, the limit on repeats prevails.  Each pass
    tries all exponents of the next few halvings in one aggregation over the
    sources, of which only one row per exponent reaches the driver.
    """
    if target_entropy is None and max_repeats is None:
        raise ValueError("give target_entropy, max_repeats or both")
    steps = 2**HALVINGS

    def bisect(is_flat_enough) -> tuple[float, float]:
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            tried = [low + (high - low) * i / steps for i in range(steps + 1)]
            a, p = F.col("exponent"), F.col("share")
            rows = (
                shares.select("share", F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
                .groupBy("exponent").agg(
                    F.sum(F.pow(p, a)).alias("z"), F.sum(F.pow(p, a) * F.log(p)).alias("s"),
                    F.count(F.lit(1)).alias("n"), (F.max(F.pow(p, a - 1)) / F.min(F.pow(p, a - 1))).alias("repeats"))
                .orderBy("exponent").collect()
            )
            flat = [r["exponent"] for r in rows if is_flat_enough(r)]
            steep = [r["exponent"] for r in rows if not is_flat_enough(r)]
            if not flat or not steep:
                return (1.0, 1.0) if not steep else (0.0, 0.0)
            low, high = max(flat), min(steep)
        return low, high

    found = []
    if target_entropy is not None:
        found.append(bisect(lambda r: math.log(r["z"]) - r["exponent"] * r["s"] / r["z"]
                            >= target_entropy * math.log(r["n"]) - 1e-12)[0])
    if max_repeats is not None:
        found.append(0.0 if max_repeats == math.inf else bisect(lambda r: r["repeats"] > max_repeats)[1])
    return max(found)


def plan_mix(docs: DataFrame, target_entropy: float | None = None, max_repeats: float | None = 4.0, seed: int = 0,
             tokens: Column | None = None) -> DataFrame:
    """One row per source: ``source``, ``n_tokens``, ``weight`` (of the mix), ``repeats``, ``cut_off``.

    ``docs`` has doc_id, text and source; ``tokens`` counts a row's tokens and
    defaults to its words.  Null is a source like any other.  A source without
    tokens gets weight 0 and is read once.
    """
    measured = cut_lineage(docs.select(
        "source", F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"),
        (word_count(F.col("text")) if tokens is None else tokens).alias("tokens")))
    totals = cut_lineage(measured.groupBy("source").agg(F.sum("tokens").alias("n_tokens")))
    everything = totals.agg(F.sum("n_tokens")).first()[0]
    if not everything:
        return totals.select("*", F.lit(0.0).alias("weight"), F.lit(1.0).alias("repeats"),
                             F.lit(None).cast("long").alias("cut_off"))
    share = F.col("n_tokens") / F.lit(float(everything))
    shares = totals.where("n_tokens > 0").select(share.alias("share"))
    exponent = find_exponent(shares, target_entropy, max_repeats)
    most = shares.agg(F.max("share")).first()[0]
    budget = shares.agg(F.sum(F.col("share") * F.pow(most / F.col("share"), F.lit(1 - exponent)))).first()[0]
    repeats = F.when(F.col("n_tokens") > 0, F.pow(most / share, F.lit(1 - exponent))).otherwise(1.0)
    sources = totals.select("*", (share * repeats / budget).alias("weight"), repeats.alias("repeats"))

    # The last permutation of a source ends with the document in which its budget runs out.
    wanted = sources.select(F.col("source").alias("of"), F.floor("repeats").alias("pass"),
                            ((F.col("repeats") - F.floor("repeats")) * F.col("n_tokens")).alias("left"))
    dealt = measured.join(wanted, F.col("source").eqNullSafe(F.col("of"))).where("left > 0").select(
        "of", "left", "tokens", _order(F.col("id"), F.col("hash"), F.col("pass"), seed).alias("order"))
    dealt = dealt.withColumn("part", F.shiftright("order", 63 - CUT_BITS))
    before = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("of", "left", "part").agg(F.sum("tokens").alias("in_part")).withColumn(
        "before", F.coalesce(F.sum("in_part").over(before), F.lit(0)))
    last = cut_lineage(parts.where("before < left AND before + in_part >= left").select(
        F.col("of").alias("last_of"), F.col("part").alias("last_part"), "before"))
    inside = Window.partitionBy("of").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        dealt.join(last, F.col("of").eqNullSafe(F.col("last_of")) & (F.col("part") == F.col("last_part")))
        .withColumn("read", F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
        .where("read < left").groupBy("of").agg(F.max("order").alias("cut_off"))
    )
    return cut_lineage(sources.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))


def _order(doc_id: Column, text_hash: Column, passes: Column, seed: int) -> Column:
    """Place of a row in a permutation: a hash of 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), passes.cast("long"), doc_id, text_hash), 1)


def mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Every reading of every document under ``plan``: ``row`` (all columns of ``docs``), ``repeat``, ``position``.

    ``repeat`` counts a document's readings from 0.  Sorted by ``position`` (0
    to 1), any stretch of the result holds the sources by their weights, each
    in its permutations.  ``plan`` must come from the same rows and seed.
    """
    sources = plan.select(F.col("source").alias("of"), "repeats", "cut_off", "weight")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    readings = rows.join(sources, F.col("row.source").eqNullSafe(F.col("of"))).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil("repeats") - 1)).alias("repeat"))
    readings = readings.withColumn("order", _order(F.col("row.doc_id"), F.col("hash"), F.col("repeat"), seed))
    due = (F.col("repeat") < F.floor("repeats")) | (F.col("order") <= F.col("cut_off"))
    return readings.where(due).select(
        "row", "repeat", "weight", ((F.col("repeat") + F.col("order") / F.lit(2.0**63)) / F.col("repeats")).alias("position"))
