"""Left enrichment of an entity table with per-key roll-ups.

Every right side here has at most one row per key (it is a roll-up), so the
entity row count never changes and the join is free of key skew.  The roll-up
is already hash-partitioned by its key after its aggregation, so the sort-merge
join only shuffles the entity side; chained enrichments on the same key keep
that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskroll.functions.columns import col
from riskroll.operators.rollups import latest_part, rollup


def suffixed_names(left_columns: Sequence[str], right_columns: Sequence[str], suffix: str) -> dict[str, str]:
    """Right column -> output name: suffixed only when the name is already on the left.

    Names are compared case-insensitively, as Spark resolves them.  A suffixed
    name that still collides is an error rather than a silent shadowing.
    """
    taken = {c.lower() for c in left_columns}
    out: dict[str, str] = {}
    for c in right_columns:
        name = c + suffix if c.lower() in taken else c
        if name.lower() in taken:
            raise ValueError(f"column {c!r} collides even after adding suffix {suffix!r}")
        out[c] = name
    return out


def left_enrich(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffix: str = "",
    right_key: str | None = None,
) -> DataFrame:
    """Left-join ``right`` (one row per key) onto ``left``; left names never change.

    A right column whose name already exists on the left gets ``suffix``; the
    right key is dropped.  Entities without a right row get NULL in every right
    column, counts and sums included.
    """
    right_key = right_key or key
    others = [c for c in right.columns if c != right_key]
    names = suffixed_names(left.columns, others, suffix)
    r = right.select(col(right_key).alias("__rk"), *[col(c).alias(names[c]) for c in others])
    joined = left.join(r, left[_q(key)] == r["__rk"], "left")
    return joined.select(*[left[_q(c)] for c in left.columns], *[col(names[c]) for c in others])


def enrich_in_steps(
    left: DataFrame,
    right: DataFrame,
    key: str,
    steps: Sequence[tuple[Sequence[str], str]],
) -> DataFrame:
    """Attach several column groups of one roll-up with a single join.

    ``steps`` lists ``(columns, suffix)`` in order; each group is named as if it
    were joined on its own after the previous ones (its suffix applies only to
    names already present by then), but the roll-up is joined, and computed,
    once.
    """
    names: dict[str, str] = {}
    taken = list(left.columns)
    for columns, suffix in steps:
        step = suffixed_names(taken, columns, suffix)
        names.update(step)
        taken += list(step.values())
    chosen = [c for columns, _ in steps for c in columns]
    r = right.select(col(key).alias("__rk"), *[col(c).alias(names[c]) for c in chosen])
    joined = left.join(r, left[_q(key)] == r["__rk"], "left")
    return joined.select(*[left[_q(c)] for c in left.columns], *[col(names[c]) for c in chosen])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def join_latest(
    left: DataFrame,
    history: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    tiebreak: Sequence[str] = (),
    suffix: str = "",
) -> DataFrame:
    """Attach ``columns`` of each entity's latest history row (no cut-off time)."""
    latest = rollup(history, key, [latest_part(history, key, order, columns, tiebreak)])
    return left_enrich(left, latest, key, suffix)
