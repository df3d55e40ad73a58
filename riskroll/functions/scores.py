"""A fixed, model-free score used to exercise the evaluation operators.

``1 - ext_source_2`` ranks applicants by an external credit score, so it is a
meaningful baseline score; truncating it to two decimals makes ties common,
which is what tie handling in ROC and precision-recall code must cope with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def external_score(column: str = "ext_source_2", decimals: int | None = 2) -> Column:
    """``floor(10^d * (1 - x)) / 10^d``, or 0.5 where ``x`` is missing (NULL or NaN).

    With ``decimals=None`` the score is ``1 - x`` without truncation.
    """
    x = F.nanvl(F.col(column), F.lit(None).cast("double"))
    raw = F.lit(1.0) - x
    if decimals is not None:
        scale = float(10**decimals)
        raw = F.floor(F.lit(scale) * raw).cast("double") / F.lit(scale)
    return F.coalesce(raw, F.lit(0.5))
