import math
import random
import statistics

import pytest

from riskroll.operators import encode


def test_wide_and_narrow_vocabularies_give_the_same_codes(spark, monkeypatch):
    # Made-up texts: mostly missing, one equal to the text that stands for missing ones, some never learned.
    texts = [None] * 300 + ["NULL", "b", "a", "é", "value a", ""] * 5
    df = spark.createDataFrame([(i, t, t and t * 2) for i, t in enumerate(texts)], "k long, x string, y string")
    new = df.unionByName(spark.createDataFrame([(-1, "never seen", None)], df.schema))
    for learned in (df, df.dropna()):
        vocabulary = encode.Vocabulary.fit(learned, ["x", "y"])
        mapped = sorted(vocabulary.encode(new, ["x", "y"]).collect())
        with monkeypatch.context() as patch:
            patch.setattr(encode, "LITERAL_MAP_LIMIT", 0)
            assert sorted(vocabulary.encode(new, ["x", "y"]).collect()) == mapped
        assert mapped[0].x == vocabulary.sizes["x"]
