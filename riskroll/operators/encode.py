"""Category vocabularies, label codes and one-hot indicators.

A vocabulary is a DataFrame ``(column_name, value, code)``: for each string
column, NULL becomes the text ``'NULL'`` and the distinct values are numbered
0..k-1 in code-point order.  Fitting is distributed end to end (unpivot,
distinct, bucketed positions), so a column whose distinct count grows with the
data never lands in one task.  Applying it uses a literal map per column when
the column's vocabulary is small, and a join otherwise; a value the vocabulary
has not seen gets the code k.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.functions.columns import col
from riskroll.operators.ordering import running_totals, utf8_prefix_proxy
from riskroll.operators.rollups import MISSING_CATEGORY

# Vocabularies up to this many values per column are applied as literal maps.
LITERAL_MAP_LIMIT = 10_000


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                missing: str | None = MISSING_CATEGORY) -> DataFrame:
    """Unpivot ``columns`` into ``(*keep, column_name, value)``; NULL becomes ``missing``."""
    if not columns:
        raise ValueError("no columns to unpivot")
    items = [
        F.struct(F.lit(c).alias("column_name"),
                 (F.coalesce(col(c).cast("string"), F.lit(missing)) if missing is not None
                  else col(c).cast("string")).alias("value"))
        for c in columns
    ]
    return df.select(*[col(k) for k in keep], F.explode(F.array(*items)).alias("__cv")).select(
        *[col(k) for k in keep], "__cv.column_name", "__cv.value")


def fit_vocabulary(df: DataFrame, columns: Sequence[str], missing: str = MISSING_CATEGORY,
                   with_counts: bool = False) -> DataFrame:
    """``(column_name, value, code)`` with codes in code-point order of the values
    (plus ``rows``, the number of rows holding the value, with ``with_counts``)."""
    counted = long_values(df, columns, missing=missing).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    ranked = running_totals(counted, ["column_name"], ["value"], utf8_prefix_proxy(F.col("value")),
                            position="__pos")
    extra = ["rows"] if with_counts else []
    return ranked.select("column_name", "value", (F.col("__pos") - 1).cast("int").alias("code"), *extra)


@dataclass
class Vocabulary:
    """A fitted vocabulary plus the per-column value counts used to apply it."""

    table: DataFrame
    sizes: dict[str, int]
    counts: DataFrame | None = None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], missing: str = MISSING_CATEGORY) -> "Vocabulary":
        counted = fit_vocabulary(df, columns, missing, with_counts=True).cache()
        sizes = {r["column_name"]: int(r["n"]) for r in counted.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
        for c in columns:
            sizes.setdefault(c, 0)
        vocab = cls(counted.select("column_name", "value", "code"), sizes)
        vocab.counts = counted
        return vocab

    def code_frequencies(self, columns: Sequence[str]) -> dict[str, dict[int, int]]:
        """Rows per code of each column, for columns whose vocabulary was fitted here."""
        out: dict[str, dict[int, int]] = {c: {} for c in columns}
        rows = self.counts.filter(F.col("column_name").isin(list(columns))).select("column_name", "code", "rows")
        for r in rows.collect():
            out[r["column_name"]][int(r["code"])] = int(r["rows"])
        return out

    @classmethod
    def load(cls, table: DataFrame) -> "Vocabulary":
        """Reuse a stored vocabulary table (for example one written with ``table.write``)."""
        sizes = {r["column_name"]: int(r["n"]) for r in table.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
        return cls(table, sizes)

    def code_maps(self, columns: Sequence[str]) -> dict[str, Column]:
        small = [c for c in columns if self.sizes.get(c, 0) <= LITERAL_MAP_LIMIT]
        maps: dict[str, Column] = {}
        if small:
            rows = self.table.filter(F.col("column_name").isin(small)).collect()
            per: dict[str, list] = {c: [] for c in small}
            for r in rows:
                per[r["column_name"]].extend([F.lit(r["value"]), F.lit(r["code"])])
            for c in small:
                maps[c] = F.create_map(*per[c]) if per[c] else F.create_map().cast("map<string,int>")
        return maps

    def encode(self, df: DataFrame, columns: Sequence[str], missing: str = MISSING_CATEGORY,
               as_string: bool = False) -> DataFrame:
        """Replace each column by its integer code (or the code as text)."""
        maps = self.code_maps(columns)
        out = df
        exprs = {}
        for c in columns:
            value = F.coalesce(col(c), F.lit(missing))
            if c in maps:
                code = F.coalesce(F.element_at(maps[c], value), F.lit(self.sizes[c]))
                exprs[c] = code.cast("string") if as_string else code.cast("int")
        if exprs:
            out = out.withColumns(exprs)
        wide = [c for c in columns if c not in maps]
        # A column may be mostly missing: its code is looked up once, and those rows get join keys of their own.
        absent = {r["column_name"]: r["code"] for r in self.table.filter(
            F.col("column_name").isin(wide) & (F.col("value") == missing)).collect()} if wide else {}
        for c in wide:
            vc = self.table.filter(F.col("column_name") == c).select(
                F.concat(F.lit("value "), F.col("value")).alias("__jv"), F.col("code").alias("__jc"))
            out = out.withColumn("__key", F.when(col(c).isNull(), F.concat(F.lit("row "), F.monotonically_increasing_id()))
                                 .otherwise(F.concat(F.lit("value "), col(c))))
            out = out.join(vc, F.col("__key") == F.col("__jv"), "left")
            code = F.when(col(c).isNull(), F.lit(absent.get(c, self.sizes[c]))).otherwise(F.coalesce(F.col("__jc"), F.lit(self.sizes[c])))
            out = out.withColumn(c, code.cast("string") if as_string else code.cast("int")).drop("__jv", "__jc", "__key")
        return out.select(*[col(c) for c in df.columns])


def one_hot(df: DataFrame, sizes: dict[str, int], columns: Sequence[str]) -> DataFrame:
    """Replace each coded column ``c`` by 0/1 columns ``c_0 .. c_{k-1}``; no level is dropped.

    A code outside 0..k-1 (an unseen value) sets none of its indicators.
    One projection builds every indicator.
    """
    chosen = set(columns)
    exprs = []
    for c in df.columns:
        if c in chosen:
            exprs += [(col(c) == F.lit(k)).cast("int").alias(f"{c}_{k}") for k in range(sizes[c])]
        else:
            exprs.append(col(c))
    return df.select(*exprs)
