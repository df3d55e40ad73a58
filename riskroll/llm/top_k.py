"""Exact top-k search by inner product as a k-nearest-neighbour join over Voronoi cells.

One more component makes every vector equally long, so that the largest inner
product is the smallest distance.  A few pivots divide the space into cells.
For each cell's queries, the cells' sizes and radii bound how far the k-th
neighbour can be; only vectors within that bound are sent to the cell, in
blocks, where a matrix product finds the best of each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.sources.checkpoint import cut_lineage

#: Pivots for each query's square root, and vectors in a block at most.
PIVOTS_PER_ROOT, BLOCK_ROWS = 1 / 8, 20_000
#: Scores of a block computed at a time.
BATCH_SCORES = 4_000_000
#: Allowance for rounding in distances, which only decide what is sent.
SLACK = 1e-6


def to_integers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component of ``embedding`` as floor(scale * component).

    Rows with a null id, a null vector, no components, or a null or non-finite
    component are left out; repeated rows count once.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return vectors.where("vec_id IS NOT NULL AND size(embedding) > 0").where(~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")).distinct()


def _matrix(rows, size: int) -> np.ndarray:
    out = np.zeros((len(rows), size))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner products.

    ``vectors`` has ``vec_id`` and ``vector`` (integers; shorter vectors are
    padded with zeros); ``is_query`` is a condition on ``vec_id``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores are
    ranked by vec_id, and a query gets fewer rows if there are fewer vectors.
    A vector never meets one with its own id.
    """
    schema = "query_id long, vec_id long, score long"
    vectors = cut_lineage(vectors)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, n_queries, size, longest = vectors.agg(
        F.count(F.lit(1)), F.count_if(is_query), F.max(F.size("vector")), F.max(squares)).first()
    if not n_queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    n_pivots = math.ceil(math.sqrt(n_queries) * PIVOTS_PER_ROOT)
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect()

    def lift(plain: np.ndarray, query: bool) -> np.ndarray:
        rest = np.zeros(len(plain)) if query else np.sqrt(np.maximum(longest - (plain**2).sum(axis=1), 0))
        return np.column_stack([plain, rest])

    pivots = lift(_matrix([row["vector"] for row in chosen], size), False)

    def distances(points: np.ndarray) -> np.ndarray:
        square = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
        return np.sqrt(np.maximum(square, 0))

    def assign(query: bool):
        def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                plain = _matrix(batch.column("vector").to_pylist(), size)
                far = distances(lift(plain, query))
                cell = far.argmin(axis=1)
                raw = [row.tobytes() for row in plain]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), pa.array(far[np.arange(len(far)), cell]), batch.column("vec_id"),
                     pa.array(raw, pa.binary())], ["cell", "far", "vec_id", "raw"])
        return cells

    columns = "cell int, far double, vec_id long, raw binary"
    queries = cut_lineage(vectors.where(is_query).mapInArrow(assign(True), columns))
    data = cut_lineage(vectors.mapInArrow(assign(False), columns))

    radius, count = np.zeros(len(pivots)), np.zeros(len(pivots), np.int64)
    for row in data.groupBy("cell").agg(F.max("far").alias("far"), F.count(F.lit(1)).alias("n")).collect():
        radius[row["cell"]], count[row["cell"]] = row["far"], row["n"]
    between, reach = distances(pivots), np.full(len(pivots), -1.0)
    for row in queries.groupBy("cell").agg(F.max("far").alias("far")).collect():
        # The k-th neighbour, and the query itself, lie within the cells whose far ends are nearest.
        ends = between[row["cell"]] + radius + row["far"]
        order = np.argsort(ends)
        enough = min(int(np.searchsorted(np.cumsum(count[order]), min(k + 1, n))), len(order) - 1)
        reach[row["cell"]] = (ends[order][enough] + row["far"]) * (1 + SLACK) + SLACK

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = np.frombuffer(b"".join(batch.column("raw").to_pylist())).reshape(-1, size)
            row, cell = np.nonzero(distances(lift(plain, False)) <= reach)
            part = batch.select(["vec_id", "raw"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), *part.columns], ["cell", "vec_id", "raw"])

    blocks = math.ceil(n / BLOCK_ROWS)
    sent = data.mapInArrow(send, "cell int, vec_id long, raw binary").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    asked = queries.select("cell", "vec_id", "raw", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def solve(asked: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        found = []
        near = near.sort_values("vec_id")
        ids, rows = near["vec_id"].to_numpy(), np.frombuffer(b"".join(near["raw"])).reshape(-1, size)
        step = max(1, BATCH_SCORES // max(len(ids), 1))
        for at in range(0, len(asked) if len(ids) else 0, step):
            part = asked.iloc[at : at + step]
            scores = np.frombuffer(b"".join(part["raw"])).reshape(-1, size) @ rows.T
            for query, row in zip(part["vec_id"].tolist(), scores, strict=True):
                row[ids == query] = -math.inf
                least = np.partition(row, -k)[-k] if len(row) > k else -math.inf
                good = np.flatnonzero((row >= least) & (row > -math.inf))
                good = good[np.argsort(-row[good], kind="stable")[:k]]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[good], "score": row[good].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    best = asked.groupBy("cell", "block").cogroup(sent.groupBy("cell", "block")).applyInPandas(solve, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
