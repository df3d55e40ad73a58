"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sorted(frame: pd.DataFrame, key, full_sort: bool) -> pd.DataFrame:
    if not full_sort:
        return frame.sort_values(key, na_position="first").reset_index(drop=True)
    text = frame.map(lambda v: "" if _norm(v) is None else (f"{float(v):.6e}" if isinstance(v, float) else str(v)))
    order = text.sort_values(key + [c for c in frame.columns if c not in key]).index
    return frame.loc[order].reset_index(drop=True)


def assert_frames_match(spark_df, expected: pd.DataFrame, key, rel=1e-9, abs_=1e-9, full_sort=False):
    key = [key] if isinstance(key, str) else list(key)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got = _sorted(got, key, full_sort)
    exp = _sorted(expected, key, full_sort)
    bad = []
    for c in got.columns:
        for i, (x, y) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            if not _same(x, y, rel, abs_):
                bad.append((c, i, x, y))
                if len(bad) > 10:
                    break
    assert not bad, bad


def assert_matches_sql(spark_df, sql: str, data_dir: str, key, rel=1e-9, abs_=1e-9, full_sort=False):
    assert_frames_match(spark_df, duckdb_frame(sql, data_dir), key, rel, abs_, full_sort)
