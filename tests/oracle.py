"""Compare a Spark job's rows with a reference SQL query run in DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import pandas as pd

TABLES = [
    "strike_reports", "strike_holdout", "base_scores", "holdout_scores", "meta_scores", "model_registry",
]


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def normalise(frame: pd.DataFrame, digits: int = 6) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in frame.columns:
        s = frame[c]
        if pd.api.types.is_bool_dtype(s):
            out[c] = s.map(lambda v: None if pd.isna(v) else str(bool(v)))
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64").round(digits).map(
                lambda v: None if pd.isna(v) else f"{v + 0.0:.{digits}f}")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.map(lambda v: None if pd.isna(v) else pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f"))
        else:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else (
                str(int(v)) if isinstance(v, float) and v.is_integer() else str(v)))
    out = out.fillna("<NULL>")
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(spark_df, sql: str, tables_dir: str, digits: int = 6) -> None:
    got = spark_df.toPandas()
    want = duckdb_rows(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = normalise(got, digits), normalise(want, digits)
    diff = (g != w).any(axis=1)
    if diff.any():
        first = diff.idxmax()
        raise AssertionError(f"{int(diff.sum())} rows differ; first:\n{g.loc[first].to_dict()}\n{w.loc[first].to_dict()}")
