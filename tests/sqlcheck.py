"""Compare a job's result with its reference SQL run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return "\0null"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return "true" if v else "false"
    if isinstance(v, (list, tuple, np.ndarray)):
        return json.dumps([_canon(x) for x in v])
    if isinstance(v, dict):
        return json.dumps({k: _canon(x) for k, x in v.items()}, sort_keys=True)
    if isinstance(v, (int, np.integer, float, np.floating)):
        return repr(float(v))
    return str(v)


def _split(pdf: pd.DataFrame):
    nums, texts = {}, {}
    for c in pdf.columns:
        s = pdf[c]
        if pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
            nums[c] = pd.to_numeric(s, errors="coerce").astype("float64").to_numpy()
        else:
            texts[c] = [_canon(v) for v in s.tolist()]
    return nums, texts


def _rows(pdf: pd.DataFrame, cols: list[str]):
    nums, texts = _split(pdf[cols])
    out = []
    for i in range(len(pdf)):
        key = tuple(texts[c][i] if c in texts else
                    ("\0null" if math.isnan(nums[c][i]) else float(f"{nums[c][i]:.9g}")) for c in cols)
        full = tuple(texts[c][i] if c in texts else nums[c][i] for c in cols)
        out.append((tuple(str(k) for k in key), full))
    out.sort(key=lambda r: r[0])
    return [f for _, f in out]


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def differences(spark_df, sql: str, data_dir: str, limit: int = 5) -> list[str]:
    """Describe how the job's rows differ from the SQL's; empty when equal."""
    got = spark_df.toPandas()
    want = duckdb_over(data_dir).execute(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        common = [c for c in got.columns if c in want.columns]
    else:
        common = list(got.columns)
    if len(got) != len(want):
        problems.append(f"rows {len(got)} != {len(want)}")
    # numeric columns are compared as floats on both sides
    for c in common:
        g_num = pd.api.types.is_numeric_dtype(got[c]) and not pd.api.types.is_bool_dtype(got[c])
        w_num = pd.api.types.is_numeric_dtype(want[c]) and not pd.api.types.is_bool_dtype(want[c])
        if g_num != w_num:
            if g_num:
                want[c] = pd.to_numeric(want[c], errors="coerce")
            else:
                got[c] = pd.to_numeric(got[c], errors="coerce")
    g_rows, w_rows = _rows(got, common), _rows(want, common)
    for i, (g, w) in enumerate(zip(g_rows, w_rows)):
        if not all(_same(x, y) for x, y in zip(g, w)):
            problems.append(f"row {i}: job {g} != sql {w}")
            if len(problems) >= limit:
                break
    return problems
