"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["stays", "demographics", "intake_lines", "delivery_lines", "scaling_stats", "model_coefficients"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 test tables."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(seq, list):
            return tuple(_norm(x) for x in seq)
        return _norm(seq)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bool,)):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    pdf = pdf.where(pd.notna(pdf), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else f"{v:.6e}")
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Assert the Spark frame and the DuckDB query return the same multiset of rows."""
    got_pdf = spark_df.toPandas()
    exp_pdf = duckdb_frame(sql, data_dir)
    columns = list(got_pdf.columns)
    assert list(exp_pdf.columns) == columns, f"columns differ: {list(exp_pdf.columns)} vs {columns}"
    got = sorted(rows_of(got_pdf, columns), key=_sort_key)
    exp = sorted(rows_of(exp_pdf, columns), key=_sort_key)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs reference {len(exp)}"
    exact_exp = {}
    for r in exp:
        exact_exp[r] = exact_exp.get(r, 0) + 1
    unmatched = []
    for r in got:
        if exact_exp.get(r, 0) > 0:
            exact_exp[r] -= 1
        else:
            unmatched.append(r)
    rest = [r for r, n in exact_exp.items() for _ in range(n)]
    # Pair the remaining rows approximately (floating-point noise).
    rest_sorted = sorted(rest, key=_sort_key)
    unmatched_sorted = sorted(unmatched, key=_sort_key)
    bad = [(a, b) for a, b in zip(unmatched_sorted, rest_sorted) if not _close(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs reference {bad[0][1]}"
    return len(got)
