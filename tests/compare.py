"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("credit_contracts", "agencies", "borrowers")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm_value(v)
            if hasattr(v, "isoformat") and not isinstance(v, str):
                v = pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
            row.append(v)
        out.append(tuple(row))
    return out


def _sort_key(row: tuple, float_cols: set[int]):
    key = []
    for i, v in enumerate(row):
        if v is None:
            key.append((1, ""))
        elif i in float_cols:
            key.append((0, f"{float(v):.6e}"))
        else:
            key.append((0, str(v)))
    return key


def assert_same_rows(spark_df, expected: pd.DataFrame, *, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Rows of ``spark_df`` equal those of ``expected`` in any order; floats within tolerance."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, f"columns differ: {list(expected.columns)} vs {cols}"
    assert len(got) == len(expected), f"row count {len(got)} vs expected {len(expected)}"
    float_cols = {i for i, c in enumerate(cols) if got[c].dtype.kind == "f" or expected[c].dtype.kind == "f"}
    g = sorted(_rows(got, cols), key=lambda r: _sort_key(r, float_cols))
    e = sorted(_rows(expected, cols), key=lambda r: _sort_key(r, float_cols))
    for rg, re_ in zip(g, e):
        for i, (a, b) in enumerate(zip(rg, re_)):
            if a is None or b is None:
                assert a is None and b is None, f"column {cols[i]}: {a!r} vs {b!r} in {rg} / {re_}"
            elif i in float_cols:
                assert np.isclose(float(a), float(b), rtol=rel, atol=abs_tol), f"column {cols[i]}: {a!r} vs {b!r}"
            else:
                assert a == b, f"column {cols[i]}: {a!r} vs {b!r}"
