"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["product_purchase", "event_lines", "country_blocks_ipv4", "country_locations"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the tables as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if v is pd.NaT:
        return (0, "")
    if isinstance(v, float):
        # A nullable integer column arrives as float64 from pandas.
        if v.is_integer() and abs(v) < 2**53:
            return (1, str(int(v)))
        return (1, f"{v:.9g}")
    if isinstance(v, (bool,)):
        return (1, str(v))
    if hasattr(v, "isoformat"):
        return (1, pd.Timestamp(v).isoformat())
    return (1, str(v))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return sorted(tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None))


def diff(spark_rows: pd.DataFrame, ref_rows: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between two results as multisets of rows ([] when equal)."""
    if list(spark_rows.columns) != list(ref_rows.columns):
        return [f"columns {list(spark_rows.columns)} != {list(ref_rows.columns)}"]
    a, b = rows_of(spark_rows), rows_of(ref_rows)
    if a == b:
        return []
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    out = [f"rows {len(a)} vs {len(b)}"]
    out += [f"only spark: {r}" for r in list((ca - cb).elements())[:limit]]
    out += [f"only ref:   {r}" for r in list((cb - ca).elements())[:limit]]
    return out
