"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("job_visits", "part_lines", "export_files", "roster", "rate_changes")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf[cols].astype(object)
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> list:
    """Rows that differ between the Spark result and the SQL (empty when equal)."""
    cols = spark_df.columns
    left = rows_of(spark_df.toPandas(), cols)
    right = rows_of(duck(folder, sql), cols)
    if left == right:
        return []
    only_l = [r for r in left if r not in set(right)][:limit]
    only_r = [r for r in right if r not in set(left)][:limit]
    return [("count", len(left), len(right)), ("spark_only", only_l), ("sql_only", only_r)]
