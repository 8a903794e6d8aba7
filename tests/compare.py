"""The test tables, and order-insensitive comparison of results from Spark and from DuckDB or plain Python."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["entries", "committees", "result_lines", "medal_revisions"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``base`` as views named after them."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, name: str = "") -> None:
    assert list(got.columns) == list(expected.columns), f"{name}: columns {list(got.columns)} != {list(expected.columns)}"
    a, b = rows(got), rows(expected)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{name}: {len(a)} vs {len(b)} rows; only in result {only_a}; only expected {only_b}")
