"""Helpers shared by the tests: DuckDB over the input tables and frame comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from deedflow.operators import normalize
from deedflow.plans import jobs
from deedflow.sources import tables

TABLES = ("raw_lines", "archive_files", "stage_events", "filter_sets", "selector_runs")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def tables_dir(scale: str) -> str:
    return str(data_root() / scale)


def parsed_lines(spark, folder: str):
    """The parsed lines of a folder's raw table, from which roll-ups and reports start."""
    raw = tables.read_raw_lines(spark, folder)
    return normalize.classify_lines(raw, jobs.latest_load_date(raw)).toArrow()


def duck(sql: str, folder: str, spark=None) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table of ``folder``, and ``classified`` if it is read, as a view."""
    con = duckdb.connect()
    if "classified" in sql:
        con.register("classified", parsed_lines(spark, folder))
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return pd.DataFrame(cursor.fetchall(), columns=columns, dtype=object)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, np.generic):
        return _norm(value.item())
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None, ordered=False):
    """Multiset (or ordered) equality of rows, floats compared with a tolerance."""
    columns = columns or list(expected.columns)
    assert list(actual.columns)[: len(columns)] == columns or set(columns) <= set(actual.columns)
    got = rows_of(actual, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), f"row differs:\n got  {g}\n want {w}"


def to_pandas(df) -> pd.DataFrame:
    """Collect a Spark DataFrame with plain Python values per cell."""
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns, dtype=object)
