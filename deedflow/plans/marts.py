"""Published tables of a raw table, shared by the dashboard jobs of all applications.

Dashboard questions are answered from the tables that a refresh published,
not from raw lines. They lie in the shared checkpoint folder, under the raw
table's path and state. The first job that needs them runs the refresh; later
ones, also of other applications, only read. A changed raw table has another
state, so old figures are never taken for new ones.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from deedflow.plans import refresh
from deedflow.session import checkpoint_root
from deedflow.sources import tables
from deedflow.sources.store import TableStore, write_stamp


def latest_load_date(raw) -> dt.date:
    """Date of the latest ingested_at in ``raw`` (today when it is empty)."""
    latest = raw.agg(F.max("ingested_at")).first()[0]
    return latest.date() if latest is not None else dt.date.today()


def published_marts(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> TableStore:
    """The published tables of the raw table in ``tables_dir``, refreshed first if there are none.

    ``as_of`` defaults to the date of the latest load; the store knows the
    date that its tables stand for (``published_as_of``).
    """
    path = tables.table_path(tables_dir, "raw_lines")
    key = hashlib.sha256(f"{path}|{write_stamp(spark, path)}".encode()).hexdigest()[:24]
    store = TableStore(spark, f"{checkpoint_root(spark)}/deedflow/marts/{key}/{as_of or 'latest'}")
    if not store.published_versions():
        raw = tables.read_raw_lines(spark, tables_dir)
        refresh.refresh_marts(spark, raw, store, as_of or latest_load_date(raw))
    return store
