"""Readers for the input tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.sources.store import RAW_SCHEMA, schema_fields

ARCHIVE_SCHEMA = "path string, modified_at timestamp_ntz, length bigint, content binary"
STAGE_EVENT_SCHEMA = (
    "event_id bigint, stage string, item string, status string, ts timestamp_ntz, "
    "duration_ms bigint, rows_written bigint, attempt int, error string"
)
FILTER_SET_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, years array<int>, "
    "postcodes array<string>, property_types array<string>"
)
SELECTOR_RUN_SCHEMA = "run_id bigint, invoked_at timestamp_ntz, mode string"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in schema_fields(schema)])


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table: row_number, raw_line, source_file, ingested_at."""
    return _read(spark, tables_dir, "raw_lines", RAW_SCHEMA)


def read_archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded archives: path, modified_at, length and the ZIP bytes."""
    return _read(spark, tables_dir, "archive_files", ARCHIVE_SCHEMA)


def read_stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaders' run log."""
    return _read(spark, tables_dir, "stage_events", STAGE_EVENT_SCHEMA)


def read_filter_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard filter selections, one row per request."""
    return _read(spark, tables_dir, "filter_sets", FILTER_SET_SCHEMA)


def read_selector_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download-planner invocations."""
    return _read(spark, tables_dir, "selector_runs", SELECTOR_RUN_SCHEMA)
