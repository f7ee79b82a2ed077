"""Data-quality reports over the raw table.

All three are plain aggregations with map-side combining, keyed on whole
lines or on (file, load), so a busy source file spreads over many tasks
until its last, already-combined step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow import config
from deedflow.operators import normalize


def raw_load_audit(raw: DataFrame) -> DataFrame:
    """Per (source_file, ingested_at): rows, distinct lines, and lines new at that load."""
    per_line_load = raw.groupBy("source_file", "row_number", "raw_line", "ingested_at").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    loads = per_line_load.groupBy("source_file", "ingested_at").agg(
        F.sum("_rows").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
    )
    first_seen = per_line_load.groupBy("source_file", "row_number", "raw_line").agg(
        F.min("ingested_at").alias("ingested_at")
    )
    new = first_seen.groupBy("source_file", "ingested_at").agg(F.count(F.lit(1)).cast("bigint").alias("new_lines"))
    return loads.join(new, ["source_file", "ingested_at"], "left").select(
        "source_file", "ingested_at", "raw_rows", "distinct_lines",
        F.coalesce(F.col("new_lines"), F.lit(0)).cast("bigint").alias("new_lines"),
    )


def cross_file_duplicates(raw: DataFrame) -> DataFrame:
    """Distinct line texts stored under two or more source files."""
    per_file = normalize.dedupe_raw(raw).groupBy("raw_line", "source_file").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_file.groupBy("raw_line")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("files"),
            F.sum("_copies").cast("bigint").alias("copies"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .where(F.col("files") >= 2)
    )


def file_quality_report(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Per source file: rows loaded, layouts seen, and how its lines were classified."""
    loaded = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    classified = normalize.classify_lines(raw, as_of)
    status = F.col("status")
    lines = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
        F.count_if(F.col("file_format") == F.lit(config.CURRENT_LAYOUT)).cast("bigint").alias("current_lines"),
        F.count_if(F.col("file_format") == F.lit(config.ARCHIVED_LAYOUT)).cast("bigint").alias("archived_lines"),
        F.count_if(status == F.lit(normalize.QUARANTINE)).cast("bigint").alias("quarantined"),
        F.count_if(status == F.lit(normalize.SALE)).cast("bigint").alias("sales"),
        F.count_if(status == F.lit(normalize.HELD_BACK)).cast("bigint").alias("held_back"),
    )
    return loaded.join(lines, "source_file").select(
        "source_file", "raw_rows", "distinct_lines", "current_lines", "archived_lines",
        "quarantined", "sales", "held_back", "first_ingested", "last_ingested",
    )


def load_lag_report(raw: DataFrame) -> DataFrame:
    """Per source file: how late its sales arrived.

    first_ingested and last_ingested are the least and greatest load times;
    oldest_contract and newest_contract the least and greatest readable
    contract dates among its distinct lines (quarantined lines and lines
    without a contract date are left out); lag_days is the number of days
    from newest_contract to the date of first_ingested, negative when a
    file was loaded before its newest contract date.
    """
    loads = raw.groupBy("source_file").agg(
        F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested")
    )
    dated = normalize.classify_lines(raw, dt.date.max).where(F.col("status") == F.lit(normalize.SALE))
    contracts = dated.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("dated_lines"),
        F.min("contract_date").alias("oldest_contract"),
        F.max("contract_date").alias("newest_contract"),
    )
    return loads.join(contracts, "source_file", "left").select(
        "source_file", "first_ingested", "last_ingested",
        F.coalesce(F.col("dated_lines"), F.lit(0)).cast("bigint").alias("dated_lines"),
        "oldest_contract", "newest_contract",
        F.datediff(F.to_date("first_ingested"), F.col("newest_contract")).cast("int").alias("lag_days"),
    )
