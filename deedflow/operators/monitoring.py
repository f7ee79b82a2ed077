"""Loader monitoring over the stage run log.

The log is delivered at least once, so an event may appear more than once
with the same event_id; every report counts each event_id once. Events
are counted by their own ts, wherever they arrive in the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions import record

ERROR, NOT_FOUND = "error", "not_found"
METRIC_COLUMNS = ("invocations", "errors", "not_found", "unrecorded")


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["event_id"])


def in_range(ts: Column, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    condition = F.lit(True)
    if start is not None:
        condition = condition & (ts >= record.timestamp_literal(start))
    if end is not None:
        condition = condition & (ts < record.timestamp_literal(end))
    return condition


def metric_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("invocations"),
        F.count_if(F.col("status") == F.lit(ERROR)).cast("bigint").alias("errors"),
        F.count_if(F.col("status") == F.lit(NOT_FOUND)).cast("bigint").alias("not_found"),
        F.count_if(F.col("status").isNull()).cast("bigint").alias("unrecorded"),
    ]


def stage_metrics(events: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Invocations, errors, not-found and unrecorded statuses per stage, start <= ts < end."""
    selected = distinct_events(events.where(in_range(F.col("ts"), start, end)))
    return selected.groupBy("stage").agg(*metric_columns())


def dead_letter_items(events: DataFrame) -> DataFrame:
    """(stage, item) pairs whose latest event failed, with counts and the last error."""
    latest = F.max(F.struct("ts", "event_id", "status", "error")).alias("latest")
    per_item = distinct_events(events).groupBy("stage", "item").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("status") == F.lit(ERROR)).cast("bigint").alias("failures"),
        latest,
    )
    return per_item.where(F.col("latest.status") == F.lit(ERROR)).select(
        "stage", "item", "attempts", "failures",
        F.col("latest.error").alias("last_error"), F.col("latest.ts").alias("last_ts"),
    )
