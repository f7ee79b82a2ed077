"""Streaming stage metrics over the loader run log.

The log is read as a file stream. Repeated deliveries of one event_id are
dropped by a stateful de-duplication, across micro-batches too; an event
counts in the range its own ts falls in, however late it arrives. The
per-stage counts live in the streaming aggregation state; each micro-batch
upserts the stages it changed into a stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import monitoring
from deedflow.plans.refresh import key_join
from deedflow.sources.store import TableStore
from deedflow.sources.tables import STAGE_EVENT_SCHEMA


def read_event_stream(
    spark: SparkSession, source_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(STAGE_EVENT_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def stream_stage_metrics(
    events: DataFrame,
    store: TableStore,
    checkpoint: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    table: str = "stage_metrics",
    available_now: bool = True,
):
    """Keep ``table`` equal to stage_metrics over all events seen so far; returns the query."""
    selected = events.where(monitoring.in_range(F.col("ts"), start, end)).dropDuplicates(["event_id"])
    counts = selected.groupBy("stage").agg(*monitoring.metric_columns())

    def upsert(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            merged = changed
            if store.exists(table):
                merged = key_join(store.read(table), changed, ["stage"], "left_anti").unionByName(changed)
            store.write(table, merged.select("stage", *monitoring.METRIC_COLUMNS))
        finally:
            changed.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
