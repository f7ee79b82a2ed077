"""Streams over raw lines and the run log: restarts and repeats give the batch result."""

import datetime as dt
import os
import zipfile

from pyspark.sql import functions as F

from deedflow.operators import monitoring, normalize, rollups
from deedflow.session import tune_session
from deedflow.sources import tables
from deedflow.sources.store import TableStore
from deedflow.streaming import sales as stream_sales
from deedflow.streaming import stages as stream_stages
from support import tables_dir

AS_OF = dt.date(2026, 6, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def _split_into_files(frame, folder, parts):
    """Write ``frame`` as ``parts`` files; each also repeats a slice of the previous one."""
    keyed = frame.withColumn("_part", F.abs(F.xxhash64(*frame.columns)) % parts)
    for part in range(parts):
        chunk = keyed.where((F.col("_part") == part) | (F.col("_part") == (part + parts - 1) % parts))
        chunk.drop("_part").coalesce(1).write.parquet(f"{folder}/part={part:03d}")


def test_sales_stream_with_restart_equals_batch(spark, scratch):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    source = f"file:{scratch}/source"
    _split_into_files(raw.where(F.col("ingested_at") < "2025-10-01"), f"{source}/early", 3)
    dated, quarantine = stream_sales.sales_sinks(spark, f"file:{scratch}/tables")

    def run():
        stream = stream_sales.read_raw_stream(spark, source, max_files_per_trigger=1)
        stream_sales.stream_normalize_sales(stream, dated, quarantine, f"file:{scratch}/checkpoint").awaitTermination()

    run()
    _split_into_files(raw.where(F.col("ingested_at") >= "2025-10-01"), f"{source}/late", 2)
    run()
    run()
    for day in (dt.date(2020, 1, 1), AS_OF):
        assert _rows(stream_sales.due_sales(dated, day)) == _rows(normalize.normalize_sales(raw, day))
    want_q = normalize.quarantine_bad_lines(raw, AS_OF).select("row_number", "source_file", "raw_line")
    assert _rows(quarantine.read().select("row_number", "source_file", "raw_line")) == _rows(want_q)


def test_stats_stream_restarted_at_a_later_date_equals_batch(spark, scratch):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    source = f"file:{scratch}/source"
    _split_into_files(raw.where(F.col("ingested_at") < "2025-10-01"), f"{source}/early", 2)
    store = TableStore(spark, f"file:{scratch}/marts")
    sinks = stream_sales.sales_sinks(spark, f"file:{scratch}/tables")

    def run(as_of):
        stream = stream_sales.read_raw_stream(spark, source, max_files_per_trigger=1)
        stream_sales.stream_stats_agg(stream, *sinks, store, f"file:{scratch}/checkpoint", as_of).awaitTermination()

    run(dt.date(2020, 1, 1))
    _split_into_files(raw.where(F.col("ingested_at") >= "2025-10-01"), f"{source}/late", 2)
    run(AS_OF)
    assert _rows(store.read("stats_agg")) == _rows(rollups.stats_agg(normalize.normalize_sales(raw, AS_OF)))


def test_stats_stream_takes_earlier_dates_and_uncounted_loads(spark, scratch):
    """A run at an earlier date than the last one, and loads that another stream stored without counts."""
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    source = f"file:{scratch}/source"
    _split_into_files(raw, source, 2)
    store = TableStore(spark, f"file:{scratch}/marts")
    sinks = stream_sales.sales_sinks(spark, f"file:{scratch}/tables")

    def read():
        return stream_sales.read_raw_stream(spark, source, max_files_per_trigger=1)

    stream_sales.stream_normalize_sales(read(), *sinks, f"file:{scratch}/checkpoint").awaitTermination()
    for day in (AS_OF, dt.date(2015, 6, 1), AS_OF):
        stream_sales.stream_stats_agg(read(), *sinks, store, f"file:{scratch}/checkpoint", day).awaitTermination()
        assert _rows(store.read("stats_agg")) == _rows(rollups.stats_agg(normalize.normalize_sales(raw, day)))


def test_counts_of_a_batch_are_added_once_and_without_its_sales(spark, scratch):
    """A replayed batch adds nothing, and its files are few although the stream has many partitions."""
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    source = f"file:{scratch}/source"
    _split_into_files(raw, source, 1)
    store = TableStore(spark, f"file:{scratch}/marts")
    dated, quarantine = stream_sales.sales_sinks(spark, f"file:{scratch}/tables")
    stream = stream_sales.read_raw_stream(spark, source)
    stream_sales.stream_stats_agg(stream, dated, quarantine, store, f"file:{scratch}/checkpoint", AS_OF).awaitTermination()
    counts = stream_sales.CellCounts(dated, f"{store.table_path('stats_agg')}_price_counts", AS_OF)
    before = _rows(counts.read())
    for load_id, folder in dated.committed().items():
        counts.add(load_id)
        assert len([name for name in os.listdir(folder.removeprefix("file:")) if name.endswith(".parquet")]) == 1
    assert _rows(counts.read()) == before
    assert not any(path in str(counts.read().inputFiles()) for path in dated.committed().values())


def test_stage_stream_counts_each_event_once_across_restarts(spark, scratch):
    events = tables.read_stage_events(spark, tables_dir("sf0.001"))
    source = f"file:{scratch}/events"
    _split_into_files(events.where(F.col("event_id") % 2 == 0), f"{source}/early", 3)
    store = TableStore(spark, f"file:{scratch}/metrics")
    start, end = dt.datetime(2025, 3, 1), dt.datetime(2026, 3, 1)

    def run():
        stream = stream_stages.read_event_stream(spark, source, max_files_per_trigger=1)
        stream_stages.stream_stage_metrics(stream, store, f"file:{scratch}/checkpoint", start, end).awaitTermination()

    run()
    _split_into_files(events, f"{source}/late", 2)
    run()
    assert _rows(store.read("stage_metrics")) == _rows(monitoring.stage_metrics(events, start, end))


def test_looking_up_the_files_of_a_micro_batch_takes_few_tasks(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    plain, chosen = spark.newSession(), spark.newSession()
    plain.conf.unset(key)
    chosen.conf.set(key, "7")
    for session in (plain, chosen):
        tune_session(session)
    assert int(plain.conf.get(key)) <= 64
    assert chosen.conf.get(key) == "7"
