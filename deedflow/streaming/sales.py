"""Streaming over the raw table: normalised sales and a live stats roll-up.

Both read the raw table's Parquet files as a file stream and drop repeated
lines with a stateful de-duplication on (source_file, row_number, and a
SHA-256 digest of raw_line); the digest keeps the state small even for very
long lines. Backfills may arrive years late, so there is no watermark: the
state holds one small key per distinct line, in the checkpointed state
store, and a restart resumes from the checkpoint.

Every readable line is stored whatever its contract date, and ``due_sales``
gives those due at a date; a line that had to wait is thus never lost. Each
micro-batch is written under a load id of the query's own id and the batch
number, so a batch replayed after a failure adds nothing: the output is
exactly-once although ``foreachBatch`` is at-least-once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import normalize, rollups
from deedflow.plans.refresh import LAST_DATE, key_join
from deedflow.sources.store import RAW_SCHEMA, AppendTable, TableStore
from deedflow.streaming.batches import batch_load_id

STREAM_QUARANTINE_SCHEMA = "stage string, row_number int, source_file string, raw_line string, error string"
LINES_PER_TASK = 25_000
CELL_COUNT_SCHEMA = (
    "contract_year int, post_code string, property_type string, purchase_price decimal(18,2), "
    "waits_until date, counted_at date, n bigint"
)


def read_raw_stream(
    spark: SparkSession, source_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def distinct_line_stream(raw: DataFrame) -> DataFrame:
    """The stream of first sightings of each (row_number, source_file, raw_line)."""
    keyed = raw.select(*normalize.LINE_KEY).withColumn("_line_digest", F.sha2(F.col("raw_line"), 256))
    return keyed.dropDuplicates(["source_file", "row_number", "_line_digest"]).drop("_line_digest")


def sales_sinks(spark: SparkSession, root: str) -> tuple[AppendTable, AppendTable]:
    """The tables of readable dated lines and of quarantined lines under ``root``."""
    return (
        AppendTable(spark, f"{root}/dated_sales", normalize.SALES_SCHEMA),
        AppendTable(spark, f"{root}/quarantine", STREAM_QUARANTINE_SCHEMA),
    )


def due_sales(dated: AppendTable, as_of: dt.date) -> DataFrame:
    """The sales with a contract date on or before ``as_of``."""
    return dated.read().where(F.col("contract_date") <= F.lit(as_of))


def _store_batch(batch: DataFrame, batch_id: int, dated: AppendTable, quarantine: AppendTable) -> str:
    """Write the lines of one micro-batch to both sinks; returns the load id.

    A stream keeps as many partitions as its state has, however small the
    batch. Once its lines are known they are joined into fewer tasks, so that
    a small batch writes few files.
    """
    load_id = batch_load_id(batch, batch_id)
    lines = batch.persist()
    try:
        tasks = -(-lines.count() // LINES_PER_TASK)
        classified = normalize.classify_distinct(lines.coalesce(max(tasks, 1)), LAST_DATE)
        dated.append(normalize.sales_from_classified(classified), load_id)
        quarantine.append(normalize.quarantine_from_classified(classified), load_id)
    finally:
        lines.unpersist()
    return load_id


def _start(raw: DataFrame, write_batch, checkpoint: str, available_now: bool):
    writer = distinct_line_stream(raw).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_normalize_sales(
    raw: DataFrame, dated: AppendTable, quarantine: AppendTable, checkpoint: str, available_now: bool = True
):
    """Normalise newly seen lines into the two sinks; returns the query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _store_batch(batch, batch_id, dated, quarantine)

    return _start(raw, write_batch, checkpoint, available_now)


def cell_price_counts(dated: DataFrame, as_of: dt.date) -> DataFrame:
    """How many sales each roll-up cell has at each price, to be merged with the counts of other loads.

    Sales due at ``as_of`` are counted together; later ones by contract date,
    in ``waits_until``, so that a later date can take them in without reading
    sales again.
    """
    waits_until = F.when(F.col("contract_date") > F.lit(as_of), F.col("contract_date"))
    keyed = dated.where(F.col("contract_date").isNotNull()).withColumn("waits_until", waits_until)
    counted = keyed.groupBy(*rollups.STATS_KEYS, "purchase_price", "waits_until").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("counted_at", F.lit(as_of))


class CellCounts:
    """The price counts behind a streamed roll-up: one load for each load of ``dated``."""

    def __init__(self, dated: AppendTable, root: str, as_of: dt.date):
        self.dated, self.as_of = dated, as_of
        self.table = AppendTable(dated.spark, root, CELL_COUNT_SCHEMA)
        counted = self.table.committed()
        for load_id in self.dated.committed():
            if load_id not in counted:
                self.add(load_id)
        # Counts made at a later date don't tell which of their sales are due at this one.
        self.too_late = not self.table.read().where(F.col("counted_at") > F.lit(as_of)).isEmpty()

    def add(self, load_id: str) -> DataFrame:
        """Count one load of sales, once however often it is added; returns its due counts."""
        if load_id not in self.table.committed():
            sales = self.dated.read_load(load_id)
            counts = cell_price_counts(sales, self.as_of)
            self.table.append(counts.sortWithinPartitions("contract_year", "post_code"), load_id)
        return self._due(self.table.read_load(load_id))

    def _due(self, counts: DataFrame) -> DataFrame:
        return counts.where(F.col("waits_until").isNull() | (F.col("waits_until") <= F.lit(self.as_of)))

    def read(self) -> DataFrame:
        """The counts of all sales due at ``as_of``."""
        if self.too_late:
            return cell_price_counts(due_sales(self.dated, self.as_of), self.as_of)
        return self._due(self.table.read())


def stream_stats_agg(
    raw: DataFrame,
    dated: AppendTable,
    quarantine: AppendTable,
    store: TableStore,
    checkpoint: str,
    as_of: dt.date,
    table: str = "stats_agg",
    available_now: bool = True,
):
    """Keep ``table`` in ``store`` equal to the stats roll-up at ``as_of`` of all lines seen so far.

    Medians do not merge, but counts per price do. Each micro-batch adds the
    counts of its own sales and recomputes the cells they fall in from the
    counts of these cells; no sale is read again. A start builds the roll-up
    from the stored counts, which brings in the sales that became due since
    the last run. Only a date before that of an earlier run goes back to the
    stored sales.
    """
    keys = list(rollups.STATS_KEYS)
    counts = CellCounts(dated, f"{store.table_path(table)}_price_counts", as_of)
    store.write(table, rollups.measures_from_counts(counts.read(), keys))

    def update(batch: DataFrame, batch_id: int) -> None:
        touched = counts.add(_store_batch(batch, batch_id, dated, quarantine)).select(*keys).distinct()
        years = [row[0] for row in touched.select("contract_year").distinct().collect()]
        if years:
            of_years = counts.read().where(F.col("contract_year").isin(years))
            recomputed = rollups.measures_from_counts(key_join(of_years, touched, keys, "left_semi"), keys)
            store.write(table, key_join(store.read(table), touched, keys, "left_anti").unionByName(recomputed))

    return _start(raw, update, checkpoint, available_now)
