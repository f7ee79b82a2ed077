"""Rebuilding and updating the stored tables from raw lines.

``refresh_marts`` reads every distinct raw line once and stores it with its
fields and status (table ``lines``). The sales snapshot, the quarantine, the
roll-ups and the recent-sales list are built from that table. When all are
written they are published as one set, with the date they stand for; readers
of published tables never see a mix of two refreshes or a half-done one.

``incremental_refresh`` folds in newly loaded lines, and lines that were held
back until their contract date. What is new is found by comparing with the
stored lines, so repeating a load or resuming a stopped run changes nothing.
Medians do not merge, but the number of sales at each price does: every
refresh adds the price counts of its new sales (table ``price_counts``), and
touched roll-up cells are recomputed from their counts, not from old sales.
"""

from __future__ import annotations

import concurrent.futures
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow import config
from deedflow.operators import normalize, recent, rollups
from deedflow.sources.store import TableStore

LINES = "lines"
SNAPSHOT = "sales"
QUARANTINE = "quarantine"
RECENT = "recent_sales"
PRICE_COUNTS = "price_counts"
ROLLUP_TABLES = ("stats_agg", "quarterly_agg", "suburb_agg")
SNAPSHOT_COLUMNS = (*normalize.SALES_COLUMNS, "area_text", "price_text")
SNAPSHOT_SCHEMA = f"{normalize.SALES_SCHEMA}, area_text string, price_text string"
# Readable lines are stored whatever their contract date; figures then take those that are due.
LAST_DATE = dt.date(9999, 12, 31)


def snapshot_layout() -> dict:
    """Split by contract year; rows ordered by postcode, year, newest settlement first."""
    order = [F.col("post_code").asc_nulls_last(), F.col("contract_year").asc_nulls_last(),
             F.col("settlement_date").desc_nulls_last()]
    return {
        "partition_by": ["contract_year"],
        "range_by": [F.col("contract_year"), F.col("post_code")],
        "sort_within": [F.col("contract_year"), *order],
    }


def write_snapshot(store: TableStore, sales: DataFrame) -> DataFrame:
    """Store ``sales`` (with area_text and price_text) and return the stored rows."""
    path = store.write(SNAPSHOT, sales.select(*SNAPSHOT_COLUMNS), **snapshot_layout())
    return _ordered(store.spark.read.parquet(path))


def _ordered(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn("contract_year", F.col("contract_year").cast("int")).select(*SNAPSHOT_COLUMNS)


def read_snapshot(store: TableStore) -> DataFrame:
    """All published sales."""
    return _ordered(store.read_published(SNAPSHOT, SNAPSHOT_SCHEMA))


def key_join(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (roll-up keys may be NULL)."""
    keys = list(keys)
    other = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    condition = None
    for k in keys:
        term = left[k].eqNullSafe(other[f"_k_{k}"])
        condition = term if condition is None else condition & term
    return left.join(other, condition, how)


def read_sale_lines(store: TableStore) -> DataFrame:
    """All published sales with their raw lines."""
    return _due(store.read_published(LINES), store.published_as_of())


class UnreadableLinesError(ValueError):
    """Raised by a refresh with on_error='fail' when some lines cannot be read."""


def _store_version(store: TableStore, name: str, frame: DataFrame, **layout) -> str:
    return store.write(name, frame, **layout).rpartition("/v=")[2]


def distinct_by_market(raw: DataFrame) -> DataFrame:
    """The distinct lines of ``raw``, with those of a contract year and postcode together.

    One shuffle of the bare lines serves the de-duplication and the layout of
    all sales stored from them. Equal lines have the same year and postcode.
    """
    keys = [*normalize.LINE_KEY, "contract_year", "post_code"]
    placed = normalize.classify_distinct(raw, LAST_DATE).select(*keys)
    dealt = placed.repartitionByRange("contract_year", "post_code", "source_file", "row_number")
    return dealt.distinct().select(*normalize.LINE_KEY)


def _store_lines(store: TableStore, distinct_lines: DataFrame) -> str:
    classified = normalize.classify_distinct(distinct_lines, LAST_DATE)
    return _store_version(store, LINES, classified.select(*SNAPSHOT_COLUMNS, "raw_line", "status", "error"))


def _due(lines: DataFrame, as_of: dt.date, after: dt.date | None = None) -> DataFrame:
    """Sales with a contract date up to ``as_of`` (and later than ``after``)."""
    sales = lines.where((F.col("status") == F.lit(normalize.SALE)) & (F.col("contract_date") <= F.lit(as_of)))
    return sales.where(F.col("contract_date") > F.lit(after)) if after else sales


def _write_all(store: TableStore, frames: dict[str, DataFrame]) -> dict[str, list[str]]:
    """Write independent tables as concurrent Spark jobs; returns their new versions."""
    with concurrent.futures.ThreadPoolExecutor(max_workers=len(frames)) as pool:
        written = {name: pool.submit(_store_version, store, name, frame) for name, frame in frames.items()}
        return {name: [version.result()] for name, version in written.items()}


def _store_price_counts(store: TableStore, sales: DataFrame) -> str:
    """Store the price counts of ``sales``, split by contract year."""
    years = [F.col("contract_year"), F.col("post_code")]
    counts = rollups.price_counts(sales)
    return _store_version(store, PRICE_COUNTS, counts, partition_by=["contract_year"], range_by=years, sort_within=years)


def _build_from_lines(
    store: TableStore, line_versions: list[str], quarantine_versions: list[str], as_of: dt.date
) -> None:
    """Build and publish every table from the stored lines."""
    lines = store.read_versions(LINES, line_versions)
    # Stored lines lie by year and postcode already, so their sales are only sorted.
    layout = snapshot_layout() | {"range_by": []}
    snapshot = _store_version(store, SNAPSHOT, _due(lines, as_of).select(*SNAPSHOT_COLUMNS), **layout)
    sales = _ordered(store.read_versions(SNAPSHOT, [snapshot], SNAPSHOT_SCHEMA))
    counted = _store_price_counts(store, sales)
    counts = store.read_versions(PRICE_COUNTS, [counted], rollups.PRICE_COUNT_SCHEMA)
    frames = {name: rollups.measures_from_counts(counts, rollups.ROLLUPS[name][1]) for name in ROLLUP_TABLES}
    built = _write_all(store, frames | {RECENT: recent.recent_sales(sales, as_of)})
    versions = {LINES: line_versions, QUARANTINE: quarantine_versions, SNAPSHOT: [snapshot], PRICE_COUNTS: [counted]}
    store.publish(versions | built, as_of)


def refresh_marts(
    spark: SparkSession, raw: DataFrame, store: TableStore, as_of: dt.date, on_error: str = "quarantine"
) -> DataFrame:
    """Rebuild sales, the three roll-ups, recent_sales and quarantine at ``as_of``.

    ``on_error='quarantine'`` sends unreadable lines to the quarantine and
    goes on; ``'fail'`` stops before any mart is written if there are any.
    Returns (table_name, row_count) for each written table.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    lines = _store_lines(store, distinct_by_market(raw))
    bad = _store_version(store, QUARANTINE, normalize.quarantine_from_classified(store.read_versions(LINES, [lines])))
    if on_error == "fail" and not store.read_versions(QUARANTINE, [bad]).isEmpty():
        raise UnreadableLinesError(f"unreadable lines found; see {store.table_path(QUARANTINE)}/v={bad}")
    _build_from_lines(store, [lines], [bad], as_of)
    counts = [(SNAPSHOT, read_snapshot(store).count())]
    counts += [(name, store.read_published(name).count()) for name in (*ROLLUP_TABLES, RECENT, QUARANTINE)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _recent_candidates(store: TableStore, sales: DataFrame) -> DataFrame:
    """The sales that can enter the published recent-sales list, which new sales and a later date only move on."""
    listed, oldest = store.read_published(RECENT).agg(F.count(F.lit(1)), F.min("settlement_date")).first()
    return sales if listed < config.RECENT_SALES else sales.where(F.col("settlement_date") >= F.lit(oldest))


def incremental_refresh(store: TableStore, new_raw: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """Bring the published tables to ``as_of`` with newly loaded raw lines.

    Lines that are stored already change nothing; only stored lines of the
    source files in ``new_raw`` are compared. Each roll-up cell with a new
    sale is replaced by its value over all of the cell's price counts; other
    cells keep their rows. An ``as_of`` before the published one, or tables
    published without price counts, rebuild all tables from the stored lines.
    Returns the published roll-ups.
    """
    published, before = store.published_versions(), store.published_as_of()
    stored_lines = store.read_published(LINES)
    new_lines = normalize.dedupe_raw(new_raw)
    known = stored_lines.select(*normalize.LINE_KEY).join(new_lines.select("source_file").distinct(), "source_file", "left_semi")
    added_version = _store_lines(store, new_lines.join(known, list(normalize.LINE_KEY), "left_anti"))
    added = store.read_versions(LINES, [added_version])
    line_versions, quarantine_versions = published[LINES], published[QUARANTINE]
    if not added.isEmpty():
        line_versions = [*line_versions, added_version]
        bad = _store_version(store, QUARANTINE, normalize.quarantine_from_classified(added))
        quarantine_versions = [*quarantine_versions, bad]
    if as_of < before or PRICE_COUNTS not in published:
        _build_from_lines(store, line_versions, quarantine_versions, as_of)
        return {name: store.read_published(name) for name in ROLLUP_TABLES}

    fresh = _due(added, as_of).unionByName(_due(stored_lines, as_of, after=before)).select(*SNAPSHOT_COLUMNS)
    fresh_version = _store_version(store, SNAPSHOT, fresh, **snapshot_layout())
    fresh = _ordered(store.read_versions(SNAPSHOT, [fresh_version], SNAPSHOT_SCHEMA))
    years = [row[0] for row in fresh.select("contract_year").distinct().collect()]
    versions = published | {LINES: line_versions, QUARANTINE: quarantine_versions}
    frames = {}
    if years:
        versions[SNAPSHOT] = [*published[SNAPSHOT], fresh_version]
        counted = _store_price_counts(store, fresh)
        versions[PRICE_COUNTS] = [*published[PRICE_COUNTS], counted]
        added_counts = store.read_versions(PRICE_COUNTS, [counted], rollups.PRICE_COUNT_SCHEMA)
        counts = store.read_versions(PRICE_COUNTS, versions[PRICE_COUNTS], rollups.PRICE_COUNT_SCHEMA)
        counts = counts.where(F.col("contract_year").isin(years))
        for name in ROLLUP_TABLES:
            keys = rollups.ROLLUPS[name][1]
            touched = added_counts.select(*keys).distinct()
            recomputed = rollups.measures_from_counts(key_join(counts, touched, keys, "left_semi"), keys)
            frames[name] = key_join(store.read_published(name), touched, keys, "left_anti").unionByName(recomputed)
    if years or as_of > before:
        sales = _ordered(store.read_versions(SNAPSHOT, versions[SNAPSHOT], SNAPSHOT_SCHEMA))
        versions |= _write_all(store, frames | {RECENT: recent.recent_sales(_recent_candidates(store, sales), as_of)})
    store.publish(versions, as_of)
    return {name: store.read_published(name) for name in ROLLUP_TABLES}
