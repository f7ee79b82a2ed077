"""Stored tables: idempotent refresh, snapshot layout, incremental upserts."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from deedflow.operators import normalize, rollups
from deedflow.plans import refresh
from deedflow.sources import tables
from deedflow.sources.store import TableStore
from support import tables_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_refresh_twice_gives_identical_tables(spark, scratch):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    as_of = dt.date(2026, 6, 1)
    store = TableStore(spark, f"file:{scratch}/marts")
    first = {r.table_name: r.row_count for r in refresh.refresh_marts(spark, raw, store, as_of).collect()}
    snapshot = _rows(store.read("stats_agg"))
    second = {r.table_name: r.row_count for r in refresh.refresh_marts(spark, raw, store, as_of).collect()}
    assert first == second
    assert _rows(store.read("stats_agg")) == snapshot
    assert set(first) == {"sales", "stats_agg", "quarterly_agg", "suburb_agg", "recent_sales", "quarantine"}
    sales = refresh.read_snapshot(store)
    assert first["sales"] == normalize.normalize_sales(raw, as_of).count() == sales.count()
    for name in ("stats_agg", "quarterly_agg", "suburb_agg"):
        assert store.read(name).agg(F.sum("sales_count")).first()[0] == first["sales"]


def test_snapshot_is_partitioned_by_year_and_pruned(spark, scratch):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    store = TableStore(spark, f"file:{scratch}/marts")
    written = refresh.write_snapshot(store, normalize.normalize_sales(raw, dt.date(2026, 6, 1), with_source_text=True))
    plan = store.read("sales").where(F.col("contract_year") == 2020)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "contract_year" in plan
    assert written.columns == list(refresh.SNAPSHOT_COLUMNS)


TABLES = ("sales", "stats_agg", "quarterly_agg", "suburb_agg", "recent_sales", "quarantine")


def _published(store):
    return {name: _rows(store.read_published(name)) for name in TABLES}


def test_incremental_refresh_equals_full_rebuild(spark, scratch):
    """New lines, a repeat, a later date and an earlier date each give the tables of a full rebuild."""
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    old = raw.where(F.col("ingested_at") < F.lit(dt.datetime(2025, 9, 1)))
    new = raw.where(F.col("ingested_at") >= F.lit(dt.datetime(2025, 9, 1)))
    store = TableStore(spark, f"file:{scratch}/marts")
    early, late = dt.date(2020, 3, 1), dt.date(2026, 6, 1)

    def rebuilt(as_of):
        full = TableStore(spark, f"file:{scratch}/full-{as_of}")
        refresh.refresh_marts(spark, raw, full, as_of)
        return _published(full)

    refresh.refresh_marts(spark, old, store, early)
    refresh.incremental_refresh(store, new, early)
    want = rebuilt(early)
    assert _published(store) == want
    refresh.incremental_refresh(store, new, early)
    assert _published(store) == want
    refresh.incremental_refresh(store, new, late)
    assert _published(store) == rebuilt(late)
    refresh.incremental_refresh(store, new, early)
    assert _published(store) == want


def test_incremental_refresh_takes_medians_from_price_counts(spark, scratch):
    """Old sales that are gone from the snapshot still count, because only their price counts are read."""
    raw, day = tables.read_raw_lines(spark, tables_dir("sf0.001")), dt.date(2026, 6, 1)
    store = TableStore(spark, f"{scratch}/marts")
    refresh.refresh_marts(spark, raw.where(F.col("ingested_at") < F.lit(dt.datetime(2025, 9, 1))), store, day)
    published = store.published_versions()
    hidden = store.write("sales", refresh.read_snapshot(store).where("settlement_date > '2026-01-01'"), partition_by=["contract_year"])
    store.publish(published | {"sales": [hidden.rpartition("/v=")[2]]}, day)
    refresh.incremental_refresh(store, raw, day)
    assert len(store.published_versions()["price_counts"]) == 2
    for name in refresh.ROLLUP_TABLES:
        assert _rows(store.read_published(name)) == _rows(rollups.ROLLUPS[name][0](normalize.normalize_sales(raw, day)))


def test_a_stopped_incremental_refresh_can_be_repeated(spark, scratch, monkeypatch):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    old, day = raw.where(F.col("ingested_at") < F.lit(dt.datetime(2025, 9, 1))), dt.date(2026, 6, 1)
    store = TableStore(spark, f"file:{scratch}/marts")
    refresh.refresh_marts(spark, old, store, day)
    before = store.published_versions()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh.recent, "recent_sales", lambda *args: (_ for _ in ()).throw(OSError("stopped")))
        refresh.incremental_refresh(store, raw, day)
    assert store.published_versions() == before
    refresh.incremental_refresh(store, raw, day)
    assert _rows(store.read_published("stats_agg")) == _rows(rollups.stats_agg(normalize.normalize_sales(raw, day)))


def test_refresh_can_stop_on_unreadable_lines(spark, scratch):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    store = TableStore(spark, f"file:{scratch}/marts")
    with pytest.raises(refresh.UnreadableLinesError):
        refresh.refresh_marts(spark, raw, store, dt.date(2026, 6, 1), on_error="fail")
    assert not store.exists("sales")


def test_readers_of_published_tables_see_one_refresh(spark, scratch):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    store = TableStore(spark, f"file:{scratch}/marts")
    refresh.refresh_marts(spark, raw, store, dt.date(2026, 6, 1))
    published = store.published_versions()
    assert set(published) == {*TABLES, "lines", "price_counts"}
    later = raw.where(F.col("ingested_at") < F.lit(dt.datetime(2025, 9, 1)))
    store.write("stats_agg", rollups.stats_agg(normalize.normalize_sales(later, dt.date(2026, 6, 1))))
    assert store.published_versions() == published
    assert _rows(store.read_published("stats_agg")) != _rows(store.read("stats_agg"))


def test_a_refresh_shuffles_lines_and_price_counts_once(spark):
    """One shuffle both removes repeated lines and lays the sales out; one more makes a roll-up of the price counts."""
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    lines = refresh.distinct_by_market(raw.union(raw))
    counts = spark.createDataFrame([(2020, 1, "A", "2000", "House", decimal.Decimal(1), 2)], rollups.PRICE_COUNT_SCHEMA)
    for frame in (lines, rollups.measures_from_counts(counts, rollups.STATS_KEYS)):
        assert frame._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    once = normalize.dedupe_raw(raw)
    assert lines.count() == once.count() and lines.exceptAll(once).isEmpty()


def test_each_line_is_split_once(spark):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    classified = normalize.classify_distinct(raw, dt.date(2026, 6, 1))
    assert classified._jdf.queryExecution().executedPlan().toString().count("split(") == 1


def test_price_counts_are_measured_without_adding_them_up_first(spark):
    """A price counted in several rows, as several loads leave it, still gives the right median and sum."""
    price = decimal.Decimal
    prices = [("A", price(10), 2), ("A", price(30), 1), ("A", price(10), 1), ("A", price(20), 2), ("A", None, 4), ("B", None, 1), ("B", None, 2)]
    rows = [(2020, 1, suburb, "2000", "House", value, n) for suburb, value, n in prices]
    measured = rollups.measures_from_counts(spark.createDataFrame(rows, rollups.PRICE_COUNT_SCHEMA), rollups.SUBURB_KEYS)
    assert measured._jdf.queryExecution().executedPlan().toString().count("HashAggregate(") == 2
    assert {r.suburb: (r.sales_count, r.price_sum, r.median_price) for r in measured.collect()} == {
        "A": (10, price(100), 15.0), "B": (3, None, None)
    }
