"""Ready-to-run jobs over a folder of input tables.

Every job takes a session and the folder holding the input tables
(``raw_lines.parquet``, ``archive_files.parquet`` and so on) and returns a
DataFrame. Parameters default as follows:

* ``as_of`` defaults to the date of the latest load in the raw table, so a
  job reproduces the figures as they stood after that load and does not
  depend on the clock.
* Dashboard filters default to the unfiltered view.

Jobs that write tables write them under a fresh folder below the session's
checkpoint root (``spark.checkpoint.dir``) unless a folder is given.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow import config
from deedflow.operators import analysis, audit, coverage, dashboard, history, monitoring, normalize, price_index, recent, requests, rollups
from deedflow.operators.dashboard import FilterSet
from deedflow.plans import ingest, refresh, repair, reports
from deedflow.plans.marts import latest_load_date, published_marts
from deedflow.session import new_work_dir, tune_session
from deedflow.sources import archives, manifest, tables
from deedflow.sources.store import RawTable, TableStore
from deedflow.streaming import sales as stream_sales
from deedflow.streaming import stages as stream_stages


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a job: applies the session tuning every job relies on, then runs it."""

    @functools.wraps(function)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs) -> DataFrame:
        tune_session(spark)
        return function(spark, tables_dir, *args, **kwargs)

    return run


def _as_date(value: dt.date | str | None) -> dt.date | None:
    return value if value is None or isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def resolve_as_of(raw: DataFrame, as_of: dt.date | str | None) -> dt.date:
    return _as_date(as_of) or latest_load_date(raw)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_raw_lines(spark, tables_dir)


def _sales(spark: SparkSession, tables_dir: str, as_of, with_source_text: bool = False) -> DataFrame:
    """The published sales snapshot."""
    sales = refresh.read_snapshot(published_marts(spark, tables_dir, _as_date(as_of)))
    return sales if with_source_text else sales.select(*normalize.SALES_COLUMNS)


def _published(spark: SparkSession, tables_dir: str, as_of, name: str) -> tuple[DataFrame, dt.date]:
    """A published table and the date it stands for."""
    store = published_marts(spark, tables_dir, _as_date(as_of))
    return store.read_published(name), store.published_as_of()


# --- normalisation steps -------------------------------------------------


@job
def dedupe_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.dedupe_raw(_raw(spark, tables_dir))


@job
def detect_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.detect_layout(normalize.dedupe_raw(_raw(spark, tables_dir)))


@job
def map_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.map_fields(normalize.dedupe_raw(_raw(spark, tables_dir)))


@job
def cast_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mapped = normalize.map_fields(normalize.dedupe_raw(_raw(spark, tables_dir)))
    return normalize.cast_measures(mapped).select(
        *normalize.LINE_KEY, "purchase_price", "area", "percent_interest_of_sale", "cast_error"
    )


@job
def parse_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mapped = normalize.map_fields(normalize.dedupe_raw(_raw(spark, tables_dir)))
    return normalize.parse_dates(mapped).select(
        *normalize.LINE_KEY,
        "contract_date", "settlement_date", "contract_year", "settlement_year", "contract_quarter", "date_error",
    )


@job
def full_address_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mapped = normalize.map_fields(normalize.dedupe_raw(_raw(spark, tables_dir)))
    return normalize.with_full_address(mapped).select(*normalize.LINE_KEY, "full_address")


@job
def property_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mapped = normalize.map_fields(normalize.dedupe_raw(_raw(spark, tables_dir)))
    return normalize.with_property_type(mapped).select(*normalize.LINE_KEY, "property_type")


@job
def drop_future_contracts_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    raw = _raw(spark, tables_dir)
    day = resolve_as_of(raw, as_of)
    parsed = normalize.parse_dates(normalize.map_fields(normalize.dedupe_raw(raw)))
    return normalize.drop_future_contracts(parsed, day).select(*normalize.LINE_KEY, "contract_date")


@job
def normalize_sales_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return normalize.normalize_sales(raw, resolve_as_of(raw, as_of))


@job
def quarantine_bad_lines_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The written quarantine table."""
    return _published(spark, tables_dir, as_of, refresh.QUARANTINE)[0]


@job
def display_fields_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return normalize.display_fields(_sales(spark, tables_dir, as_of, with_source_text=True))


# --- roll-ups --------------------------------------------------------------


@job
def stats_agg_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _published(spark, tables_dir, as_of, "stats_agg")[0]


@job
def quarterly_agg_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _published(spark, tables_dir, as_of, "quarterly_agg")[0]


@job
def suburb_agg_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _published(spark, tables_dir, as_of, "suburb_agg")[0]


@job
def approx_stats_agg_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rollups.approx_stats_agg(_sales(spark, tables_dir, as_of))


@job
def approx_quarterly_agg_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rollups.approx_quarterly_agg(_sales(spark, tables_dir, as_of))


@job
def approx_suburb_agg_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return rollups.approx_suburb_agg(_sales(spark, tables_dir, as_of))


@job
def recent_sales_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The written recent_sales table."""
    return _published(spark, tables_dir, as_of, refresh.RECENT)[0].select(*recent.RECENT_COLUMNS)


# --- dashboard ------------------------------------------------------------


@job
def sales_stats_job(spark: SparkSession, tables_dir: str, as_of=None, filters: FilterSet = FilterSet()) -> DataFrame:
    cells, day = _published(spark, tables_dir, as_of, "stats_agg")
    return dashboard.sales_stats(cells, filters, day)


@job
def format_headline_job(
    spark: SparkSession, tables_dir: str, as_of=None, filters: FilterSet = FilterSet()
) -> DataFrame:
    cells, day = _published(spark, tables_dir, as_of, "stats_agg")
    return dashboard.format_headline(cells, filters, day)


@job
def price_trends_job(spark: SparkSession, tables_dir: str, as_of=None, filters: FilterSet = FilterSet()) -> DataFrame:
    cells, day = _published(spark, tables_dir, as_of, "quarterly_agg")
    return dashboard.price_trends(cells, filters, day)


@job
def top_suburbs_job(spark: SparkSession, tables_dir: str, as_of=None, filters: FilterSet = FilterSet()) -> DataFrame:
    cells, day = _published(spark, tables_dir, as_of, "suburb_agg")
    return dashboard.top_suburbs(cells, filters, day)


@job
def approx_top_suburbs_job(
    spark: SparkSession, tables_dir: str, as_of=None, filters: FilterSet = FilterSet()
) -> DataFrame:
    cells, day = _published(spark, tables_dir, as_of, "suburb_agg")
    return dashboard.approx_top_suburbs(cells, filters, day)


@job
def suburb_stats_job(spark: SparkSession, tables_dir: str, as_of=None, filters: FilterSet = FilterSet()) -> DataFrame:
    cells, day = _published(spark, tables_dir, as_of, "suburb_agg")
    return dashboard.suburb_stats(cells, filters, day)


@job
def suburb_series_job(spark: SparkSession, tables_dir: str, as_of=None, filters: FilterSet = FilterSet()) -> DataFrame:
    cells, day = _published(spark, tables_dir, as_of, "suburb_agg")
    return dashboard.suburb_series(cells, filters, day)


# --- archives and loading -------------------------------------------------


@job
def list_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.list_members(tables.read_archive_files(spark, tables_dir))


@job
def extract_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.extract_members(tables.read_archive_files(spark, tables_dir))


@job
def number_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.number_lines(tables.read_archive_files(spark, tables_dir))


@job
def archive_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_summary(tables.read_archive_files(spark, tables_dir))


@job
def ingest_archives_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load every archive into a fresh raw table; returns the appended lines."""
    root = work_dir or new_work_dir(spark, "ingest")
    raw, quarantine, summary = ingest.load_tables(spark, root)
    result = ingest.ingest_archives(tables.read_archive_files(spark, tables_dir), raw, quarantine, summary)
    return result.lines


@job
def append_raw_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Attach the given raw table as the table before, append the archives' lines as one load."""
    root = work_dir or new_work_dir(spark, "append")
    raw = RawTable(spark, f"{root}/raw")
    raw.attach(tables.table_path(tables_dir, "raw_lines"), load_id="initial")
    batch = archives.number_lines(tables.read_archive_files(spark, tables_dir))
    ingest.append_raw(raw, batch)
    return raw.read()


# --- stored tables --------------------------------------------------------


@job
def write_snapshot_job(spark: SparkSession, tables_dir: str, as_of=None, work_dir: str | None = None) -> DataFrame:
    """Store the sales snapshot and return it read back (with area_text, price_text)."""
    raw = _raw(spark, tables_dir)
    sales = normalize.normalize_sales(raw, resolve_as_of(raw, as_of), with_source_text=True)
    store = TableStore(spark, work_dir or new_work_dir(spark, "snapshot"))
    return refresh.write_snapshot(store, sales)


@job
def refresh_marts_job(spark: SparkSession, tables_dir: str, as_of=None, work_dir: str | None = None) -> DataFrame:
    """Rebuild every stored table from the raw table; returns the written row counts."""
    raw = _raw(spark, tables_dir)
    store = TableStore(spark, work_dir or new_work_dir(spark, "marts"))
    return refresh.refresh_marts(spark, raw, store, resolve_as_of(raw, as_of))


@job
def incremental_refresh_job(
    spark: SparkSession, tables_dir: str, as_of=None, work_dir: str | None = None
) -> DataFrame:
    """Build the marts from the raw table, load the archives, then upsert the touched cells."""
    root = work_dir or new_work_dir(spark, "incremental")
    day = resolve_as_of(_raw(spark, tables_dir), as_of)
    store = TableStore(spark, f"{root}/marts")
    raw, quarantine, summary = ingest.load_tables(spark, root)
    raw.attach(tables.table_path(tables_dir, "raw_lines"), load_id="initial")
    if not store.published_versions():
        refresh.refresh_marts(spark, raw.read(), store, day)
    loaded = ingest.ingest_archives(tables.read_archive_files(spark, tables_dir), raw, quarantine, summary)
    return refresh.incremental_refresh(store, loaded.lines, day)["stats_agg"]


# --- every recorded request -----------------------------------------------


def _requests_over(spark: SparkSession, tables_dir: str, as_of, *names: str):
    store = published_marts(spark, tables_dir, _as_date(as_of))
    return [store.read_published(n) for n in names], tables.read_filter_sets(spark, tables_dir), store.published_as_of()


@job
def apply_filters_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    day = _as_date(as_of) or published_marts(spark, tables_dir).published_as_of()
    return requests.apply_filters(tables.read_filter_sets(spark, tables_dir), day)


@job
def filter_set_cell_counts_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    (stats, quarterly, suburbs), filter_sets, day = _requests_over(
        spark, tables_dir, as_of, "stats_agg", "quarterly_agg", "suburb_agg"
    )
    return requests.filter_set_cell_counts(filter_sets, stats, quarterly, suburbs, day)


@job
def filter_set_headlines_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    (cells,), filter_sets, day = _requests_over(spark, tables_dir, as_of, "stats_agg")
    return requests.filter_set_headlines(filter_sets, cells, day)


@job
def filter_set_trends_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    (cells,), filter_sets, day = _requests_over(spark, tables_dir, as_of, "quarterly_agg")
    return requests.filter_set_trends(filter_sets, cells, day)


@job
def filter_set_top_suburbs_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    (cells,), filter_sets, day = _requests_over(spark, tables_dir, as_of, "suburb_agg")
    return requests.filter_set_top_suburbs(filter_sets, cells, day)


@job
def filter_set_suburb_series_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    (cells,), filter_sets, day = _requests_over(spark, tables_dir, as_of, "suburb_agg")
    return requests.filter_set_suburb_series(filter_sets, cells, day)


# --- load audits and monitoring --------------------------------------------


@job
def raw_load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.raw_load_audit(_raw(spark, tables_dir))


@job
def cross_file_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.cross_file_duplicates(_raw(spark, tables_dir))


@job
def file_quality_report_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return audit.file_quality_report(raw, resolve_as_of(raw, as_of))


@job
def stage_metrics_job(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Stage metrics over [start, end); the whole log when no bounds are given."""
    return monitoring.stage_metrics(tables.read_stage_events(spark, tables_dir), start, end)


@job
def dead_letter_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.dead_letter_items(tables.read_stage_events(spark, tables_dir))


@job
def archive_manifest_job(
    spark: SparkSession, tables_dir: str, base_url: str = config.DEFAULT_FEED_URL, work_dir: str | None = None
) -> DataFrame:
    """Plan the downloads of every run; runs with an unknown mode go to the rejected_runs table."""
    runs = tables.read_selector_runs(spark, tables_dir)
    store = TableStore(spark, work_dir or new_work_dir(spark, "manifest"))
    store.write("rejected_runs", manifest.rejected_runs(runs))
    return manifest.archive_manifest(runs, base_url)


@job
def weekly_headline_history_job(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Headline figures per Monday; the range defaults to the raw table's load period."""
    raw = _raw(spark, tables_dir)
    if from_date is None or to_date is None:
        first, last = raw.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        today = dt.date.today()
        from_date = from_date or (first.date() if first else today)
        to_date = to_date or (last.date() if last else today)
    # The latest published sales also answer for earlier dates.
    latest = published_marts(spark, tables_dir).published_as_of()
    sales = _sales(spark, tables_dir, None if _as_date(to_date) <= latest else to_date)
    return history.weekly_headline_history(sales, _as_date(from_date), _as_date(to_date))


# --- streams ----------------------------------------------------------------


@job
def stream_normalize_sales_job(
    spark: SparkSession, tables_dir: str, as_of=None, work_dir: str | None = None
) -> DataFrame:
    """Normalise the raw table read as a stream; returns the sales sink once all input is consumed."""
    day = resolve_as_of(_raw(spark, tables_dir), as_of)
    root = work_dir or new_work_dir(spark, "stream-sales")
    dated, quarantine = stream_sales.sales_sinks(spark, root)
    source = stream_sales.read_raw_stream(spark, tables.table_path(tables_dir, "raw_lines"))
    stream_sales.stream_normalize_sales(source, dated, quarantine, f"{root}/checkpoint").awaitTermination()
    return stream_sales.due_sales(dated, day)


@job
def stream_stats_agg_job(spark: SparkSession, tables_dir: str, as_of=None, work_dir: str | None = None) -> DataFrame:
    """Maintain the stats roll-up over the raw table read as a stream; returns the stored roll-up."""
    day = resolve_as_of(_raw(spark, tables_dir), as_of)
    root = work_dir or new_work_dir(spark, "stream-stats")
    store = TableStore(spark, f"{root}/marts")
    dated, quarantine = stream_sales.sales_sinks(spark, root)
    source = stream_sales.read_raw_stream(spark, tables.table_path(tables_dir, "raw_lines"))
    stream_sales.stream_stats_agg(source, dated, quarantine, store, f"{root}/checkpoint", day).awaitTermination()
    return store.read("stats_agg")


@job
def stream_stage_metrics_job(
    spark: SparkSession, tables_dir: str, start=None, end=None, work_dir: str | None = None
) -> DataFrame:
    """Stage metrics over the run log read as a stream; returns the stored per-stage counts."""
    store = TableStore(spark, work_dir or new_work_dir(spark, "stream-stages"))
    source = stream_stages.read_event_stream(spark, tables.table_path(tables_dir, "stage_events"))
    stream_stages.stream_stage_metrics(source, store, f"{store.root}/checkpoint", start, end).awaitTermination()
    if not store.exists("stage_metrics"):
        return monitoring.stage_metrics(spark.createDataFrame([], tables.STAGE_EVENT_SCHEMA))
    return store.read("stage_metrics")


# --- individual steps of the pipeline ---------------------------------------


@job
def scan_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archives as whole binary rows."""
    return tables.read_archive_files(spark, tables_dir)


@job
def select_data_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.select_data_members(archives.list_members(tables.read_archive_files(spark, tables_dir)))


@job
def select_sale_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.select_sale_lines(archives.member_lines(tables.read_archive_files(spark, tables_dir)))


@job
def calendar_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mapped = normalize.map_fields(normalize.dedupe_raw(_raw(spark, tables_dir)))
    return normalize.parse_dates(mapped).select(
        *normalize.LINE_KEY, "contract_year", "settlement_year", "contract_quarter"
    )


@job
def recent_sales_listing_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return recent.recent_sales_listing(_published(spark, tables_dir, as_of, refresh.RECENT)[0])


@job
def quarter_labels_job(spark: SparkSession, tables_dir: str, as_of=None, filters: FilterSet = FilterSet()) -> DataFrame:
    cells, day = _published(spark, tables_dir, as_of, "quarterly_agg")
    return dashboard.quarter_labels(dashboard.price_trends(cells, filters, day))


@job
def cap_prices_job(spark: SparkSession, tables_dir: str, as_of=None, filters: FilterSet = FilterSet()) -> DataFrame:
    cells, day = _published(spark, tables_dir, as_of, "suburb_agg")
    return dashboard.cap_prices(dashboard.suburb_series(cells, filters, day))


@job
def rank_suburbs_job(spark: SparkSession, tables_dir: str, as_of=None, filters: FilterSet = FilterSet()) -> DataFrame:
    cells, day = _published(spark, tables_dir, as_of, "suburb_agg")
    return dashboard.rank_suburbs(dashboard.suburb_stats(cells, filters, day))


@job
def load_lag_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: first load time against its newest readable contract date."""
    return audit.load_lag_report(_raw(spark, tables_dir))


# --- analyses over all sales ------------------------------------------------


@job
def suburb_year_growth_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return analysis.suburb_year_growth(_sales(spark, tables_dir, as_of))


@job
def postcode_price_bands_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return analysis.postcode_price_bands(_sales(spark, tables_dir, as_of))


@job
def property_resales_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return analysis.property_resales(_sales(spark, tables_dir, as_of))


@job
def unique_sales_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Store each sale once, as a new version of the unique_sales table beside the published ones."""
    store = published_marts(spark, tables_dir, _as_date(as_of))
    store.write("unique_sales", analysis.unique_sales(refresh.read_snapshot(store)))
    return store.read("unique_sales")


@job
def comparable_prices_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each sale beside the prices of its suburb in the year before."""
    return analysis.comparable_prices(analysis.unique_sales(_sales(spark, tables_dir, as_of)))


@job
def figure_revisions_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """How each quarter's figures moved as later loads brought more of its sales."""
    store = published_marts(spark, tables_dir, _as_date(as_of))
    return analysis.figure_revisions(refresh.read_sale_lines(store), _raw(spark, tables_dir))


@job
def suburb_comparison_job(spark: SparkSession, tables_dir: str, as_of=None, filters: FilterSet = FilterSet()) -> DataFrame:
    """Each suburb's quarters beside those of all suburbs under a filter."""
    counts, day = _published(spark, tables_dir, as_of, refresh.PRICE_COUNTS)
    return analysis.suburb_comparison(dashboard.apply_filter(counts, filters, day))


@job
def property_register_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Store one record per property, as a new version of the property_register table."""
    store = published_marts(spark, tables_dir, _as_date(as_of))
    store.write("property_register", analysis.property_register(refresh.read_snapshot(store)))
    return store.read("property_register")


@job
def archive_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every known archive: planned, downloaded, stored and loaded."""
    return coverage.archive_coverage(
        manifest.archive_manifest(tables.read_selector_runs(spark, tables_dir)),
        tables.read_stage_events(spark, tables_dir),
        tables.read_archive_files(spark, tables_dir),
        _raw(spark, tables_dir),
    )


@job
def mix_adjusted_price_index_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return price_index.mix_adjusted_price_index(_sales(spark, tables_dir, as_of))


# --- repairs and reports ------------------------------------------------------


@job
def redrive_failed_loads_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the members whose latest load failed again, into the raw table under ``work_dir``; returns the report."""
    raw = ingest.load_tables(spark, work_dir or new_work_dir(spark, "repair"))[0]
    events, stored_archives = tables.read_stage_events(spark, tables_dir), tables.read_archive_files(spark, tables_dir)
    return repair.redrive_failed_loads(events, stored_archives, raw)


@job
def sales_reports_job(spark: SparkSession, tables_dir: str, as_of=None, work_dir: str | None = None) -> DataFrame:
    """Write all sales as CSV reports and return their index."""
    return reports.write_sales_reports(_sales(spark, tables_dir, as_of), work_dir or new_work_dir(spark, "reports"))
