"""Each job against an independent DuckDB statement of the same result."""

import pytest

from deedflow.operators import (
    audit_sql, history_sql, monitoring_sql, requests_sql, rollups_sql,
)
from deedflow.plans import jobs
from deedflow.sources import manifest_sql
from support import assert_same_rows, duck, tables_dir, to_pandas

PAIRS = {
    "dedupe_raw": (jobs.dedupe_raw_job, audit_sql.DISTINCT_LINES_SQL),
    "stats_agg": (jobs.stats_agg_job, rollups_sql.STATS_AGG_SQL),
    "quarterly_agg": (jobs.quarterly_agg_job, rollups_sql.QUARTERLY_AGG_SQL),
    "suburb_agg": (jobs.suburb_agg_job, rollups_sql.SUBURB_AGG_SQL),
    "recent_sales": (jobs.recent_sales_job, rollups_sql.RECENT_SALES_SQL),
    "sales_stats": (jobs.sales_stats_job, rollups_sql.SALES_STATS_SQL),
    "format_headline": (jobs.format_headline_job, rollups_sql.FORMAT_HEADLINE_SQL),
    "price_trends": (jobs.price_trends_job, rollups_sql.PRICE_TRENDS_SQL),
    "top_suburbs": (jobs.top_suburbs_job, rollups_sql.TOP_SUBURBS_SQL),
    "suburb_stats": (jobs.suburb_stats_job, rollups_sql.SUBURB_STATS_SQL),
    "suburb_series": (jobs.suburb_series_job, rollups_sql.SUBURB_SERIES_SQL),
    "apply_filters": (jobs.apply_filters_job, requests_sql.APPLY_FILTERS_SQL),
    "filter_set_cell_counts": (jobs.filter_set_cell_counts_job, requests_sql.FILTER_SET_CELL_COUNTS_SQL),
    "filter_set_headlines": (jobs.filter_set_headlines_job, requests_sql.FILTER_SET_HEADLINES_SQL),
    "filter_set_trends": (jobs.filter_set_trends_job, requests_sql.FILTER_SET_TRENDS_SQL),
    "filter_set_top_suburbs": (jobs.filter_set_top_suburbs_job, requests_sql.FILTER_SET_TOP_SUBURBS_SQL),
    "filter_set_suburb_series": (jobs.filter_set_suburb_series_job, requests_sql.FILTER_SET_SUBURB_SERIES_SQL),
    "raw_load_audit": (jobs.raw_load_audit_job, audit_sql.RAW_LOAD_AUDIT_SQL),
    "cross_file_duplicates": (jobs.cross_file_duplicates_job, audit_sql.CROSS_FILE_DUPLICATES_SQL),
    "file_quality_report": (jobs.file_quality_report_job, audit_sql.FILE_QUALITY_REPORT_SQL),
    "load_lag_report": (jobs.load_lag_report_job, audit_sql.LOAD_LAG_REPORT_SQL),
    "stage_metrics": (jobs.stage_metrics_job, monitoring_sql.STAGE_METRICS_SQL),
    "dead_letter_items": (jobs.dead_letter_items_job, monitoring_sql.DEAD_LETTER_ITEMS_SQL),
    "archive_manifest": (jobs.archive_manifest_job, manifest_sql.ARCHIVE_MANIFEST_SQL),
    "weekly_headline_history": (jobs.weekly_headline_history_job, history_sql.WEEKLY_HEADLINE_HISTORY_SQL),
    "stream_stats_agg": (jobs.stream_stats_agg_job, rollups_sql.STATS_AGG_SQL),
    "stream_stage_metrics": (jobs.stream_stage_metrics_job, monitoring_sql.STAGE_METRICS_SQL),
}

# The odd tables carry nulls, repeated rows and repeated keys.
ODD_CHECKED = [
    "stats_agg", "suburb_agg", "sales_stats", "top_suburbs",
    "suburb_series", "recent_sales", "apply_filters", "filter_set_headlines", "filter_set_top_suburbs",
    "raw_load_audit", "cross_file_duplicates", "file_quality_report", "load_lag_report", "stage_metrics", "dead_letter_items",
    "archive_manifest", "stream_stats_agg", "stream_stage_metrics",
]


def _check(spark, name, folder):
    job, sql = PAIRS[name]
    want = duck(sql, folder, spark)
    got = to_pandas(job(spark, folder))
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want, list(want.columns))


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_small(spark, name):
    _check(spark, name, tables_dir("sf0.001"))


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_matches_sql_odd_rows(spark, name):
    folder = tables_dir("odd")
    import os

    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables next to the scale folders")
    _check(spark, name, folder)


def test_streams_read_tables_of_part_files_like_the_batch_jobs(spark, scratch):
    for name in ("raw_lines", "stage_events"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for stream, batch in (
        (jobs.stream_normalize_sales_job, jobs.normalize_sales_job),
        (jobs.stream_stats_agg_job, jobs.stats_agg_job),
        (jobs.stream_stage_metrics_job, jobs.stage_metrics_job),
    ):
        got, want = to_pandas(stream(spark, scratch)), to_pandas(batch(spark, scratch))
        assert len(want) and list(got.columns) == list(want.columns)
        assert_same_rows(got, want, list(want.columns))
