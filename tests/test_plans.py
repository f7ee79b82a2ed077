"""Plan shape: no Python on the normalisation path, bounded top-k, pushdown."""

import datetime as dt
from pathlib import Path

from deedflow.operators import dashboard, normalize, rollups
from deedflow.operators.dashboard import FilterSet
from deedflow.plans import jobs, marts
from deedflow.sources import tables
from support import tables_dir

AS_OF = dt.date(2026, 6, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalisation_runs_no_python(spark):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    plan = _plan(rollups.stats_agg(normalize.normalize_sales(raw, AS_OF)))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_top_suburbs_use_a_bounded_top_k_and_no_self_join(spark):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    suburbs = rollups.suburb_agg(normalize.normalize_sales(raw, AS_OF))
    plan = _plan(dashboard.suburb_stats(suburbs, FilterSet(), AS_OF))
    assert "TakeOrderedAndProject" in plan and "Join" not in plan
    assert "Join" not in _plan(dashboard.suburb_series(suburbs, FilterSet(), AS_OF))


def test_filters_reach_the_parquet_scan(spark, scratch):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    path = f"file:{scratch}/stats"
    rollups.stats_agg(normalize.normalize_sales(raw, AS_OF)).write.parquet(path)
    stored = spark.read.parquet(path)
    plan = _plan(dashboard.apply_filter(stored, FilterSet.of(years=[2020], property_types=["Unit"]), AS_OF))
    assert "PushedFilters" in plan and "contract_year" in plan


def test_published_figures_are_read_without_raw_lines(spark):
    folder = tables_dir("sf0.001")
    jobs.price_trends_job(spark, folder)
    releases = marts.published_marts(spark, folder).published_versions()
    trends = jobs.price_trends_job(spark, folder)
    assert not any("raw_lines" in path for path in trends.inputFiles())
    assert marts.published_marts(spark, folder).published_versions() == releases
    assert spark.sparkContext.applicationId not in "".join(trends.inputFiles())


def test_dashboard_reads_no_raw_file_once_tables_are_published(spark, scratch):
    tables.read_raw_lines(spark, tables_dir("sf0.001")).write.parquet(f"{scratch}/raw_lines.parquet")
    first = jobs.sales_stats_job(spark, scratch).collect()
    for part in Path(f"{scratch}/raw_lines.parquet").glob("part-*"):
        part.unlink()
    assert jobs.sales_stats_job(spark, scratch).collect() == first
    tables.read_raw_lines(spark, tables_dir("sf0.001")).limit(50).write.mode("overwrite").parquet(f"{scratch}/raw_lines.parquet")
    assert jobs.sales_stats_job(spark, scratch).collect() != first
