"""Worked results of the analyses and the chart helpers, on small made-up sales."""

import datetime as dt
import random
import statistics

from deedflow.operators import coverage, dashboard, normalize


def _sales(spark, *rows):
    """Sales with the given columns; all others are NULL."""
    fields = [f.split(" ")[0] for f in normalize.SALES_SCHEMA.replace("decimal(18,2)", "decimal").replace("decimal(18,4)", "decimal").split(", ")]
    typed = spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows],
                                  normalize.SALES_SCHEMA.replace("decimal(18,2)", "double").replace("decimal(18,4)", "double"))
    return typed.withColumn("purchase_price", typed.purchase_price.cast("decimal(18,2)"))


def _set(frame):
    return {tuple(r) for r in frame.collect()}


def test_coverage_names_every_archive_once(spark):
    # Made-up archive names.
    plan = spark.createDataFrame([(1, "weekly", "a.zip"), (2, "weekly", "a.zip")], "run_id int, kind string, file_name string")
    late, early = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1)
    events = spark.createDataFrame(
        [(2, "download", "s3://b/weekly/a.zip", "ok", late), (3, "download", "s3://b/weekly/a.zip", "error", early),
         (4, "load", "s3://b/weekly/z.zip", "ok", late)], "event_id int, stage string, item string, status string, ts timestamp_ntz")
    stored = spark.createDataFrame([("s3://b/yearly/b.zip",), ("s3://b/other/c.zip",)], "path string")
    raw = spark.createDataFrame([(1, "s3://b/weekly/a.ZIP/in.zip/x.dat", "B"), (1, "s3://b/yearly/b.zip/x.dat", "B"),
                                 (1, "s3://b/yearly/b.zip/x.dat", "B")], "row_number int, source_file string, raw_line string")
    assert _set(coverage.archive_coverage(plan, events, stored, raw)) == {
        ("weekly", "a.zip", 2, "ok", 0, 0), ("weekly", "a.ZIP", 0, None, 0, 1), ("yearly", "b.zip", 0, None, 1, 1),
    }


def test_chart_helpers(spark):
    prices = spark.createDataFrame([("A", "Unit", 3_000_000.0), ("B", "Unit", 3_000_001.0)],
                                   "suburb string, property_type string, median_price double")
    assert _set(dashboard.cap_prices(prices)) == {("A", "Unit", 3e6, 3e6, False), ("B", "Unit", 3_000_001.0, 3e6, True)}
    stats = spark.createDataFrame([("A", 2), ("A", 2), ("B", 4), ("C", 9)], "suburb string, sales_count int")
    assert _set(dashboard.rank_suburbs(stats)) == {(1, "C", 9), (2, "A", 4), (3, "B", 4)}
    trend = spark.createDataFrame([(2021, 1, "Q1 2021"), (2020, 4, "Q4 2020"), (2020, 4, "Q4 2020")],
                                  "contract_year int, contract_quarter int, label string")
    assert [r.label for r in dashboard.quarter_labels(trend).collect()] == ["Q4 2020", "Q1 2021"]
