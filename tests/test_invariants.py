"""Results do not depend on how the work is partitioned."""

import datetime as dt

import pytest

from deedflow.operators import normalize, rollups
from deedflow.sources import tables
from support import tables_dir

AS_OF = dt.date(2026, 6, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


@pytest.mark.parametrize("name", ["stats_agg", "suburb_agg"])
def test_rollups_ignore_partition_count(spark, name):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    build, _keys = rollups.ROLLUPS[name]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in ("1", "7", "64"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(_rows(build(normalize.normalize_sales(raw.repartition(int(partitions)), AS_OF))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1] == results[2]


def test_sales_ignore_input_order_and_repeats(spark):
    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    once = _rows(normalize.normalize_sales(raw, AS_OF))
    shuffled_twice = raw.unionByName(raw).orderBy("raw_line")
    assert _rows(normalize.normalize_sales(shuffled_twice, AS_OF)) == once


def test_weekly_history_never_falls_and_matches_single_days(spark):
    from deedflow.operators import dashboard, history
    from deedflow.operators.dashboard import FilterSet

    raw = tables.read_raw_lines(spark, tables_dir("sf0.001"))
    start, end = dt.date(2025, 3, 5), dt.date(2025, 6, 2)
    rows = history.weekly_headline_history(normalize.normalize_sales(raw, end), start, end).orderBy("as_of").collect()
    assert [r.as_of for r in rows][0] == dt.date(2025, 3, 10) and all(r.as_of.weekday() == 0 for r in rows)
    totals = [r.total_sales for r in rows]
    assert totals == sorted(totals)
    for row in (rows[0], rows[-1]):
        stats = rollups.stats_agg(normalize.normalize_sales(raw, row.as_of))
        single = dashboard.sales_stats(stats, FilterSet(), row.as_of).first()
        assert single.total_sales == row.total_sales
        assert single.median_price == pytest.approx(row.median_price)
