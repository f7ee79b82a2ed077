"""Headline figures as they stood on each Monday of a date range.

A sale counts from the first Monday on or after its contract date. A
roll-up cell holds the sales of one contract year, so it only changes up to
the first Monday of the next year. Sales are counted per (cell, first
Monday, price) and repeated for the Mondays up to that one only; the
finished cell is then repeated for the Mondays that are left. No join is
needed: Mondays are generated with ``sequence``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow import config
from deedflow.operators import dashboard, rollups

KEYS = list(rollups.STATS_KEYS)


def first_monday_on_or_after(day: dt.date) -> dt.date:
    return day + dt.timedelta(days=(7 - day.weekday()) % 7)


def weekly_headline_history(sales: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """as_of, total_sales, average_price, median_price for every Monday in [from_date, to_date].

    ``sales`` is the sales table at ``to_date`` (or any later as_of): every
    readable line whose contract date is on or before it.
    """
    first = first_monday_on_or_after(from_date)
    spark = sales.sparkSession
    if first > to_date:
        return spark.createDataFrame([], "as_of date, total_sales bigint, average_price double, median_price double")
    low, high = config.POSTCODE_RANGE
    sales = sales.where(
        (F.col("contract_year") >= F.lit(config.FIRST_SALE_YEAR))
        & F.col("post_code").isin([str(c) for c in range(low, high + 1)])
        & F.col("property_type").isin(list(config.PROPERTY_TYPES))
        & (F.col("contract_date") <= F.lit(to_date))
    )
    week = F.expr("INTERVAL 7 DAYS")
    last = F.lit(to_date)
    starts = F.greatest(F.lit(first), F.next_day(F.date_sub("contract_date", 1), "Mon"))
    finished = F.next_day(F.make_date("contract_year", F.lit(12), F.lit(31)), "Mon")
    counted = sales.groupBy(*KEYS, starts.alias("_from"), "purchase_price").agg(F.count(F.lit(1)).alias("_w"))
    changing = F.sequence("_from", F.least(last, F.greatest("_from", finished)), week)
    spread = counted.where(F.col("_from") <= last).select(F.explode(changing).alias("as_of"), *KEYS, "purchase_price", "_w")
    measured = rollups.exact_cell_measures(spread, ["as_of", *KEYS], weight="_w")
    standing = F.sequence("as_of", F.when(F.col("as_of") >= finished, last).otherwise(F.col("as_of")), week)
    cells = measured.select(F.explode(standing).alias("as_of"), *KEYS, *rollups.MEASURES)
    per_monday = cells.groupBy("as_of").agg(
        F.sum("sales_count").cast("bigint").alias("total_sales"),
        F.try_divide(F.sum("price_sum").cast("double"), F.sum("sales_count").cast("double")).alias("average_price"),
        dashboard.median_of("median_price").alias("median_price"),
    )
    every_monday = spark.range(1).select(F.explode(F.sequence(F.lit(first), last, week)).alias("as_of"))
    return every_monday.join(per_monday, "as_of", "left").select(
        "as_of", "total_sales", "average_price", "median_price"
    )
