"""Planning which archives to download.

Mode ``full`` asks for one yearly archive per year from the first archive
year to last year, plus one weekly archive per Monday of this year so far
(none before the year's first Monday). Mode ``last_week``, the default,
asks for the archive of the Monday on or before the planning date, which
lies in December during the first days of a year. Any other mode is
rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow import config

def _mode() -> Column:
    return F.coalesce(F.col("mode"), F.lit(config.DEFAULT_MANIFEST_MODE))


def _valid() -> Column:
    return _mode().isin(list(config.MANIFEST_MODES))


def _first_monday(day: Column) -> Column:
    new_years_eve = F.make_date(F.year(day) - 1, F.lit(12), F.lit(31))
    return F.next_day(new_years_eve, "Mon")


def _monday_on_or_before(day: Column) -> Column:
    return F.trunc(day, "week")


def archive_manifest(runs: DataFrame, base_url: str = config.DEFAULT_FEED_URL) -> DataFrame:
    """The archives each planner run asks for: run_id, kind, file_name, url."""
    day = F.to_date("invoked_at")
    planned = runs.where(_valid()).select("run_id", day.alias("day"), _mode().alias("mode"))
    last_year = F.year("day") - 1
    years = F.when(
        (F.col("mode") == F.lit("full")) & (last_year >= F.lit(config.FIRST_ARCHIVE_YEAR)),
        F.sequence(F.lit(config.FIRST_ARCHIVE_YEAR), last_year),
    ).otherwise(F.array().cast("array<int>"))
    first, last = _first_monday(F.col("day")), _monday_on_or_before(F.col("day"))
    mondays = (
        F.when(F.col("mode") == F.lit("last_week"), F.array(last))
        .when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))
        .otherwise(F.array().cast("array<date>"))
    )
    yearly = planned.select("run_id", F.explode(years).alias("year")).select(
        "run_id",
        F.lit("yearly").alias("kind"),
        F.concat(F.col("year").cast("string"), F.lit(".zip")).alias("file_name"),
    )
    weekly = planned.select("run_id", F.explode(mondays).alias("monday")).select(
        "run_id", F.lit("weekly").alias("kind"),
        F.concat(F.date_format("monday", "yyyyMMdd"), F.lit(".zip")).alias("file_name"),
    )
    url = F.concat(F.lit(base_url), F.col("kind"), F.lit("/"), F.col("file_name"))
    return yearly.unionByName(weekly).select("run_id", "kind", "file_name", url.alias("url"))


def rejected_runs(runs: DataFrame) -> DataFrame:
    """Runs whose mode is not a known one; they plan nothing."""
    return runs.where(~_valid()).select(
        "run_id", "invoked_at", "mode",
        F.concat(F.lit("unknown mode: '"), F.col("mode"), F.lit("'")).alias("reason"),
    )


def plan_downloads(mode: str | None, today: dt.date, base_url: str = config.DEFAULT_FEED_URL) -> list[dict]:
    """The same plan for one invocation, as plain dicts; raises ValueError on an unknown mode."""
    mode = config.DEFAULT_MANIFEST_MODE if mode is None else mode
    if mode not in config.MANIFEST_MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {config.MANIFEST_MODES}")
    last_monday = today - dt.timedelta(days=today.weekday())
    tasks = []
    if mode == "full":
        for year in range(config.FIRST_ARCHIVE_YEAR, today.year):
            tasks.append(("yearly", f"{year}.zip"))
        jan1 = dt.date(today.year, 1, 1)
        monday = jan1 + dt.timedelta(days=(7 - jan1.weekday()) % 7)
        while monday <= last_monday:
            tasks.append(("weekly", f"{monday:%Y%m%d}.zip"))
            monday += dt.timedelta(days=7)
    else:
        tasks.append(("weekly", f"{last_monday:%Y%m%d}.zip"))
    return [{"kind": k, "file_name": f, "url": f"{base_url}{k}/{f}"} for k, f in tasks]
