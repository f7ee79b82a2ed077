"""Gap report over the archives: planned, downloaded, stored, loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.operators import normalize

KINDS = ("yearly", "weekly")
FACTS = {"planned_runs": "bigint", "download_status": "string", "stored_files": "bigint", "loaded_lines": "bigint"}


def _named(rows: DataFrame, uri: Column) -> DataFrame:
    """Add the kind and file name of an archive, the last two parts of its URI."""
    parts = {c: F.regexp_extract(uri, r"(?s)([^/]*)/([^/]*)\z", i) for i, c in enumerate(("kind", "file_name"), 1)}
    return rows.withColumns(parts).where(F.col("kind").isin(*KINDS))


def _per_archive(named: DataFrame, fact: Column, name: str) -> DataFrame:
    """One fact per archive, in the columns of all facts."""
    found = named.groupBy("kind", "file_name").agg(fact.alias(name))
    return found.select("kind", "file_name", *[(F.col(c) if c == name else F.lit(None)).cast(t).alias(c) for c, t in FACTS.items()])


def archive_coverage(plan: DataFrame, events: DataFrame, archives: DataFrame, raw: DataFrame) -> DataFrame:
    """For every archive that any input names: how often planned, last download, files and lines stored.

    ``plan`` is an archive manifest, ``events`` the run log. Lines belong to
    the outermost archive in their source file.
    """
    latest = F.max_by("status", F.struct("ts", "event_id"))
    outer = F.regexp_extract("source_file", r"(?is)^(.*?\.zip)/", 1)
    downloads = events.where(F.col("stage") == F.lit("download"))
    facts = [
        _per_archive(plan, F.count_distinct("run_id"), "planned_runs"),
        _per_archive(_named(downloads, F.col("item")), latest, "download_status"),
        _per_archive(_named(archives.select("path"), F.col("path")), F.count(F.lit(1)), "stored_files"),
        _per_archive(_named(normalize.dedupe_raw(raw), outer), F.count(F.lit(1)), "loaded_lines"),
    ]
    merged = [
        F.max(c).alias(c) if t == "string" else F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in FACTS.items()
    ]
    return reduce(DataFrame.unionByName, facts).groupBy("kind", "file_name").agg(*merged)
