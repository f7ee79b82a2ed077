"""Repair of failed loads: member files whose latest load failed are loaded again from the stored archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators import monitoring
from deedflow.plans import ingest
from deedflow.sources import archives as arch
from deedflow.sources.store import RawTable, stored

LOAD_STAGE = "load"
RELOADED = "reloaded"
NOT_FOUND = "not_found"


def members_by_archive(items: DataFrame, archives: DataFrame) -> DataFrame:
    """``path`` of each archive that ``items`` (``item``, a source file) name, with its ``members`` among them.

    An item is an archive's path, ``/`` and the member's path. Both have
    slashes of their own, so each beginning of an item is looked up among the
    archives.
    """
    pieces = F.split("item", "/")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(pieces) - 1), lambda n: F.array_join(F.slice(pieces, 1, n), "/"))
    named = items.where(F.col("item").contains("/")).select("item", F.explode(beginnings).alias("path"))
    member = F.expr("substring(item, length(path) + 2)")
    return named.join(archives.select("path"), "path").groupBy("path").agg(F.collect_set(member).alias("members"))


def redrive_failed_loads(
    events: DataFrame, archives: DataFrame, raw: RawTable, load_time: dt.datetime | None = None
) -> DataFrame:
    """Append the sale lines of every member whose latest load failed, and report on each.

    Returns ``item``, ``outcome`` (``reloaded``, or ``not_found`` when no
    stored archive holds the member in readable form) and ``lines`` appended.
    Only the named members are inflated and loaded. A repeated repair appends
    their lines again, which the de-duplication of the raw table removes.
    """
    failed = monitoring.dead_letter_items(events).where(F.col("stage") == F.lit(LOAD_STAGE))
    items = stored(failed.select("item"), "failed-loads")
    wanted = stored(members_by_archive(items, archives), "wanted-members")
    found = stored(arch.named_member_lines(archives.join(wanted, "path")), "reloaded-lines")
    ingest.append_raw(raw, found.where(F.col("raw_line").isNotNull()), load_time)
    reloaded = found.groupBy(F.col("source_file").alias("item")).agg(F.count("raw_line").alias("lines"))
    return items.join(reloaded, "item", "left").select(
        "item",
        F.when(F.col("lines").isNull(), NOT_FOUND).otherwise(RELOADED).alias("outcome"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )
