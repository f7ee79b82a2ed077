"""Shards of near equal size through fixed virtual slots.

Each record is hashed into one of a fixed number of slots, and a small stored
map says which shard holds which slot. Bytes are summed per slot, never per
record, so a new map is planned from a few thousand numbers however large the
data are. Editing a map moves only slots that no longer fit where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.llm.frames import stored
from deedflow.session import new_work_dir

SLOTS = 4096
# How far above an equal share a shard may be filled by slots it already holds.
SLACK = 0.01


def slot_of(slots: int = SLOTS) -> Column:
    """The slot of a record: by ``doc_id``, or by ``text`` where that is NULL."""
    doc_id = F.col("doc_id").cast("long")
    key = F.when(doc_id.isNotNull(), F.xxhash64(doc_id)).otherwise(F.xxhash64(F.col("text").cast("string")))
    return F.pmod(key, F.lit(slots)).cast("int")


def measure(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text, and 1), ``text_crc32`` and ``virtual_slot`` of each record."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of(slots).alias("virtual_slot"),
    )


def slot_totals(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``virtual_slot``, ``bytes`` and ``n_rows`` of every slot, empty ones included."""
    found = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(found, "virtual_slot", "left").fillna(0, ["bytes", "n_rows"])


def plan_map(totals: DataFrame, shards: int, current: DataFrame | None = None, slack: float = SLACK) -> DataFrame:
    """Which shard holds which slot: ``virtual_slot`` and ``shard`` (0 to ``shards`` - 1).

    Slots are placed from the largest to the smallest. A slot stays in the
    shard that ``current`` names while that shard is not overfull, and goes to
    the emptiest one otherwise; without ``current``, all are placed anew.
    """
    known = totals.withColumn("held", F.lit(None).cast("int"))
    if current is not None:
        known = totals.join(current.select("virtual_slot", F.col("shard").alias("held")), "virtual_slot", "left")
    # One row that holds an entry for each slot, a fixed number.
    listed = known.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "held")), asc=False).alias("entries"),
        (F.sum("bytes") / shards * (1 + slack)).alias("room"),
    )

    def place(state: Column, slot: Column) -> Column:
        loads = state["loads"]
        emptiest = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        shard = F.when(F.get(loads, slot["held"]) + slot["bytes"] <= F.col("room"), slot["held"]).otherwise(emptiest)

        def fill(chosen: Column) -> Column:
            filled = F.transform(loads, lambda load, i: load + F.when(i == chosen, slot["bytes"]).otherwise(0))
            return F.struct(filled.alias("loads"), F.concat(state["placed"], F.array(chosen)).alias("placed"))

        return F.get(F.transform(F.array(shard), fill), F.lit(0))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("placed"))
    placed = listed.select("entries", F.aggregate("entries", start, place)["placed"].alias("placed"))
    each = placed.select(F.explode(F.arrays_zip(F.col("entries.virtual_slot").alias("virtual_slot"), F.col("placed").alias("shard"))).alias("slot"))
    return each.select("slot.virtual_slot", "slot.shard")


def store_map(shard_map: DataFrame, path: str, version: int) -> None:
    """Add a version of the map to the folder ``path``; earlier versions stay readable."""
    shard_map.coalesce(1).withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, the newest one by default."""
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    version = versions.agg(F.max("version")).first()[0] if version is None else version
    return versions.where(F.col("version") == version).drop("version")


def with_shard(documents: DataFrame, shard_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """All columns of the documents and ``shard``, which replaces a column of that name; for writing shards."""
    placed = shard_map.select(F.col("virtual_slot").alias("_slot"), F.col("shard").alias("_shard"))
    found = documents.withColumn("_slot", slot_of(slots)).join(F.broadcast(placed), "_slot")
    return found.withColumn("shard", F.col("_shard")).drop("_slot", "_shard")


def place_records(documents: DataFrame, shards: int = 16, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Deal all documents over ``shards`` shards of near equal bytes.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``
    and ``slot``, the record's place in its shard (from 0, without gaps). The
    map is stored as version 1 under ``map_path``, a new work folder by
    default. A NULL text has no bytes. Rows that share an id share a slot,
    rows without one are placed by their text; other columns are ignored.
    """
    spark = documents.sparkSession
    records = stored(measure(documents, slots), "sizes")
    totals = stored(slot_totals(records, slots), "slots")
    map_path = map_path or new_work_dir(spark, "shard-map")
    store_map(plan_map(totals, shards), map_path, 1)
    # Slots lie in their shard one after the other.
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = load_map(spark, map_path, 1).join(totals, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    numbered = records.withColumn("within", within).join(F.broadcast(starts), "virtual_slot")
    return numbered.select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("within")).alias("slot"))
