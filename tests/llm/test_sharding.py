import zlib

from corpus import documents, odd_documents, sentence
from pyspark.sql import functions as F

from deedflow.llm import sharding


def check_places(rows, shards):
    for shard in range(shards):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))


def test_shards_are_near_equal_and_whole(spark):
    import random

    chance = random.Random(3)
    texts = [sentence(chance, chance.choice([3, 20, 90])) for _ in range(600)] + ["one copy of many"] * 300
    rows = sharding.place_records(documents(spark, texts), shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(900))
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(5)]
    assert max(loads) - min(loads) < 0.02 * sum(loads) / 5
    for row in rows:
        text = texts[row.doc_id].encode()
        assert (row["size"], row.text_crc32) == (len(text) + 1, zlib.crc32(text))
    check_places(rows, 5)


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    rows = sharding.place_records(odd, shards=3).collect()
    assert len(rows) == odd.count()
    assert {(r["size"], r.text_crc32) for r in rows if r.doc_id == 0} == {(1, 0)}
    check_places(rows, 3)
    assert sharding.place_records(odd.limit(0)).count() == 0


def test_editing_a_map_moves_little_and_keeps_versions(spark, scratch):
    totals = spark.range(400).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 7 + 1).alias("bytes"), F.lit(1).alias("n_rows"))
    sharding.store_map(sharding.plan_map(totals, 4), f"{scratch}/map", 1)
    first = {r.virtual_slot: r.shard for r in sharding.load_map(spark, f"{scratch}/map").collect()}
    assert sorted(first) == list(range(400))
    sharding.store_map(sharding.plan_map(totals, 5, sharding.load_map(spark, f"{scratch}/map")), f"{scratch}/map", 2)
    second = {r.virtual_slot: r.shard for r in sharding.load_map(spark, f"{scratch}/map").collect()}
    moved = [slot for slot in first if first[slot] != second[slot]]
    assert all(second[slot] == 4 for slot in moved)
    sizes = {r.virtual_slot: r.bytes for r in totals.collect()}
    assert 0.18 < sum(sizes[slot] for slot in moved) / sum(sizes.values()) < 0.22
    assert {r.virtual_slot: r.shard for r in sharding.load_map(spark, f"{scratch}/map", 1).collect()} == first


def test_shards_can_be_written_with_all_columns(spark):
    rows = documents(spark, ["a b", None, "c"]).withColumn("shard", F.lit("mine"))
    placed = sharding.with_shard(rows, sharding.plan_map(sharding.slot_totals(sharding.measure(rows)), 2))
    assert placed.count() == 3 and set(placed.columns) == set(rows.columns)
    assert {r.shard for r in placed.collect()} <= {0, 1}
