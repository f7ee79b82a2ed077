"""Ready-made corpus jobs over a folder of input tables.

Each job takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``benchmark.parquet``, works on whole tables and returns
one result row per document, page or piece. Vocabulary files are taken from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm import decontamination, fingerprints, jaccard_join, language, packing, personal_data, quality, sharding, substrings, token_counts, warc
from deedflow.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """How close each document's fingerprint stays to that of an edited copy and of its neighbour."""
    return fingerprints.edit_likeness(_table(spark, folder, "documents"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-word runs that an earlier document has."""
    cleaned = substrings.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it exceeds the context length."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document as unpadded training sequences."""
    sequences = packing.cut_documents(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return sequences.select(*columns)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document and whether it is worth keeping."""
    return quality.score_documents(_table(spark, folder, "documents"), labels=quality.read_labels(spark, f"{folder}/labels.parquet"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    documents = _table(spark, folder, "documents")
    centroids = language.fit_centroids(documents.where(~language.held_out(F.col("doc_id"))))
    found = language.identify(documents, centroids)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")


def find_leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a checksum of the personal data in each document."""
    found = personal_data.list_spans(_table(spark, folder, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(fixed, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in personal_data.FIXED_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("fixed"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold once they are written and read again."""
    prefix, path = "urn:page:", new_work_dir(spark, "archives")
    warc.write_archives(warc.plan_records(_table(spark, folder, "pages"), prefix), path, dt.datetime.now(dt.timezone.utc))
    page_id, refers_to = (F.substring_index(column, ":", -1).try_cast("long") for column in ("record_id", "refers_to"))
    return warc.read_archives(spark, path).select(
        page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to")
    )


def place_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, and its place there; shards hold nearly equal bytes."""
    placed = sharding.place_records(_table(spark, folder, "documents"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
