"""Web archives in Zstandard-compressed WARC files.

A file starts with a skippable frame that holds the compression dictionary.
After it comes one frame per record, so records can be decoded one by one.
Spark writes the files through its text writer, which ends each row with a
line feed; a one-byte skippable frame after each record takes that line feed
in, so the files are valid Zstandard streams on any storage Spark can write.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.frames import Batches, record_batch

DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_LINE_FEED_FRAME = struct.pack("<II", 0x184D2A50, 1)
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"

# The dictionary's size, and the number and size of the payloads it is made of.
DICTIONARY_BYTES = 1 << 16
SAMPLE_PAYLOADS, SAMPLE_BYTES = 500, 1 << 16
# Payloads from this size on are stored once and revisited after that.
REVISIT_BYTES = 1000
LEVEL = 3


class ArchiveError(ValueError):
    """An archive or record that breaks the format."""


def frame_end(data: memoryview, start: int) -> int:
    """Where the frame at ``start`` ends, from its header and block headers alone."""
    header = bytes(data[start : start + 18])
    if len(header) >= 8 and int.from_bytes(header[:4], "little") in _SKIPPABLE:
        end = start + 8 + int.from_bytes(header[4:8], "little")
    else:
        try:
            checksum = zstandard.get_frame_parameters(header).has_checksum
            end = start + zstandard.frame_header_size(header)
        except zstandard.ZstdError as error:
            raise ArchiveError(f"no frame at byte {start}: {error}") from error
        last = False
        while not last and end < len(data):
            block = int.from_bytes(data[end : end + 3], "little")
            last = bool(block & 1)
            end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
        end += 4 * checksum
    if end > len(data):
        raise ArchiveError(f"the frame at byte {start} is cut off")
    return end


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, checked against their lengths."""
    view, at, decoder = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        end = frame_end(view, at)
        magic = int.from_bytes(view[at : at + 4], "little")
        if at == 0 and magic == DICTIONARY_MAGIC:
            content = bytes(view[8:end])
            if content.startswith(_ZSTD_MAGIC):
                content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
            decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        elif magic not in _SKIPPABLE:
            try:
                record = decoder.decompressobj().decompress(view[at:end])
            except zstandard.ZstdError as error:
                raise ArchiveError(f"the frame at byte {at} is damaged: {error}") from error
            yield parse_record(record)
        at = end


def _parse_headers(head: bytes) -> dict[str, str]:
    fields = (line.split(":", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    return {f[0].strip().lower(): f[1].strip() for f in fields if len(f) == 2}


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Split a record into headers (lower-case names) and block."""
    head, found, block = record.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ArchiveError("a record does not start with WARC headers")
    headers = _parse_headers(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(headers)
    if missing:
        raise ArchiveError(f"a record lacks {', '.join(sorted(missing))}")
    if not headers["content-length"].isdigit() or len(block) != int(headers["content-length"]) + 4 or not block.endswith(b"\r\n\r\n"):
        raise ArchiveError(f"record {headers['warc-record-id']} is not as long as it says")
    return headers, block[:-4]


def build_record(record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or a revisit of the record that holds the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(uri.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items())])
    return lines.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(payloads: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample of payloads; empty when they are too few."""
    fitting = payloads.where(F.octet_length("payload").between(1, SAMPLE_BYTES))
    rows = fitting.count()
    share = int(min(1.0, SAMPLE_PAYLOADS / max(1, rows)) * (1 << 30))
    sample = fitting.where(F.pmod(F.xxhash64("record_id"), F.lit(1 << 30)) < share).select(F.col("payload").cast("binary"))
    found = [bytes(row[0]) for row in sample.toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, found).as_bytes() if len(found) >= 50 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(records: DataFrame, path: str, date: dt.datetime) -> None:
    """Write ``record_id``, ``uri``, ``payload`` and ``refers_to`` as archives under ``path``.

    Each task writes one file, so files are as large as the input splits.
    """
    content = train_dictionary(records)
    stamp = date.strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Batches) -> Batches:
        # A file is opened by its dictionary, ahead of the first record.
        opening = struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
        options = {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}
        encoder = zstandard.ZstdCompressor(level=LEVEL, **options)
        for batch in batches:
            frames = []
            for record_id, uri, payload, refers_to in zip(*(c.cast(pa.string()) for c in batch.columns[:2]), *batch.columns[2:], strict=True):
                record = build_record(record_id.as_py(), uri.as_py() or "", stamp, payload.as_py().encode("utf-8"), refers_to.as_py())
                frames.append(opening + encoder.compress(record) + _LINE_FEED_FRAME)
                opening = b""
            yield record_batch(["frame"], [frames], [pa.binary()])

    frames = records.select("record_id", "uri", "payload", "refers_to").mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives under ``path``.

    Columns: ``record_id``, ``record_type``, ``uri``, ``payload_bytes`` and
    ``payload_digest`` (hexadecimal SHA-1) of the full payload, ``refers_to``
    and ``payload`` (NULL for revisits). A broken archive stops the job.
    """

    def parse(batches: Batches) -> Batches:
        names = ["record_id", "record_type", "uri", "payload_bytes", "payload_digest", "refers_to", "payload"]
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in read_records(content.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(_parse_headers(head)["content-length"])
                    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
                    revisit = headers["warc-type"] == "revisit"
                    if not revisit and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
                        raise ArchiveError(f"the payload of {headers['warc-record-id']} does not match its headers")
                    refers_to = headers.get("warc-refers-to")
                    rows.append((
                        headers["warc-record-id"].strip("<>"), headers["warc-type"], headers.get("warc-target-uri"), size, digest.hex(),
                        refers_to and refers_to.strip("<>"), None if revisit else payload,
                    ))
                types = [pa.string()] * 3 + [pa.int64()] + [pa.string()] * 2 + [pa.binary()]
                yield record_batch(names, list(map(list, zip(*rows, strict=True))) or [[]] * 7, types)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    schema = "record_id string, record_type string, uri string, payload_bytes long, payload_digest string, refers_to string, payload binary"
    return files.mapInArrow(parse, schema)


def plan_records(pages: DataFrame, prefix: str) -> DataFrame:
    """Records of ``page_id``, ``url`` and ``html``: equal payloads are stored once.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one
    with the largest ``page_id`` is the response and the others revisit it;
    rows that share that id are all responses. NULL html is an empty payload;
    a page without an id is a response.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("uri"), payload.alias("payload"))
    hashed = rows.withColumn("digest", F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha1("payload")))
    shared = (
        hashed.where("digest is not null").groupBy(F.col("digest").alias("shared"))
        .agg(F.max("page_id").alias("stored"), F.min("page_id").alias("lowest")).where("lowest < stored").drop("lowest")
    )
    joined = hashed.join(shared, F.col("digest") == F.col("shared"), "left")
    return joined.select(
        F.concat(F.lit(prefix), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"),
        "uri",
        "payload",
        F.when(F.col("page_id") < F.col("stored"), F.concat(F.lit(prefix), "stored")).alias("refers_to"),
    )
