import datetime as dt
import random

import pytest
import zstandard

from deedflow.llm import warc

DATE = dt.datetime(2026, 1, 2, 3, 4, 5)


def pages(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, payload string")


def test_archives_return_every_payload(spark, scratch):
    chance = random.Random(1)
    texts = ["<p>" + " ".join(chance.choice(["wörd", "\n", "two", "\r\n\r\n", "3"]) for _ in range(chance.randrange(900))) for _ in range(120)]
    rows = [(i, f"http://site.example/{i}", texts[i % 120]) for i in range(300)] + [(300, None, None), (301, "a b\n", ""), (301, "x", "")]
    warc.write_archives(warc.plan_records(pages(spark, rows).repartition(4), "urn:page:"), f"{scratch}/out", DATE)
    found = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, f"{scratch}/out").collect()}
    assert len(found) == 302 and warc.read_archives(spark, f"{scratch}/out").count() == 303
    for page_id, _, html in rows:
        row, payload = found[page_id], (html or "").encode()
        last = max(i for i, _, h in rows if (h or "") == (html or ""))
        revisit = len(payload) >= warc.REVISIT_BYTES and page_id < last
        assert (row.record_type, row.refers_to) == (("revisit", f"urn:page:{last}") if revisit else ("response", None))
        assert row.payload_bytes == len(payload) and (row.payload is None if revisit else bytes(row.payload) == payload)


def archive(records, content=b"", packed=False):
    held = zstandard.compress(content) if packed else content
    options = {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}
    frames = [zstandard.ZstdCompressor(write_checksum=True, **options).compress(r) for r in records]
    return (warc.struct.pack("<II", warc.DICTIONARY_MAGIC, len(held)) + held if content else b"") + b"".join(frames)


def test_dictionaries_lengths_and_damage_are_checked():
    record = warc.build_record("urn:a:1", "http://a.example", "2026-01-02T03:04:05Z", b"word " * 90, None)
    words = b"some words that the dictionary holds " * 20
    for data in (archive([record] * 3), archive([record] * 3, words), archive([record] * 3, words, packed=True)):
        assert [b.endswith(b"word " * 90) for _, b in warc.read_records(data)] == [True] * 3
        with pytest.raises(warc.ArchiveError):
            list(warc.read_records(data[:-7]))
    for broken in (record[:-1], record.replace(b"WARC-Date", b"Date"), record.replace(b"WARC/1.1", b"HTTP/1.1"), b""):
        with pytest.raises(warc.ArchiveError):
            list(warc.read_records(archive([broken])))


def test_empty_tables(spark, scratch):
    warc.write_archives(warc.plan_records(pages(spark, []), "urn:page:"), f"{scratch}/none", DATE)
    assert warc.read_archives(spark, f"{scratch}/none").collect() == []
