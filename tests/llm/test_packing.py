import os
import zlib

import numpy as np
import pytest
from corpus import documents, odd_documents
from tokenizers import Tokenizer

from deedflow.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_are_powers_of_two_that_add_up():
    for tokens in range(1, 5000, 7):
        lengths = packing.piece_lengths(tokens, 1024)
        assert sum(lengths) == tokens and all(n & (n - 1) == 0 and n <= 1024 for n in lengths)


def test_pieces_join_into_the_library_ids(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    texts = ["It's 12 o'clock, über-cool\u00a0ΣΑΣ ΟΔΟΣ\u2003x <|endoftext|> y", "e\u0301 ǅ İ", *["word " * n for n in (1, 127, 3000, 900_000)], "a\x0bb\tc\r\nd"]
    for frame in (documents(spark, texts), odd_documents(spark).dropDuplicates(["doc_id"])):
        pieces = {}
        rows = packing.cut_documents(frame, vocabulary, 256).collect()
        for row in sorted(rows, key=lambda r: r.start):
            ids = pieces.setdefault(row.doc_id, [])
            assert row.start == len(ids) and row.length == len(row.ids) <= 256
            assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
            ids += row.ids
        assert len({r.sequence_id for r in rows}) == len(rows)
        for row in frame.collect():
            assert pieces[row.doc_id] == [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
            assert all(r.doc_tokens == len(pieces[row.doc_id]) for r in rows if r.doc_id == row.doc_id)


def test_equal_lengths_follow_each_other(spark, vocabulary):
    pieces = packing.cut_documents(documents(spark, ["some words " * n for n in range(1, 60)]).coalesce(1), vocabulary).collect()
    lengths = [r.length for r in pieces]
    assert lengths == sorted(lengths) and len(set(lengths)) > 5


def test_buckets_and_empty_tables(spark, vocabulary, scratch):
    frame = odd_documents(spark)
    packing.write_buckets(packing.cut_documents(frame, vocabulary), f"{scratch}/packed")
    stored = spark.read.parquet(f"{scratch}/packed")
    assert stored.where("length <> size(ids)").count() == 0 and stored.select("doc_id").distinct().count() == 10
    assert packing.cut_documents(frame.limit(0), vocabulary).collect() == []
