import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from corpus import odd_documents

from deedflow.llm import token_counts


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


def texts(count):
    chance = random.Random(7)
    alphabets = ["ab ", "the ing on er ", "  \n\t", "0123456789 .,", "éèüß ñ", "漢字かな 한국", "🎉▁​ x", "aaaaaa", "=-_/*# "]
    yield from ["", " ", "  ", "<s> </s> <0x0A> <unk>", "a" * 400, " " * 33, "end ", "\x00"]
    for _ in range(count):
        parts = [chance.choice(alphabets) for _ in range(3)]
        yield "".join(chance.choice(chance.choice(parts)) for _ in range(chance.randrange(1, 120)))


def test_counts_equal_the_library(model, library):
    with open(model, "rb") as file:
        transducer = token_counts.compile_model(file.read())
    cases = list(texts(4000))
    expected = [len(library.encode(text)) for text in cases]
    assert [transducer.text_tokens(text) for text in cases] == expected
    assert list(transducer.batch_tokens(pa.array(cases))) == expected


def test_chunks_compose_wherever_a_text_is_cut(model, library):
    with open(model, "rb") as file:
        transducer = token_counts.compile_model(file.read())
    for text in texts(300):
        for size in (1, 2, 5, 17):
            assert transducer.text_tokens(text, size) == len(library.encode(text)), (size, text)


def test_limits_odd_rows_and_empty_tables(spark, model, library):
    frame = odd_documents(spark)
    rows = token_counts.count_tokens(frame, model, limit=100).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(len(library.encode(r.text or "")) for r in frame.collect())
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)
    assert token_counts.count_tokens(frame.limit(0), model).collect() == []
