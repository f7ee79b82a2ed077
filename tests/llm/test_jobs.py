import hashlib
import os

import pytest
from test_personal_data import plain_spans

from deedflow.llm import jobs
from deedflow.llm.personal_data import KINDS


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_personal_data_digests_follow_the_plain_patterns(spark, folder):
    rows = {r.doc_id: r for r in jobs.find_personal_data(spark, folder).collect()}
    for document in spark.read.parquet(f"{folder}/documents.parquet").collect():
        row, spans = rows[document.doc_id], sorted(plain_spans(document.text or ""), key=lambda s: (s.start, KINDS.index(s.kind)))
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.kind == k for s in spans) for k in KINDS[:4]]


@pytest.mark.parametrize("job", [jobs.judge_quality, jobs.identify_languages, jobs.drop_repeated_passages, jobs.count_document_tokens, jobs.fingerprint_edits])
def test_jobs_give_a_row_for_each_document(spark, folder, job):
    assert job(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_pages_come_back_from_their_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = jobs.archive_pages(spark, folder).collect()
    assert {r.page_id: r.payload_digest for r in found} == {i: hashlib.sha1(p).hexdigest() for i, p in pages.items()}
