import random

from corpus import documents, sentence

import corpus_pipeline


def test_stages_keep_clean_documents_and_end_in_sequences(spark, scratch):
    """Invented documents, one insulting, one with a leaked question and one with an address, made up for the test."""
    chance = random.Random(9)
    question = sentence(chance, 40, 10**6)
    clean = [f"{sentence(chance, 80, 10**6)} of the" for _ in range(60)]
    texts = [*clean, clean[3], "You stupid idiot " + clean[4][:200], f"{sentence(chance, 50, 10**6)} {question}", f"{sentence(chance, 50, 10**6)} me@site.example now"]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, scratch)
        assert docs.columns == columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(60), 63}
    assert kept[63].text.endswith("<EMAIL> now") and kept[63].n_chars == len(kept[63].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()} == set(kept)
