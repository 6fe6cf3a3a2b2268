"""The corpus build from end to end."""

from __future__ import annotations

import corpus_pipeline
from pinloom.llm.common import tokenizer_file
from pinloom.llm.sentencepiece_codec import MODEL, load_model


def test_steps_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = [docs.count()]
    for _, step in corpus_pipeline.STAGES[:-1]:
        out = step(spark, docs, odd)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] > kept[3] <= kept[4]
    texts = [r.text for r in docs.dropDuplicates(["doc_id", "text"]).collect()]
    assert len(texts) == len(set(texts)) == kept[3]


def test_run_gives_encoded_documents(spark, sf001):
    model = load_model(tokenizer_file(MODEL))
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert rows and all(r.ids == model.encode(r.text) for r in rows[:50])
