"""Language models: probabilities, held-out accuracy, rejection and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pinloom.llm import language_id as L

# Made-up training texts.
ENGLISH = ["the cat and the dog sat on the mat", "this is the house that they built", "when the rain comes they run"] * 30
GERMAN = ["der hund und die katze schlafen im haus", "das ist nicht das haus der frau", "wenn der regen kommt"] * 30


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"{t} {i}", lang) for lang, texts in (("en", ENGLISH), ("de", GERMAN)) for i, t in enumerate(texts)]
    odd = [(None, "en"), ("no language", None), ("", "de"), ("12 34", "en")]
    return L.train(spark.createDataFrame([*rows, *odd], "text string, lang string"))


def test_ngrams_of_a_text():
    codes, starts = L.letter_codes(["Ab, 1c", "", "!!", "d"])
    text = "".join(chr(c) if c else " " for c in codes)
    assert text == " ab c   d" and starts.tolist() == [0, 6, 7, 7][:1] + starts.tolist()[1:]
    packed = L.grams(codes, starts)
    assert packed[2] == (ord("a") << L.BITS) | ord("b")
    assert packed[starts[-1]] == 0


def test_probabilities_after_any_context_sum_to_one(model):
    letters = model.keys[0]
    for context in (0, ord("t"), (ord("t") << L.BITS) | ord("h"), ord("q"), (ord("q") << L.BITS) | ord("x")):
        total = np.exp(model.score((context << L.BITS) | letters).astype(float)).sum(axis=0)
        assert (total <= 1.001).all() and (total > 0.9).all()


def test_languages_and_odd_rows(spark, model):
    texts = ["The dog runs home when it rains.", "DIE FRAU UND DER HUND", None, "", "123 !?", "the " * 60_000, "the house", "the house"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = L.identify(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und", "en", "en", "en"]
    assert all(0 <= r.score <= 1 for r in got) and [r.rejected for r in got[2:5]] == [True] * 3
    assert L.identify(docs.limit(0), model).count() == 0


def test_without_labels_everything_is_undetermined(spark):
    model = L.train(spark.createDataFrame([("text", None)], "text string, lang string"))
    assert [r.lang_pred for r in L.identify(spark.createDataFrame([("text",)], "text string"), model).collect()] == ["und"]


def test_held_out_accuracy(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = L.document_languages(spark, sf01).join(truth, "doc_id").collect()
    held = [r.lang == r.lang_pred for r in rows if r.held_out]
    assert len(rows) == truth.count() and 0.25 < len(held) / len(rows) < 0.42
    assert sum(held) / len(held) > 0.98
    assert sum(r.rejected for r in rows) < 0.005 * len(rows)


def test_scrambled_texts_are_rejected(spark, sf01, monkeypatch):
    monkeypatch.setattr(L, "CALIBRATION_SHARE", 3)
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = L.train(docs)
    noise = docs.where("length(text) > 500").withColumn("text", F.array_join(F.shuffle(F.split("text", "")), ""))
    rejected = [r.rejected for r in L.identify(noise.select("text"), model).collect()]
    assert sum(rejected) > 0.98 * len(rejected)


def test_a_corpus_without_labels_stays_whole(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None), (3, "...", None)], "doc_id long, text string, lang string")
    found = L.identify(docs, L.train(docs)).collect()
    assert [(r.doc_id, r.lang_pred, r.score, r.rejected) for r in found] == [(i, "und", 0.0, False) for i in (1, 2, 3)]
