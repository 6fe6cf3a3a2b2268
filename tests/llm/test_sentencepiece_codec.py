"""Chunked encoding and decoding against the library on whole texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pinloom.llm import sentencepiece_codec as codec
from pinloom.llm.common import tokenizer_file

MODEL = tokenizer_file(codec.MODEL)
# Made-up texts with white space, markers, control characters and piece names.
TEXTS = [
    "", " ", "  ", "a", "a ", " a", "a  b", "a\n\nb\tc ", "x▁y", "▁", " ▁ ", "\x00 a", "😀 é  ", "<s> </s> <0x0A> <unk>",
    "　a b", "no-break" * 3000, "many words here " * 2000, " " * 77, None,
]
PIECES = st.text(alphabet=st.sampled_from([*" ▁ab\n<>s/0xA😀éß漢\x00́"]), max_size=40)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(PIECES, st.text(max_size=60)), max_size=5))
def test_any_text_encodes_and_decodes_like_the_library(texts):
    model = codec.load_model(MODEL)
    table, pieces = codec.ChunkTable(model), codec.PieceBytes(model)
    for text, raw in zip(texts, table.encode(texts), strict=True):
        ids = np.frombuffer(raw, np.int32)
        assert ids.tolist() == model.encode(text)
        assert pieces.decode(ids) == model.decode(model.encode(text))


def test_any_ids_decode_like_the_library():
    model, pick = codec.load_model(MODEL), random.Random(3)
    pieces = codec.PieceBytes(model)
    for low, high in ((0, 5), (3, 259), (3, 32_000), (0, 32_000)):
        for _ in range(300):
            ids = np.array([pick.randrange(low, high) for _ in range(pick.randrange(1, 9))], np.int32)
            assert pieces.decode(ids) == model.decode(ids.tolist())


def test_full_table_is_refilled(monkeypatch):
    monkeypatch.setattr(codec, "TABLE_SIZE", 3)
    model = codec.load_model(MODEL)
    table = codec.ChunkTable(model)
    for text in ("a b c", "c d e", "a b c d e f", "z" * 300):
        assert np.frombuffer(table.encode([text])[0], np.int32).tolist() == model.encode(text)
        assert len(table.ids) <= 6


def test_columns_are_kept_and_clashing_ones_replaced(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    model = codec.load_model(MODEL)
    got = codec.decode_ids(codec.encode_texts(docs, MODEL), MODEL).orderBy("doc_id").collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "ids", "decoded"}
    for r, text in zip(got, TEXTS, strict=True):
        assert r.ids == model.encode(text or "") and r.decoded == model.decode(r.ids)
    assert codec.encode_texts(docs.limit(0), MODEL).count() == 0


def test_digests(spark, odd):
    model = codec.load_model(MODEL)
    texts = {(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    want = set()
    for i, text in texts:
        ids = model.encode(text)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        want.add((i, len(ids), digest(",".join(map(str, ids))), digest(model.decode(ids))))
    assert {tuple(r) for r in codec.document_token_digests(spark, odd).collect()} == want
