"""Encoding texts with a SentencePiece model, and decoding them, by distinct words.

No piece of a model that splits on white space goes on from a word into the next
white-space marker. A text therefore falls apart before each run of markers, and
its chunks can be segmented alone. Words repeat, so each task keeps a table of
distinct chunks, sends only new ones through the model, and joins their ids back
by position.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from pinloom.llm.common import documents, text_slices, tokenizer_file

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
#: Further white space of a chunk and its word; the first white space of each chunk is left out.
CHUNK = re.compile(f"[ {MARKER}]([ {MARKER}]*[^ {MARKER}]*)")
#: Distinct chunks kept by a task; a full table is emptied and filled anew.
TABLE_SIZE = 300_000
#: Longer chunks are segmented each time instead of being kept.
LONG_CHUNK = 200


@functools.cache
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """The model of a file, checked once per process for what segmenting by chunks relies on."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    rules = proto.normalizer_spec
    plain = rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
    if not plain or any(re.search(f"[^{MARKER}]{MARKER}", p.piece) for p in proto.pieces):
        raise ValueError(f"{path}: texts cannot be segmented word by word with this model")
    return sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())


def split_chunks(text: str) -> list[str]:
    """The chunks of a text, each without its first white-space marker.

    The model puts a marker before the text, so every chunk starts with one.
    """
    if not text:
        return []
    if text[0] == " " or "  " in text or MARKER in text:
        return CHUNK.findall(" " + text)
    return text.split(" ")


class ChunkTable:
    """Ids of distinct chunks, as the bytes of 32-bit integers."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model, self.ids = model, {}
        self.lone_marker = np.array([model.piece_to_id(MARKER)], np.int32).tobytes()

    def _segment(self, chunks: list[str]) -> list[bytes]:
        found = self.model.encode(chunks, num_threads=1)
        # The model adds the marker to every chunk but the empty one.
        return [np.array(i, np.int32).tobytes() if c else self.lone_marker for c, i in zip(chunks, found, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        chunks = [split_chunks(t) for t in texts]
        new = list({c for words in chunks for c in words} - self.ids.keys())
        if len(self.ids) + len(new) > TABLE_SIZE:
            self.ids = {}
            new = list({c for words in chunks for c in words})
        self.ids.update(zip(new, self._segment(new), strict=True))
        out = [b"".join(map(self.ids.__getitem__, words)) for words in chunks]
        for c in new:
            if len(c) > LONG_CHUNK:
                del self.ids[c]
        return out


def _lists(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def encode_texts(docs: DataFrame, model_file: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text, as the library's own ``encode`` gives them.

    No begin or end ids are added. A null text counts as empty and has no ids.
    A column already named like ``ids_column`` is replaced.
    """
    rows = docs.drop(ids_column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(load_model(model_file))
        for batch in batches:
            for part in text_slices(batch, text_column):
                texts = [t or "" for t in part.column(text_column).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, _lists(table.encode(texts))], [*part.schema.names, ids_column]
                )

    return rows.mapInArrow(encode, StructType([*rows.schema.fields, StructField(ids_column, ArrayType(IntegerType()))]))


class PieceBytes:
    """Text bytes of every piece, to decode many ids at once."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model, size = model, model.get_piece_size()
        pieces = [
            bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(MARKER, " ").encode()
            for i, p in enumerate(map(model.id_to_piece, range(size)))
        ]
        self.special = np.array([model.is_control(i) or model.is_unknown(i) for i in range(size)])
        self.sizes = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.all = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        if self.special[ids].any():
            return self.model.decode(ids.tolist())
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        raw = self.all[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()
        try:
            return raw.decode().removeprefix(" ")
        except UnicodeDecodeError:  # ids that no encoder made
            return self.model.decode(ids.tolist())


def decode_ids(rows: DataFrame, model_file: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """``rows`` with the text of each list of ids, as the library's own ``decode`` gives it.

    A null or empty list gives the empty text. A column already named like
    ``text_column`` is replaced.
    """
    rows = rows.drop(text_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceBytes(load_model(model_file))
        for batch in batches:
            lists = batch.column(ids_column)
            texts = [pieces.decode(i.values.to_numpy()) if i.is_valid and len(i) else "" for i in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_column])

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField(text_column, StringType())]))


def document_token_digests(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Per document: its number of ids, and SHA-256 of the ids (decimal, joined by commas) and of the decoded text."""
    path = model_file or tokenizer_file(MODEL)
    encoded = encode_texts(documents(spark, folder).select("doc_id", "text"), path).drop("text")
    return decode_ids(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
