"""From raw documents to token ids for training: the steps of a corpus build, in order.

Every step reads what the one before it kept, as Parquet in the session's shared
folder, so a failed run loses one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinloom.llm.common import documents, stored, tokenizer_file
from pinloom.llm.exact_dedup import drop_exact_duplicates
from pinloom.llm.language_id import identify, train
from pinloom.llm.sentencepiece_codec import MODEL, encode_texts
from pinloom.llm.similar_documents import drop_similar
from pinloom.llm.source_mixing import mix_sources


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the corpus's languages: noise, and texts without a letter."""
    return identify(docs, train(docs)).where("NOT rejected").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its runs of five words."""
    return drop_similar(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice; no document is left out."""
    return mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode_texts(docs, tokenizer_file(MODEL))


STAGES = [
    ("language identification", keep_languages),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", balance_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the documents of a dataset folder; returns the encoded documents."""
    docs = documents(spark, sf_dir)
    for name, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
