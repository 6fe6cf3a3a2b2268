"""Ranked lexical search over impact-sorted lists, reading them from the top only (NRA).

The index holds, for each segment of documents and each term, the documents
with the term, the one that gains most from it first. A search reads the lists
of its terms side by side. What it has read gives each document a lower bound
of its score, and the next entry of every list an upper one. It reads on until
no other document can come into the result and every score in it is final.

All arithmetic is in whole numbers, so scores do not depend on how documents
are dealt out to segments and tasks, and results merge exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinloom.llm.common import documents, stored, text_slices
from pinloom.llm.shingles import word_hashes
from pinloom.sources.tables import read_table

#: Bytes between terms: ASCII but for digits and letters.
BETWEEN = np.arange(256) < 128
BETWEEN[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = False
#: Share of a document's length in the correction for length, in per cent.
LENGTH_SHARE = 50
#: Text in a segment, and query terms sent to the tasks at a time.
SEGMENT_BYTES, QUERY_TERMS = 8 << 20, 1_000_000
#: Entries read of each list at first; every further step reads four times as many.
FIRST_READ = 64
SEGMENT = "ids array<long>, terms array<long>, starts array<int>, docs array<int>, gains array<int>"


def _terms(texts: pa.Array) -> list[np.ndarray]:
    return [word_hashes(t or b"", BETWEEN)[0].view(np.int64) for t in texts.cast(pa.binary()).to_pylist()]


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task have terms, and how many terms they have."""
    rows = terms = 0
    for batch in batches:
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            gap = np.concatenate([[True], BETWEEN[np.frombuffer(text or b"", np.uint8)]])
            found = int(np.count_nonzero(gap[:-1] & ~gap[1:]))
            rows, terms = rows + (found > 0), terms + found
    yield pa.RecordBatch.from_arrays([pa.array([rows], pa.int64()), pa.array([terms], pa.int64())], ["rows", "terms"])


def gains(times: np.ndarray, lengths: np.ndarray, rows: int, terms: int) -> np.ndarray:
    """What a term adds to documents of some lengths that have it some times, before the term's weight."""
    length = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * rows // terms
    return 1_000_000_000 * times // (1000 * times + 20 * length)


def _index(batches: Iterator[pa.RecordBatch], rows: int, terms: int) -> Iterator[pa.RecordBatch]:
    """Impact-sorted lists of each slice of documents."""
    for batch in batches:
        for part in text_slices(batch, "text", SEGMENT_BYTES):
            yield _segment(part, rows, terms)


def _segment(part: pa.RecordBatch, rows: int, terms: int) -> pa.RecordBatch:
    """The lists of one slice. Arrays of a number for each term are let go as soon as they are used up."""
    texts = _terms(part.column("text"))
    lengths = np.array([len(t) for t in texts], np.int64)
    entry = np.concatenate(texts)
    del texts
    names, entry = np.unique(entry, return_inverse=True)
    entry *= len(lengths)
    entry += np.repeat(np.arange(len(lengths)), lengths)
    entry, times = np.unique(entry, return_counts=True)
    term, doc = np.divmod(entry, len(lengths))
    del entry
    gain = gains(times, lengths[doc], rows, terms)
    del times
    order = np.argsort((term << 20) - gain, kind="stable")  # a gain is below 2**20
    starts = np.searchsorted(term, np.arange(len(names) + 1))
    del term
    ids = part.column("id").to_numpy(zero_copy_only=False)
    columns = [ids, names, starts.astype(np.int32), doc[order].astype(np.int32), gain[order].astype(np.int32)]
    arrays = [pa.array([c], pa.list_(pa.from_numpy_dtype(c.dtype))) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, ["ids", "terms", "starts", "docs", "gains"])


@dataclass(frozen=True)
class RankedIndex:
    """Stored segments, the number of documents with a term, and that of all their terms."""

    segments: DataFrame
    rows: int
    terms: int


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> RankedIndex:
    """Index whole texts. Rows with a null id are left out; other columns are ignored."""
    named = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = named.select("text").mapInArrow(_lengths, "rows long, terms long").agg(F.sum("rows"), F.sum("terms")).first()
    rows, terms = (n or 0 for n in found)
    return RankedIndex(stored(named.mapInArrow(lambda it: _index(it, rows, max(terms, 1)), SEGMENT), "ranked-index"), rows, terms)


def _holding(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents hold each of some terms (sorted)."""
    total = np.zeros(len(terms), np.int64)
    for batch in batches:
        for names, starts in zip(batch.column("terms"), batch.column("starts"), strict=True):
            _, at, own = np.intersect1d(terms, names.values.to_numpy(), assume_unique=True, return_indices=True)
            total[at] += np.diff(starts.values.to_numpy())[own]
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total)], ["term", "n"])


def resolve(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the best ``k`` of ``size`` documents, with their final scores.

    A list holds documents and what each adds to its score, the highest first.
    Only scores above 0 and from ``least`` up matter. All documents that tie
    with the ``k``-th one are returned.
    """
    lower, unread = np.zeros(size, np.int64), np.ones((len(lists), size), bool)
    wanted, read, step = np.arange(size), 0, FIRST_READ
    while True:
        coming = np.zeros(len(lists), np.int64)  # the most that each list can still add
        for i, (docs, scores) in enumerate(lists):
            part = docs[read : read + step]
            lower[part] += scores[read : read + step]
            unread[i, part] = False
            if read + step < len(docs):
                coming[i] = scores[read + step]
        read, step = read + step, 4 * step
        if len(wanted) >= k:
            least = max(least, int(np.partition(lower[wanted], -k)[-k]))
        upper = lower[wanted] + coming @ unread[:, wanted]
        still = upper >= max(least, 1)
        wanted, upper = wanted[still], upper[still]
        if (upper == lower[wanted]).all():
            return wanted, upper


def _search(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], terms: np.ndarray, weights: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents of a task for each query, given as places in ``terms``."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    for batch in batches:
        for row in range(batch.num_rows):
            ids, names, starts, docs, gain = (c[row].values.to_numpy() for c in batch.columns)
            place = np.full(len(terms), -1)
            _, at, own = np.intersect1d(terms, names, assume_unique=True, return_indices=True)
            place[at] = own
            for q, asked in enumerate(queries):
                asked = asked[place[asked] >= 0]
                ranges = [(w, slice(starts[i], starts[i + 1])) for w, i in zip(weights[asked], place[asked], strict=True)]
                scores, found = best[q]
                new, score = resolve([(docs[r], w * gain[r]) for w, r in ranges], len(ids), k, scores[-1] if len(scores) == k else 0)
                scores, found = np.concatenate([scores, score]), np.concatenate([found, ids[new]])
                top = np.lexsort((found, -scores))[:k]
                best[q] = scores[top], found[top]
    query = np.repeat(np.arange(len(queries)), [len(ids) for _, ids in best])
    scores, ids = (np.concatenate([b[i] for b in best]) for i in (0, 1))
    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "id", "score"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [np.unique(t) for t in _terms(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(terms, pa.list_(pa.int64()))], ["id", "terms"])


def rank(index: RankedIndex, queries: DataFrame, k: int = 50, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The best ``k`` documents for each query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms count once each. Rows with the same query id, null included, form one
    query with the terms of all. Equal scores are ordered by document id. Documents without
    any of the terms are no results, so a query without terms has none.
    """
    spark = index.segments.sparkSession
    named = queries.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = named.mapInArrow(_query_terms, "id long, terms array<long>").groupBy("id")
    asked = stored(asked.agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms")).where(F.size("terms") > 0), "ranked-queries")
    blocks = 1 + (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS
    results = spark.createDataFrame([], "query_id long, id long, score long")
    for block in range(blocks if index.rows else 0):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()  # about QUERY_TERMS terms
        if part:
            results = results.union(_block(index, part, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias("doc_id"), "score")


def _block(index: RankedIndex, part: list, k: int) -> DataFrame:
    """The best documents of every task for a block of queries."""
    context = index.segments.sparkSession.sparkContext
    terms = np.unique(np.concatenate([r.terms for r in part]))
    shared = context.broadcast(terms)
    held = index.segments.select("terms", "starts").mapInArrow(lambda it: _holding(it, shared.value), "term long, n long")
    held = dict(held.groupBy("term").agg(F.sum("n")).collect())
    weights = [math.floor(1000 * math.log((2 * index.rows + 2) / (2 * held[t] + 1))) for t in terms.tolist()]
    plan = context.broadcast(([np.searchsorted(terms, r.terms) for r in part], terms, np.array(weights, np.int64)))
    found = stored(index.segments.mapInArrow(lambda it: _search(it, *plan.value, k), "query long, id long, score long"), "ranked-results")
    ids = index.segments.sparkSession.createDataFrame([(i, r.id) for i, r in enumerate(part)], "query long, query_id long")
    return found.join(F.broadcast(ids), "query").select("query_id", "id", "score")  # a row for each query of the block


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to find leaked items by their words."""
    found = rank(build_index(documents(spark, folder)), read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")
