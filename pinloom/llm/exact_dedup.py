"""Exact deduplication with the frequent texts split off.

A few texts (boilerplate, error pages) can make up a large share of a corpus,
and shuffling by content would send each of them to one task. So the digests
are first summarised with Misra-Gries counters, which are sure to contain every
digest above a known share of the rows. Their exact group sizes and winners fit
a small table that is broadcast, and their copies are resolved where they are
read. Only the remaining digests are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinloom.llm.common import documents, stored

#: Misra-Gries counters kept per task and after merging; also the most rows ever broadcast.
COUNTERS = 1000


def normalised_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def shrink(counts: dict, size: int) -> dict:
    """Lower all counters by the (size + 1)-th largest and drop those that reach zero."""
    if len(counts) <= size:
        return counts
    cut = sorted(counts.values(), reverse=True)[size]
    return {k: n - cut for k, n in counts.items() if n > cut}


def _summaries(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    counts: dict = {}
    for batch in batches:
        for digest, n in Counter(batch.column(0).to_pylist()).items():
            counts[digest] = counts.get(digest, 0) + n
        counts = shrink(counts, size)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["digest", "n"]
    )


def frequent_digests(rows: DataFrame, size: int = COUNTERS) -> DataFrame:
    """At most ``size`` values of ``digest``, with every one that exceeds 1/(size + 1) of the rows.

    Each task summarises its rows; the summaries are added up, and the
    (size + 1)-th largest sum is taken off, as when merging two summaries.
    """
    parts = rows.select("digest").mapInArrow(lambda it: _summaries(it, size), "digest binary, n long")
    sums = parts.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(size + 1)
    cut = Window.orderBy(F.desc("n"), "digest")
    return (
        sums.withColumn("place", F.row_number().over(cut))
        .withColumn("cut", F.max(F.when(F.col("place") == size + 1, F.col("n"))).over(Window.partitionBy()))
        .where(F.col("n") > F.coalesce("cut", F.lit(0)))
        .select("digest")
    )


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest: its size and its first row, by id (null last) and then by row number."""
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row"))
    return rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), first.alias("first"))


def exact_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """One row per document: its id, the id that stays, group size, whether it stays, and the text's SHA-256.

    Texts are equal when identical after :func:`normalised_text`; null is the
    empty text. The smallest id stays. Null ids come last; among equal ids
    exactly one row stays. An empty table gives an empty result, and columns
    other than the two named are ignored.
    """
    digest = F.unhex(F.sha2(normalised_text(F.col(text_column)), 256))
    rows = docs.select(F.col(id_column).alias("id"), digest.alias("digest"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "text-digests")

    frequent = stored(frequent_digests(rows, counters), "frequent-digests")
    heavy = F.broadcast(stored(_winners(rows.join(F.broadcast(frequent), "digest", "left_semi")), "frequent-winners"))
    rest = rows.join(F.broadcast(frequent), "digest", "left_anti")
    resolved = rows.join(heavy, "digest").unionByName(rest.join(_winners(rest), "digest"))
    return resolved.select(
        F.col("id").alias(id_column),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """The documents without later copies of equal texts, with their columns unchanged.

    Same rule as :func:`exact_groups`. Copies of frequent texts go where they
    are read, unless they carry the winning id; then the ordinary shuffle by
    digest leaves one row of each text.
    """
    mark, columns = "__digest", docs.columns
    marked = docs.withColumn(mark, F.unhex(F.sha2(normalised_text(F.col(text_column)), 256)))
    rows = stored(marked.select(F.col(mark).alias("digest"), F.col(id_column).alias("id"), F.lit(0).alias("row")), "text-digests")
    frequent = F.broadcast(stored(frequent_digests(rows, counters), "frequent-digests"))
    heavy = stored(_winners(rows.join(frequent, "digest", "left_semi")), "frequent-winners")
    heavy = heavy.select(F.col("digest").alias(mark), F.col("first.id").alias("__winner"), F.lit(True).alias("__frequent"))
    left = marked.join(F.broadcast(heavy), mark, "left").where(
        F.col("__frequent").isNull() | F.col("__winner").eqNullSafe(F.col(id_column))
    )
    order = Window.partitionBy(mark).orderBy(F.col(id_column).asc_nulls_last())
    return left.withColumn("__place", F.row_number().over(order)).where("__place = 1").select(*columns)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_groups(documents(spark, folder))
