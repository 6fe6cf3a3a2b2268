"""Reproducible global shuffles into shards.

Rows are numbered by their key over the whole table. A Feistel network over
these numbers is a pseudo-random permutation that needs no shuffled copy of the
data: the shard and the slot of row ``i`` follow from ``i``, the number of rows
and the seed alone, and any reader can compute them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinloom.llm.common import documents, stored

ROUNDS = 4
#: Factor pairs tried to fit the permuted domain closely around the row count.
FACTOR_TRIES = 4096


def domain(rows: int) -> tuple[int, int]:
    """Two near-equal factors whose product is at least ``rows`` and as close to it as can be found."""
    root = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    pairs = ((a, max(1, -(-rows // a))) for a in range(root, root + FACTOR_TRIES))
    return min(pairs, key=lambda p: (p[0] * p[1], p[0]))


def _pass(value: Column, left: int, right: int, seed: int) -> Column:
    """One pass of the Feistel network over the numbers below ``left * right``.

    A number is split into halves below ``left`` and ``right``. Every round adds
    a hash of one half to the other, modulo its size; each round can be undone,
    so the pass is a permutation.
    """
    low, high = value % left, F.call_function("div", value, F.lit(left))
    for i in range(ROUNDS):
        key = F.lit(seed + i)
        if i % 2:
            high = F.pmod(high + F.pmod(F.xxhash64(low, key), F.lit(right)), F.lit(right))
        else:
            low = F.pmod(low + F.pmod(F.xxhash64(high, key), F.lit(left)), F.lit(left))
    return high * left + low


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The place of row ``number`` (0 to ``rows - 1``) in a pseudo-random permutation of all rows.

    The network permutes a domain slightly larger than the table. A number that
    lands beyond the table walks on along its cycle until it is inside again.
    A cycle meets each outside number at most once, so as many steps as there
    are outside numbers always suffice.
    """
    left, right = domain(rows)
    spare = left * right - rows
    first = _pass(number.cast("long"), left, right, seed)
    if not spare:
        return first
    steps = F.sequence(F.lit(1), F.lit(spare))
    walked = F.aggregate(steps, first, lambda at, _: F.when(at < rows, at).otherwise(_pass(at, left, right, seed)))
    return F.when(first < rows, first).otherwise(walked)


def number_rows(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """``df`` with each row's place, from 0, in the order of the given columns (null first).

    The table is range-partitioned and sorted, so no task holds more than its
    range; the numbers do not depend on where the ranges are cut.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("__at", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("__at", 33)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(part.alias("__part"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    )
    place = F.col("__start") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    joined = ranged.withColumn("__part", part).join(F.broadcast(starts), "__part")  # a row for each task
    return joined.withColumn(name, place).drop("__part", "__start", "__at")


def shard_rows(df: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot``, dealt out from a permutation of all rows.

    Shard sizes differ by one row at most, and the slots of each shard run from
    0 without a gap. ``order`` has to tell different rows apart; rows equal in
    all its columns may swap places. Columns named shard or slot are replaced.
    """
    numbered = number_rows(df.drop("shard", "slot"), order, "__number")
    rows = numbered.count()
    place = permuted(F.col("__number"), rows, seed)
    return (
        numbered.withColumn("__place", place)
        .withColumn("shard", (F.col("__place") % shards).cast("int"))
        .withColumn("slot", F.call_function("div", F.col("__place"), F.lit(shards)))
        .drop("__number", "__place")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` as Parquet, a folder per shard, files in slot order.

    The path must be new. Large shards are split over several files.
    """
    ranged = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ranged.write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str, shards: int = 24, seed: int = 0) -> DataFrame:
    """Each document's shard and slot, with its stored size and checksum.

    Size is the text's UTF-8 bytes plus 8 for the id; a null text has no bytes.
    The law that holds is ``rows``: shard sizes are at most one row apart, so
    there is no assignment for a grown number of shards.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return shard_rows(rows, shards, ["doc_id", "size", "text_crc32"], seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
