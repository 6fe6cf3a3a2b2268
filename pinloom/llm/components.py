"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinloom.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) of every id in the links (``a``, ``b``): the smallest id that it reaches.

    Each pass merges every id into the neighbour that comes first in a random
    order, and keeps only the links between what is left. So links and ids
    shrink by a fixed share on average, whatever the graph looks like, and all passes
    together cost little more than the first. Two passes share an order: the second
    ends what the first has turned into stars.
    """
    near = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    passes = []
    while near.limit(1).count():
        place = lambda name, seed=len(passes) // 2: F.struct(F.xxhash64(name, F.lit(seed)).alias("place"), F.col(name).alias("id"))
        both = near.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        into = both.groupBy(F.col("a").alias("id"), place("a").alias("own")).agg(F.min(place("b")).alias("other"))
        into = stored(into.select("id", F.least("own", "other")["id"].alias("into")), "merged")
        passes.append(into)
        left = near.join(into.select(F.col("id").alias("a"), F.col("into").alias("c")), "a")
        left = left.join(into.select(F.col("id").alias("b"), F.col("into").alias("d")), "b").where("c <> d")
        near = stored(left.select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links")
    if not passes:
        return near.select(F.col("a").alias("id"), F.col("b").alias("component"))
    ends = passes.pop()
    while passes:  # an id ends where the one that it was merged into ends
        later = ends.select(F.col("id").alias("into"), F.col("into").alias("end"))
        ends = stored(passes.pop().join(later, "into", "left").select("id", F.coalesce("end", "into").alias("into")), "merged")
    smallest = ends.groupBy("into").agg(F.min("id").alias("component"))
    return stored(ends.join(smallest, "into").select("id", "component"), "labels")
