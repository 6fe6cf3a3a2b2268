"""Joining documents whose word n-grams overlap, by Jaccard similarity, without missing a link.

The overlaps are a product of the document by n-gram incidence matrix with
itself. Most of it is known to be too small beforehand. Two similar sets of
known sizes differ in few elements. Cut into more parts than that, by value,
they agree in a whole part, so only documents that share the hash of a part can
be similar. Parts are made large, so that a shared passage alone seldom fills one.
Many documents still share a part by chance, and more of them the larger a corpus is.
So those that share a part are first compared by short sketches of their sets, which
show that most pairs differ in too many elements. Pairs that are left form clusters.
The product is computed inside each cluster, in blocks of documents of similar size, and pairs below the bound that
follows from their sizes are dropped. Documents with equal sets are joined first and count as
one from there on.

Only the links that hold a block together leave it, so a large group of copies
gives as many rows as it has members, not as it has pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinloom.llm.common import documents, stored, text_slices
from pinloom.llm.components import components
from pinloom.llm.shingles import mix, shingle_hashes, word_hashes

#: Documents and set elements in one block of a cluster; both bound a task's memory.
BLOCK_ROWS, BLOCK_ELEMENTS = 1500, 4_000_000
#: How many times as many of them are in a block when sketches are compared, which are that much smaller.
SKETCHED = 16
#: Documents whose sketches are compared with those of a block at a time.
SKETCH_ROWS = 64
#: Cells in a group of a cut, and the fewest elements that a part should hold, best first.
CELLS, LEAST_HELD = 3, (3, 2, 1)
#: Columns of the incidence matrix multiplied at a time.
COLUMNS = 2048


def shingle_set(text: bytes, words: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text)[0], words))


class Parts:
    """How sets are cut so that similar ones agree in a part.

    Sizes are classed so that similar sets are in the same class or in
    neighbouring ones. Each set is cut for its own class and for the next, and a
    pair meets in the class of its larger set.

    A cut makes more groups of ``CELLS`` cells than half the elements in which
    similar sets can differ. So one group differs in one cell at most, and a part
    is a group without one of its cells.
    """

    def __init__(self, percent: int):
        self.percent, self.ratio = percent, math.log(100 / percent) * 1.000001

    def size_class(self, size: int) -> int:
        return int(math.log(size) / self.ratio)

    def differences(self, size_class: int) -> int:
        """The most elements in which similar sets differ if the larger one is in this class."""
        largest = math.floor(math.exp((size_class + 1) * self.ratio)) + 1
        return 2 * largest * (100 - self.percent) // (100 + self.percent)

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Hashes of the parts of a sorted set: even in its own size class, odd in the next."""
        own, found = self.size_class(len(elements)), []
        for size_class in (own, own + 1):
            most = self.differences(size_class)
            if not most:
                continue  # only equal sets are similar
            groups = most // 2 + 2 + most // 16
            cell = ((elements >> np.uint64(32)) * np.uint64(groups * CELLS) >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            hashes = np.zeros(groups * CELLS, np.uint64)
            hashes[cell[starts]] = mix(np.add.reduceat(mix(elements), starts))
            hashes, sizes = hashes.reshape(groups, CELLS), np.bincount(cell, minlength=groups * CELLS).reshape(groups, CELLS)
            rest, held = hashes.sum(1, keepdims=True) - hashes, sizes.sum(1, keepdims=True) - sizes
            # Small parts agree by chance, so they are left out where enough groups have larger ones.
            least = next((k for k in LEAST_HELD if np.count_nonzero(held.min(1) >= k) > most // 2), 0)
            tag = np.arange(groups * CELLS, dtype=np.uint64).reshape(groups, CELLS) + np.uint64(size_class << 40)
            made = [mix(rest ^ mix(tag))[held >= max(least, 1)]]
            if not least:
                # So many parts are empty that these may be the ones that agree. Sets of which this
                # holds also meet in one of their first elements: a similar set cannot lack them all.
                first = elements[: len(elements) - -(-len(elements) * self.percent // 100) + 1]
                made.append(mix(first + np.uint64(size_class)))
            found += [part & ~np.uint64(1) | np.uint64(size_class - own) for part in made]
        return np.concatenate(found) if found else elements[:0]


def _sizes(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch, "text"):
            sets = [shingle_set(t or b"", words) for t in piece.column("text").cast(pa.binary()).to_pylist()]
            digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
            sketches = [sketch(x).tobytes() for x in sets]
            columns = [pa.array([len(x) for x in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([piece.column("id"), *columns], ["id", "n_shingles", "digest", "sketch"])


def _signatures(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    parts = Parts(percent)
    for batch in batches:
        for piece in text_slices(batch, "text"):
            sets = [shingle_set(t or b"", words) for t in piece.column("text").cast(pa.binary()).to_pylist()]
            cuts = pa.array([parts.signatures(x).view(np.int64) if len(x) else [] for x in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([piece.column("id"), cuts], ["id", "cuts"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch, "text"):
            sets = [shingle_set(t or b"", words).view(np.int64) for t in piece.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "elements"])


def sketch(elements: np.ndarray) -> np.ndarray:
    """For each of two to four bits an element: whether an odd number of elements falls on it.

    An element that only one of two sets holds changes one bit, so sets differ in
    at least as many elements as their sketches in bits.
    """
    bits = 64 << max(0, (len(elements) - 1).bit_length() - 5)
    places = (elements & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1 > 0, bitorder="little").view(np.uint64)


def folded(sketched: np.ndarray, width: int) -> np.ndarray:
    """The sketch that the same set has in fewer bits: ``width`` numbers of 64."""
    return np.bitwise_xor.reduce(sketched.reshape(-1, width))


def overlaps(rows: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``rows`` shares with each of ``others``: a matrix product in blocks of columns."""
    values = np.concatenate([*rows, *others])
    owner = np.repeat(np.arange(len(rows) + len(others)), [len(x) for x in (*rows, *others)])
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(rows), len(others)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((len(rows) + len(others), COLUMNS), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        out += block[: len(rows)] @ block[len(rows) :].T
    return out


def spanning_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (row, column) of a matrix of links that connect the same rows and columns as all of them."""
    rows, columns = np.ones(similar.shape[0], bool), np.ones(similar.shape[1], bool)
    found = []
    for start in range(len(rows)):
        queue = [start] if rows[start] else []
        rows[start] = False
        for i in queue:
            for j in np.flatnonzero(similar[i] & columns):
                columns[j] = False
                found.append((i, j))
                for k in np.flatnonzero(similar[:, j] & rows):
                    rows[k] = False
                    found.append((k, j))
                    queue.append(k)
    return found


def _block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links between the two blocks of documents in a table (or within the one)."""
    ids, side = table.column("id").to_numpy(), table.column("side").to_numpy()
    sets = [np.asarray(x, np.int64) for x in table.column("elements").combine_chunks().to_numpy(zero_copy_only=False)]
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if side.any() else left
    shared = overlaps([sets[i] for i in left], [sets[j] for j in right])
    sizes = np.array([len(s) for s in sets], np.float64)
    similar = 100 * shared >= percent * (sizes[left][:, None] + sizes[right][None, :] - shared)
    links = [(ids[left[i]], ids[right[j]]) for i, j in spanning_links(similar) if ids[left[i]] != ids[right[j]]]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _sketch_links(table: pa.Table, percent: int) -> pa.Table:
    """Links between the two blocks of documents in a table (or within the one) that sketches do not rule out."""
    table = table.sort_by("n")
    ids, sizes, side = (table.column(name).to_numpy() for name in ("id", "n", "side"))
    sketches = [np.frombuffer(x, np.uint64) for x in table.column("sketch").to_pylist()]
    widths, joined, links = np.array([len(x) for x in sketches]), np.arange(len(ids)), []
    for width in np.unique(widths):
        # The larger a set, the wider its sketch: each document meets those after it in its own width.
        first, last = np.searchsorted(widths, [width, width + 1])
        end = np.searchsorted(sizes * percent, 100 * sizes[last - 1], side="right")
        numbers = np.stack([folded(x, width) for x in sketches[first:end]], axis=1)
        for start in range(first, last, SKETCH_ROWS):
            rows = slice(start, min(start + SKETCH_ROWS, last))
            others = slice(start, np.searchsorted(sizes * percent, 100 * sizes[rows.stop - 1], side="right"))
            differ = np.zeros((rows.stop - start, others.stop - start), np.int32)
            for x in numbers:
                differ += np.bitwise_count(x[rows.start - first : rows.stop - first, None] ^ x[None, start - first : others.stop - first])
            near = differ * (100 + percent) <= (sizes[rows, None] + sizes[None, others]) * (100 - percent)
            if side.any():
                near &= side[rows, None] != side[None, others]
            # What is joined already needs no further link, so a large group gives as many links as it has members.
            near &= joined[rows, None] != joined[None, others]
            for i, j in spanning_links(near):
                if joined[start + i] != joined[start + j]:
                    links.append((ids[start + i], ids[start + j]))
                    joined[joined == joined[start + j]] = joined[start + i]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _fewer_links(firsts: DataFrame) -> DataFrame:
    """Links that join the same documents as these from documents (``b``) to others (``a``).

    In a group of near copies, one document is linked once for each first one of its parts.
    It stays linked to the smallest of them, and so do the others. Most documents
    of the group give the same few links. What is gathered for
    a document is bounded by the parts of its text.
    """
    shared = firsts.groupBy("b").agg(F.min("a").alias("a"), F.collect_set("a").alias("others"))
    return shared.select("a", F.explode(F.array_union("others", F.array("b"))).alias("b")).where("a <> b").distinct()


def _block_pairs(clusters: DataFrame, percent: int, times: int = 1) -> DataFrame:
    """The pairs of blocks (``block``, ``other``) to compare in each cluster (``id``, ``n``, ``component``).

    A row for each document of a pair, whose ``side`` is 0 in the first block and 1 in the second.
    Blocks are ``times`` as large as those in which whole sets are compared.
    """
    by_size = Window.partitionBy("component").orderBy("n", "id").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.greatest(
        F.coalesce(F.sum("n").over(by_size), F.lit(0)) / (times * BLOCK_ELEMENTS),
        F.count(F.lit(1)).over(by_size) / (times * BLOCK_ROWS),
    )
    placed = stored(clusters.withColumn("block", F.floor(filled)), "cluster-blocks")
    blocks = placed.groupBy("component", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    other = blocks.select("component", F.col("block").alias("other"), F.col("least").alias("other_least"))
    pairs = blocks.join(other, "component").where(
        (F.col("block") <= F.col("other")) & (F.col("most") * 100 >= F.col("other_least") * percent)
    )
    sides = pairs.select("component", "block", "other", F.col("block").alias("own"), F.lit(0).alias("side")).union(
        pairs.where("block < other").select("component", "block", "other", "other", F.lit(1))
    )
    at = placed.withColumnRenamed("block", "own").join(sides, ["component", "own"])
    return at.select("id", "n", "component", "block", "other", "side")


def _hopeful_links(firsts: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that hold documents together that share a part and may be similar by their sketches.

    ``firsts`` links documents (``b``) to the first ones of their parts (``a``). All documents of a part
    meet at its first one. They are not joined any further, so chance links never add up to chains.
    """
    met = firsts.distinct().select(F.col("a").alias("component"), F.explode(F.array("a", "b")).alias("id")).distinct()
    blocks = _block_pairs(met.join(sketches.select("id", "n"), "id"), percent, SKETCHED)
    return (
        blocks.join(sketches.select("id", "sketch"), "id")
        .groupBy("component", "block", "other")
        .applyInArrow(lambda table: _sketch_links(table, percent), "a long, b long")
    )


def _links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """The links (``a``, ``b``) that hold similar documents of each cluster (``id``, ``n``, ``component``) together."""
    texts = docs.join(clusters.select("id"), "id", "left_semi").dropDuplicates(["id"])
    sets = texts.mapInArrow(lambda it: _sets(it, words), "id long, elements array<long>")
    return (
        sets.join(_block_pairs(clusters, percent), "id")
        .groupBy("component", "block", "other")
        .applyInArrow(lambda table: _block_links(table, percent), "a long, b long")
    )


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id that it reaches over links.

    Words lie between ASCII white space, with A to Z lower-cased. A document's
    set holds its runs of ``words`` words; with fewer words, the whole sequence.
    Two documents link when their sets' Jaccard similarity is at least
    ``percent`` per cent. Null and wordless texts have an empty set and link with
    nothing. Rows with one id count as one document; a null id stays alone with
    a null component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(lambda it: _sizes(it, words), "id long, n_shingles long, digest binary, sketch binary"), "shingle-sets")

    # Equal sets first: one document of each, the leader, takes part in what follows.
    equal = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("copies"))
    equal = stored(equal.where("copies > 1").select("digest", "leader"), "equal-sets")
    copies = stored(signed.select("id", "digest").join(equal, "digest").where("id > leader").select("id").distinct(), "copies")
    leaders = signed.where("id IS NOT NULL").join(copies, "id", "left_anti")

    # A part links its documents to the first whose own size class it belongs to; without one there is nothing to link.
    left = texts.where("id IS NOT NULL").join(copies, "id", "left_anti")
    cut = left.mapInArrow(lambda it: _signatures(it, words, percent), "id long, cuts array<long>").select("id", F.explode("cuts").alias("cut"))
    parts = cut.select(F.shiftright("cut", 1).alias("part"), "id", (F.col("cut") % 2 != 0).alias("next"))
    so_far = Window.partitionBy("part").orderBy("next", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = parts.select(F.first("id").over(so_far).alias("a"), F.first("next").over(so_far).alias("none"), F.col("id").alias("b"))
    sketches = leaders.groupBy("id").agg(F.max(F.struct(F.col("n_shingles").alias("n"), "sketch")).alias("own"))
    sketches = stored(sketches.select("id", "own.n", "own.sketch"), "sketches")
    near = _fewer_links(_hopeful_links(first.where("NOT none AND a <> b").select("a", "b"), sketches, percent))
    links = _links(texts, components(near).join(sketches.select("id", "n"), "id"), words, percent)
    joined = components(links).select(F.col("id").alias("leader"), "component")

    rows = signed.select("id", "n_shingles", "digest").join(equal, "digest", "left").withColumn("leader", F.coalesce("leader", "id"))
    return rows.join(joined, "leader", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "leader").alias("component_id")
    )


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that link, directly or over others, to one with a smaller id; columns unchanged."""
    groups = similar_groups(docs, words, percent, id_column, text_column)
    later = stored(groups.where(F.col(id_column) > F.col("component_id")).select(id_column).distinct(), "similar-documents")
    return docs.join(later, id_column, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their runs of four words."""
    return similar_groups(documents(spark, folder), words=4, percent=85)
