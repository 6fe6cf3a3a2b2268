"""Deleting runs of lines that an earlier place in the corpus already has.

Fingerprints are chosen by winnowing: of every few lines in a row that hold
``WINDOW`` words, the line with the smallest hash counts. Two texts that share
such a stretch choose the same line in it, so each shared stretch is sure to
have a common fingerprint. A fingerprint is joined to the first place where it
was chosen, never to all others, so a line that half of the corpus shares costs
a row per copy. From there the match is extended line by line both ways, and the
later run is deleted. The hashes of the lines around a fingerprint travel with
it, as no stretch lies further than a window from its fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinloom.llm.common import documents, stored, text_slices
from pinloom.llm.shingles import mix

#: Shortest run that is deleted, in lines that are not blank.
MIN_RUN = 2
#: Words in a window. Longer lines are windows of their own and always found; so is every repeated stretch of as many
#: words. Only shorter repeats between new lines can stay. With 1 every line counts, and none stays.
WINDOW = 4
#: Fingerprints held by more than one in so many places are joined where they are read; there are at most as many.
FREQUENT = 1000


def line_hashes(text: str) -> np.ndarray:
    """A hash of each line without the white space around it; 0 for a blank line."""
    lines = map(str.strip, text.split("\n"))
    return np.array([xxhash.xxh64_intdigest(line) | 1 if line else 0 for line in lines], np.uint64).view(np.int64)


def line_runs(lines: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, start, end) of every run of ``size`` lines that are not blank.

    Blank lines between them are part of the key. Those after a run end with it,
    so that no gap is left where it is deleted; those before the first line go with that.
    """
    at = np.flatnonzero(lines)
    n = len(at) - size + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    own = lines[at].view(np.uint64)
    keys = own[:n]
    for i in range(1, size):
        gap = at[i : n + i] - at[i - 1 : n + i - 1]
        keys = mix(keys + mix(own[i : n + i] + gap.astype(np.uint64)))
    start = np.concatenate([[0], at[1:n]])
    return keys.view(np.int64), start.astype(np.int32), np.append(at[size:], len(lines)).astype(np.int32)


def window_minima(keys: np.ndarray, words: np.ndarray, window: int) -> np.ndarray:
    """The places with the smallest key of each window: the fewest runs from a place on whose lines hold ``window`` words.

    ``words`` counts those of each line. The end of a text that fills no window
    belongs to the last one; a text shorter than a window is one.
    """
    n = len(keys)
    if not n:
        return np.zeros(0, np.int64)
    total = np.cumsum(words)
    last = np.searchsorted(total, (total - words)[:n] + window) - (len(words) - n)
    last = np.maximum(last, np.arange(n))
    full = np.flatnonzero(last < n)
    if not len(full):
        return np.array([np.argmin(keys)])
    least = full.copy()
    for i in range(1, window):  # every line has a word, so no window is longer
        other = np.minimum(full + i, last[full])
        least = np.where(keys[other] < keys[least], other, least)
    return np.unique(least)


def fingerprints(text: str, size: int, window: int) -> tuple[np.ndarray, ...]:
    """Key and start of each fingerprint, and what lies around it, nearest first.

    These are the keys of the ``window - 1`` runs before and after it (0 beyond the
    text), and where a match ends that reaches 0, 1, 2... runs back or forth.
    """
    lines = line_hashes(text)
    keys, start, end = line_runs(lines, size)
    split = text.split("\n")
    words = [len(split[i].split(None, window)) for i in np.flatnonzero(lines)]
    at = window_minima(keys, np.array(words, np.int64), window)
    steps = np.arange(window)
    back, forth = at[:, None] - steps, at[:, None] + steps
    around = np.concatenate([keys, np.zeros(window, np.int64)])  # places before the first and after the last are 0
    inside = lambda places: np.clip(places, 0, max(len(keys) - 1, 0))
    return keys[at], start[at], around[back[:, 1:]], around[forth[:, 1:]], start[inside(back)], end[inside(forth)]


def _scan(batches: Iterator[pa.RecordBatch], size: int, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            found = [fingerprints(t or "", size, window) for t in part.column("text").to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [_arrow(np.concatenate(c)) for c in zip(*found, strict=True)]
            ids = [part.column(c).take(rows) for c in ("id", "doc")]
            yield pa.RecordBatch.from_arrays([*ids, *columns], ["id", "doc", "key", "start", "before", "after", "starts", "ends"])


def _arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that touch or overlap, as one."""
    for batch in batches:
        out = []
        for runs in batch.column("__runs").to_pylist():
            whole = []
            for start, end in sorted((r["start"], r["end"]) for r in runs):
                if whole and start <= whole[-1]["end"]:
                    whole[-1]["end"] = max(end, whole[-1]["end"])
                else:
                    whole.append({"start": start, "end": end})
            out.append(whole)
        yield pa.RecordBatch.from_arrays([batch.column("__doc"), pa.array(out, batch.schema.field("__runs").type)], ["__doc", "__runs"])


def _later_runs(found: DataFrame) -> DataFrame:
    """The lines (``start`` to ``end``) of each document's runs that repeat an earlier place, extended both ways."""
    place = F.struct("id", "doc", "start", "before", "after")
    found = stored(found, "line-fingerprints")
    places = found.groupBy("key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    places = stored(places, "first-lines")
    often = F.col("n") > found.count() / FREQUENT
    frequent = F.broadcast(places.where(often))
    rest = found.join(frequent.select("key"), "key", "left_anti").join(places.where(~often), "key")
    later = found.join(frequent, "key").unionByName(rest).where(F.struct("id", "doc", "start") > F.struct("first.id", "first.doc", "first.start"))

    def reach(side: str) -> Column:
        same = F.zip_with(side, f"first.{side}", lambda a, b: (a == b) & (a != 0))
        return (F.array_position(F.array_append(same, F.lit(False)), False) - 1).cast("int")

    return later.select("doc", F.get("starts", reach("before")).alias("start"), F.get("ends", reach("after")).alias("end"))


def drop_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` without runs of at least ``min_run`` lines that occur earlier, and with ``n_lines`` and ``n_removed``.

    Earlier is a smaller id, or a line further up in the same text; null ids come
    first. Lines are compared without the white space around them, and blank
    lines do not count; those after a deleted line go with it. The first place of
    every line stays. Repeats of fewer than ``window`` words between new lines may
    stay; ``window=1`` finds all. Rows equal in id and text are treated alike. Null
    texts stay null, with no lines. Columns named like the two added ones are replaced.
    """
    doc = F.xxhash64(id_column, text_column)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), doc.alias("doc"), F.col(text_column).alias("text"))
    schema = "id long, doc long, key long, start int, before array<long>, after array<long>, starts array<int>, ends array<int>"
    repeated = _later_runs(texts.mapInArrow(lambda it: _scan(it, min_run, window), schema)).groupBy(F.col("doc").alias("__doc"))
    repeated = repeated.agg(F.collect_set(F.struct("start", "end")).alias("__runs"))
    removed = stored(repeated.mapInArrow(_merged, repeated.schema), "removed-lines")

    kept = docs.drop("n_lines", "n_removed")
    # The removed runs grow with the corpus, so texts are shuffled to them at every size.
    rows = kept.withColumn("__doc", doc).join(removed.hint("merge"), "__doc", "left")
    lines = F.split(text_column, "\n", -1)
    inside = lambda i: F.exists("__runs", lambda r: (i >= r["start"]) & (i < r["end"]))
    left = F.when(F.col("__runs").isNull(), lines).otherwise(F.filter(lines, lambda _, i: ~inside(i)))
    size = lambda x: F.coalesce(F.when(F.col(text_column).isNotNull(), F.size(x)), F.lit(0))
    rows = rows.withColumn("__left", left).withColumns({"n_lines": size(lines), "n_removed": size(lines) - size(F.col("__left"))})
    return rows.withColumn(text_column, F.array_join("__left", "\n")).select(*kept.columns, "n_lines", "n_removed")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that no earlier place has, and how many were removed."""
    return drop_repeated_lines(documents(spark, folder).select("doc_id", "text"), min_run=1)
