"""Finding passages that an earlier document already has, also when single words differ.

Sampled runs of words (seeds) are joined to the first place where they occur.
The seeds that a document shares with one source are chained: matches in the
same order in both texts, at a cost for gaps. A Fenwick tree gives the best
chain to continue in logarithmic time. From the best chain on, every seed that no
earlier alignment went through is aligned word by word, which bridges changed
words and finds where the passage ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinloom.llm.common import documents, stored, text_slices
from pinloom.llm.shingles import mix, shingle_hashes, word_hashes

#: Words of a seed, and neighbouring seeds of which one is kept: 15 equal words in a row share a seed.
SEED, WINDOW = 8, 8
#: Cost of a word that no seed covers, in matched words.
GAP_COST = 0.2
#: Shortest passage, in words, and the share of its words that must be equal.
MIN_WORDS, MIN_EQUAL = 50, 0.8
#: Words that an alignment may skip at once, and equal words that it needs to go on.
SKIP, RESUME = 12, 3
#: Cost of skipping so many words in one text and in the other: the longer stretch counts first.
SKIPPED = np.maximum(*np.indices((SKIP + 1, SKIP + 1))) * 100 + np.add(*np.indices((SKIP + 1, SKIP + 1)))
#: How far the second text is ahead of the first after such a skip.
AHEAD = np.subtract(*np.indices((SKIP + 1, SKIP + 1))[::-1])


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, first word) of the sampled runs of words: of each window the one with the smallest hash."""
    if len(words) < SEED:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    keys = mix(shingle_hashes(words, SEED))
    views = np.lib.stride_tricks.sliding_window_view(keys, min(WINDOW, len(keys)))
    at = np.arange(len(views)) + views.argmin(axis=1)  # never goes back
    at = at[np.diff(at, prepend=-1) != 0]
    return keys[at].view(np.int64), at.astype(np.int32)


def chains(matches: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Chains of seed matches (place, source place): first and last place in both texts.

    A chain rises in both texts. Its score is the words that its seeds cover
    less the gaps between them. Chains are taken best first; no match is in two.
    """
    matches = sorted(set(matches))
    if len(matches) == 1:
        ((x, y),) = matches
        return [(x, x, y, y)]
    rank = {y: i + 1 for i, y in enumerate(sorted({y for _, y in matches}))}
    best: list[tuple[float, int]] = [(-1e18, -1)] * (len(rank) + 1)  # Fenwick tree of prefix maxima by source place
    score, parent = [], []
    entered, size = 0, len(best)
    for x, y in matches:
        while matches[entered][0] < x:  # only matches further up can be continued
            value, k = (score[entered] + GAP_COST * sum(matches[entered]), entered), rank[matches[entered][1]]
            while k < size:
                if best[k] < value:
                    best[k] = value
                k += k & -k
            entered += 1
        k, found = rank[y] - 1, best[0]
        while k:
            if found < best[k]:
                found = best[k]
            k -= k & -k
        own, before = float(SEED), -1
        if found[1] >= 0:
            new = min(SEED, x - matches[found[1]][0], y - matches[found[1]][1])
            joined = found[0] - GAP_COST * (x + y) + new * (1 + 2 * GAP_COST)
            if joined > own:
                own, before = joined, found[1]
        score.append(own)
        parent.append(before)
    used, out = set(), []
    for last in sorted(range(len(matches)), key=lambda i: -score[i]):
        i = first = last
        while i >= 0 and i not in used:
            used.add(i)
            first, i = i, parent[i]
        if last == first and i == last:
            continue  # part of a better chain
        out.append((matches[first][0], matches[last][0], matches[first][1], matches[last][1]))
    return out


def follow(own: np.ndarray, source: np.ndarray, apart: int) -> list[tuple[int, int, int]]:
    """Align two word sequences from their start: runs of equal words, as (place, source place, words).

    Equal words are followed. At a difference, the fewest words are skipped in
    either text after which some words agree again; without such, the alignment
    ends. The source never gets ``apart`` words ahead: within one text, it would
    meet the other place there and match itself.
    """
    i = j = 0
    runs = []
    while True:
        start, step = i, 64
        while (n := min(len(own) - i, len(source) - j, step)) > 0:
            same = own[i : i + n] == source[j : j + n]
            run = int(same.argmin())
            run = n if same[run] else run
            i, j, step = i + run, j + run, 4 * step
            if run < n:
                break
        if i > start:
            runs.append((start, j - i + start, i - start))
        x, y = own[i : i + SKIP + RESUME], source[j : j + SKIP + RESUME]
        if min(len(x), len(y)) < RESUME:
            return runs
        same = x[:, None] == y
        if not same.any():
            return runs
        rows, columns = len(x) + 1 - RESUME, len(y) + 1 - RESUME
        again = same[:rows, :columns]
        for k in range(1, RESUME):
            again = again & same[k : k + rows, k : k + columns]
        if apart + i - j <= SKIP:
            again &= AHEAD[:rows, :columns] < apart + i - j
        a, b = again.nonzero()
        if not len(a):
            return runs
        best = SKIPPED[a, b].argmin()
        a, b = int(a[best]), int(b[best])
        i, j = i + a, j + b


def long_parts(runs: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Parts of an alignment that are long and equal enough: start and end in both texts, and equal words."""
    if runs[-1, 0] + runs[-1, 2] - runs[0, 0] < MIN_WORDS:
        return
    start, source_start, size = runs.T
    end, equal = start + size, np.cumsum([0, *size])
    k = 0
    while k < len(runs) and end[-1] - start[k] >= MIN_WORDS:
        length = end[k:] - start[k]
        good = np.flatnonzero((length >= MIN_WORDS) & (equal[k + 1 :] - equal[k] >= MIN_EQUAL * length))
        if len(good):
            last = k + int(good[-1])
            places = start[k], end[last], source_start[k], source_start[last] + size[last], equal[last + 1] - equal[k]
            yield tuple(map(int, places))
            k = last
        k += 1


def previous_places(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Matches within one text with the place before each instead of the seed's first place.

    All turns of a loop are then equally far apart, so one alignment goes through them.
    """
    latest: dict[int, int] = {}
    out = []
    for at, first in sorted(set(matches)):
        out.append((at, latest.get(first, first)))
        latest[first] = at
    return out


def passages(own: np.ndarray, source: np.ndarray, matches: list[tuple[int, int]], one_text: bool) -> list[tuple[int, int, int, int, int]]:
    """Passages of one text that the source has, from their seed matches, each as in ``long_parts``.

    A seed inside a passage that was found is aligned last, and counts only if it
    adds words: in looped text, every place matches the start of the loop.
    """

    def aligned(x: int, y: int) -> np.ndarray:
        apart = x - y if one_text else len(own) + len(source)
        back = [(x - i - n, y - j - n, n) for j, i, n in follow(source[:y][::-1], own[:x][::-1], apart)]
        return np.array(back[::-1] + [(x + i, y + j, n) for i, j, n in follow(own[x:], source[y:], apart)])

    at, source_at = np.array(sorted(set(matches))).T
    waiting = np.ones(len(at), bool)
    covered = np.zeros(len(own), bool)
    found, inner = [], []
    for first, last, source_first, source_last in chains(matches):
        low, high = np.searchsorted(at, [first, last + 1])
        inside = waiting[low:high] & (source_at[low:high] >= source_first) & (source_at[low:high] <= source_last)
        for n in low + np.flatnonzero(inside):
            if not waiting[n]:
                continue
            waiting[n] = False
            x, y = int(at[n]), int(source_at[n])
            if covered[x : x + SEED].all():
                inner.append((x, y))
                continue
            runs = aligned(x, y)
            a, b = at.searchsorted((runs[0, 0], runs[-1, 0] + runs[-1, 2]))
            if b - a > 1:  # other seeds that this alignment may have gone through
                run = runs[runs[:, 0].searchsorted(at[a:b], "right") - 1]
                into = at[a:b] - run[:, 0]
                waiting[a:b] &= (into >= run[:, 2]) | (source_at[a:b] - run[:, 1] != into)
            for part in long_parts(runs):
                found.append(part)
                covered[part[0] : part[1]] = True
    for x, y in sorted(inner, reverse=True):
        if covered.all():
            break
        for part in long_parts(aligned(x, y)):
            if not covered[part[0] : part[1]].all():
                found.append(part)
                covered[part[0] : part[1]] = True
    return found


def _seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", 1 << 20):
            found = [seeds(word_hashes(t or b"")[0]) for t in part.column("text").cast(pa.binary()).to_pylist()]
            sizes = [len(k) for k, _ in found]
            key, at = map(np.concatenate, zip(*found, strict=True))
            ids = [pa.array(np.repeat(part.column(c).fill_null(-(2**63)).to_numpy(), sizes)) for c in ("id", "doc")]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(key), pa.array(at)], ["id", "doc", "key", "at"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text; rows of one text follow each other, so it is hashed once."""
    text, words = None, None
    for batch in batches:
        for part in text_slices(batch, "text"):
            out = []
            for new in part.column("text").to_pylist():
                if new != text:
                    text, words = new, word_hashes(new.encode())[0].astype(np.uint32).view(np.int32)
                out.append(words)
            yield pa.RecordBatch.from_arrays([part.column("pair"), pa.array(out, pa.list_(pa.int32()))], ["pair", "words"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "start_word", "end_word", "source_id", "source_start", "source_end", "equal_words"]
    types = [pa.int64(), pa.int32(), pa.int32()] * 2 + [pa.int32()]
    for batch in batches:
        found = []
        lists = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("words", "source_words"))
        pairs = (batch.column(c).to_pylist() for c in ("id", "source_id", "one_text", "matches"))
        for own, source, i, j, one_text, matches in zip(*lists, *pairs, strict=True):
            places = [(m["at"], m["source_at"]) for m in matches]
            parts = passages(own, source, previous_places(places) if one_text else places, one_text)
            found += [(i, low, high, j, *rest) for low, high, *rest in parts]
        columns = zip(*found, strict=True) if found else [()] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages that repeat an earlier one: where they are in words, their source, and how many words are equal.

    Earlier is a smaller id, or further up in the same text. Each repetition is
    reported against the first place of its seeds, not against every other copy;
    within one text, against the place before it.
    Words lie between ASCII white space, with A to Z lower-cased. Null ids and
    texts have no passages; rows equal in id and text count once.
    """
    doc = F.xxhash64(id_column, text_column).alias("doc")
    texts = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    texts = texts.select(F.col(id_column).cast("long").alias("id"), doc, F.col(text_column).alias("text"))
    found = texts.mapInArrow(_seeded, "id long, doc long, key long, at int").repartition("key")
    place = F.struct("id", "doc", "at")
    first = found.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("end")).where("first < end").drop("end")
    pair = F.struct("at", F.col("first.at").alias("source_at"))
    matched = found.join(first, "key").where(place > F.col("first"))
    matched = matched.groupBy("doc", "id", F.col("first.doc").alias("source"), F.col("first.id").alias("source_id"))
    matched = matched.agg(F.collect_set(pair).alias("matches")).withColumn("pair", F.monotonically_increasing_id())
    matched = stored(matched, "seed-matches")

    sided = lambda side: texts.join(matched.select("pair", F.col(side).alias("doc")), "doc").select("pair", "text")
    hashed = lambda side: sided(side).mapInArrow(_hashed, "pair long, words array<int>")
    sides = hashed("doc").join(hashed("source").withColumnRenamed("words", "source_words"), "pair")
    pairs = matched.select("pair", "id", "source_id", (F.col("doc") == F.col("source")).alias("one_text"), "matches")
    schema = "id long, start_word int, end_word int, source_id long, source_start int, source_end int, equal_words int"
    aligned = sides.join(pairs, "pair").mapInArrow(_aligned, schema)
    return aligned.distinct().withColumnRenamed("id", id_column)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that repeat an earlier document."""
    return repeated_passages(documents(spark, folder))
