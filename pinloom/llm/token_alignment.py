"""Aligning the tokens of two tokenizers, and counting which tokens go together in a corpus.

Both token sequences cover the same bytes. Where tokens of both end, the text is
cut into groups, and every token of a group is linked with every token that the
other tokenizer has there. A pair of ids counts once for each document.

Counting is an external sort by counters. A task turns each slice of documents
into a run: its pairs in order of the first tokenizer's ids, with the number of
documents that have each, compressed. Runs are split by these ids into buckets.
A bucket is merged with a heap, one id at a time, so all partners of an id are
at hand for its highest count. What was found goes back to each run, whose
documents add up their links. Pairs that nearly all documents have cost one
entry a run, not one a document.

Words repeat, and neither tokenizer joins a word to the next one, so each task
aligns a distinct word once.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from pinloom.llm.common import documents, stored, text_slices, tokenizer_file
from pinloom.llm.sentencepiece_codec import MARKER, MODEL, load_model

BYTE_LEVEL = "byte_bpe_50k.json"
#: Text in a run, and entries of runs that are merged in one bucket.
RUN_BYTES, BUCKET_ENTRIES = 2 << 20, 2_000_000
#: Distinct words, and their characters, that a task keeps; a full table is emptied and filled anew.
TABLE_WORDS, TABLE_CHARACTERS = 200_000, 8 << 20
#: Places where a text is cut into words: a single space before something else.
CUT = re.compile(r"(?<=[^ ]) (?=\S)")
#: Where a plain split at spaces would differ from that.
WIDE = re.compile(r"^ | (?:\s|$)")
#: Words encoded in one call, and the lower half of a number that holds two.
TOGETHER, LOW = 2000, 0xFFFFFFFF
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
#: Documents and what they are made of, then the pairs in order and how many documents have each.
RUN = pa.schema(
    {
        "ids": pa.list_(pa.int64()),
        "digests": pa.list_(pa.string()),
        "parts": pa.list_(pa.binary()),
        "pairs": pa.binary(),
        "holders": pa.binary(),
        "entries": pa.int64(),
    }
)


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values, np.int64).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64)


@functools.cache
def load_byte_level(path: str) -> tuple[Tokenizer, list[bytes]]:
    """A byte-level tokenizer that takes special tokens in texts as plain text, and the bytes of each id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Printable bytes stand for themselves; the others are numbered from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    names = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return tokenizer, [bytes(byte_of.get(c, 0) for c in name) for name in names]


@functools.cache
def piece_bytes(path: str) -> list[bytes]:
    model = load_model(path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(MARKER, " ").encode() for i, p in enumerate(pieces)]


def split_words(text: str) -> list[str]:
    """The words of a text without the space before each; both tokenizers start anew at every one."""
    if not text:
        return []
    return CUT.split(text) if WIDE.search(text) else text.split(" ")


def spread(starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of some lists that lie end to end, and how many each of them has."""
    sizes = np.diff(starts)[chosen]
    return np.repeat(starts[chosen] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum()), sizes


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


class Strings:
    """Byte strings that are joined by their numbers."""

    def __init__(self, strings: list[bytes]):
        self.sizes = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.all = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, numbers: np.ndarray) -> bytes:
        sizes = self.sizes[numbers]
        shift = self.starts[numbers] - (np.cumsum(sizes) - sizes)
        return self.all[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


class WordTable:
    """Distinct words with their groups as text, their counts, and their linked pairs."""

    def __init__(self, byte_level: str, pieces: str):
        self.first, first_bytes = load_byte_level(byte_level)
        self.second, second_bytes = load_model(pieces), piece_bytes(pieces)
        self.text_a, self.text_b = Strings(first_bytes), Strings(second_bytes)
        self.ids = max(len(first_bytes), len(second_bytes))
        self.shown = Strings([b"%d%c" % (i, end) for end in b",|,;" for i in range(self.ids)])
        self.clear()

    def clear(self) -> None:
        self.places, self.groups, self.characters = {}, [], 0
        self.counts, self.exact = np.zeros((0, len(COUNTS)), np.int64), np.zeros(0, bool)
        self.pair_starts, self.pairs, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_up(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The places of each text's words in the table."""
        new = {w for words in texts for w in words} - self.places.keys()
        if len(self.places) + len(new) > TABLE_WORDS or self.characters > TABLE_CHARACTERS:
            self.clear()
            new = {w for words in texts for w in words}
        if new:
            self._add(sorted(new))
        return [np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)) for words in texts]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words by both tokenizers, one word after the other."""
        text = " ".join(words)
        first = self.first.encode(" " + text, add_special_tokens=False).ids
        return np.array(first, np.int64), np.array(self.second.encode(text), np.int64)

    def _add(self, words: list[str]) -> None:
        # Many words are encoded at a time, as in a text; those with white space at an end alone.
        words.sort(key=lambda w: w.strip() != w)
        plain = sum(w.strip() == w for w in words)
        blocks = [words[i : min(i + TOGETHER, plain)] for i in range(0, plain, TOGETHER)] + [[w] for w in words[plain:]]
        exact, found = [], []
        while blocks:
            block = blocks.pop(0)
            ids = self._encode(block)
            raw = (" " + " ".join(block)).encode()
            good = self.text_a.join(ids[0]) == raw == self.text_b.join(ids[1])
            if not good and len(block) > 1:
                blocks[:0] = [block[: len(block) // 2], block[len(block) // 2 :]]
                continue
            exact += [good] * len(block)
            if good:
                found.append(ids)
        a, b = (np.concatenate([np.zeros(0, np.int64), *(ids[i] for ids in found)]) for i in (0, 1))
        ends_a, ends_b = np.cumsum(self.text_a.sizes[a]), np.cumsum(self.text_b.sizes[b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        in_a, in_b = (np.bincount(g, minlength=len(ends)) for g in (group_a, group_b))
        exact = np.array(exact, bool)
        word_ends = np.cumsum([(1 + len(w.encode())) * e for w, e in zip(words, exact.tolist(), strict=True)])
        word = np.searchsorted(word_ends, ends)  # the word of each group
        per_word = lambda weights=None: np.bincount(word, weights, len(words)).astype(np.int64)
        self.counts = np.concatenate([self.counts, np.stack([per_word(in_a), per_word(in_b), per_word(), per_word(in_a * in_b)], 1)])

        # Equal ids of a group are linked once, with their number, so long repetitive groups stay small.
        ids_a, times_a = np.unique(group_a << 32 | a, return_counts=True)
        ids_b, times_b = np.unique(group_b << 32 | b, return_counts=True)
        of_b, sizes = spread(np.searchsorted(ids_b >> 32, np.arange(len(ends) + 1)), ids_a >> 32)
        pairs = np.repeat(ids_a & LOW, sizes) << 32 | ids_b[of_b] & LOW
        pair_word = np.repeat(word[ids_a >> 32], sizes)
        self.pair_starts = np.concatenate([self.pair_starts, len(self.pairs) + np.searchsorted(pair_word, np.arange(1, len(words) + 1))])
        self.pairs = np.concatenate([self.pairs, pairs])
        self.times = np.concatenate([self.times, np.repeat(times_a, sizes) * times_b[of_b]])

        # The groups as text: ids of one side, a bar, those of the other, a semicolon.
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        shown = np.concatenate([a + last_a * self.ids, b + last_b * self.ids + 2 * self.ids])[order]
        text = self.shown.join(shown)
        of_word = np.concatenate([word[group_a], word[group_b]])[order]
        cuts = np.cumsum(np.bincount(of_word, self.shown.sizes[shown], len(words))).astype(np.int64).tolist()
        self.groups += [text[i:j] for i, j in zip([0, *cuts], cuts, strict=False)]
        self.places.update(zip(words, range(len(self.places), len(self.groups)), strict=True))
        self.exact = np.concatenate([self.exact, exact])
        self.characters += sum(map(len, words))


def _runs(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: str) -> Iterator[pa.RecordBatch]:
    """A run for each slice of documents."""
    table = WordTable(byte_level, pieces)
    for batch in batches:
        for part in text_slices(batch, "text", RUN_BYTES):
            places = table.look_up([split_words(t or "") for t in part.column("text").to_pylist()])
            places = [p if table.exact[p].all() else p[:0] for p in places]
            digest = lambda p: hashlib.sha256(b"".join(map(table.groups.__getitem__, p.tolist()))[:-1]).hexdigest() if len(p) else ""
            counts = np.array([table.counts[p].sum(0) for p in places])
            doc = np.repeat(np.arange(len(places)), [len(p) for p in places])
            entry, times = np.unique(doc << 32 | np.concatenate(places), return_counts=True)
            doc, used = entry >> 32, entry & LOW
            words, used = np.unique(used, return_inverse=True)
            picked, sizes = spread(table.pair_starts, words)
            pairs, links = np.unique(table.pairs[picked], return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            # Each pair once for every document.
            of_link, sizes = spread(starts, used)
            held = distinct(np.repeat(doc, sizes) * max(len(pairs), 1) + links[of_link]) % max(len(pairs), 1)
            parts = [
                counts, used, np.searchsorted(doc, np.arange(len(places) + 1)), times,
                links, starts, table.times[picked],
            ]
            row = {
                "ids": part.column("id").to_pylist(),
                "digests": list(map(digest, places)),
                "parts": list(map(pack, parts)),
                "pairs": pack(np.diff(pairs, prepend=0)),
                "holders": pack(np.bincount(held, minlength=len(pairs))),
                "entries": len(pairs),
            }
            yield pa.RecordBatch.from_pylist([row], RUN)


def _split(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Each run's entries by bucket, in order."""
    for batch in batches:
        for run, pairs, holders in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            pairs, holders = np.cumsum(unpack(pairs)), unpack(holders)
            bucket = (pairs >> 32) % buckets
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            parts = [order[i:j] for i, j in zip(starts, [*starts[1:], len(order)], strict=True)]
            packed = [[pack(np.diff(pairs[p], prepend=0)) for p in parts], [pack(holders[p]) for p in parts]]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([run] * len(found), pa.int64()), *(pa.array(p, pa.binary()) for p in packed)], ["bucket", "run", "pairs", "holders"])


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For the entries of each run: in how many documents of all runs the pair is, and whether no partner of its first id is in more.

    A run has pairs in order, and how many of its documents have each.
    """
    out = [(np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)) for pairs, _ in runs]
    blocks = []
    for at, (pairs, _) in enumerate(runs):
        ids, starts = np.unique(pairs >> 32, return_index=True)
        blocks.append(zip(ids.tolist(), [at] * len(ids), starts.tolist(), [*starts[1:].tolist(), len(pairs)], strict=True))
    same: list[tuple[int, int, int, int]] = []
    for block in [*heapq.merge(*blocks), None]:
        if same and (block is None or block[0] != same[0][0]):
            pairs, holders = (np.concatenate([runs[at][i][low:high] for _, at, low, high in same]) for i in (0, 1))
            _, place = np.unique(pairs, return_inverse=True)
            total = np.bincount(place, holders).astype(np.int64)
            found, done = total[place], 0
            for _, at, low, high in same:
                part = found[done : done + high - low]
                out[at][0][low:high], out[at][1][low:high] = part, part == total.max()
                done += high - low
            same = []
        same.append(block)
    return out


def _merge(bucket: pa.Table) -> pa.Table:
    runs = [(np.cumsum(unpack(p)), unpack(h)) for p, h in zip(bucket["pairs"].to_pylist(), bucket["holders"].to_pylist(), strict=True)]
    found = merge_runs(runs)
    totals, best = ([pack(f[i]) for f in found] for i in (0, 1))
    return pa.table([bucket["run"], bucket["bucket"], pa.array(totals, pa.binary()), pa.array(best, pa.binary())], ["run", "bucket", "totals", "best"])


def _add_up(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The documents of each run, with what the merge found for their links."""
    for batch in batches:
        for row in batch.to_pylist():
            counts, used, doc_starts, times, links, starts, link_times = map(unpack, row["parts"])
            bucket = (np.cumsum(unpack(row["pairs"])) >> 32) % buckets
            columns = [*counts.reshape(-1, len(COUNTS)).T]
            for name in ("best", "totals"):
                value = np.zeros(len(bucket), np.int64)
                for part in row["found"] or ():
                    value[bucket == part["bucket"]] = unpack(part[name])
                word = np.diff(np.concatenate([[0], np.cumsum(link_times * value[links])])[starts])
                columns.append(np.diff(np.concatenate([[0], np.cumsum(times * word[used])])[doc_starts]))
            arrays = [pa.array(row["ids"], pa.int64()), *map(pa.array, columns), pa.array(row["digests"], pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["id", *COUNTS, "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: how its tokens by two tokenizers align, and how usual their links are in the corpus.

    ``byte_level`` and ``pieces`` are the files of a byte-level and a SentencePiece tokenizer. ``n_a`` and ``n_b`` tokens form
    ``n_groups`` groups with ``n_links`` links. ``count_sum`` adds up, over the
    links, in how many documents the two ids are linked; ``n_best`` links have
    the highest such count of their first id. ``groups_sha256`` is a digest of the ids by group.

    Null and empty texts, and texts that the tokenizers do not give back byte
    by byte, have no tokens: all counts are 0 and the digest is empty. Every row counts as
    a document of its own, also with a null or repeated id. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    runs = texts.mapInArrow(lambda it: _runs(it, byte_level, pieces), from_arrow_schema(RUN))
    runs = stored(runs.withColumn("run", F.monotonically_increasing_id()), "token-runs")
    buckets = 1 + (runs.agg(F.sum("entries")).first()[0] or 0) // BUCKET_ENTRIES
    entries = runs.select("run", "pairs", "holders").mapInArrow(lambda it: _split(it, buckets), "bucket long, run long, pairs binary, holders binary")
    merged = entries.groupBy("bucket").applyInArrow(_merge, "run long, bucket long, totals binary, best binary")
    found = merged.groupBy("run").agg(F.collect_list(F.struct("bucket", "totals", "best")).alias("found"))  # one for each bucket
    schema = f"id long, {', '.join(f'{c} long' for c in (*COUNTS, 'n_best', 'count_sum'))}, groups_sha256 string"
    joined = runs.select("run", "ids", "digests", "parts", "pairs").join(found, "run", "left")
    return joined.mapInArrow(lambda it: _add_up(it, buckets), schema).withColumnRenamed("id", id_column)


def document_token_links(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of each document align under two public tokenizers, to carry a model over from one to the other."""
    files = byte_level or tokenizer_file(BYTE_LEVEL), pieces or tokenizer_file(MODEL)
    return align_tokens(documents(spark, folder), *files)
