"""Language identification with character language models.

One interpolated Kneser-Ney model per language is learned from all labelled
texts. Letter sequences are packed into integers, so a model is a set of sorted
arrays that are searched by value. A text gets the language under which it has
the lowest cross-entropy per character. A text that no model explains as well as
it explains labelled texts of that length is rejected.

Texts are lower-cased, and each run of other characters than letters counts as
one space, so numbers, markup and punctuation have no say.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinloom.llm.common import documents, stored, text_slices

#: Letters per n-gram, and bits per letter; together they fill a 64-bit integer.
ORDER, BITS = 5, 12
#: Numbers (n-grams times languages) that a model keeps per order; what it broadcasts is bounded by this.
MODEL_CELLS = 1_600_000
#: One labelled text in so many is left out of the counts and calibrates the rejection.
CALIBRATION_SHARE = 20
#: Share of labelled texts that the rejection must keep, and its least distance from them in nats.
KEPT_SHARE, MARGIN = 0.999, 0.3
#: Fewest labelled texts of a length class that calibrate it.
LEAST_TEXTS = 30
#: Letters that count as independent evidence in the score.
SCORE_LETTERS = 30
UNDETERMINED = "und"


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its 12-bit code: 0 for what is no letter, and folded above the first 4096."""
    points = np.arange(0x110000, dtype=np.int64)
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letter, np.where(points < 1 << BITS, points, (1 << BITS - 1) + points % (1 << BITS - 1)), 0)


def letter_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts, one space (0) after each word, and where each text starts.

    A text begins with a space, which only serves as context. Texts without a
    letter have no codes.
    """
    joined = "".join("\n" + t.lower() for t in texts)
    sizes = np.array([len(t.lower()) + 1 for t in texts])
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    first = np.zeros(len(codes), bool)
    first[np.cumsum(sizes) - sizes] = True
    keep = (codes != 0) | first
    keep[1:] |= codes[:-1] != 0
    kept = np.cumsum(keep)
    starts = kept[np.cumsum(sizes) - sizes] - 1
    return codes[keep], starts


def grams(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each position, padded with spaces at the start of a text."""
    packed = codes.copy()
    place = np.arange(len(codes)) - np.repeat(starts, np.diff([*starts, len(codes)]))
    for back in range(1, ORDER):
        earlier = np.zeros_like(codes)
        earlier[back:] = codes[:-back]
        earlier[place < back] = 0
        packed |= earlier << BITS * back
    return packed


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs or the sum of its counts."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[at], np.diff([*at, len(keys)]) if counts is None else np.add.reduceat(counts, at)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) of a task's texts; counts are merged whenever many have gathered."""
    held: dict[str, list] = {}
    for batch in batches:
        for part in text_slices(batch, "text"):
            langs = np.array(part.column("lang").to_pylist(), object)
            texts = np.array(part.column("text").to_pylist(), object)
            for lang in set(langs):
                codes, starts = letter_codes(list(texts[langs == lang]))
                keys = np.delete(grams(codes, starts), starts)
                parts = held.setdefault(lang, [])
                parts.append(_counted(keys))
                if sum(len(k) for k, _ in parts) > 2_000_000:
                    held[lang] = [_counted(*map(np.concatenate, zip(*parts, strict=True)))]
    for lang, parts in held.items():
        keys, counts = _counted(*map(np.concatenate, zip(*parts, strict=True)))
        for s in range(0, len(keys), 100_000):
            k, n = keys[s : s + 100_000], counts[s : s + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(k)), pa.array(k), pa.array(n)], ["lang", "gram", "n"])


@dataclass
class LanguageModel:
    """Log-probabilities of all languages in sorted arrays.

    ``keys[k]`` holds the n-grams of ``k + 1`` letters and ``logp[k]`` their
    log-probability under each language. ``contexts[k]`` holds the letters
    before, and ``backoff[k]`` the log-weight of the shorter model there.
    ``limits`` holds, by length class, the entropy above which a text is rejected.
    """

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    logp: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    unknown: float = 0.0
    limits: dict[int, float] = field(default_factory=dict)

    def score(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of the last letter of each n-gram, a column per language."""
        if not order:
            return np.full((len(packed), len(self.languages)), self.unknown, np.float32)
        k, packed = order - 1, packed & (1 << BITS * order) - 1
        at, found = _find(self.keys[k], packed)
        out = self.logp[k][at]
        if len(rest := np.flatnonzero(~found)):
            at, known = _find(self.contexts[k], packed[rest] >> BITS)
            out[rest] = self.score(packed[rest], order - 1) + np.where(known[:, None], self.backoff[k][at], 0)
        return out

    def limit(self, letters: int) -> float:
        """The highest entropy accepted for a text of so many letters."""
        return self.limits.get(length_class(letters), math.inf)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def length_class(letters: int) -> int:
    return int(letters).bit_length()


def _discount(counts: DataFrame) -> dict[str, float]:
    """Kneser-Ney's absolute discount of each language, from the n-grams seen once and twice."""
    ones, twos = (F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2))
    rows = counts.groupBy("lang").agg(ones, twos).collect()  # a row for each language
    return {r.lang: min(0.95, max(0.1, r.n1 / (r.n1 + 2 * r.n2))) if r.n1 else 0.5 for r in rows}


def _arrays(df: DataFrame) -> dict[str, np.ndarray]:
    return {name: column.to_numpy() for name, column in zip(df.columns, df.toArrow().columns, strict=True)}


def _matrix(rows: dict[str, np.ndarray], languages: int, keys: np.ndarray, value: str) -> np.ndarray:
    """A row for each key and a column for each language."""
    out = np.zeros((len(keys), languages))
    for j in range(languages):
        own = rows["lang"] == j
        out[np.searchsorted(keys, rows["gram"][own]), j] = rows[value][own]
    return out


def build_model(counts: DataFrame) -> LanguageModel:
    """The models of all languages from their counts of the longest n-grams (``lang``, ``gram``, ``n``).

    Shorter n-grams are counted by how many different letters precede them. Per
    order and language the most frequent n-grams are kept, as many as
    ``MODEL_CELLS`` allows; rarer ones are left to the shorter model.
    """
    discounts, levels = [_discount(counts)], [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1)).alias("gram")
        levels.append(levels[-1].groupBy("lang", shorter).agg(F.count(F.lit(1)).alias("n")))
        discounts.append(_discount(levels[-1]))
    model = LanguageModel(sorted(discounts[0]))
    if not model.languages:
        return model
    width = len(model.languages)
    size = max(1, MODEL_CELLS // width**2)
    number = (F.array_position(F.array(*map(F.lit, model.languages)), F.col("lang")) - 1).alias("lang")
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = lambda df: df.withColumn("place", F.row_number().over(most)).where(F.col("place") <= size)
    context = F.shiftright("gram", BITS).alias("gram")
    lower = None
    for level, discount in zip(levels[::-1], discounts[::-1], strict=True):
        kept = _arrays(top(level).select(number, "gram", "n"))
        around = level.groupBy("lang", context).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds"))
        around = _arrays(top(around).select(number, "gram", "n", "kinds"))
        keys, contexts = np.unique(kept["gram"]), np.unique(around["gram"])
        cut = np.array([discount[x] for x in model.languages])
        total = _matrix(around, width, contexts, "n")
        weight = np.where(total > 0, cut * _matrix(around, width, contexts, "kinds") / np.maximum(total, 1), 1.0)
        if lower is None:
            model.unknown = -math.log(len(keys) + 1)
            lower = np.full((len(keys), width), math.exp(model.unknown))
        else:
            lower = np.exp(model.score(keys, len(model.keys)))
        at, known = _find(contexts, keys >> BITS)
        seen, of = np.maximum(_matrix(kept, width, keys, "n") - cut, 0), total[at] * known[:, None]
        chance = np.where(of > 0, seen / np.maximum(of, 1), 0) + np.where(of > 0, weight[at], 1) * lower
        model.keys.append(keys)
        model.contexts.append(contexts)
        model.logp.append(np.log(chance).astype(np.float32))
        model.backoff.append(np.log(weight).astype(np.float32))
    return model


def _judge(model: LanguageModel, texts: list[str]) -> Iterator[tuple[str, float, float | None, int]]:
    """(language, score, entropy per character, letters) of each text."""
    codes, starts = letter_codes(texts)
    sizes = np.diff([*starts, len(codes)]) - 1
    if not model.languages or not len(codes):
        yield from ((UNDETERMINED, 0.0, None, 0) for _ in texts)
        return
    logp = model.score(grams(codes, starts))
    logp[starts] = 0
    entropy = -np.add.reduceat(logp, starts, axis=0, dtype=np.float64) / np.maximum(sizes, 1)[:, None]
    best = entropy.argmin(axis=1)
    lowest = entropy[np.arange(len(texts)), best]
    score = 1 / np.exp((lowest[:, None] - entropy) * np.minimum(sizes, SCORE_LETTERS)[:, None]).sum(axis=1)
    for j, s, h, n in zip(best, score, lowest, sizes, strict=True):
        yield (model.languages[j], float(s), float(h), int(n)) if n else (UNDETERMINED, 0.0, None, 0)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected``; columns so named are replaced.

    Null texts and texts without a letter get ``und``, score 0 and are rejected.
    A model without languages cannot judge, so it rejects nothing.
    Equal entropies go to the language that comes first in the alphabet.
    """
    rows = docs.drop("lang_pred", "score", "cross_entropy", "rejected")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in text_slices(batch, text_column):
                found = list(_judge(known, [t or "" for t in part.column(text_column).to_pylist()]))
                lang, score, entropy, _ = map(list, zip(*found, strict=True))
                rejected = [bool(known.languages) and (h is None or h > known.limit(n)) for _, _, h, n in found]
                made = [pa.array(lang), pa.array(score), pa.array(entropy, pa.float64()), pa.array(rejected)]
                names = [*part.schema.names, "lang_pred", "score", "cross_entropy", "rejected"]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names)

    schema = rows.withColumns(
        {
            "lang_pred": F.lit("").cast("string"),
            "score": F.lit(None).cast("double"),
            "cross_entropy": F.lit(None).cast("double"),
            "rejected": F.lit(None).cast("boolean"),
        }
    ).schema
    return rows.mapInArrow(predict, schema)


def calibrate(model: LanguageModel, labelled: DataFrame) -> None:
    """Set the entropy above which texts are rejected, by length class (powers of two of the number of letters).

    The labelled texts are judged as they are and with their characters in
    random order. The limit lies halfway between the entropy that nearly all
    texts stay under and the one that nearly all scrambled texts stay above. A
    class with too few labelled texts takes the limit of the next shorter one,
    which is looser. The shortest texts are never rejected without such texts.
    """
    noise = F.array_join(F.shuffle(F.split("text", ""), 0), "")
    texts = labelled.select("text", F.lit(False).alias("noise")).union(labelled.select(noise, F.lit(True)))
    letters = F.length(F.regexp_replace("text", r"\P{L}+", " "))
    size = F.ceil(F.log2(letters + 1)).cast("int")
    quantile = lambda noisy, share: F.percentile_approx(F.when(F.col("noise") == noisy, F.col("cross_entropy")), share, 10_000)
    by_length = identify(texts, model).groupBy(size.alias("size")).agg(
        F.count_if(~F.col("noise")).alias("n"), quantile(False, KEPT_SHARE).alias("real"), quantile(True, 1 - KEPT_SHARE).alias("random")
    )
    known = by_length.where(F.col("n") >= LEAST_TEXTS).dropna().collect()
    rows = {r["size"]: max(r["real"] + MARGIN, (r["real"] + r["random"]) / 2) for r in known}
    limit = math.inf
    for size in range(64):
        limit = rows.get(size, limit)
        model.limits[size] = limit


def train(labelled: DataFrame) -> LanguageModel:
    """Models of all languages in ``lang`` from all texts in ``text``, with a calibrated rejection.

    Rows without a text or a language are passed over. Without labelled texts
    there is no language, and every text is undetermined.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    left_out: Column = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0
    partial = rows.where(~left_out).mapInArrow(_count_grams, "lang string, gram long, n long")
    counts = stored(partial.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "letter-counts")
    model = build_model(counts)
    if model.languages:
        calibrate(model, rows.where(left_out))
    return model


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that the models have not seen, to measure
    accuracy on. It depends on a checksum of the document's id.
    """
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out & F.col("doc_id").isNotNull()))
    rows = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return rows.select("doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected")
