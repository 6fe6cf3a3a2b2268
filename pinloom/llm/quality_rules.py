"""Quality rules whose limits follow from the corpus instead of fixed numbers.

What is usual differs by language and source: a forum repeats itself more than
a newspaper. Each text is measured once. A quantile sketch of every measure is
kept per language and source, and sketches merge, so a group with few texts
borrows the limits of its language, or of the whole corpus. A text is dropped
when a measure lies far outside the middle half of its group.

Everything is built-in functions; no Python runs in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinloom.llm.common import documents, stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Texts need this many words, and at most this share of them (in per cent) in repeated runs of three.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: A measure is far out at this many spreads (of the middle half) above or below the middle half.
REACH = 3.0
#: Measures, each with the least spread to reckon with, as in most groups nearly all texts have the same value.
SPREADS = {"word_length": 0.5, "symbols": 0.05, "repeated_lines": 0.15, "repeated_words": 0.12}
#: Groups with fewer texts take the limits of their language, and those of the corpus if that has too few as well.
LEAST_TEXTS = 200
#: Size of the sketches: ranks are right to about 0.4 per cent.
SKETCH_SIZE = 800
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in runs of three that a text has twice or more.

    Sorting the runs brings equal ones together, so the work stays near linear
    in looped texts too.
    """

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        same = lambda run, i: (run["run"] == F.get(ordered, i - 1)["run"]) | (run["run"] == F.get(ordered, i + 1)["run"])
        return F.sort_array(F.transform(F.filter(ordered, same), lambda run: run["at"]))

    def count(runs: Column) -> Column:
        placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        found = _bound(_bound(F.sort_array(placed), repeated), covered)
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), found).otherwise(0)

    run = lambda h: F.transform(h, lambda word, i: F.xxhash64(word, F.get(h, i + 1), F.get(h, i + 2)))
    whole = lambda h: F.slice(run(h), F.lit(1), F.greatest(F.size(h) - 2, F.lit(0)))
    return _bound(_bound(hashes, whole), count)


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the counts of each whole text; columns already named like a count are replaced.

    Words lie between ASCII white space. ``n_words`` words have ``word_chars``
    characters; ``n_symbols`` characters of the text are among ``#*$%&|<>``;
    ``n_dup_lines`` lines with a word equal an earlier line; ``n_repeat_words``
    words are in runs of three that occur twice or more; ``n_lines`` lines have a
    word. All are 0 for a null text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "word_chars": F.char_length(F.regexp_replace(text, SPACE, "")),
        "n_symbols": F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, "")),
        "__lines": F.transform(lines, lambda line: F.xxhash64(line)),
        "__words": F.transform(words, lambda w: F.xxhash64(w)),
    }
    kept = [F.col(c) for c in docs.columns if c not in COUNTS]
    found = docs.select(*kept, *[c.alias(n) for n, c in counts.items()])
    counts = {
        "n_words": F.size("__words"),
        "n_repeat_words": _repeated_words(F.col("__words")),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
    }
    found = found.withColumns(counts)
    return found.select(*kept, *[F.col(c).cast("long").alias(c) for c in COUNTS])


def base_failed() -> Column:
    """Whether a measured text is too short or mostly repetition, in any corpus."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _measures() -> dict[str, Column]:
    share = lambda part, whole="n_words": F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "word_length": share("word_chars"),
        "symbols": share("n_symbols"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words"),
    }


def limits(texts: DataFrame, lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """The least and greatest usual value of each measure, per language and source of measured texts.

    Texts that fail the base rules have no say. Null is a language or source of
    its own. There is a row for every group of ``texts``.
    """
    sound = ~base_failed()
    sketches = {n: F.kll_sketch_agg_double(F.when(sound, m), F.lit(SKETCH_SIZE)).alias(n) for n, m in _measures().items()}
    by = [F.col(lang_column).alias("lang"), F.col(source_column).alias("source")]
    groups = stored(texts.groupBy(*by).agg(F.count_if(sound).alias("texts"), *sketches.values()), "quality-sketches")
    merged = [F.sum("texts").alias("texts"), *[F.kll_merge_agg_double(n).alias(n) for n in SPREADS]]
    languages = groups.groupBy("lang").agg(*merged).select(F.col("lang").alias("of"), F.struct("texts", *SPREADS).alias("language"))
    corpus = groups.agg(*merged).select(F.struct("texts", *SPREADS).alias("corpus"))
    levels = groups.select("lang", "source", F.struct("texts", *SPREADS).alias("group"))
    levels = levels.join(languages, F.col("lang").eqNullSafe(F.col("of"))).join(F.broadcast(corpus))  # one row
    enough = lambda level: F.col(level)["texts"] >= LEAST_TEXTS
    chosen = F.when(enough("group"), F.col("group")).when(enough("language"), F.col("language")).otherwise(F.col("corpus"))
    chosen = levels.select("lang", "source", chosen.alias("from")).where(F.col("from")["texts"] > 0)
    quantile = lambda name, q: F.kll_sketch_get_quantile_double(F.col("from")[name], F.lit(q))
    middle = chosen.select("lang", "source", *[quantile(n, q).alias(f"{n}_{at}") for n in SPREADS for at, q in (("low", 0.25), ("high", 0.75))])
    reach = lambda n: REACH * F.greatest(F.col(f"{n}_high") - F.col(f"{n}_low"), F.lit(SPREADS[n]))
    ends = [e for n in SPREADS for e in ((F.col(f"{n}_low") - reach(n)).alias(f"{n}_low"), (F.col(f"{n}_high") + reach(n)).alias(f"{n}_high"))]
    return middle.select("lang", "source", *ends)


def judged(texts: DataFrame, lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Measured texts with ``base_failed`` and ``kept``: whether the base rules hold and every measure is usual."""
    usual = stored(limits(texts, lang_column, source_column), "quality-limits")
    usual = usual.select(F.struct("lang", "source").alias("__of"), F.struct(*usual.columns[2:]).alias("__usual"))
    within = F.lit(True)
    for name, value in _measures().items():
        within = within & value.between(F.col("__usual")[f"{name}_low"], F.col("__usual")[f"{name}_high"])
    own = F.struct(F.col(lang_column).alias("lang"), F.col(source_column).alias("source"))
    # The limits are a small stored table, which Spark broadcasts by its measured size.
    joined = texts.drop("base_failed", "kept").join(usual, own.eqNullSafe(F.col("__of")), "left")
    kept = ~base_failed() & F.coalesce(within, F.lit(True))
    return joined.withColumns({"base_failed": base_failed(), "kept": kept}).drop("__of", "__usual")


def drop_low_quality(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with their own columns only."""
    row = F.struct(*docs.columns).alias("row")
    texts = docs.select(row, F.col(text_column).alias("text"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source"))
    return judged(measured(texts)).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts, whether it fails the base rules, and whether it is kept.

    A null text has no words and fails. The limits come from sketches with a
    small random error, so a text right at a limit may be judged otherwise in another run.
    """
    texts = measured(documents(spark, folder).select("doc_id", "lang", "source", "text")).drop("text")
    found = judged(stored(texts, "quality-counts"))
    return found.select("doc_id", *COUNTS[:5], "base_failed", "kept", "n_lines")
