"""Mixing corpus sources by temperature.

Natural token shares let a large source drown small ones. Raising all shares to
a power below one evens them out: the smaller the exponent, the closer the mix
comes to equal shares and the more often small sources repeat. The exponent is
found by bisection for a target entropy or a limit on repetition.

The weights are then realised within a token budget. Each source is read in
epochs. An epoch is a random permutation of its documents, which is cut at the
budget, so the documents of an unfinished epoch are a random sample. Permutation
and cut are computed per row from a hash, without moving any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinloom.llm.common import documents, stored

#: How often the documents of a small source may repeat.
MAX_REPEAT = 2.0
#: The exponent is bisected this many times, four halvings in each pass over the sources.
HALVINGS = 24
#: Blocks (a power of two) into which each source's permutation is cut to find where a budget ends.
BLOCK_BITS = 12


def count_tokens(text: Column) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _entropy(exponent: float) -> Column:
    """Entropy in nats of the mix, from the log shares of all sources."""
    power = F.exp(F.col("log_share") * exponent)
    return F.log(F.sum(power)) - F.sum(power * F.col("log_share")) * exponent / F.sum(power)


def _repetition(exponent: float) -> Column:
    """How often the smallest source is read while the largest is read once."""
    return F.exp((F.max("log_share") - F.min("log_share")) * (1 - exponent))


def bisect_exponent(shares: DataFrame, measure, least: float) -> float:
    """The largest exponent in [0, 1] at which ``measure``, which falls with the exponent, reaches ``least``.

    0 when no exponent reaches it. One pass over ``log_share`` tries the
    midpoints of four halvings, so no list of sources comes to the driver.
    """
    low, high = 0.0, 1.0
    for _ in range(HALVINGS // 4):
        tried = [low + (high - low) * i / 16 for i in range(1, 17)]
        found = shares.agg(*(measure(x).alias(f"m{i}") for i, x in enumerate(tried))).first()
        reached = [x for x, m in zip(tried, found, strict=True) if m is not None and m >= least - 1e-12]
        if not reached:
            high = tried[0]
        elif reached[-1] == high:
            return high
        else:
            low, high = reached[-1], reached[-1] + (high - low) / 16
    return low


def _place(key: Column, epoch: Column, seed: int) -> Column:
    """A document's place (63 random bits) in the permutation of one epoch."""
    return F.xxhash64(key, epoch, F.lit(seed)).bitwiseAND(F.lit((1 << 63) - 1))


def _block(place: Column) -> Column:
    return F.shiftright(place, 63 - BLOCK_BITS)


def mix_weights(totals: DataFrame, max_repeat: float, entropy: float | None, budget: float | None) -> DataFrame:
    """Per ``source`` with tokens: its ``weight``, whole ``epochs``, and the tokens of the ``rest`` of its budget."""
    tokens = totals.agg(F.sum("total")).first()[0] or 1
    shares = totals.withColumn("log_share", F.log(F.col("total") / tokens))
    exponent = bisect_exponent(shares, _repetition, max_repeat)
    if entropy is not None:
        exponent = max(exponent, bisect_exponent(shares, _entropy, entropy))
    power = F.exp(F.col("log_share") * exponent)
    norm, once = shares.agg(F.sum(power), F.max(F.col("total") / power)).first()
    scale = once if budget is None else budget / (norm or 1)
    read = power * F.lit(scale or 0.0) / F.col("total")
    epochs = F.floor(read + 1e-9).cast("int")
    rest = F.greatest((read - epochs) * F.col("total"), F.lit(0.0))
    return shares.select("source", (power / F.lit(norm or 1.0)).alias("weight"), epochs.alias("epochs"), rest.alias("rest"))


def _cuts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source the last place read in its unfinished epoch.

    Token sums of equal blocks of the permutation show in which block the
    budget ends; only that block is looked at document by document.
    """
    up_to = lambda by: Window.partitionBy("source").orderBy(by).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    part = plan.where("rest >= 1").select(F.col("source").alias("of"), "rest", "epochs", "seed")
    place = F.xxhash64("key", "epochs", "seed").bitwiseAND(F.lit((1 << 63) - 1))
    drawn = rows.join(part, rows["source"].eqNullSafe(part["of"])).select("source", "rest", "tokens", place.alias("place"))
    blocks = drawn.groupBy("source", "rest", _block(F.col("place")).alias("block")).agg(F.sum("tokens").alias("tokens"))
    ends = (
        blocks.withColumn("through", F.sum("tokens").over(up_to("block")))
        .where("through > rest")
        .groupBy(F.col("source").alias("of"))
        .agg(F.min(F.struct("block", (F.col("through") - F.col("tokens")).alias("before"))).alias("end"))
        .select("of", "end.*")
    )
    last = drawn.join(ends, drawn["source"].eqNullSafe(ends["of"]) & (_block(drawn["place"]) == ends["block"]))
    inside = last.withColumn("through", F.col("before") + F.sum("tokens").over(up_to("place")))
    start = F.shiftleft("block", 63 - BLOCK_BITS)
    return inside.groupBy(F.col("source").alias("of")).agg(
        F.coalesce(F.max(F.when(F.col("through") <= F.col("rest"), F.col("place"))), F.min(start) - 1).alias("cut")
    )


def mix_sources(
    docs: DataFrame,
    source_column: str = "source",
    text_column: str = "text",
    id_column: str = "doc_id",
    max_repeat: float = MAX_REPEAT,
    entropy: float | None = None,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """``docs`` as the mix reads them: a row for each time that a document is read.

    Added are ``epoch`` (from 0) and ``place``, by which an epoch's documents of
    a source are ordered at random; columns so named are replaced. ``budget`` is
    in tokens. Without one, the least repeated source is read exactly once, so
    no document is left out. Without ``entropy`` (in nats) the mix is as even as
    ``max_repeat`` allows; with it, as even as asked, within the same limit.

    A null source is a source like others. Sources without a token have no
    share; their documents are read once.
    """
    docs = docs.drop("epoch", "place")
    key = F.xxhash64(id_column, text_column)
    rows = docs.select(F.col(source_column).alias("source"), key.alias("key"), count_tokens(F.col(text_column)).alias("tokens"))
    rows = stored(rows, "document-tokens")
    totals = stored(rows.groupBy("source").agg(F.sum("tokens").alias("total")).where("total > 0"), "source-tokens")
    plan = stored(mix_weights(totals, max_repeat, entropy, budget).withColumn("seed", F.lit(seed)), "mix-weights")
    cuts = _cuts(rows, plan)
    plan = plan.join(cuts, plan["source"].eqNullSafe(cuts["of"]), "left")
    # A row for each source. Spark broadcasts it as long as it is small.
    plan = stored(plan.select(F.col("source").alias("__of"), F.col("epochs").alias("__epochs"), F.col("cut").alias("__cut")), "mix-plan")

    extra = F.col("__cut").isNotNull() & (_place(key, F.col("__epochs"), seed) <= F.col("__cut"))
    reads = F.coalesce("__epochs", F.lit(1)) + extra.cast("int")
    joined = docs.join(plan, docs[source_column].eqNullSafe(plan["__of"]), "left").withColumn("__reads", reads)
    drawn = joined.where("__reads > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__reads") - 1)))
    return drawn.withColumn("place", _place(key, F.col("epoch"), seed)).select(*docs.columns, "epoch", "place")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run reads, and in which epoch and order, with small sources repeated up to twice."""
    mixed = mix_sources(documents(spark, folder))
    return mixed.select("doc_id", "source", "epoch", "place", count_tokens(F.col("text")).alias("tokens"))
