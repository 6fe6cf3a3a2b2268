"""Category figures for any span of days, from small stored summaries of each day.

A day's summary holds counts and sketches that merge, so a span of any length is
answered without reading the records again, and with the error of one sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinloom.functions.keys import pin_key, utc_date
from pinloom.operators.cleaning import clean_batch
from pinloom.sources.tables import pin_records
from pinloom.storage import run_folder

#: Sketch sizes: distinct pins are right to about 2 per cent, ranks of follower counts to about 0.4.
PINS_LOG_SIZE, FOLLOWERS_SIZE = 12, 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(records: DataFrame) -> DataFrame:
    """One row per UTC day of ``ingest_ts`` and clean category of raw records."""
    rows = clean_batch(records.select("ingest_ts", "category", "follower_count", "unique_id"))
    return rows.groupBy(utc_date("ingest_ts").alias("day"), "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("follower_count").alias("n_followers"),
        F.sum(F.col("follower_count").cast("decimal(20,0)")).cast("decimal(38,0)").alias("followers"),
        F.max("follower_count").alias("max_follower_count"),
        F.hll_sketch_agg(pin_key("unique_id"), F.lit(PINS_LOG_SIZE)).alias("pins"),
        F.kll_sketch_agg_bigint("follower_count", F.lit(FOLLOWERS_SIZE)).alias("ranks"),
    )


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Write summaries to a folder per day; days that are already there are replaced, others stay untouched."""
    days = summaries.repartition("day").write.partitionBy("day").mode("overwrite")
    days.option("partitionOverwriteMode", "dynamic").parquet(path)


def span_figures(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Figures per span (``first_day`` to ``last_day``, both included) and category with rows in it."""
    days = spans.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = summaries.join(days, "day").groupBy("first_day", "last_day", "category").agg(
        F.sum("n").alias("n"),
        (F.sum("followers") / F.sum("n_followers")).cast("double").alias("avg_follower_count"),
        F.max("max_follower_count").alias("max_follower_count"),
        F.hll_sketch_estimate(F.hll_union_agg("pins")).alias("n_pins_approx"),
        F.kll_merge_agg_bigint("ranks").alias("ranks"),
    )
    known = F.col("max_follower_count").isNotNull()
    quantiles = [F.when(known, F.kll_sketch_get_quantile_bigint("ranks", F.lit(q))).alias(n) for n, q in QUANTILES.items()]
    return merged.select("*", *quantiles).drop("ranks")


def category_figures_by_span(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Category figures of the 7 and the 28 days up to each day with records, from summaries stored under ``target``."""
    target = target or run_folder(spark, "category_figures_by_span")
    store_summaries(daily_summaries(pin_records(spark, folder)), target)
    summaries = spark.read.parquet(target)
    lengths = F.explode(F.array(F.lit(7), F.lit(28)))
    spans = summaries.select(F.col("day").alias("last_day")).distinct().select("last_day", lengths.alias("n_days"))
    found = span_figures(summaries, spans.select(F.date_sub("last_day", F.col("n_days") - 1).alias("first_day"), "last_day"))
    n_days = (F.date_diff("last_day", "first_day") + 1).alias("n_days")
    columns = ["category", "n", "avg_follower_count", "max_follower_count", "n_pins_approx", *QUANTILES]
    return found.select("last_day", n_days, *columns)
