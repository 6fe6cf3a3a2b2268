"""Streaming jobs over a dataset's topic, run until the topic is drained.

Each function starts its stream with ``availableNow`` (process everything
there, then stop) under a fresh folder, waits, and returns the final result
read from its sink. Pass ``root`` to reuse a folder: the checkpoints there
make a second call resume, not replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinloom.functions.json import decode_record
from pinloom.operators.keyed import latest_by_key
from pinloom.plans.intake import accepted_messages, request_archive_rows, validate_requests
from pinloom.plans.serving import load_archive_batch
from pinloom.schema import ARCHIVE_SCHEMA, MESSAGE_ID, MESSAGE_SCHEMA, RAW_SCHEMA_64, RECORD_FIELDS, REQUEST_SCHEMA, SERVING_SCHEMA
from pinloom.sinks.database import DatabaseTable
from pinloom.sinks.keyed_table import KeyedTable, append_quarantine
from pinloom.sinks.object_archive import ObjectArchive
from pinloom.sinks.topic_sink import PIN_TOPIC, TopicSink, publish, publish_records
from pinloom.sources.archive import parse_archive_objects
from pinloom.sources.tables import PIN_ARCHIVE, PIN_MESSAGES, PIN_REQUESTS, PIN_TABLE, stream_path, table_path
from pinloom.sources.topic import TopicSource, stream_topic
from pinloom.storage import next_batch, path_exists, run_folder
from pinloom.streaming import jobs
from pinloom.streaming.running import (
    UpdateLog,
    running_category_avg_followers,
    running_category_counts,
    running_max_follower_count,
)

CLEAN_COLUMNS = [*MESSAGE_ID, *RECORD_FIELDS]


def dataset_topic(folder: str) -> TopicSource:
    """The dataset's message table as a file-backed topic."""
    return TopicSource.files(stream_path(folder, PIN_MESSAGES))


def _empty_or(df: DataFrame | None, spark: SparkSession, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


def stream_clean_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every delivered message parsed and stream-cleaned, as the stream's file sink holds it."""
    root = root or run_folder(spark, "stream_clean_records")
    jobs.start_clean_records(
        stream_topic(spark, dataset_topic(folder)), f"{root}/clean", f"{root}/checkpoints/clean"
    ).awaitTermination()
    return spark.read.parquet(f"{root}/clean").select(*CLEAN_COLUMNS)


def _update_state(spark: SparkSession, log: UpdateLog, schema: str) -> DataFrame:
    return _empty_or(log.state(), spark, schema)


def stream_category_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running count of delivered messages per category, after the topic is drained."""
    root = root or run_folder(spark, "stream_category_counts")
    log = UpdateLog(spark, f"{root}/counts", ["category"])
    agg = running_category_counts(jobs.decoded(stream_topic(spark, dataset_topic(folder))))
    jobs.start_update_log(agg, log, f"{root}/checkpoints/counts").awaitTermination()
    return _update_state(spark, log, "category string, n bigint")


def stream_distinct_category_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running count of distinct messages per category, redeliveries counted once."""
    root = root or run_folder(spark, "stream_distinct_category_counts")
    log, q = jobs.start_distinct_counts(spark, dataset_topic(folder), root)
    q.awaitTermination()
    return _update_state(spark, log, "category string, n bigint").groupBy("category").agg(F.sum("n").alias("n"))


def stream_max_follower_count(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running largest cleaned follower count."""
    root = root or run_folder(spark, "stream_max_follower_count")
    log = UpdateLog(spark, f"{root}/max_follower_count")
    agg = running_max_follower_count(jobs.stream_cleaned(stream_topic(spark, dataset_topic(folder))))
    jobs.start_update_log(agg, log, f"{root}/checkpoints/max").awaitTermination()
    state = log.state()
    if state is None:
        return spark.createDataFrame([(None,)], "max_follower_count bigint")
    return state


def stream_category_avg_followers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running mean cleaned follower count per category."""
    root = root or run_folder(spark, "stream_category_avg_followers")
    log = UpdateLog(spark, f"{root}/averages", ["category"])
    agg = running_category_avg_followers(jobs.stream_cleaned(stream_topic(spark, dataset_topic(folder))))
    jobs.start_update_log(agg, log, f"{root}/checkpoints/averages").awaitTermination()
    return _update_state(spark, log, "category string, avg_follower_count double")


def stream_running_aggregate_updates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The update rows each micro-batch emitted: per-category count and mean, and the global maximum.

    One row per emitted update: ``batch``, ``aggregate`` (``category_stats`` or
    ``max_follower_count``), ``category``, ``n``, ``avg_follower_count`` and
    ``max_follower_count`` (fields that do not apply are NULL).
    """
    root = root or run_folder(spark, "stream_running_aggregate_updates")
    stats, top, queries = jobs.start_running_updates(spark, dataset_topic(folder), root)
    for q in queries:
        q.awaitTermination()
    schema = "batch int, aggregate string, category string, n bigint, avg_follower_count double, max_follower_count bigint"
    parts = []
    if (s := stats.updates()) is not None:
        parts.append(
            s.select(
                F.col("batch").cast("int"), F.lit("category_stats").alias("aggregate"), "category", "n",
                "avg_follower_count", F.lit(None).cast("bigint").alias("max_follower_count"),
            )
        )
    if (t := top.updates()) is not None:
        parts.append(
            t.select(
                F.col("batch").cast("int"), F.lit("max_follower_count").alias("aggregate"),
                F.lit(None).cast("string").alias("category"), F.lit(None).cast("bigint").alias("n"),
                F.lit(None).cast("double").alias("avg_follower_count"), "max_follower_count",
            )
        )
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_fanout_outputs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the clean stream and its three running aggregates side by side; report each output.

    One row per output: ``output`` (its name), ``rows`` (rows its sink holds
    now) and ``path``.
    """
    root = root or run_folder(spark, "stream_fanout_outputs")
    fan = jobs.start_fanout(spark, dataset_topic(folder), root)
    fan.await_all()
    parts = [
        spark.read.parquet(fan.clean_rows).agg(F.count(F.lit(1)).alias("rows")).withColumns(
            {"output": F.lit("clean_records"), "path": F.lit(fan.clean_rows)}
        )
    ]
    for name, log in (("category_counts", fan.counts), ("max_follower_count", fan.max_count),
                      ("category_avg_followers", fan.averages)):
        state = log.state()
        if state is not None:
            parts.append(
                state.agg(F.count(F.lit(1)).alias("rows")).withColumns({"output": F.lit(name), "path": F.lit(log.path)})
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("output", "rows", "path")


def stream_quarantine_invalid_messages(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Messages that break the record contract, once per position, with reasons."""
    root = root or run_folder(spark, "stream_quarantine_invalid_messages")
    table, query = jobs.start_quarantine(spark, dataset_topic(folder), root)
    query.awaitTermination()
    return table.current().select(*MESSAGE_ID, "timestamp", "value_text", "errors")


def stream_upsert_serving_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The serving table kept current from the topic stream; the newest message per pin wins."""
    root = root or run_folder(spark, "stream_upsert_serving_table")
    table = KeyedTable(spark, f"{root}/table", base=table_path(folder, PIN_TABLE), policy="version")
    table.ensure()
    jobs.start_serving_upsert(spark, dataset_topic(folder), table, f"{root}/checkpoints/upsert").awaitTermination()
    return table.current().select(*[f.name for f in SERVING_SCHEMA.fields])


def stream_load_keyed_database(spark: SparkSession, folder: str, root: str | None = None, target: DatabaseTable | None = None) -> DataFrame:
    """Load the topic into an external database table so that each pin's newest message wins; return the table.

    Without a ``target`` a folder stands in for the database.
    """
    root = root or run_folder(spark, "stream_load_keyed_database")
    table = target or DatabaseTable.in_folder(spark, f"{root}/database")
    table.ensure()
    for query in jobs.start_database_load(spark, dataset_topic(folder), table, f"{root}/checkpoints"):
        query.awaitTermination()
    return table.current()


OUTPUT_TOPICS = {"clean": "pins.clean.v1", "counts": "pins.category-counts.v1", "averages": "pins.category-averages.v1", "max": "pins.max-followers.v1"}


def stream_outputs_to_topics(spark: SparkSession, folder: str, root: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Publish the cleaned stream and its running counts, means and maximum to a topic each; return where they stand.

    One row per output and category: for ``clean`` its number of messages, for the
    others the value in the last message. The output topics are read back for that.
    """
    root = root or run_folder(spark, "stream_outputs_to_topics")
    topics = {name: TopicSink.files(f"{root}/topics/{name}", topic) for name, topic in OUTPUT_TOPICS.items()}
    jobs.start_fanout(spark, dataset_topic(folder), root, max_per_trigger=max_per_trigger, sinks=topics).await_all()
    body = "category string, n bigint, avg_follower_count double, max_follower_count double"
    read = lambda name: spark.read.schema(MESSAGE_SCHEMA).parquet(topics[name].folder).select(
        "offset", F.from_json(F.col("value").cast("string"), body).alias("body")
    ).select("offset", "body.*")
    last = lambda name: latest_by_key(read(name), "category", ["offset"])
    none = F.lit(None)
    rows = {
        "clean": read("clean").groupBy("category").agg(F.count(F.lit(1)).alias("n")).select("category", "n", none.alias("value")),
        "counts": last("counts").select("category", "n", none.alias("value")),
        "averages": last("averages").select("category", none.alias("n"), F.col("avg_follower_count").alias("value")),
        "max": last("max").select("category", none.alias("n"), F.col("max_follower_count").alias("value")),
    }
    found = [df.select(F.lit(name).alias("output"), "category", F.col("n").cast("bigint"), F.col("value").cast("double").alias("follower_count")) for name, df in rows.items()]
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])


def archive_topic_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Consume the topic into one archive object per (index, UTC day); return the objects."""
    root = root or run_folder(spark, "archive_topic_records")
    archive = ObjectArchive(spark, f"{root}/archive", jobs.MESSAGE_VERSION)
    jobs.start_archiver(spark, dataset_topic(folder), archive, f"{root}/checkpoints/archive").awaitTermination()
    return archive.contents().select("path", "body", "timestamp", "partition", "offset")


def start_archive_refresh(objects: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict = jobs.AVAILABLE_NOW):
    """Load each micro-batch of archive objects into ``table`` (a ``version``-policy keyed table).

    The newest record per key by (modified, path, position) wins whichever
    batch brings it, so the stream ends where a full refresh would.
    """
    writer = objects.writeStream.foreachBatch(lambda df, batch_id: load_archive_batch(df.sparkSession, df, table, batch_id))
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def stream_archive_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the serving table current from archive objects as they are written.

    A streaming replacement for rescanning the whole archive on a schedule:
    each run loads only the objects it has not seen (tracked in its
    checkpoint). With every object loaded the table equals a full refresh.
    """
    root = root or run_folder(spark, "stream_archive_refresh")
    table = KeyedTable(spark, f"{root}/table", base=table_path(folder, PIN_TABLE), policy="version")
    table.ensure()
    start_archive_refresh(archive_stream(spark, folder), table, f"{root}/checkpoints/refresh").awaitTermination()
    return table.current().select(*[f.name for f in SERVING_SCHEMA.fields])


def start_replay(objects: DataFrame, topic: TopicSink, root: str, trigger: dict = jobs.AVAILABLE_NOW):
    """Publish the records of streamed archive objects to ``topic``, after the messages already there.

    ``root/numbers`` keeps which batch of the topic a micro-batch became, so one that
    runs again replaces its own messages. Corrupt objects go to ``root/quarantine``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, mark = batch.sparkSession, f"{root}/numbers/batch={batch_id}"
        if not path_exists(spark, f"{mark}/_SUCCESS"):
            number = next_batch(spark, topic.folder) if topic.folder else batch_id
            spark.createDataFrame([(number,)], "number long").write.mode("overwrite").parquet(mark)
        number = spark.read.parquet(mark).first().number
        records = parse_archive_objects(batch, keep=("path", "modified"))
        append_quarantine(records.where("corrupt").select("path", "modified"), f"{root}/quarantine", batch_id)
        publish_records(records.where("NOT corrupt"), topic, number, "modified")

    writer = objects.writeStream.foreachBatch(run).option("checkpointLocation", f"{root}/checkpoints/replay")
    return writer.trigger(**trigger).start()


def archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset's archive objects as a stream."""
    return spark.readStream.schema(ARCHIVE_SCHEMA).parquet(stream_path(folder, PIN_ARCHIVE))


def replay_archive_to_topic(spark: SparkSession, folder: str, root: str | None = None, topic: TopicSink | None = None) -> DataFrame:
    """Publish the archived raw records again, for consumers that need what the topic no longer holds.

    Nothing is cleaned or merged. A message's time is its object's write time, so the newest
    record of a pin still wins. A stopped replay goes on where it was. Returns the published messages, decoded.
    """
    root = root or run_folder(spark, "replay_archive_to_topic")
    topic = topic or TopicSink.files(f"{root}/topic", PIN_TOPIC)
    start_replay(archive_stream(spark, folder), topic, root).awaitTermination()
    if not path_exists(spark, f"{root}/numbers"):
        return spark.createDataFrame([], "timestamp timestamp").select("timestamp", *[F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA_64])
    own = spark.read.parquet(f"{root}/numbers").select(F.col("number").alias("batch"))
    messages = spark.read.parquet(topic.folder).join(own, "batch", "left_semi")
    return messages.select("timestamp", decode_record("value", RAW_SCHEMA_64).alias("record")).select("timestamp", "record.*")


# ---------------------------------------------------------------------------
# Intake as a stream: validate, publish, quarantine and archive each batch.

REQUEST_VERSION = T.StructType(
    [T.StructField("received_at", T.TimestampType()), T.StructField("request_id", T.LongType())]
)


def ingest_job(requests: DataFrame, topic: TopicSink, archive: ObjectArchive, quarantine: str, batch: int) -> None:
    """Validate one batch of intake requests, publish the accepted, quarantine the rest, archive them.

    Each output is written as batch ``batch`` and replaced when the batch is
    run again, so a retried batch neither loses nor repeats requests.
    """
    validated = validate_requests(requests).persist()
    try:
        rejected = validated.where(~F.col("accepted")).select("request_id", "received_at", "client", "body", "errors")
        append_quarantine(rejected, quarantine, batch)
        publish(accepted_messages(validated), topic, "value", "timestamp", batch=batch)
        archive.store(request_archive_rows(validated), batch)
    finally:
        validated.unpersist()


def ingest_batch(topic: TopicSink, archive: ObjectArchive, quarantine: str):
    """A ``foreachBatch`` function over intake requests."""

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_job(batch, topic, archive, quarantine, batch_id)

    return run


def ingest_end_to_end(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validate intake requests, publish the accepted ones and archive them; return the objects.

    Requests are read as a stream with a checkpoint, so a stopped run
    resumes without losing or repeating accepted requests. For each object
    name the request with the greatest (received_at, request_id) wins.
    """
    root = root or run_folder(spark, "ingest_end_to_end")
    archive = ObjectArchive(spark, f"{root}/archive", REQUEST_VERSION)
    topic = TopicSink.files(f"{root}/topic", PIN_TOPIC)
    requests = spark.readStream.schema(REQUEST_SCHEMA).parquet(stream_path(folder, PIN_REQUESTS))
    writer = requests.writeStream.foreachBatch(ingest_batch(topic, archive, f"{root}/quarantine"))
    writer.option("checkpointLocation", f"{root}/checkpoints/ingest").trigger(availableNow=True).start().awaitTermination()
    return archive.contents().select("path", "request_id", "body")
