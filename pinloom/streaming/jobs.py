"""Streaming jobs: parse, clean, aggregate, upsert and archive the topic continuously.

Each job is a function that starts one or more Structured Streaming queries
and returns them. Every query has its own checkpoint, which holds its source
progress and state; restarting with the same checkpoint resumes where it
stopped. ``trigger`` is passed through (``{"availableNow": True}`` processes
what is there and stops; ``{"processingTime": "1 minute"}`` runs on).

Per-batch sinks (``foreachBatch``) write batch N to its own ``batch=N``
folder with ``overwrite``, so a batch that Spark replays after a failure
replaces its own output and nothing is counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pinloom.functions.json import encode_json
from pinloom.functions.keys import key_problem, pin_key
from pinloom.operators.cleaning import clean_batch, clean_stream, decode_values
from pinloom.plans.messages import message_keys, validate_messages
from pinloom.schema import MESSAGE_ID
from pinloom.sinks.cassandra import CassandraTable
from pinloom.sinks.database import DatabaseTable
from pinloom.sinks.keyed_table import KeyedTable, append_quarantine
from pinloom.sinks.object_archive import ObjectArchive
from pinloom.sinks.topic_sink import TopicSink, publish
from pinloom.sources.topic import TopicSource, stream_topic
from pinloom.streaming.running import (
    DISTINCT_COUNT_KEYS,
    UpdateLog,
    running_category_counts,
    running_category_stats,
    running_aggregates,
    running_distinct_category_counts,
    running_max_follower_count,
    running_newest_rows,
)

AVAILABLE_NOW = {"availableNow": True}
MESSAGE_VERSION = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


def decoded(stream: DataFrame) -> DataFrame:
    """Messages parsed against the fixed raw schema, with position and time."""
    return decode_values(stream, keep=(*MESSAGE_ID, "timestamp"))


def stream_cleaned(stream: DataFrame) -> DataFrame:
    """Messages parsed and cleaned with the streaming profile."""
    return clean_stream(decoded(stream))


def _start(writer, checkpoint: str, trigger: dict) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_clean_records(stream: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append every delivered message, parsed and stream-cleaned, to Parquet at ``out``."""
    rows = stream_cleaned(stream).drop("timestamp")
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", out)
    return _start(writer, checkpoint, trigger)


def start_update_log(aggregate: DataFrame, log: UpdateLog, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Run a streaming aggregation in update mode into an ``UpdateLog``."""
    writer = aggregate.writeStream.outputMode("update").foreachBatch(log.write)
    return _start(writer, checkpoint, trigger)


def write_stream(
    df: DataFrame,
    sink: str = "console",
    mode: str = "update",
    checkpoint: str | None = None,
    trigger: dict = AVAILABLE_NOW,
    path: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Start ``df`` into a built-in sink (``console``, ``parquet``, ``json``, ``kafka``, ...).

    File sinks need ``path`` and append mode; every sink gets its own
    ``checkpoint`` so the query resumes where it stopped.
    """
    writer = df.writeStream.format(sink).outputMode(mode).options(**options)
    if path is not None:
        writer = writer.option("path", path)
    if checkpoint is not None:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start()


def start_topic_output(df: DataFrame, topic: TopicSink, mode: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Publish each row that ``df`` emits as a JSON message of all its columns.

    A file-backed topic replaces a micro-batch that runs again. Kafka's sink may
    repeat the messages of an interrupted micro-batch; none are lost.
    """
    if topic.kind == "kafka":
        options = {"topic": topic.name, **topic.options}
        return write_stream(df.select(encode_json(*df.columns).alias("value")), "kafka", mode, checkpoint, trigger, **options)
    value = encode_json(*df.columns)
    writer = df.writeStream.outputMode(mode).foreachBatch(lambda rows, batch: publish(rows, topic, value, None, batch))
    return _start(writer, checkpoint, trigger)


def start_outputs(
    outputs: dict[str, tuple[DataFrame, UpdateLog | TopicSink | str | dict]], checkpoint_root: str, trigger: dict = AVAILABLE_NOW
) -> dict[str, StreamingQuery]:
    """Start every output as its own query with its own checkpoint, before waiting on any.

    An output is ``(stream, sink)`` where the sink is an ``UpdateLog`` (for a
    running aggregate, update mode), a ``TopicSink`` (update mode), a folder (append-mode Parquet) or the
    arguments of ``write_stream``, such as ``{"sink": "console"}`` or
    ``{"sink": "kafka", "topic": ..., "kafka.bootstrap.servers": ...}``. For Kafka
    each row becomes a JSON message unless it has a ``value`` already.
    """
    queries = {}
    for name, (df, sink) in outputs.items():
        checkpoint = f"{checkpoint_root.rstrip('/')}/{name}"
        if isinstance(sink, UpdateLog):
            queries[name] = start_update_log(df, sink, checkpoint, trigger)
        elif isinstance(sink, TopicSink):
            queries[name] = start_topic_output(df, sink, "update", checkpoint, trigger)
        elif isinstance(sink, dict):
            if sink.get("sink") == "kafka" and "value" not in df.columns:
                df = df.select(encode_json(*df.columns).alias("value"))
            queries[name] = write_stream(df, checkpoint=checkpoint, trigger=trigger, **sink)
        else:
            queries[name] = write_stream(df, "parquet", "append", checkpoint, trigger, path=sink)
    return queries


@dataclass
class FanOut:
    """The four outputs of the stream job and their queries."""

    clean_rows: str
    counts: UpdateLog
    max_count: UpdateLog
    averages: UpdateLog
    queries: list[StreamingQuery]

    def await_all(self) -> None:
        """Wait until every output has stopped (with ``availableNow``, drained)."""
        for q in self.queries:
            q.awaitTermination()

    def await_any(self, spark: SparkSession, timeout: int | None = None) -> bool | None:
        """Wait until any output stops or fails, for a long-running job's supervisor."""
        return spark.streams.awaitAnyTermination(timeout)


def start_fanout(
    spark: SparkSession, source: TopicSource, root: str, trigger: dict = AVAILABLE_NOW, max_per_trigger: int | None = None,
    sinks: dict[str, dict | TopicSink] | None = None,
) -> FanOut:
    """Clean rows and the three running aggregates, each its own query, sink and checkpoint.

    All four start before any is awaited, so they run side by side. ``sinks``
    sends outputs (``clean``, ``counts``, ``max``, ``averages``) elsewhere than to
    files under ``root``, in the form that ``start_outputs`` takes.
    """
    def src() -> DataFrame:
        return stream_topic(spark, source, max_per_trigger)

    counts = UpdateLog(spark, f"{root}/counts", ["category"])
    max_count = UpdateLog(spark, f"{root}/max_follower_count")
    averages = UpdateLog(spark, f"{root}/averages", ["category"])
    aggregates = running_aggregates(stream_cleaned(src()))
    outputs = {
        "clean": (stream_cleaned(src()).drop("timestamp"), f"{root}/clean"),
        "counts": (running_category_counts(decoded(src())), counts),
        "max": (aggregates["max_follower_count"], max_count),
        "averages": (aggregates["category_avg_followers"], averages),
    }
    for name, sink in (sinks or {}).items():
        outputs[name] = (outputs[name][0], sink)
    queries = list(start_outputs(outputs, f"{root}/checkpoints", trigger).values())
    return FanOut(f"{root}/clean", counts, max_count, averages, queries)


def stream_job(
    spark: SparkSession, source: TopicSource, root: str, trigger: dict = AVAILABLE_NOW, max_per_trigger: int | None = None
) -> FanOut:
    """Read, parse and clean the topic continuously, emitting clean rows and the running aggregates."""
    return start_fanout(spark, source, root, trigger, max_per_trigger)


def start_running_updates(
    spark: SparkSession, source: TopicSource, root: str, trigger: dict = AVAILABLE_NOW, max_per_trigger: int | None = None
) -> tuple[UpdateLog, UpdateLog, list[StreamingQuery]]:
    """Per-category count and mean, and the global maximum, as per-batch update rows."""
    stats = UpdateLog(spark, f"{root}/category_stats", ["category"])
    top = UpdateLog(spark, f"{root}/max_follower_count")
    queries = [
        start_update_log(
            running_category_stats(stream_cleaned(stream_topic(spark, source, max_per_trigger))),
            stats,
            f"{root}/checkpoints/stats",
            trigger,
        ),
        start_update_log(
            running_max_follower_count(stream_cleaned(stream_topic(spark, source, max_per_trigger))),
            top,
            f"{root}/checkpoints/max",
            trigger,
        ),
    ]
    return stats, top, queries


def start_distinct_counts(
    spark: SparkSession, source: TopicSource, root: str, trigger: dict = AVAILABLE_NOW, max_per_trigger: int | None = None
) -> tuple[UpdateLog, StreamingQuery]:
    """Messages per category and range of offsets, each position counted once, as a running update log."""
    log = UpdateLog(spark, f"{root}/distinct_counts", DISTINCT_COUNT_KEYS)
    agg = running_distinct_category_counts(decoded(stream_topic(spark, source, max_per_trigger)))
    return log, start_update_log(agg, log, f"{root}/checkpoints/distinct_counts", trigger)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
    ]
)


def quarantine_table(spark: SparkSession, root: str) -> KeyedTable:
    """Rejected messages, one row per message position, kept as a keyed table.

    Keyed by a position struct, so a redelivered or replayed message lands on
    its existing row instead of adding one; no streaming state is needed.
    """
    schema = T.StructType(
        [T.StructField("position", T.StructType(QUARANTINE_SCHEMA.fields[:3]), nullable=False)]
        + QUARANTINE_SCHEMA.fields
    )
    return KeyedTable(spark, f"{root}/quarantine", schema=schema, key="position", policy="arrival")


def route_messages(quarantine: KeyedTable, accepted_root: str):
    """A ``foreachBatch`` function: validate a batch, quarantine rejects, pass the rest on.

    The validated batch is persisted, so the two outputs share one parse and
    the filters do not re-run the validation.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        checked = validate_messages(batch).persist()
        try:
            rejected = checked.where(~F.col("accepted")).select(
                F.struct(*MESSAGE_ID).alias("position"),
                *MESSAGE_ID,
                "timestamp",
                F.col("value").cast("string").alias("value_text"),
                "errors",
            )
            quarantine.upsert(rejected, ["timestamp"], batch=batch_id)
            accepted = stream_cleaned(checked.where("accepted").drop("accepted", "errors", "record")).drop("timestamp")
            accepted.write.mode("overwrite").parquet(f"{accepted_root}/batch={batch_id}")
        finally:
            checked.unpersist()

    return run


def start_quarantine(
    spark: SparkSession, source: TopicSource, root: str, trigger: dict = AVAILABLE_NOW, max_per_trigger: int | None = None
) -> tuple[KeyedTable, StreamingQuery]:
    """Validate messages continuously: rejected ones, once per position, to a quarantine
    table under ``root/quarantine``; accepted ones, parsed and stream-cleaned, to
    ``root/accepted``."""
    table = quarantine_table(spark, root)
    writer = stream_topic(spark, source, max_per_trigger).writeStream.foreachBatch(
        route_messages(table, f"{root}/accepted")
    )
    return table, _start(writer, f"{root}/checkpoints/quarantine", trigger)


def upsert_messages(table: KeyedTable, quarantine: str):
    """A ``foreachBatch`` function: clean a batch of messages and upsert it into ``table``.

    Messages whose unique_id is not a valid key go to ``quarantine``. The
    table's ``version`` policy makes the greatest (timestamp, partition,
    offset) win whatever batch it arrives in.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = clean_batch(decoded(batch)).withColumn("reason", key_problem("unique_id")).persist()
        try:
            bad = rows.where(F.col("reason").isNotNull()).select(*MESSAGE_ID, "timestamp", "unique_id", "reason")
            append_quarantine(bad, quarantine, batch_id)
            good = rows.where(F.col("reason").isNull()).withColumn("unique_id", pin_key("unique_id"))
            table.upsert(good, ["timestamp", "partition", "offset"], batch=batch_id)
        finally:
            rows.unpersist()

    return run


def start_database_load(
    spark: SparkSession, source: TopicSource, table: CassandraTable | DatabaseTable, checkpoint: str, trigger: dict = AVAILABLE_NOW,
    max_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Keep a database table current from the topic; each pin's newest message wins, whatever the order of arrival.

    A database keeps the last row it gets. The stream therefore holds every
    pin's winner in its state and sends only winners; sending one again changes
    nothing. A second query takes messages with an invalid key to ``table.path/quarantine``.
    """
    rows = lambda: clean_batch(decoded(stream_topic(spark, source, max_per_trigger))).withColumn("reason", key_problem("unique_id"))
    bad = rows().where(F.col("reason").isNotNull()).select(*MESSAGE_ID, "timestamp", "unique_id", "reason")
    good = rows().where(F.col("reason").isNull()).drop("reason", "topic").withColumn("unique_id", pin_key("unique_id"))
    newest = running_newest_rows(good, "unique_id", ["timestamp", "partition", "offset"])
    loading = newest.writeStream.outputMode("update").foreachBatch(lambda winners, _: table.write(winners))
    refusing = bad.writeStream.foreachBatch(lambda refused, batch: append_quarantine(refused, f"{table.path}/quarantine", batch))
    return [_start(loading, f"{checkpoint}/rows", trigger), _start(refusing, f"{checkpoint}/quarantine", trigger)]


def start_serving_upsert(
    spark: SparkSession, source: TopicSource, table: KeyedTable, checkpoint: str, trigger: dict = AVAILABLE_NOW,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table`` current from the topic: each micro-batch is cleaned and upserted.

    For a table in a database use ``start_database_load``.
    """
    writer = stream_topic(spark, source, max_per_trigger).writeStream.foreachBatch(
        upsert_messages(table, f"{table.path}/quarantine")
    )
    return _start(writer, checkpoint, trigger)


def archive_messages(archive: ObjectArchive):
    """A ``foreachBatch`` function: store each keyed message as an archive object."""

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = message_keys(batch).select(
            F.col("archive_key").alias("path"),
            F.col("value").cast("string").alias("body"),
            *MESSAGE_VERSION.fieldNames(),
        )
        archive.store(rows, batch_id)

    return run


def start_archiver(
    spark: SparkSession, source: TopicSource, archive: ObjectArchive, checkpoint: str, trigger: dict = AVAILABLE_NOW,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Consume the topic and keep one archive object per (index, UTC day)."""
    writer = stream_topic(spark, source, max_per_trigger).writeStream.foreachBatch(archive_messages(archive))
    return _start(writer, checkpoint, trigger)
