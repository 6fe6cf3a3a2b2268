"""Appending messages to the topic.

A Kafka topic gets ``key`` (NULL: producers send none), ``value`` and the
topic name through Spark's Kafka sink. A file-backed topic gets the same
seven columns a Kafka source delivers, written as Parquet under ``batch=N``.
An append takes the next free batch. A stream names its micro-batch instead:
writing batch N again replaces only batch N, so a replay never duplicates
messages.

File-backed offsets: the broker is not there to number messages, so each batch
goes on after the highest offset of the batches before it, with gaps, as Kafka's
offsets may have. The partition is the task number modulo the topic's partition
count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinloom.functions.json import encode_json
from pinloom.schema import RECORD_FIELDS
from pinloom.storage import next_batch

# Name of the topic raw pin records are published to.
PIN_TOPIC = "pins.raw.v1"


@dataclass(frozen=True)
class TopicSink:
    """Where messages go: ``kind`` is ``"kafka"`` or ``"files"``."""

    kind: str
    name: str
    folder: str | None = None
    partitions: int = 3
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, topic: str, **options: str) -> TopicSink:
        opts = {"kafka.bootstrap.servers": bootstrap_servers}
        opts.update(options)
        return TopicSink("kafka", topic, options=opts)

    @staticmethod
    def files(folder: str, topic: str, partitions: int = 3) -> TopicSink:
        return TopicSink("files", topic, folder=folder.rstrip("/"), partitions=partitions)


def publish_records(df: DataFrame, sink: TopicSink, batch: int | None = None, timestamp: Column | str | None = None) -> None:
    """Append each row's eleven record fields to the topic as one unkeyed ASCII JSON message.

    Only a stream that may replay a batch names it.
    """
    cols = [encode_json(*RECORD_FIELDS).alias("_value")]
    if timestamp is not None:
        cols.append((F.col(timestamp) if isinstance(timestamp, str) else timestamp).alias("_ts"))
    publish(df.select(*cols), sink, "_value", "_ts" if timestamp is not None else None, batch)


def _next_offset(df: DataFrame, sink: TopicSink, batch: int) -> int:
    """The offset after all batches before ``batch``."""
    if not next_batch(df.sparkSession, sink.folder):
        return 0
    earlier = df.sparkSession.read.parquet(sink.folder).where(F.col("batch") < batch)
    highest = earlier.agg(F.max("offset")).first()[0]
    return 0 if highest is None else highest + 1


def publish(
    df: DataFrame, sink: TopicSink, value: Column | str, timestamp: Column | str | None, batch: int | None = None
) -> None:
    """Append one unkeyed message per row of ``df`` to the topic.

    ``value`` is the JSON text; ``timestamp`` the message time (NULL: the time
    of writing). ``batch`` names a batch that may be replayed; otherwise the next
    free one is taken.
    """
    value_col = (F.col(value) if isinstance(value, str) else value).cast("binary")
    if timestamp is None:
        ts = F.current_timestamp()
    else:
        ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    if sink.kind == "kafka":
        out = df.select(F.lit(None).cast("binary").alias("key"), value_col.alias("value"))
        out.write.format("kafka").option("topic", sink.name).options(**sink.options).save()
        return
    batch = next_batch(df.sparkSession, sink.folder) if batch is None else batch
    start = _next_offset(df, sink, batch)
    out = df.select(
        F.lit(None).cast("binary").alias("key"),
        value_col.alias("value"),
        F.lit(sink.name).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(sink.partitions)).cast("int").alias("partition"),
        (F.lit(start).cast("bigint") + F.monotonically_increasing_id()).alias("offset"),
        ts.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("overwrite").parquet(f"{sink.folder}/batch={batch}")
