"""Jobs over HTTP intake requests (``pin_requests``): validation, publishing, archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinloom.functions.json import record_json
from pinloom.functions.keys import archive_key
from pinloom.operators.validation import CONTRACT_REASONS, check_contract
from pinloom.sinks.keyed_table import append_quarantine
from pinloom.sinks.topic_sink import PIN_TOPIC, TopicSink, publish
from pinloom.sources.tables import pin_requests
from pinloom.storage import next_batch, run_folder


def validate_requests(df: DataFrame) -> DataFrame:
    """Requests with ``accepted``, ``errors`` and the normalised ``record``; content_type is ignored."""
    return check_contract(df, "body")


def validate_intake_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each intake request checked against the eleven-field record contract, with reasons."""
    return validate_requests(pin_requests(spark, folder)).select("request_id", "accepted", "errors")


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per rejection reason; a request counts once under each of its reasons.

    The possible reasons are a fixed set, so one aggregate counts them all in
    a single pass (partial counts per task, one small row to merge), and the
    counters are then unpivoted into rows.
    """
    errors = validate_intake_records(spark, folder).select("errors")
    counts = errors.agg(
        *[F.count_if(F.array_contains("errors", F.lit(r))).alias(f"r{i}") for i, r in enumerate(CONTRACT_REASONS)]
    )
    rows = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(f"r{i}").alias("n")) for i, r in enumerate(CONTRACT_REASONS)])
    return counts.select(F.inline(rows)).where(F.col("n") > 0)


def client_rejection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per client application: requests, rejected requests and the rejected share."""
    df = validate_requests(pin_requests(spark, folder))
    out = df.groupBy("client").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(~F.col("accepted")).alias("n_rejected")
    )
    return out.withColumn("rejected_share", F.col("n_rejected") / F.col("n_requests"))


def duplicate_intake_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Request bodies sent more than once (client retries), by their first request.

    Bodies are told apart by their SHA-256 digest, so the shuffle carries 32
    bytes for each instead of its text.
    """
    df = pin_requests(spark, folder).where(F.col("body").isNotNull())
    out = df.groupBy(F.unhex(F.sha2("body", 256)).alias("_digest")).agg(
        F.min("request_id").alias("first_request_id"),
        F.count(F.lit(1)).alias("n_requests"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return out.where(F.col("n_requests") > 1).drop("_digest")


def accepted_messages(validated: DataFrame) -> DataFrame:
    """Accepted requests as messages: request_id, value (record JSON) and timestamp."""
    acc = validated.where("accepted")
    return acc.select("request_id", record_json("record").alias("value"), F.col("received_at").alias("timestamp"))


def intake_validate_publish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Validate intake requests and publish each accepted record as one unkeyed topic message.

    Accepted records go to the file-backed topic under ``target/topic`` (a
    Kafka sink takes the same call); rejected requests, with reasons, go to
    ``target/quarantine``; ``target/published`` keeps a receipt per published
    message (request id, value, time). Requests are validated once, into
    ``target/validated``, from which all outputs are read. Returns the receipts.
    """
    target = target or run_folder(spark, "intake_validate_publish")
    batch = next_batch(spark, f"{target}/published")
    checked = validate_requests(pin_requests(spark, folder))
    checked.write.mode("overwrite").parquet(f"{target}/validated/batch={batch}")
    validated = spark.read.schema(checked.schema).parquet(f"{target}/validated/batch={batch}")
    rejected = validated.where(~F.col("accepted")).select("request_id", "received_at", "client", "body", "errors")
    append_quarantine(rejected, f"{target}/quarantine", batch)
    messages = accepted_messages(validated)
    publish(messages, TopicSink.files(f"{target}/topic", PIN_TOPIC), "value", "timestamp", batch)
    messages.write.mode("overwrite").parquet(f"{target}/published/batch={batch}")
    return spark.read.parquet(f"{target}/published").select("request_id", "value", "timestamp")


def request_archive_rows(validated: DataFrame) -> DataFrame:
    """Accepted requests as archive candidates: path, body and the version that orders them."""
    acc = validated.where("accepted")
    return acc.select(
        archive_key(F.col("record.index"), "received_at").alias("path"),
        record_json("record").alias("body"),
        "received_at",
        "request_id",
    )
