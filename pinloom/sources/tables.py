"""Reading the landed tables of the ingest service.

A dataset folder holds one Parquet table per name (``pin_records.parquet``,
``pin_messages.parquet``, ...). Parquet carries its schema, so no inference
pass runs, and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PIN_RECORDS = "pin_records"
PIN_MESSAGES = "pin_messages"
PIN_ARCHIVE = "pin_archive"
PIN_REQUESTS = "pin_requests"
PIN_TABLE = "pin_table"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a dataset folder."""
    return spark.read.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """What a file stream reads the table ``name`` from, be it one file or a folder of files.

    Spark takes a plain path for a folder, so the path is written as a pattern that only the table matches.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def pin_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed raw records, one per arrival, ordered by ``seq``."""
    return read_table(spark, folder, PIN_RECORDS)


def pin_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message topic as a batch, with Kafka's columns; redeliveries included."""
    return read_table(spark, folder, PIN_MESSAGES)


def pin_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The raw archive as a table of objects: path, modified, size, body."""
    return read_table(spark, folder, PIN_ARCHIVE)


def pin_requests(spark: SparkSession, folder: str) -> DataFrame:
    """HTTP intake requests before validation."""
    return read_table(spark, folder, PIN_REQUESTS)


def pin_table(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed serving table as it stands before a refresh."""
    return read_table(spark, folder, PIN_TABLE)
