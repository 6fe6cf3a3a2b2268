"""An archive of one object per name, where the newest version of a name wins.

Layout under ``root``:

* ``objects/<name>``: the object bytes, written through ``pyarrow.fs``;
* ``index/batch=N/day=D``: ``(path, size, version...)``, the version that each
  object holds, by the day in the objects' names;
* ``quarantine/batch=N``: rows that could not be given a name.

``store`` takes one batch of candidate rows, keeps the newest per name, and
writes only those newer than what the index holds from earlier batches. Of the
index it reads the days of its own names, so a batch costs no more as the
archive grows older. It is safe to replay: batch N is compared with batches before N only, rewrites the
same bytes, and replaces its own index batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinloom.functions.json import JSON_WRITE_OPTIONS
from pinloom.functions.keys import archive_day, utc_date
from pinloom.operators.keyed import latest_by_key
from pinloom.sinks.archive_store import read_objects, write_objects
from pinloom.sinks.keyed_table import append_quarantine
from pinloom.storage import next_batch, path_exists


class ObjectArchive:
    def __init__(self, spark: SparkSession, root: str, version: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version
        self.index_root = f"{self.root}/index"

    @property
    def objects_root(self) -> str:
        return f"{self.root}/objects"

    def store(self, rows: DataFrame, batch: int) -> None:
        """Archive ``rows`` (``path``, ``body`` and the version columns) as batch ``batch``.

        Rows with a NULL path go to the quarantine.
        """
        names = self.version.fieldNames()
        append_quarantine(rows.where(F.col("path").isNull()), f"{self.root}/quarantine", batch)
        keyed = rows.where(F.col("path").isNotNull()).select("path", "body", *names)
        newest = latest_by_key(keyed, "path", names)
        if next_batch(self.spark, self.index_root) and batch:
            # One row for each day that the batch names.
            days = [r["day"] for r in keyed.select(archive_day("path").alias("day")).distinct().collect()]
            held = self.index(days, before_batch=batch).select("path", F.struct(*names).alias("_held"))
            newer = F.col("_held").isNull() | (F.struct(*names) > F.col("_held"))
            newest = newest.join(held, "path", "left").where(newer).drop("_held")
        # Writing an object yields its index row, so each body is handled once and joined to nothing.
        written = write_objects(newest, self.objects_root).withColumn("day", archive_day("path")).hint("rebalance", "day")
        written.write.mode("overwrite").partitionBy("day").parquet(f"{self.index_root}/batch={batch}")

    def index(self, days: Sequence[str] | None = None, before_batch: int | None = None) -> DataFrame:
        """Which version each object holds: ``path``, ``size`` and the version columns.

        With ``days`` only objects of these days are looked up, and no other day's
        files are read; ``before_batch`` gives the index as that batch found it.
        """
        fields = [T.StructField("path", T.StringType()), T.StructField("size", T.LongType()), *self.version.fields]
        folders = [T.StructField("batch", T.IntegerType()), T.StructField("day", T.StringType())]
        if not next_batch(self.spark, self.index_root):
            return self.spark.createDataFrame([], T.StructType(fields))
        rows = self.spark.read.schema(T.StructType(fields + folders)).parquet(self.index_root)
        if days is not None:
            rows = rows.where(F.col("day").isin(days))
        if before_batch is not None:
            rows = rows.where(F.col("batch") < before_batch)
        newest = latest_by_key(rows.drop("day"), "path", [*self.version.fieldNames(), "batch"])
        return newest.drop("batch")

    def contents(self) -> DataFrame:
        """Each object with its body, read from the store, and the version it holds."""
        return read_objects(self.index(), self.objects_root)

    def quarantine(self) -> DataFrame | None:
        q = f"{self.root}/quarantine"
        return self.spark.read.parquet(q) if path_exists(self.spark, q) else None


def archive_records(
    df: DataFrame,
    root: str,
    key: str | Column,
    order_by: Sequence[str],
    body: str | Column = "value",
    batch: int | None = None,
    layout: str = "objects",
    date_col: str | None = None,
) -> ObjectArchive | DataFrame:
    """Store each row's ``body`` text under the name given by ``key``; the greatest ``order_by`` wins a name.

    ``layout="objects"`` keeps one object per name (rows with a NULL name are
    quarantined) and returns the archive, whose ``contents()`` lists what it
    holds. ``layout="partitioned"`` appends JSON Lines under
    ``root/lines/batch=N/ingest_date=...`` (the UTC day of ``date_col``, by
    default the first ``order_by`` column): few large files, prunable by day,
    no per-object requests. It returns the archive as read back through
    ``read_line_archive``, newest version per name. Rows with a NULL name are
    quarantined in both layouts. A call takes the next free batch; only a stream
    that may replay a batch names it.
    """
    spark = df.sparkSession
    key_col = F.col(key) if isinstance(key, str) else key
    body_col = F.col(body) if isinstance(body, str) else body
    rows = df.select(key_col.cast("string").alias("path"), body_col.cast("string").alias("body"), *order_by)
    if layout == "partitioned":
        day = utc_date(date_col or order_by[0])
        batch = next_batch(spark, f"{root.rstrip('/')}/lines") if batch is None else batch
        append_quarantine(rows.where(F.col("path").isNull()), f"{root.rstrip('/')}/quarantine", batch)
        lines = rows.where(F.col("path").isNotNull()).withColumn("ingest_date", day)
        (
            lines.write.mode("overwrite")
            .options(**JSON_WRITE_OPTIONS)
            .partitionBy("ingest_date")
            .json(f"{root.rstrip('/')}/lines/batch={batch}")
        )
        schema = T.StructType(
            [T.StructField("path", T.StringType()), T.StructField("body", T.StringType())]
            + [df.schema[c] for c in order_by]
        )
        return read_line_archive(spark, root, schema, order_by)
    if layout != "objects":
        raise ValueError(layout)
    version = T.StructType([df.schema[c] for c in order_by])
    archive = ObjectArchive(spark, root, version)
    archive.store(rows, next_batch(spark, archive.index_root) if batch is None else batch)
    return archive


def read_line_archive(spark: SparkSession, root: str, schema: T.StructType, order_by: Sequence[str]) -> DataFrame:
    """The newest version of every name in a partitioned line archive, with its day.

    A filter on ``ingest_date`` prunes to the matching day folders.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("ingest_date", T.DateType())])
    lines = spark.read.schema(full).json(f"{root.rstrip('/')}/lines").drop("batch")
    return latest_by_key(lines, "path", [*order_by, "ingest_date"])
