"""Jobs that load, refresh and inspect the keyed serving table.

The serving table holds one clean row per pin, keyed by the lower-case
``unique_id``. Loads never delete: a key absent from the input keeps its row.
A load writes only its incoming rows (see ``pinloom.sinks.keyed_table``), so
the table given as the starting point is never rewritten in place; it is the
base the upsert log sits on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinloom.functions.json import encode_json
from pinloom.functions.keys import key_problem, pin_key
from pinloom.operators.cleaning import clean_batch
from pinloom.operators.keyed import latest_by_key
from pinloom.plans.records import CLEAN_RECORDS_SQL, VALID_KEY_SQL
from pinloom.schema import KEY, RECORD_FIELDS, SERVING_SCHEMA, VALUE_FIELDS
from pinloom.sinks.cassandra import CassandraTable
from pinloom.sinks.database import DatabaseTable
from pinloom.sinks.keyed_table import KeyedTable, append_quarantine
from pinloom.sources.archive import parse_archive_objects
from pinloom.sources.tables import PIN_TABLE, pin_archive, pin_records, pin_table, table_path
from pinloom.storage import path_exists, run_folder

SERVING_COLUMNS = [f.name for f in SERVING_SCHEMA.fields]


def serving_table(spark: SparkSession, folder: str, target: str | None, job: str, policy: str = "arrival") -> KeyedTable:
    """The serving table of a dataset, with its upsert log under ``target``."""
    target = target or run_folder(spark, job)
    return KeyedTable(spark, target, base=table_path(folder, PIN_TABLE), policy=policy)


# ---------------------------------------------------------------------------
# Reading the target as it stands.


def ensure_serving_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Check the serving table's schema (creating it empty when missing) and describe it."""
    table = KeyedTable(spark, target or run_folder(spark, "ensure_serving_table"), base=table_path(folder, PIN_TABLE))
    rows = table.ensure()
    return spark.createDataFrame(rows, "column_name string, data_type string, is_key boolean")


def encode_records_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each serving-table row as an ASCII JSON object of all its columns, nulls included."""
    df = pin_table(spark, folder)
    return df.select(KEY, encode_json(*RECORD_FIELDS).alias("json"))


def table_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per category of the serving table: pins and their mean follower count."""
    df = pin_table(spark, folder)
    return df.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_pins"), F.avg("follower_count").alias("avg_follower_count")
    )


def related_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that occur on the same pins, with how many pins have both and what share of those with either.

    Pairs are built from each pin's own tags, so no tag's pins are ever gathered in one task.
    """
    tags = F.transform(F.split(F.coalesce("tag_list", F.lit("")), ","), lambda t: F.trim(t))
    tags = F.array_sort(F.array_distinct(F.filter(tags, lambda t: t != "")))
    pins = pin_table(spark, folder).select(tags.alias("tags"))
    counts = pins.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("pins"))
    later = F.slice("tags", F.col("at") + 2, F.size("tags"))
    firsts = pins.select("tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = firsts.select("tag_a", F.explode(later).alias("tag_b")).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_pins"))
    pairs = pairs.join(counts.toDF("tag_a", "pins_a"), "tag_a").join(counts.toDF("tag_b", "pins_b"), "tag_b")
    either = F.col("pins_a") + F.col("pins_b") - F.col("n_pins")
    return pairs.select("tag_a", "tag_b", "n_pins", (F.col("n_pins") / either).alias("similarity"))


# ---------------------------------------------------------------------------
# Loading landed records.


def record_winners(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Latest clean row per valid key from the landed records, and the rejected rows."""
    raw = pin_records(spark, folder).select("seq", "ingest_ts", *RECORD_FIELDS)
    raw = raw.withColumn("reason", key_problem(KEY))
    clean = clean_batch(raw)
    valid = clean.where(F.col("reason").isNull()).withColumn(KEY, pin_key(KEY))
    rejected = raw.where(F.col("reason").isNotNull()).select("seq", KEY, "reason")
    winners = latest_by_key(valid.select(*SERVING_COLUMNS, "seq"), KEY, ["seq"])
    return winners, rejected


def upsert_clean_records(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean landed records and upsert the latest per pin into the serving table.

    Rows whose unique_id is NULL or not a UUID go to ``target/quarantine``.
    Returns the table after the load.
    """
    table = serving_table(spark, folder, target, "upsert_clean_records")
    table.ensure()
    winners, rejected = record_winners(spark, folder)
    batch = table.next_batch()
    append_quarantine(rejected, f"{table.path}/quarantine", batch)
    table.upsert(winners, ["seq"], batch=batch)
    return table.current()


def compact_serving_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the landed records into the serving table, then fold its upsert log into a new base.

    Reading a keyed table resolves its log on every read; folding writes the
    resolved table once as the base of a new table (``target/compacted``), so
    later reads scan one snapshot. Returns the new base as written.
    """
    target = target or run_folder(spark, "compact_serving_table")
    upsert_clean_records(spark, folder, f"{target}/table")
    table = serving_table(spark, folder, f"{target}/table", "compact_serving_table")
    compacted = table.compact(f"{target}/compacted")
    return spark.read.parquet(compacted.base).select(*SERVING_COLUMNS)


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a load of the landed records would do to each key: insert, update or same."""
    winners, _ = record_winners(spark, folder)
    target = pin_table(spark, folder).select(*SERVING_COLUMNS).withColumn("_present", F.lit(True))
    t = target.select(KEY, "_present", *[F.col(c).alias(f"_t_{c}") for c in VALUE_FIELDS])
    joined = winners.join(t, KEY, "left")
    differs = F.lit(False)
    for c in VALUE_FIELDS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    change = F.when(F.col("_present").isNull(), "insert").when(differs, "update").otherwise("same")
    return joined.select(KEY, change.alias("change_type"))


# ---------------------------------------------------------------------------
# Refreshing from the archive.


def load_archive_batch(
    spark: SparkSession, archive: DataFrame, table: KeyedTable | CassandraTable | DatabaseTable, batch: int, only_changes: bool = False
) -> None:
    """Parse, clean, quarantine and upsert archive objects as load ``batch``.

    The quarantine and the upsert are two writes, and each parses the
    objects itself rather than sharing a cached copy: over a whole archive a
    second JSON pass costs less than caching every parsed record, and the
    quarantine pass reads only the key field (Spark prunes the parse to it).
    """
    parsed = parse_archive_objects(archive, keep=("path", "modified"))
    corrupt = parsed.where("corrupt").select("path", "modified", F.lit("corrupt").alias("reason"))
    keyed = parsed.where(~F.col("corrupt")).select("path", "modified", key_problem(KEY).alias("reason"))
    bad_keys = keyed.where(F.col("reason").isNotNull())
    append_quarantine(corrupt.unionByName(bad_keys), f"{table.path}/quarantine", batch)
    records = clean_batch(parsed.where(~F.col("corrupt")))
    valid = records.where(key_problem(KEY).isNull()).withColumn(KEY, pin_key(KEY))
    table.upsert(valid, ["modified", "path", "position"], batch=batch, only_changes=only_changes)


def refresh_table(spark: SparkSession, archive: DataFrame, table: KeyedTable | CassandraTable | DatabaseTable) -> DataFrame:
    """Load archive objects ``(path, modified, size, body)`` into ``table``; return the table after.

    Creates the table when missing, quarantines corrupt objects and invalid
    keys under the table's folder, and upserts the newest record per key where it
    differs from the stored one.
    """
    table.ensure()
    load_archive_batch(spark, archive, table, table.next_batch(), only_changes=True)
    return table.current()


def refresh_serving_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rescan the whole archive, clean it and upsert it into the serving table.

    For each key the record from the latest-written object wins (then the
    greatest path, then position). Corrupt objects and invalid keys go to
    ``target/quarantine``. Running it again leaves the table unchanged.
    """
    table = serving_table(spark, folder, target, "refresh_serving_table")
    return refresh_table(spark, pin_archive(spark, folder), table)


def load_keyed_database(spark: SparkSession, folder: str, target: DatabaseTable | None = None) -> DataFrame:
    """Load the cleaned archive into an external database table with one row per pin; return that table.

    Records are read, checked and reduced to one winner per key as in
    ``refresh_serving_table``. Only winners are sent, so a load that is repeated,
    or stopped and started again, leaves the same table. Without a ``target``
    a folder stands in for the database.
    """
    table = target or DatabaseTable.in_folder(spark, run_folder(spark, "load_keyed_database"))
    return refresh_table(spark, pin_archive(spark, folder), table)


def incremental_refresh(
    spark: SparkSession, folder: str, since=None, target: str | None = None
) -> DataFrame:
    """Apply only archive objects written after ``since`` to the serving table.

    ``since`` defaults to the high-water mark the previous run under
    ``target`` recorded; with no mark at all every object is read. After the
    load the newest ``modified`` read becomes the mark. The filter on
    ``modified`` reaches the Parquet scan, so older row groups are skipped.
    """
    table = serving_table(spark, folder, target, "incremental_refresh")
    table.ensure()
    marks = f"{table.path}/_marks"
    if since is None and path_exists(spark, marks):
        since = spark.read.parquet(marks).agg(F.max("mark")).first()[0]
    archive = pin_archive(spark, folder)
    if since is not None:
        archive = archive.where(F.col("modified") > F.lit(since).cast("timestamp"))
    batch = table.next_batch()
    load_archive_batch(spark, archive, table, batch)
    mark = archive.agg(F.max("modified").alias("mark"))
    if since is not None:
        mark = mark.select(F.coalesce("mark", F.lit(since).cast("timestamp")).alias("mark"))
    mark.write.mode("overwrite").parquet(f"{marks}/batch={batch}")
    return table.current()


# ---------------------------------------------------------------------------
# The same results as plain SQL (DuckDB dialect).

TABLE_CATEGORY_SUMMARY_SQL = """
SELECT category, count(*) AS n_pins, avg(follower_count) AS avg_follower_count FROM pin_table GROUP BY category"""


RELATED_TAGS_SQL = """
WITH tags AS (
  SELECT DISTINCT pin, trim(tag, ' ') AS tag
  FROM (SELECT pin, unnest(string_split(tag_list, ',')) AS tag FROM (SELECT row_number() OVER () AS pin, tag_list FROM pin_table))
  WHERE trim(tag, ' ') <> ''
), counts AS (SELECT tag, count(*) AS pins FROM tags GROUP BY tag),
pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_pins
  FROM tags a JOIN tags b ON a.pin = b.pin AND a.tag < b.tag GROUP BY ALL
)
SELECT tag_a, tag_b, n_pins, n_pins / (a.pins + b.pins - n_pins) AS similarity
FROM pairs JOIN counts a ON a.tag = tag_a JOIN counts b ON b.tag = tag_b"""


_RECORD_WINNERS_SQL = f"""
SELECT * REPLACE (lower(unique_id) AS unique_id) FROM ({CLEAN_RECORDS_SQL}) AS c
WHERE {VALID_KEY_SQL}
QUALIFY row_number() OVER (PARTITION BY lower(unique_id) ORDER BY seq DESC) = 1"""

_SERVING_LIST = ", ".join(SERVING_COLUMNS)

UPSERT_CLEAN_RECORDS_SQL = f"""
WITH w AS ({_RECORD_WINNERS_SQL})
SELECT {_SERVING_LIST} FROM w
UNION ALL
SELECT {_SERVING_LIST} FROM pin_table t WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.unique_id = t.unique_id)"""

_DIFFERS = " OR ".join(f"w.{c} IS DISTINCT FROM t.{c}" for c in VALUE_FIELDS)

REFRESH_CHANGES_SQL = f"""
WITH w AS ({_RECORD_WINNERS_SQL})
SELECT w.unique_id,
  CASE WHEN t.unique_id IS NULL THEN 'insert' WHEN {_DIFFERS} THEN 'update' ELSE 'same' END AS change_type
FROM w LEFT JOIN pin_table t ON t.unique_id = w.unique_id"""
