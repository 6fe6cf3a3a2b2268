"""Jobs that follow pins through time and through the stages of the ingest service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinloom.functions.json import decode_record
from pinloom.functions.keys import is_valid_key, pin_key
from pinloom.operators.cleaning import clean_batch
from pinloom.operators.history import SPAN, version_history
from pinloom.operators.keyed import distinct_messages
from pinloom.plans.intake import validate_requests
from pinloom.plans.messages import KEY_FIELDS
from pinloom.plans.records import CLEAN_RECORDS_SQL, RAW_COLUMNS, VALID_KEY_SQL
from pinloom.schema import KEY, MESSAGE_ID, VALUE_FIELDS
from pinloom.sources.archive import parse_archive_objects
from pinloom.sources.tables import pin_archive, pin_messages, pin_records, pin_requests, pin_table

#: Where a pin can be, in the order in which records pass.
STAGES = ("intake", "topic", "archive", "table")


def pin_version_history(spark: SparkSession, folder: str, span: int = SPAN) -> DataFrame:
    """Every version of each pin with the span in which it held, from the landed records.

    The serving table keeps the current version only. Rows without a valid
    ``unique_id`` are left out.
    """
    raw = pin_records(spark, folder).select(*RAW_COLUMNS).where(is_valid_key(KEY))
    rows = clean_batch(raw).withColumn(KEY, pin_key(KEY))
    history = version_history(rows, KEY, "seq", VALUE_FIELDS, span)
    return history.select(
        KEY,
        "version",
        F.col("seq").alias("first_seq"),
        F.col("ingest_ts").alias("first_ts"),
        F.col("next_order").alias("next_seq"),
        "n_rows",
        *VALUE_FIELDS,
    )


def _stage(rows: DataFrame, stage: str) -> DataFrame:
    """The valid keys of a stage, as often as they count there."""
    return rows.select(pin_key(KEY).alias(KEY), F.lit(stage).alias("stage")).where(is_valid_key(KEY))


def reconcile_ingest_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Each pin's way through intake, topic, archive and serving table, and the first stage that lost it.

    The four stages become one table of (pin, stage) that is grouped once by
    pin. Counts are partly added up before that shuffle, so a hot pin moves a row a task.
    """
    requests = validate_requests(pin_requests(spark, folder))
    # The verdict is applied in the key: a filter on it would run the validation again for every use.
    accepted = F.when(F.col("accepted"), F.col("record")[KEY])
    keyed = pin_messages(spark, folder).select(*MESSAGE_ID, decode_record("value", KEY_FIELDS)[KEY].alias(KEY))
    objects = parse_archive_objects(pin_archive(spark, folder)).select("path", pin_key(KEY).alias(KEY)).distinct()
    seen = [
        _stage(requests.select(accepted.alias(KEY)), "intake"),
        _stage(distinct_messages(keyed), "topic"),
        _stage(objects, "archive"),
        _stage(pin_table(spark, folder), "table"),
    ]
    union = seen[0].unionByName(seen[1]).unionByName(seen[2]).unionByName(seen[3])
    counts = union.groupBy(KEY).agg(*[F.count_if(F.col("stage") == s).alias(s) for s in STAGES])
    lost = F.coalesce(*[F.when((F.col(a) > 0) & (F.col(b) == 0), F.lit(b)) for a, b in zip(STAGES, STAGES[1:], strict=False)])
    return counts.select(
        KEY,
        F.col("intake").alias("n_requests"),
        F.col("topic").alias("n_messages"),
        F.col("archive").alias("n_objects"),
        (F.col("table") > 0).alias("in_table"),
        lost.alias("lost_at"),
    )


# ---------------------------------------------------------------------------
# The same result as plain SQL (DuckDB dialect).

_VALUES = ", ".join(VALUE_FIELDS)

PIN_VERSION_HISTORY_SQL = f"""
WITH r AS (
  SELECT * REPLACE (lower(unique_id) AS unique_id) FROM ({CLEAN_RECORDS_SQL}) AS c WHERE {VALID_KEY_SQL}
), m AS (
  SELECT *, row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER w AS opens FROM r WINDOW w AS (PARTITION BY unique_id ORDER BY seq)
), v AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY unique_id ORDER BY seq) AS version, count(*) OVER (PARTITION BY unique_id) AS total,
    row_number() OVER (PARTITION BY unique_id ORDER BY seq) AS place FROM m
), o AS (
  SELECT *, lead(seq) OVER w AS next_seq, coalesce(lead(place) OVER w, total + 1) - place AS n_rows
  FROM v WHERE opens WINDOW w AS (PARTITION BY unique_id ORDER BY seq)
)
SELECT unique_id, version::BIGINT AS version, seq AS first_seq, ingest_ts AS first_ts, next_seq, n_rows, {_VALUES} FROM o"""
