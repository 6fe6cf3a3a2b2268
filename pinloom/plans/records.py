"""Jobs over the landed record table (``pin_records``).

Each public function takes a SparkSession and a dataset folder and returns a
lazy DataFrame. The DataFrame-level work lives in ``pinloom.operators``;
these functions wire it to the table. Each ``*_SQL`` constant states the same
result as plain SQL over the table (DuckDB dialect) and is used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinloom.functions import fields as fx
from pinloom.functions.json import encode_json
from pinloom.functions.keys import is_valid_key, key_problem, pin_key, utc_date
from pinloom.operators import aggregates as agg
from pinloom.operators.cleaning import batch_rule, blank_to_null, clean_batch
from pinloom.operators.keyed import distinct_messages, latest_by_key
from pinloom.plans.messages import message_keys
from pinloom.schema import MESSAGE_ID, RECORD_FIELDS, STRING_FIELDS
from pinloom.sinks.topic_sink import PIN_TOPIC, TopicSink, publish
from pinloom.sources.tables import pin_messages, pin_records
from pinloom.storage import run_folder

RAW_COLUMNS = ("seq", "ingest_ts", *RECORD_FIELDS)

# ---------------------------------------------------------------------------
# Single-field rules, one row per landed row.


def parse_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Abbreviated follower counts (25k, 3M, 2B) as whole numbers."""
    df = pin_records(spark, folder)
    return df.select("seq", "follower_count", fx.parse_abbreviated_count("follower_count").alias("follower_count_value"))


def https_image_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Image links kept only when they start with https."""
    df = pin_records(spark, folder)
    return df.select("seq", "image_src", fx.keep_if_prefix("image_src").alias("image_src_clean"))


def strip_save_location_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Save locations without their 'Local save in ' prefix; NULL without the prefix."""
    df = pin_records(spark, folder)
    return df.select("seq", "save_location", fx.strip_required_prefix("save_location").alias("save_location_clean"))


def null_placeholder_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag lists with the no-tags placeholder nulled out."""
    df = pin_records(spark, folder)
    return df.select("seq", "tag_list", fx.null_if_prefix("tag_list").alias("tag_list_clean"))


def downloaded_to_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """The integer downloaded flag as a boolean."""
    df = pin_records(spark, folder)
    return df.select("seq", "downloaded", fx.flag_to_boolean("downloaded").alias("downloaded_flag"))


def narrow_pin_index(spark: SparkSession, folder: str) -> DataFrame:
    """The record index as a 32-bit integer, NULL when it does not fit."""
    df = pin_records(spark, folder)
    return df.select("seq", "index", fx.narrow_to_int("index").alias("index_int"))


def collapse_multi_media_type(spark: SparkSession, folder: str) -> DataFrame:
    """Media types starting with 'multi' mapped to 'multi-video'."""
    df = pin_records(spark, folder)
    return df.select(
        "seq", "is_image_or_video", fx.collapse_prefix("is_image_or_video").alias("is_image_or_video_clean")
    )


def blank_strings_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed column, with exact empty strings turned into NULL."""
    return blank_to_null(pin_records(spark, folder).select(*RAW_COLUMNS))


# ---------------------------------------------------------------------------
# The batch profile and summaries built on it.


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records through the batch cleaning profile, row for row."""
    return clean_batch(pin_records(spark, folder).select(*RAW_COLUMNS))


def clean_records_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The batch cleaning profile applied to every landed record."""
    return clean_records(spark, folder)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per clean category."""
    return agg.count_by(clean_records(spark, folder), "category")


def max_follower_count(spark: SparkSession, folder: str) -> DataFrame:
    """The largest clean follower count."""
    return agg.global_max(clean_records(spark, folder), "follower_count")


def category_avg_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Mean clean follower count per clean category."""
    return agg.avg_by(clean_records(spark, folder), "category", "follower_count")


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean category: rows, mean and largest follower count."""
    return agg.summarize_by(clean_records(spark, folder), "category", "follower_count")


def distinct_media_types(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct clean media types."""
    return agg.distinct_values(clean_records(spark, folder), "is_image_or_video")


def media_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per clean media type."""
    return agg.count_by(clean_records(spark, folder), "is_image_or_video")


def daily_ingest_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per UTC landing day and clean category."""
    df = clean_records(spark, folder).withColumn("day", utc_date("ingest_ts"))
    return agg.count_by(df, ["day", "category"])


def approx_distinct_pins_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct pins (lower-case unique_id) per clean category."""
    df = clean_records(spark, folder)
    return agg.approx_distinct_by(df, "category", pin_key("unique_id"), "n_pins_approx")


def follower_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile clean follower count per clean category."""
    return agg.quantiles_by(clean_records(spark, folder), "category", "follower_count")


def preview_clean_records(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """The first twenty clean records by seq; prints them and the clean schema.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its n smallest
    rows, so no full sort or shuffle of the table happens.
    """
    cols = ["seq", *RECORD_FIELDS]
    head = clean_records(spark, folder).select(*cols).orderBy("seq").limit(20)
    if show:
        head.show(20, truncate=40)
        head.printSchema()
    return head


# ---------------------------------------------------------------------------
# Pins: the lower-case unique_id as key.


def latest_record_per_pin(spark: SparkSession, folder: str) -> DataFrame:
    """The last arrived raw record of each pin, unique_id in lower case."""
    df = pin_records(spark, folder).select(*RAW_COLUMNS)
    keyed = df.where(F.col("unique_id").isNotNull()).withColumn("unique_id", pin_key("unique_id"))
    return latest_by_key(keyed, "unique_id", ["seq"]).select(*RAW_COLUMNS)


def valid_latest_clean(df: DataFrame) -> DataFrame:
    """Clean rows with a valid key, latest (greatest seq) per lower-case key."""
    valid = df.where(is_valid_key("unique_id")).withColumn("unique_id", pin_key("unique_id"))
    return latest_by_key(valid, "unique_id", ["seq"])


def pin_category_summary_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean category, pins and their mean follower count, from each pin's latest valid record."""
    latest = valid_latest_clean(clean_records(spark, folder).select("seq", "unique_id", "category", "follower_count"))
    return latest.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_pins"), F.avg("follower_count").alias("avg_follower_count")
    )


def daily_follower_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and clean category: pins seen before, and the followers they gained or lost since.

    A pin counts on a day with its last record that has a valid key and a
    follower count. Rows are reduced to one per pin and day before the window, so
    a pin that arrives very often has no more than one row a day there.
    """
    df = clean_records(spark, folder).where(is_valid_key("unique_id") & F.col("follower_count").isNotNull())
    df = df.select(pin_key("unique_id").alias("pin"), utc_date("ingest_ts").alias("day"), "seq", "category", "follower_count")
    daily = latest_by_key(df, ["pin", "day"], ["seq"])
    change = F.col("follower_count").cast("decimal(20,0)") - F.lag("follower_count").over(Window.partitionBy("pin").orderBy("day"))
    changes = daily.withColumn("change", change).where(F.col("change").isNotNull())
    return changes.groupBy("day", "category").agg(
        F.count(F.lit(1)).alias("n_pins"), F.sum("change").cast("decimal(38,0)").alias("total_change")
    )


def invalid_unique_id_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records the keyed table would refuse, with the reason."""
    df = pin_records(spark, folder).select("seq", "unique_id", key_problem("unique_id").alias("reason"))
    return df.where(F.col("reason").isNotNull())


def uuid_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid pins whose unique_id arrives spelled in more than one letter case."""
    df = pin_records(spark, folder).where(is_valid_key("unique_id"))
    out = df.groupBy(pin_key("unique_id").alias("unique_id")).agg(
        F.count_distinct("unique_id").alias("n_spellings"), F.count(F.lit(1)).alias("n_rows")
    )
    return out.where(F.col("n_spellings") > 1)


def repeated_pin_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Pins that arrived more than once, with how many distinct contents arrived."""
    others = [c for c in RECORD_FIELDS if c != "unique_id"]
    df = pin_records(spark, folder).where(F.col("unique_id").isNotNull())
    out = df.groupBy(pin_key("unique_id").alias("unique_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*others)).alias("n_versions"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return out.where(F.col("n_rows") > 1)


def publish_records_to_topic(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Serialise each landed record as ASCII JSON and append it to the topic, unkeyed.

    The file-backed topic lives under ``target/topic``; a Kafka sink takes the
    same call. Returns one row per message: the record's seq and the value.
    """
    target = target or run_folder(spark, "publish_records_to_topic")
    messages = pin_records(spark, folder).select("seq", encode_json(*RECORD_FIELDS).alias("value"))
    publish(messages, TopicSink.files(f"{target}/topic", PIN_TOPIC), "value", None)
    return messages


# ---------------------------------------------------------------------------
# Data-quality profiles.


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per record field: NULLs and empty strings before cleaning, NULLs after.

    One scan and one global aggregate computing all 33 counts, then an
    unpivot of the single result row into eleven rows.
    """
    raw = pin_records(spark, folder).select(*RECORD_FIELDS)
    sums = []
    for c in RECORD_FIELDS:
        blank = F.col(c) == F.lit("") if c in STRING_FIELDS else F.lit(False)
        sums += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__raw_nulls"),
            F.count_if(F.coalesce(blank, F.lit(False))).alias(f"{c}__raw_blanks"),
            F.count_if(batch_rule(c).isNull()).alias(f"{c}__clean_nulls"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__raw_nulls").alias("raw_nulls"),
                F.col(f"{c}__raw_blanks").alias("raw_blanks"),
                F.col(f"{c}__clean_nulls").alias("clean_nulls"),
            )
            for c in RECORD_FIELDS
        ]
    )
    return raw.agg(*sums).select(F.inline(rows))


def follower_count_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw follower-count spellings that do not parse, with how often each occurs."""
    df = pin_records(spark, folder).select("follower_count")
    bad = df.where(F.col("follower_count").isNotNull() & fx.parse_abbreviated_count("follower_count").isNull())
    return agg.count_by(bad, "follower_count")


# ---------------------------------------------------------------------------
# The same results as plain SQL over the landed table (DuckDB dialect).

CLEAN_RECORDS_SQL = r"""
SELECT seq, ingest_ts,
  nullif(category, '') AS category,
  nullif(description, '') AS description,
  downloaded <> 0 AS downloaded,
  CASE WHEN regexp_full_match(num, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
       THEN CAST(TRY_CAST((CASE WHEN starts_with(num, '-') THEN '-' ELSE '' END)
                          || coalesce(nullif(regexp_extract(num, '^[+-]?([0-9]*)', 1), ''), '0')
                          AS INTEGER) AS BIGINT) * factor
  END AS follower_count,
  nullif(CASE WHEN starts_with(image_src, 'https') THEN image_src END, '') AS image_src,
  TRY_CAST(index AS INTEGER) AS index,
  nullif(CASE WHEN starts_with(is_image_or_video, 'multi') THEN 'multi-video'
              ELSE is_image_or_video END, '') AS is_image_or_video,
  nullif(CASE WHEN starts_with(save_location, 'Local save in')
              THEN replace(save_location, 'Local save in ', '') END, '') AS save_location,
  nullif(CASE WHEN starts_with(tag_list, 'N,o, ,T,a,g,s,') THEN NULL ELSE tag_list END, '') AS tag_list,
  nullif(title, '') AS title,
  nullif(unique_id, '') AS unique_id
FROM (
  SELECT *,
    CASE right(follower_count, 1) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000
         WHEN 'B' THEN 1000000000 ELSE 1 END AS factor,
    regexp_replace(CASE WHEN right(follower_count, 1) IN ('k', 'M', 'B')
                        THEN replace(follower_count, right(follower_count, 1), '')
                        ELSE replace(follower_count, ' ', '') END,
                   '^\s+|\s+$', '', 'g') AS num
  FROM pin_records
) AS r
"""

_CLEAN = f"WITH clean AS ({CLEAN_RECORDS_SQL})"

PARSE_FOLLOWER_COUNTS_SQL = f"""{_CLEAN}
SELECT c.seq, r.follower_count, c.follower_count AS follower_count_value
FROM clean c JOIN pin_records r USING (seq)"""

HTTPS_IMAGE_SOURCES_SQL = """
SELECT seq, image_src, CASE WHEN starts_with(image_src, 'https') THEN image_src END AS image_src_clean
FROM pin_records"""

STRIP_SAVE_LOCATION_PREFIX_SQL = """
SELECT seq, save_location,
  CASE WHEN starts_with(save_location, 'Local save in')
       THEN replace(save_location, 'Local save in ', '') END AS save_location_clean
FROM pin_records"""

NULL_PLACEHOLDER_TAGS_SQL = """
SELECT seq, tag_list,
  CASE WHEN starts_with(tag_list, 'N,o, ,T,a,g,s,') THEN NULL ELSE tag_list END AS tag_list_clean
FROM pin_records"""

DOWNLOADED_TO_BOOLEAN_SQL = "SELECT seq, downloaded, downloaded <> 0 AS downloaded_flag FROM pin_records"

NARROW_PIN_INDEX_SQL = "SELECT seq, index, TRY_CAST(index AS INTEGER) AS index_int FROM pin_records"

COLLAPSE_MULTI_MEDIA_TYPE_SQL = """
SELECT seq, is_image_or_video,
  CASE WHEN starts_with(is_image_or_video, 'multi') THEN 'multi-video'
       ELSE is_image_or_video END AS is_image_or_video_clean
FROM pin_records"""

BLANK_STRINGS_TO_NULL_SQL = """
SELECT seq, ingest_ts, nullif(category, '') AS category, nullif(description, '') AS description,
  downloaded, nullif(follower_count, '') AS follower_count, nullif(image_src, '') AS image_src, index,
  nullif(is_image_or_video, '') AS is_image_or_video, nullif(save_location, '') AS save_location,
  nullif(tag_list, '') AS tag_list, nullif(title, '') AS title, nullif(unique_id, '') AS unique_id
FROM pin_records"""

CATEGORY_COUNTS_SQL = f"{_CLEAN} SELECT category, count(*) AS n FROM clean GROUP BY category"

MAX_FOLLOWER_COUNT_SQL = f"{_CLEAN} SELECT max(follower_count) AS max_follower_count FROM clean"

CATEGORY_AVG_FOLLOWERS_SQL = (
    f"{_CLEAN} SELECT category, avg(follower_count) AS avg_follower_count FROM clean GROUP BY category"
)

CATEGORY_SUMMARY_SQL = f"""{_CLEAN}
SELECT category, count(*) AS n, avg(follower_count) AS avg_follower_count,
       max(follower_count) AS max_follower_count
FROM clean GROUP BY category"""

DISTINCT_MEDIA_TYPES_SQL = f"{_CLEAN} SELECT DISTINCT is_image_or_video FROM clean"

MEDIA_TYPE_COUNTS_SQL = f"{_CLEAN} SELECT is_image_or_video, count(*) AS n FROM clean GROUP BY is_image_or_video"

DAILY_INGEST_CATEGORY_COUNTS_SQL = f"""{_CLEAN}
SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS day, category, count(*) AS n
FROM clean GROUP BY ALL"""

PREVIEW_CLEAN_RECORDS_SQL = f"""{_CLEAN}
SELECT seq, category, description, downloaded, follower_count, image_src, index, is_image_or_video,
       save_location, tag_list, title, unique_id
FROM clean ORDER BY seq LIMIT 20"""

LATEST_RECORD_PER_PIN_SQL = """
SELECT seq, ingest_ts, category, description, downloaded, follower_count, image_src, index,
       is_image_or_video, save_location, tag_list, title, lower(unique_id) AS unique_id
FROM pin_records WHERE unique_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(unique_id) ORDER BY seq DESC) = 1"""

VALID_KEY_SQL = r"regexp_full_match(unique_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')"

PIN_CATEGORY_SUMMARY_LATEST_SQL = f"""{_CLEAN}
SELECT category, count(*) AS n_pins, avg(follower_count) AS avg_follower_count
FROM (SELECT * FROM clean WHERE {VALID_KEY_SQL}
      QUALIFY row_number() OVER (PARTITION BY lower(unique_id) ORDER BY seq DESC) = 1)
GROUP BY category"""

DAILY_FOLLOWER_GROWTH_SQL = f"""{_CLEAN}, daily AS (
  SELECT lower(unique_id) AS pin, CAST(timezone('UTC', ingest_ts) AS DATE) AS day, category, follower_count
  FROM clean WHERE {VALID_KEY_SQL} AND follower_count IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pin, day ORDER BY seq DESC) = 1
), changes AS (
  SELECT day, category, follower_count - lag(follower_count) OVER (PARTITION BY pin ORDER BY day) AS change FROM daily
)
SELECT day, category, count(*) AS n_pins, CAST(sum(change) AS DECIMAL(38, 0)) AS total_change
FROM changes WHERE change IS NOT NULL GROUP BY day, category"""

INVALID_UNIQUE_ID_QUARANTINE_SQL = f"""
SELECT seq, unique_id, CASE WHEN unique_id IS NULL THEN 'null' ELSE 'invalid' END AS reason
FROM pin_records WHERE unique_id IS NULL OR NOT {VALID_KEY_SQL}"""

UUID_CASE_CONFLICTS_SQL = f"""
SELECT lower(unique_id) AS unique_id, count(DISTINCT unique_id) AS n_spellings, count(*) AS n_rows
FROM pin_records WHERE {VALID_KEY_SQL}
GROUP BY 1 HAVING count(DISTINCT unique_id) > 1"""

REPEATED_PIN_VERSIONS_SQL = """
SELECT lower(unique_id) AS unique_id, count(*) AS n_rows,
  count(DISTINCT (category, description, downloaded, follower_count, image_src, index,
                  is_image_or_video, save_location, tag_list, title)) AS n_versions,
  min(seq) AS first_seq, max(seq) AS last_seq
FROM pin_records WHERE unique_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

FOLLOWER_COUNT_PARSE_FAILURES_SQL = f"""{_CLEAN}
SELECT r.follower_count, count(*) AS n
FROM clean c JOIN pin_records r USING (seq)
WHERE r.follower_count IS NOT NULL AND c.follower_count IS NULL
GROUP BY r.follower_count"""

COLUMN_NULL_PROFILE_SQL = f"""{_CLEAN}
SELECT column_name, raw_nulls, raw_blanks, clean_nulls FROM (
""" + "\nUNION ALL\n".join(
    f"""  SELECT '{c}' AS column_name,
    (SELECT count(*) FROM pin_records WHERE {c} IS NULL) AS raw_nulls,
    (SELECT count(*) FROM pin_records WHERE {"CAST(" + c + " AS VARCHAR)" if c in ("downloaded", "index") else c} = ''{" AND false" if c in ("downloaded", "index") else ""}) AS raw_blanks,
    (SELECT count(*) FROM clean WHERE {c} IS NULL) AS clean_nulls"""
    for c in RECORD_FIELDS
) + "\n)"


def hot_pin_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per pin: landed rows and distinct topic messages, and each as a share of its table.

    Pins are non-NULL unique_ids in lower case, valid or not. A pin with a large
    share skews every job keyed by pin; this report finds such keys before they
    hurt. Each table is grouped once; its total is the sum of the groups.
    """
    records = pin_records(spark, folder).select(pin_key("unique_id").alias("unique_id"))
    keyed = message_keys(pin_messages(spark, folder)).select(*MESSAGE_ID, "unique_id")
    messages = distinct_messages(keyed).select(pin_key("unique_id").alias("unique_id"))
    per_record = agg.count_by(records, "unique_id").withColumnRenamed("n", "n_records")
    per_message = agg.count_by(messages, "unique_id").withColumnRenamed("n", "n_messages")
    share = lambda n, groups: F.col(n) / groups.agg(F.greatest(F.sum(n), F.lit(1))).scalar()
    known = F.col("unique_id").isNotNull()
    both = per_record.where(known).join(per_message.where(known), "unique_id", "full").fillna(0, ["n_records", "n_messages"])
    return both.select(
        "unique_id",
        "n_records",
        "n_messages",
        share("n_records", per_record).alias("record_share"),
        share("n_messages", per_message).alias("message_share"),
    )
