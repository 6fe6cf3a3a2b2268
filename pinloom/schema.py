"""Schemas of the pin record in each of its forms.

A pin record has eleven fields. They travel as JSON text (intake bodies, topic
messages, archive objects), are landed as a raw table, and end up typed and
cleaned in a serving table keyed by ``unique_id``. Field order is alphabetical
everywhere, which is also the order the serving table uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven record fields, alphabetical.
RECORD_FIELDS = (
    "category",
    "description",
    "downloaded",
    "follower_count",
    "image_src",
    "index",
    "is_image_or_video",
    "save_location",
    "tag_list",
    "title",
    "unique_id",
)

# Fields that hold integers in a raw record; every other field is text.
INTEGER_FIELDS = ("downloaded", "index")
STRING_FIELDS = tuple(f for f in RECORD_FIELDS if f not in INTEGER_FIELDS)

# The serving table's key and the ten columns it carries besides the key.
KEY = "unique_id"
VALUE_FIELDS = tuple(f for f in RECORD_FIELDS if f != KEY)


def raw_record_schema(integer_type: T.DataType = T.IntegerType()) -> T.StructType:
    """The raw record as sent: nine strings and two integers of ``integer_type``.

    Messages decode the integers as 32-bit values; landed tables and archive
    reads keep them as 64-bit values.
    """
    return T.StructType(
        [
            T.StructField(f, integer_type if f in INTEGER_FIELDS else T.StringType())
            for f in RECORD_FIELDS
        ]
    )


RAW_SCHEMA = raw_record_schema(T.IntegerType())
RAW_SCHEMA_64 = raw_record_schema(T.LongType())

# Every field as text; used to see the literal JSON text of a number.
TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

CLEAN_TYPES = {
    "category": T.StringType(),
    "description": T.StringType(),
    "downloaded": T.BooleanType(),
    "follower_count": T.LongType(),
    "image_src": T.StringType(),
    "index": T.IntegerType(),
    "is_image_or_video": T.StringType(),
    "save_location": T.StringType(),
    "tag_list": T.StringType(),
    "title": T.StringType(),
    "unique_id": T.StringType(),
}

CLEAN_SCHEMA = T.StructType([T.StructField(f, CLEAN_TYPES[f]) for f in RECORD_FIELDS])

# Serving table: the key first, then the ten value columns.
SERVING_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType(), nullable=False)]
    + [T.StructField(f, CLEAN_TYPES[f]) for f in VALUE_FIELDS]
)

# Columns of a message as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A message is identified by its position in the log.
MESSAGE_ID = ("topic", "partition", "offset")

LANDED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("ingest_ts", T.TimestampType())]
    + list(RAW_SCHEMA_64.fields)
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("size", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
