"""pinloom: ingest, validate, clean, archive and serve social-media pin records on Spark.

The names below are the building blocks; ready jobs over a dataset folder live
in ``pinloom.plans``.
"""

from pinloom.functions.fields import (
    blank_to_null as blank_to_null_column,
)
from pinloom.functions.fields import (
    collapse_prefix,
    flag_to_boolean,
    keep_if_prefix,
    narrow_to_int,
    null_if_prefix,
    parse_abbreviated_count,
    strip_required_prefix,
)
from pinloom.functions.json import encode_json
from pinloom.functions.keys import archive_key
from pinloom.operators.aggregates import avg_by, count_by, distinct_values, global_max
from pinloom.operators.cleaning import (
    blank_to_null,
    clean_batch,
    clean_stream,
    decode_json,
    flatten_struct,
    message_text,
    preview,
)
from pinloom.operators.keyed import latest_by_key
from pinloom.operators.validation import validate_records
from pinloom.plans.serving import refresh_table
from pinloom.plans.streams import ingest_job
from pinloom.sinks.object_archive import archive_records
from pinloom.sinks.topic_sink import publish_records
from pinloom.streaming.jobs import start_outputs, stream_job, write_stream

__all__ = [
    "archive_key",
    "archive_records",
    "avg_by",
    "blank_to_null",
    "blank_to_null_column",
    "clean_batch",
    "clean_stream",
    "collapse_prefix",
    "count_by",
    "decode_json",
    "distinct_values",
    "encode_json",
    "flag_to_boolean",
    "flatten_struct",
    "global_max",
    "ingest_job",
    "keep_if_prefix",
    "latest_by_key",
    "message_text",
    "narrow_to_int",
    "null_if_prefix",
    "parse_abbreviated_count",
    "preview",
    "publish_records",
    "refresh_table",
    "start_outputs",
    "stream_job",
    "strip_required_prefix",
    "validate_records",
    "write_stream",
]
