"""Column functions: field cleaning rules, keys and JSON codecs."""

from pinloom.functions.fields import (
    blank_to_null,
    collapse_prefix,
    flag_to_boolean,
    keep_if_prefix,
    narrow_to_int,
    null_if_prefix,
    parse_abbreviated_count,
    strip_required_prefix,
)
from pinloom.functions.json import decode_record, decode_records, encode_json, record_json
from pinloom.functions.keys import archive_key, is_valid_key, key_problem, pin_key, utc_date

__all__ = [
    "archive_key",
    "blank_to_null",
    "collapse_prefix",
    "decode_record",
    "decode_records",
    "encode_json",
    "flag_to_boolean",
    "is_valid_key",
    "keep_if_prefix",
    "key_problem",
    "narrow_to_int",
    "null_if_prefix",
    "parse_abbreviated_count",
    "pin_key",
    "record_json",
    "strip_required_prefix",
    "utc_date",
]
