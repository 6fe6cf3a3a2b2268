"""DataFrame-level cleaning: the batch profile, the lighter stream profile and helpers.

Both profiles are one projection each (a single ``withColumns``), so a plan
that cleans and then aggregates stays one pipelined stage with no shuffle.
They work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinloom.functions import fields as fx
from pinloom.functions.json import decode_record
from pinloom.schema import CLEAN_TYPES, RAW_SCHEMA, RECORD_FIELDS


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def blank_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace ``''`` with NULL in the given columns, default every string column.

    Only string columns are touched: comparing a number or boolean with ``''``
    would throw under ANSI mode. White space is not trimmed.
    """
    names = list(cols) if cols is not None else string_columns(df)
    return df.withColumns({c: fx.blank_to_null(c) for c in names})


# Fields that are still text after cleaning; only these turn '' into NULL.
CLEAN_TEXT_FIELDS = tuple(f for f in RECORD_FIELDS if isinstance(CLEAN_TYPES[f], T.StringType))

_BATCH_RULES = {
    "follower_count": fx.parse_abbreviated_count,
    "image_src": fx.keep_if_prefix,
    "save_location": fx.strip_required_prefix,
    "tag_list": fx.null_if_prefix,
    "downloaded": fx.flag_to_boolean,
    "index": fx.narrow_to_int,
    "is_image_or_video": fx.collapse_prefix,
}


def batch_rule(field: str, source: str | None = None) -> Column:
    """The batch-clean expression of one record field, read from column ``source``.

    The field's own rule, then ``''`` to NULL for text fields.
    """
    c = F.col(source or field)
    expr = _BATCH_RULES[field](c) if field in _BATCH_RULES else c
    return fx.blank_to_null(expr) if field in CLEAN_TEXT_FIELDS else expr


def clean_batch(df: DataFrame) -> DataFrame:
    """The batch cleaning profile, row for row; other columns pass through.

    follower_count to a number, image_src kept only for https links,
    save_location stripped of its required prefix, the no-tags placeholder
    nulled, downloaded to boolean, index narrowed to 32 bits, ``multi*`` media
    types collapsed; then every ``''`` in a text field becomes NULL. One
    projection. Not idempotent: never clean a clean row again.
    """
    return df.withColumns({f: batch_rule(f) for f in RECORD_FIELDS if f in df.columns})


def clean_stream(df: DataFrame) -> DataFrame:
    """The streaming cleaning profile: four fields change, the rest pass as decoded.

    follower_count to a number, save_location stripped of its required prefix
    (``''`` kept), downloaded to boolean, index narrowed to 32 bits.
    """
    return df.withColumns(
        {
            "follower_count": fx.parse_abbreviated_count("follower_count"),
            "save_location": fx.strip_required_prefix("save_location"),
            "downloaded": fx.flag_to_boolean("downloaded"),
            "index": fx.narrow_to_int("index"),
        }
    )


def message_text(df: DataFrame, col: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    """Keep only a message's payload as UTF-8 text (``value_text``) and the ``keep`` columns."""
    return df.select(*keep, F.col(col).cast("string").alias("value_text"))


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Turn the fields of struct column ``col`` into top-level columns, in place."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, f"{col}.*")


def decode_values(df: DataFrame, col: str = "value", keep: Iterable[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Parse each message payload into the eleven raw fields, keeping every row.

    The ``keep`` columns come first, then the fields in record order.
    """
    parsed = df.select(*keep, decode_record(F.col(col), RAW_SCHEMA).alias("_record"))
    return flatten_struct(parsed, "_record")


def decode_json(df: DataFrame, col: str = "value", schema=RAW_SCHEMA, keep: Iterable[str] = ()) -> DataFrame:
    """Parse JSON text column ``col`` against ``schema`` into top-level columns, keeping every row."""
    parsed = df.select(*keep, decode_record(F.col(col), schema).alias("_record"))
    return flatten_struct(parsed, "_record")


def preview(df: DataFrame, n: int = 20, order_by: Iterable[str] = ()) -> DataFrame:
    """Print the first ``n`` rows (by ``order_by`` when given) and the schema; return those rows.

    With an order this plans as a top-k: each task keeps its ``n`` smallest
    rows, so the table is neither sorted nor shuffled as a whole.
    """
    order = list(order_by)
    head = (df.orderBy(*order) if order else df).limit(n)
    head.show(n, truncate=40)
    head.printSchema()
    return head
