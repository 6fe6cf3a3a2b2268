"""JSON text to and from typed columns.

``decode_record`` is the lenient reader used by the stream and by archive
scans: it keeps every row and turns whatever does not fit into NULL. The
strict intake check lives in ``pinloom.operators.validation``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinloom.schema import INTEGER_FIELDS, RAW_SCHEMA, RECORD_FIELDS

# Options of every JSON text we write: nulls are written out and the text is ASCII.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_json(*cols: Column | str) -> Column:
    """Serialise columns as one ASCII JSON object, NULLs written as JSON null.

    Non-ASCII characters become ``\\uXXXX`` escapes, so the text survives any
    byte-oriented transport unchanged.
    """
    return F.to_json(F.struct(*[_col(c) for c in cols]), JSON_WRITE_OPTIONS)


def decode_record(text: Column | str, schema: T.StructType = RAW_SCHEMA) -> Column:
    """Parse JSON text into a struct of ``schema``, keeping every row.

    A field is NULL when absent, null, or of a type it cannot hold (a string,
    fraction, boolean or out-of-range number in an integer field). A number in
    a string field gives its text. Names match case-sensitively, unknown fields
    are ignored and the last of a repeated name counts. Text that is not a JSON
    object gives NULL in every field.
    """
    return F.from_json(_col(text).cast("string"), schema)


def decode_records(text: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text into an array of ``schema`` structs.

    One object gives one element, a top-level array one element per member,
    several concatenated objects only the first. Broken or non-JSON text gives
    NULL; white space alone gives NULL too, so callers tell the two apart.
    """
    return F.from_json(_col(text).cast("string"), T.ArrayType(schema))


def record_json(record: Column | str) -> Column:
    """The JSON text of a checked record: the eleven fields, integers as numbers of any length.

    The integers come as digits. Their quotes are taken off in the text; inside a
    text value every quote is escaped, so nothing there can look like a field.
    """
    r = _col(record)
    text = encode_json(*[r[f].alias(f) for f in RECORD_FIELDS])
    return F.regexp_replace(text, f'"({"|".join(INTEGER_FIELDS)})":"(-?[0-9]+)"', '"$1":$2')
