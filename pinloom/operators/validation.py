"""The strict record contract, as a DataFrame operator.

A text is accepted when it is exactly one JSON object with no repeated name
that holds all eleven record fields, non-null: the nine text fields as JSON
strings, ``index`` and ``downloaded`` as JSON integers or as strings of an
optional sign and digits (``"7"`` passes; ``1.5``, ``2.0``, ``true``,
``"1.5"`` and ``" 7"`` fail). Unknown fields are ignored. Reasons are
``malformed`` alone, or ``missing:F``, ``null:F`` and ``type:F`` per bad field.

The check runs in a few stacked projections, each computing its values once
per row: the text is parsed once as a variant (which also rejects repeated
names and, sealed inside an array with its own hash, any trailing or
concatenated content) and once as plain text fields (to see whether a number
was written with a fraction); every later step reads those columns instead of
parsing again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinloom.schema import INTEGER_FIELDS, RECORD_FIELDS

# An integer as JSON text: optional minus, digits.
_JSON_INTEGER = r"^-?[0-9]+\z"
# An integer spelled as a string field value: optional sign, digits.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Variant types that hold whole JSON numbers; those of more than 38 digits are doubles there.
_INTEGRAL_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|DECIMAL\([0-9]+,0\))$"
# Sign and leading zeros of an integer, up to its first digit that counts.
_LEADING = r"^\+?(-?)0*(?=[0-9])"

# Every reason the check can give: the text as a whole, or a field missing,
# null or of the wrong type.
CONTRACT_REASONS = ("malformed",) + tuple(
    f"{kind}:{f}" for f in RECORD_FIELDS for kind in ("missing", "null", "type")
)

_INTEGER_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in INTEGER_FIELDS])


def _c(name: str) -> Column:
    return F.col(name)


def check_contract(df: DataFrame, text: str | Column) -> DataFrame:
    """Add ``accepted``, ``errors`` (array of reasons) and ``record`` (normalised fields).

    ``record`` holds the nine strings and the two integers, these as plain
    digits, as they can be of any length; it is meaningful only when ``accepted``.
    """
    text_col = (F.col(text) if isinstance(text, str) else text).cast("string")
    # The text is parsed as the first element of an array whose second element
    # is the text's own hash. Concatenated or trailing content then either
    # breaks the parse or leaves element 1 different from the hash, so only a
    # text that is exactly one JSON value passes.
    seal = F.xxhash64(text_col)
    staged = df.withColumns(
        {
            "_cc_doc": F.try_parse_json(F.concat(F.lit("["), text_col, F.lit(","), seal.cast("string"), F.lit("]"))),
            "_cc_seal": seal,
            "_cc_ints": F.from_json(text_col, _INTEGER_TEXT),
        }
    )
    staged = staged.withColumns(
        {
            "_cc_obj": F.try_variant_get("_cc_doc", "$[0]", "variant"),
            "_cc_sealed": F.coalesce(F.try_variant_get("_cc_doc", "$[1]", "bigint") == F.col("_cc_seal"), F.lit(False))
            & F.try_variant_get("_cc_doc", "$[2]", "variant").isNull(),
        }
    )
    staged = staged.withColumn("_cc_shape", F.schema_of_variant("_cc_obj"))
    staged = staged.withColumns({f"_cc_f_{f}": F.try_variant_get("_cc_obj", f"$.{f}", "variant") for f in RECORD_FIELDS})
    staged = staged.withColumns(
        {
            **{f"_cc_k_{f}": F.schema_of_variant(f"_cc_f_{f}") for f in RECORD_FIELDS},
            **{f"_cc_s_{f}": F.try_variant_get(f"_cc_f_{f}", "$", "string") for f in RECORD_FIELDS},
        }
    )
    checks = {}
    for f in RECORD_FIELDS:
        kind, as_string = _c(f"_cc_k_{f}"), _c(f"_cc_s_{f}")
        if f in INTEGER_FIELDS:
            literal = _c("_cc_ints")[f]
            from_string = (kind == "STRING") & as_string.rlike(_SIGNED_DIGITS)
            from_number = kind.rlike(_INTEGRAL_VARIANT) & literal.rlike(_JSON_INTEGER)
            value = F.when(from_string, as_string).when(from_number, literal)
            checks[f"_cc_v_{f}"] = F.regexp_replace(F.regexp_replace(value, _LEADING, "$1"), r"^-0\z", "0")
        else:
            checks[f"_cc_v_{f}"] = F.when(kind == "STRING", as_string)
    staged = staged.withColumns(checks)
    reasons = [
        F.when(_c(f"_cc_f_{f}").isNull(), F.lit(f"missing:{f}"))
        .when(F.is_variant_null(_c(f"_cc_f_{f}")), F.lit(f"null:{f}"))
        .when(_c(f"_cc_v_{f}").isNull(), F.lit(f"type:{f}"))
        for f in RECORD_FIELDS
    ]
    values = [_c(f"_cc_v_{f}").alias(f) for f in RECORD_FIELDS]
    is_object = F.coalesce(_c("_cc_shape").startswith("OBJECT"), F.lit(False)) & _c("_cc_sealed")
    field_errors = F.filter(F.array(*reasons), lambda e: e.isNotNull())
    errors = F.when(is_object, field_errors).otherwise(F.array(F.lit("malformed")))
    out = staged.withColumns({"errors": errors, "record": F.struct(*values)})
    out = out.withColumn("accepted", F.size("errors") == 0)
    return out.drop(*[c for c in out.columns if c.startswith("_cc_")])


def validate_records(df: DataFrame, col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted (with the normalised ``record``) and rejected (with ``errors``).

    The checked rows feed both outputs, so persist ``df`` (or the result of
    ``check_contract``) first when both are written.
    """
    checked = check_contract(df, col)
    return checked.where("accepted").drop("errors"), checked.where("NOT accepted").drop("record")
