"""Column functions that clean single record fields.

Each function takes a ``Column`` (or a column name) and returns a ``Column``
built only from Spark's built-in expressions, so every rule runs inside
whole-stage code generation and behaves the same whether or not ANSI mode is
on (no plain cast that could throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abbreviation suffixes of a follower count and the factor each stands for.
# Case-sensitive: 'K' or 'm' are not suffixes.
COUNT_SUFFIXES = {"k": 1_000, "M": 1_000_000, "B": 1_000_000_000}

# A count, after suffix removal and trimming: optional sign, then digits with an
# optional fraction, or a fraction alone.
_COUNT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Leading or trailing white space of the remaining number text.
_EDGE_SPACE = r"^\s+|\s+$"

# Prefixes and labels of the batch cleaning rules.
HTTPS_PREFIX = "https"
SAVE_PREFIX = "Local save in"
NO_TAGS_PLACEHOLDER = "N,o, ,T,a,g,s,"
MULTI_PREFIX = "multi"
MULTI_LABEL = "multi-video"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_abbreviated_count(c: Column | str) -> Column:
    """Turn a follower count such as ``25k``, ``3M``, ``2B`` or ``136`` into a bigint.

    If the last character is a suffix (``k``, ``M``, ``B``), every occurrence
    of that letter is removed and the factor applies; otherwise every space is
    removed and the factor is 1. The remaining text, trimmed of white space,
    must be a signed decimal number. Its fraction is dropped (``1.5k`` is
    1000), its whole part must fit 32 bits, and the product is computed in 64
    bits, so ``3B`` is 3000000000. Anything else gives NULL.
    """
    c = _col(c)
    last = F.substring(c, -1, 1)
    factor = F.lit(1).cast("bigint")
    stripped = F.replace(c, F.lit(" "), F.lit(""))
    for suffix, mult in reversed(list(COUNT_SUFFIXES.items())):
        is_suffix = last == F.lit(suffix)
        factor = F.when(is_suffix, F.lit(mult).cast("bigint")).otherwise(factor)
        stripped = F.when(is_suffix, F.replace(c, F.lit(suffix), F.lit(""))).otherwise(stripped)
    number = F.regexp_replace(stripped, _EDGE_SPACE, "")
    sign = F.when(number.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.regexp_extract(number, r"^[+-]?([0-9]*)", 1)
    whole = F.when(whole == "", F.lit("0")).otherwise(whole)
    whole_int = F.concat(sign, whole).try_cast("int")
    return F.when(number.rlike(_COUNT_NUMBER), whole_int.cast("bigint") * factor)


def keep_if_prefix(c: Column | str, prefix: str = HTTPS_PREFIX) -> Column:
    """The value when it begins with ``prefix`` (case-sensitive), else NULL.

    With the default this keeps image links that start with the five
    characters ``https``; ``http://`` and ``HTTPS://`` links become NULL.
    """
    c = _col(c)
    return F.when(c.startswith(prefix), c)


def strip_required_prefix(c: Column | str, prefix: str = SAVE_PREFIX) -> Column:
    """Remove ``prefix + ' '`` everywhere when the value begins with ``prefix``; else NULL.

    ``'Local save in /d'`` gives ``'/d'``, a bare ``'Local save in'`` is kept,
    ``'Local save in '`` gives ``''`` and a value without the prefix is NULL.
    Not idempotent: a cleaned path loses its prefix and would become NULL.
    """
    c = _col(c)
    return F.when(c.startswith(prefix), F.replace(c, F.lit(prefix + " "), F.lit("")))


def null_if_prefix(c: Column | str, sentinel: str = NO_TAGS_PLACEHOLDER) -> Column:
    """NULL when the value begins with ``sentinel``; the value unchanged otherwise."""
    c = _col(c)
    return F.when(c.startswith(sentinel), F.lit(None).cast("string")).otherwise(c)


def flag_to_boolean(c: Column | str) -> Column:
    """Integer flag to boolean: 0 is false, any other integer true, NULL stays NULL."""
    c = _col(c)
    return c != F.lit(0)


def narrow_to_int(c: Column | str) -> Column:
    """Narrow an integer to 32 bits; NULL when it does not fit (no wrap-around)."""
    return _col(c).try_cast("int")


def collapse_prefix(c: Column | str, prefix: str = MULTI_PREFIX, label: str = MULTI_LABEL) -> Column:
    """``label`` when the value begins with ``prefix`` (case-sensitive), else the value."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.lit(label)).otherwise(c)


def blank_to_null(c: Column | str) -> Column:
    """NULL when a string is exactly ``''``; white space is kept."""
    return F.nullif(_col(c), F.lit(""))
