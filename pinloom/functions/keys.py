"""Keys: the serving table's pin key and the archive's object name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# A canonical UUID: 36 characters, hexadecimal groups 8-4-4-4-12, any letter case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_key(c: Column | str) -> Column:
    """True when the value is a canonical UUID; NULL input gives false."""
    c = _col(c)
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def pin_key(c: Column | str) -> Column:
    """The pin key of a unique_id: its lower-case form (NULL stays NULL)."""
    return F.lower(_col(c))


def key_problem(c: Column | str) -> Column:
    """Why a unique_id cannot key the serving table: 'null', 'invalid' or NULL when fine."""
    c = _col(c)
    return F.when(c.isNull(), F.lit("null")).when(~c.rlike(UUID_PATTERN), F.lit("invalid"))


def archive_key(index_text: Column | str, ts: Column | str) -> Column:
    """Object name ``{index}_{yyyy-MM-dd}.json`` for a record index and an instant.

    The day is the UTC calendar date of ``ts`` whatever the session time zone,
    so replays of a message always land on the same name. NULL when either part
    is NULL.
    """
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    return F.concat(_col(index_text).cast("string"), F.lit("_"), day, F.lit(".json"))


def archive_day(path: Column | str) -> Column:
    """The day at the end of an archive object's name, as text; ``undated`` for a name without one."""
    day = F.regexp_extract(_col(path), r"_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json\z", 1)
    return F.when(day == "", F.lit("undated")).otherwise(day)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone.

    Computed from microseconds since the epoch, so no time-zone rule applies.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))
