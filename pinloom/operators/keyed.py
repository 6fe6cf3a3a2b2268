"""Keyed reductions: the last write per key, and one row per message position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinloom.schema import MESSAGE_ID


def latest_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Keep, for each key, the row with the greatest ``order_by`` tuple.

    ``order_by`` must order rows of one key totally (for example a unique
    sequence number, or timestamp then partition then offset). Implemented as
    ``max`` over a struct that leads with the ordering fields, an aggregate
    Spark runs in two phases: each task keeps one candidate per key before the
    shuffle, so a key that holds a third of all rows moves one row per task,
    not all of its rows. Columns keep their order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in df.columns if c not in keys]
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    packed = F.struct(*[c.alias(f"_order{i}") for i, c in enumerate(order)], *[F.col(v) for v in values])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return best.select(*keys, *[F.col("_latest")[v].alias(v) for v in values]).select(*df.columns)


def distinct_messages(df: DataFrame, id_cols: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """One row per message position; redelivered copies of a position are identical."""
    return df.dropDuplicates(list(id_cols))
