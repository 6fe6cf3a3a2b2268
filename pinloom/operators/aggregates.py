"""Grouped summaries of records.

All of these are declarative aggregations, so Spark plans a partial
(map-side) aggregate before the shuffle and a final one after it: a hot
category or a hot pin is reduced to one row per input partition before any
data moves, and the shuffle carries one small row per group per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: str | Column | Sequence[str | Column]) -> list[str | Column]:
    if isinstance(keys, (str, Column)):
        return [keys]
    return list(keys)


def count_by(df: DataFrame, key: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per group; NULL is its own group."""
    return df.groupBy(*_cols(key)).agg(F.count(F.lit(1)).alias(name))


def global_max(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """One row holding the largest non-NULL value of ``col`` (NULL when none)."""
    return df.agg(F.max(col).alias(name or f"max_{col}"))


def avg_by(df: DataFrame, key: str | Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Mean of the non-NULL values of ``col`` per group; NULL when a group has none."""
    return df.groupBy(*_cols(key)).agg(F.avg(col).alias(name or f"avg_{col}"))


def summarize_by(df: DataFrame, key: str | Sequence[str], col: str) -> DataFrame:
    """Rows, mean and largest value of ``col`` per group, in one pass."""
    return df.groupBy(*_cols(key)).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(col).alias(f"avg_{col}"),
        F.max(col).alias(f"max_{col}"),
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of ``col``, NULL included once when present."""
    return df.select(col).distinct()


def approx_distinct_by(
    df: DataFrame, key: str | Sequence[str], col: str | Column, name: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values of ``col`` per group.

    The sketch is a fixed-size buffer merged map-side, so memory and shuffle
    do not grow with the number of distinct values. ``rsd`` 0.01 uses 2^14
    registers (about 16 KB per group) and is near exact below a few thousand.
    """
    return df.groupBy(*_cols(key)).agg(F.approx_count_distinct(col, rsd).alias(name))


def quantiles_by(
    df: DataFrame,
    key: str | Sequence[str],
    col: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact count and approximate quantiles of the non-NULL values of ``col`` per group.

    Uses Spark's mergeable quantile summaries: the rank error is at most
    ``n / accuracy`` and every result is a value present in the group.
    """
    q = F.percentile_approx(col, list(quantiles), accuracy)
    agg = df.groupBy(*_cols(key)).agg(F.count(col).alias("n"), q.alias("_q"))
    return agg.select(*_cols(key), "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
