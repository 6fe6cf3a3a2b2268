"""Version history: the spans in which each key's contents held.

A window over a whole key would put a key with a tenth of all rows in one task.
Rows are therefore compared inside spans of the order column, and each span
takes over what the one before it ended with. The second step sees one narrow
row for each key and span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinloom.functions.json import encode_json

#: Order numbers in a span, and so the most rows of one key that a task sorts together.
SPAN = 1 << 20


def version_history(rows: DataFrame, key: str, order: str, values: Sequence[str], span: int = SPAN) -> DataFrame:
    """The first row of every version of a key, with ``version``, ``next_order`` and ``n_rows``.

    In the order of ``order`` (whole numbers, unique within a key), a row opens
    a version when it is the key's first or differs from the row before it in
    one of ``values``; NULL equals only NULL. ``version`` counts from 1,
    ``next_order`` is where the next version begins (NULL for the current one)
    and ``n_rows`` counts the version's rows. Other columns are the opening row's.
    """
    part = [key, "_span"]
    inside, spans = Window.partitionBy(*part).orderBy(order), Window.partitionBy(key).orderBy("_span")
    digest = F.unhex(F.sha2(encode_json(*values), 256))
    marked = rows.withColumns({"_span": F.floor(F.col(order) / F.lit(span)), "_content": digest})
    marked = marked.withColumns({"_at": F.row_number().over(inside), "_changed": F.col("_content") != F.lag("_content").over(inside)})

    place = F.struct(F.col(order).alias("order"), F.col("_at").alias("at"))
    ends = marked.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_changed").alias("_changes"),
        F.min(place).alias("_first"),
        F.min(F.when(F.col("_changed"), place)).alias("_change"),
        F.min_by("_content", order).alias("_begins"),
        F.max_by("_content", order).alias("_ends"),
    )
    # The first row of a span opens a version unless the span before it ended with the same contents.
    ends = ends.withColumn("_opens", F.coalesce(F.col("_begins") != F.lag("_ends").over(spans), F.lit(True)))
    before = spans.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumns(
        {
            "_rows_before": F.coalesce(F.sum("_rows").over(before), F.lit(0)),
            "_versions_before": F.coalesce(F.sum(F.col("_changes") + F.col("_opens").cast("int")).over(before), F.lit(0)),
        }
    )
    opening = F.when(F.col("_opens"), F.col("_first")).otherwise(F.col("_change"))
    opening = F.when(opening.isNotNull(), F.struct(opening["order"].alias("order"), (F.col("_rows_before") + opening["at"]).alias("at")))
    later = Window.partitionBy(key).orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_opening", opening).withColumns(
        {"_later": F.last("_opening", ignorenulls=True).over(later), "_all_rows": F.sum("_rows").over(Window.partitionBy(key))}
    )

    carried = ends.select(*part, "_opens", "_rows_before", "_versions_before", "_later", "_all_rows")
    opened = marked.where(F.col("_changed") | (F.col("_at") == 1)).join(carried, part)
    opened = opened.where(F.col("_changed") | F.col("_opens")).withColumn("_at", F.col("_rows_before") + F.col("_at"))
    following = F.coalesce(F.lead(F.struct(F.col(order).alias("order"), F.col("_at").alias("at"))).over(inside), F.col("_later"))
    opened = opened.withColumns({"_next": following, "version": F.col("_versions_before") + F.row_number().over(inside)})
    n_rows = F.coalesce(F.col("_next.at"), F.col("_all_rows") + 1) - F.col("_at")
    return opened.select(*rows.columns, F.col("version").cast("long"), F.col("_next.order").alias("next_order"), n_rows.alias("n_rows"))
