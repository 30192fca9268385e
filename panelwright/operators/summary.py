"""One-row summaries of written panels: rows, entities, date range, features.

``delivery_summary`` and ``merge_summaries`` give the same for a table that grows by
deliveries: each is read once, and its small summary merges with the others'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def panel_summary(
    df: DataFrame,
    date: str = "date",
    entity: str | None = None,
    features: int | None = None,
    entity_name: str = "entities",
) -> DataFrame:
    """Exactly one row: ``rows``, optional exact distinct ``entity``,
    ``first_date``, ``last_date`` and an optional feature count.

    A global aggregate returns one row even over an empty input.
    """
    cols = [F.count(F.lit(1)).alias("rows")]
    if entity is not None:
        cols.append(F.count_distinct(F.col(entity)).alias(entity_name))
    cols += [F.min(date).alias("first_date"), F.max(date).alias("last_date")]
    out = df.agg(*cols)
    if features is not None:
        out = out.withColumn("features", F.lit(features).cast("long"))
    return out


def delivery_summary(df: DataFrame, entity: str, date: str = "date") -> DataFrame:
    """What ``merge_summaries`` needs of one delivery: bitmaps of its entities, rows and date range.

    ``entity`` is an integer id.  There is one row per range of 32,768 ids, with at
    most 4 KB, and one with a NULL ``bucket`` for rows without an id.
    """
    number = F.col(entity).cast("long")
    bucket, bit = F.shiftright(number, 15), number.bitwiseAND(32_767)
    return df.groupBy(bucket.alias("bucket")).agg(
        F.bitmap_construct_agg(bit).alias("ids"),
        F.count(F.lit(1)).alias("rows"), F.min(date).alias("first_date"), F.max(date).alias("last_date"),
    )


def merge_summaries(summaries: DataFrame, entity_name: str = "entities") -> DataFrame:
    """One row for all deliveries together, with the exact number of distinct entities."""
    merged = summaries.groupBy("bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("ids")).alias("ids"),
        F.sum("rows").alias("rows"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    )
    distinct = F.sum(F.when(F.col("bucket").isNotNull(), F.col("ids")))
    return merged.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(distinct, F.lit(0)).alias(entity_name),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    )
