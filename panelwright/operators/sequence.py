"""Predecessor lookups that stay balanced when one key holds most rows.

``Window.partitionBy(key).orderBy(order)`` with ``lag`` sorts every row of
a key inside one task.  Here the rows are range-partitioned on the key
*and* the order column, so a hot key spreads over many tasks, then
checkpointed so partitions and their order are fixed.  Each row gets a
consecutive global index from the per-partition row counts (a table with one
small row per partition, which is broadcast), and its predecessor is the row at
index - 1 -- an equi-join on a unique column, evenly spread by hash.  The
predecessor counts only when it has the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.sources.workspace import materialize


def with_global_index(df: DataFrame, keys: Sequence[str], order: str, name: str = "_idx") -> DataFrame:
    """Rows in (keys, order) order with a consecutive 0-based index ``name``."""
    ranged = df.repartitionByRange(*keys, order).sortWithinPartitions(*keys, order)
    frozen = materialize(ranged)
    tagged = frozen.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy(F.col("_pid").alias("_part")).agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first"))
    before = F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = materialize(counts.select("_part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("_shift")))
    numbered = tagged.join(F.broadcast(shifts), F.col("_pid") == F.col("_part"))
    return numbered.withColumn(name, F.col("_mid") + F.col("_shift")).drop("_pid", "_mid", "_part", "_shift")


def with_predecessor(
    df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each of ``cols``: the values of the
    row just before, in ``order``, with the same ``keys``; NULL for a key's first row.
    """
    keys = list(keys)
    indexed = with_global_index(df, keys, order)
    previous = indexed.select(
        (F.col("_idx") + 1).alias("_idx"),
        *[F.col(k).alias(f"_pk_{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"{prefix}{c}") for c in [order, *cols]],
    )
    joined = indexed.join(previous, "_idx", "left")
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_pk_{i}"))
    out = joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[F.when(same, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in [order, *cols]],
    )
    return out
