"""Small helpers shared by the document operators."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most rows of a lookup table that are sent to every executor.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def plain_text(column) -> F.Column:
    """The text itself; NULL counts as empty."""
    return F.coalesce(column.cast("string"), F.lit(""))


def lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a checkpointed table that has one narrow row per key.

    A table of at most ``BROADCAST_ROWS`` rows goes to every executor.  A
    larger one is joined by a shuffle; both sides are then plain exchanges,
    so adaptive execution splits the partition of a key that holds many rows.
    """
    if table.count() <= BROADCAST_ROWS:
        table = F.broadcast(table)
    return rows.join(table, key, "left")


def without(docs: DataFrame, dropped: DataFrame, key: str, text: str) -> DataFrame:
    """The documents that are not in ``dropped``, a checkpointed table of ``doc_id`` and ``code``.

    ``code`` is the hash of a text.  Few dropped documents go to every executor,
    so the texts stay where they are; more are joined by a shuffle.
    """
    dropped = dropped.select(F.col("doc_id").alias("dropped_id"), F.col("code").alias("dropped_code"))
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("own_id"), F.xxhash64(plain_text(F.col(text))).alias("own_code"))
    same = F.col("own_id").eqNullSafe(F.col("dropped_id")) & (F.col("own_code") == F.col("dropped_code"))
    return rows.join(dropped, same, "left_anti").select("row.*")


def training_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About this many rows, picked evenly over the table by a hash of their key.

    The rows stay in their partitions, so features are computed where they lie.
    """
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < math.ceil(share * 1_000_000))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``max_bytes`` of text, or so many items of lists.

    Parts hold whole rows: a longer text is a part of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        lengths = pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(lengths) - lengths) // max_bytes
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
