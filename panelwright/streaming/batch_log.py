"""Append-only Parquet tables written by micro-batches.

Each batch writes a folder of its own, ``batch=<id>``, and nothing that is
already there is changed.  A folder counts once Spark has marked it complete, so a
stop at any moment leaves either the whole batch or nothing.  When a batch is
replayed after a restart, it reads only what came before it, keeps its folder if
that is complete, and writes it again if not.

Readers keep the latest row per key.  Every ``compact_every`` batches the latest
rows so far are written to a new folder, ``upto=<id>``, from which later reads
start; it too counts only once it is complete.

A log can be spread: rows then lie in ``part=<n>`` folders by a hash of some key
columns, and a reader that names the keys it needs opens only their folders.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.operators.panel import dedupe_keep_last


#: Folders that the rows of a spread log are dealt into.
PARTS = 64


class BatchLog:
    """Rows appended by batch; with a ``key``, the latest row of each by ``order`` counts.

    ``spread`` names the key columns whose hash deals the rows into parts.
    """

    def __init__(
        self, path: str, key: Sequence[str] = (), order: str | None = None, compact_every: int = 50, spread: Sequence[str] = ()
    ) -> None:
        self.path, self.key, self.order, self.compact_every = path, list(key), order, compact_every
        self.spread = list(spread)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.spread), F.lit(PARTS)).cast("int").alias("part")

    def _complete(self, spark: SparkSession, kind: str) -> list[int]:
        """Ids of the complete folders of one kind."""
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(root):
            return []
        marks = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, f"{kind}=*/_SUCCESS"))
        return sorted(int(mark.getPath().getParent().getName().partition("=")[2]) for mark in marks)

    def _write(self, rows: DataFrame, folder: str) -> None:
        if self.spread:
            # One task per part, or several where a part holds much of the batch.
            dealt = rows.select("*", self._part()).hint("rebalance", "part")
            dealt.write.mode("overwrite").partitionBy("part").parquet(folder)
        else:
            rows.write.mode("overwrite").parquet(folder)

    def read(
        self, spark: SparkSession, schema: T.StructType, before: int | None = None, needed: DataFrame | None = None
    ) -> DataFrame:
        """The rows of all complete batches, or of those before a batch; none if there are none.

        With ``needed``, rows that hold the ``spread`` columns, only the parts of
        their keys are read; these may hold other keys too.
        """
        ends = [end for end in self._complete(spark, "upto") if before is None or end <= before]
        start = max(ends, default=0)
        batches = [b for b in self._complete(spark, "batch") if b >= start and (before is None or b < before)]
        compacted = [f"{self.path}/upto={start}"] * bool(ends)
        groups = [folders for folders in (compacted, [f"{self.path}/batch={b}" for b in batches]) if folders]
        if not groups:
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(T.StructType([*schema.fields, *[T.StructField("part", T.IntegerType())] * bool(self.spread)]))
        rows = reduce(DataFrame.union, [reader.option("basePath", self.path).parquet(*folders).drop("upto", "batch") for folders in groups])
        if needed is not None and self.spread:
            parts = [row.part for row in needed.select(self._part()).distinct().collect()]
            rows = rows.where(F.col("part").isin(parts))
        rows = rows.select(*schema.names)
        return dedupe_keep_last(rows, self.key, self.order) if self.key else rows

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already complete, and compact when it is time."""
        spark = rows.sparkSession
        if batch_id not in self._complete(spark, "batch"):
            self._write(rows, f"{self.path}/batch={batch_id}")
        end = batch_id + 1
        if self.key and end % self.compact_every == 0 and end not in self._complete(spark, "upto"):
            self._write(self.read(spark, rows.schema, end), f"{self.path}/upto={end}")
