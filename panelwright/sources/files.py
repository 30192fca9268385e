"""Readers for raw extracts and the sorted Parquet sink.

Raw extracts arrive either as Parquet tables of text cells with a
``line_no`` file-position column, or as headed CSV files.  CSV is read with
every column as text so that null tokens and number rules apply to the
cells exactly as delivered.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GLOB_CHARS = re.compile(r"([\[\]\*\?\{\}\\])")


def escape_glob(path: str) -> str:
    """Backslash-escape glob characters so ``[usa]_[vw].csv`` is read literally."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A raw extract stored as Parquet."""
    return spark.read.parquet(path)


def open_quote_files(spark: SparkSession, location: str) -> dict[str, bool]:
    """Every CSV file with lines in it, and whether a quoted cell of it spans lines.

    Cells double their quotes, so a row that ends with its line holds an even
    number of them.  A line with an odd number opens or closes a cell that goes on
    in another line.  The lines are looked at in splits, whatever their file's size.
    """
    lines = spark.read.text(location)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    files = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.max(quotes % 2 == 1).alias("open"))
    return {unquote(file): is_open for file, is_open in files.toLocalIterator()}


def csv_scan(
    spark: SparkSession,
    path: str,
    literal_path: bool = True,
    multi_line: bool | None = None,
    mode: str = "PERMISSIVE",
    order_column: str | None = None,
) -> DataFrame:
    """A headed, comma-separated file with every cell as text.

    Doubled quotes inside quoted cells are unescaped and blank lines are
    skipped.  Files whose quoted cells hold line breaks are read whole, by one task
    each, and all others in splits; ``multi_line`` says so for all files without
    looking.  Headers are read by line all the same.  With ``order_column`` a file
    position is attached at scan time (file path, split start, row id
    within the split), before any shuffle can change the order.  In
    PERMISSIVE mode a row with too many fields keeps the first ones.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("mode", mode)
        .option("enforceSchema", False)
    )
    location = escape_glob(path) if literal_path else path
    df = reader.csv(location)
    # With the columns given, Spark need not open the files to plan the
    # read; its multi-line planning takes escaped names for missing files.
    whole = spark.read.schema(df.schema).option("header", True).option("escape", '"').option("mode", mode)
    whole = whole.option("enforceSchema", False).option("multiLine", True)
    if multi_line is None:
        files = open_quote_files(spark, location)
        split, spanning = ([escape_glob(f) for f, is_open in files.items() if is_open is kind] for kind in (False, True))
    else:
        split, spanning = [], [location] if multi_line else []
    if spanning:
        parts = [whole.csv(spanning)] + ([reader.schema(df.schema).csv(split)] if split else [])
    else:
        parts = [df]
    if order_column:
        position = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        )
        parts = [part.select(position.alias(order_column), *[F.col(f"`{c}`") for c in df.columns]) for part in parts]
    return reduce(DataFrame.union, parts)


def parquet_sink(df: DataFrame, path: str, order_by: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Replace ``path`` with ``df`` as Parquet, sorted by ``order_by`` if any is given.

    The new table is written beside the old one and takes its place only when it is
    complete, so a failed write leaves the old table as it was, and ``df`` may read
    from ``path`` itself.  The old table is kept under ``_replaced-<name>-<number>``
    in the same folder, for the user to delete.
    """
    jvm, number = df.sparkSession.sparkContext._jvm, uuid.uuid4().hex[:12]
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    beside = lambda kind: jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{kind}-{target.getName()}-{number}")
    new, old = beside("new"), beside("replaced")
    writer = (df.orderBy(*order_by) if order_by else df).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(new.toString())
    except BaseException:
        files.delete(new, True)
        raise
    replaces = files.exists(target)
    if replaces and not files.rename(target, old):
        raise OSError(f"{path} can't be moved to {old.toString()}; the new table is in {new.toString()}")
    if not files.rename(new, target):
        if replaces:
            files.rename(old, target)
        raise OSError(f"{new.toString()} can't be moved to {path}")
