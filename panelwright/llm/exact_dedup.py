"""Exact deduplication of documents with a Bloom filter of repeated hashes.

The first pass counts two filter positions per document hash and keeps the
positions that were set at least twice.  The second pass looks every document
up in that filter: a hash with a position outside it is certainly unique, and
its row goes straight to the output.  Only the possibly repeated rows are
shuffled and compared by their full SHA-256.

Defined results: NULL text counts as empty, and all empty texts are equal.  Of
equal texts, the row with the largest ``doc_id`` stays (NULL is the smallest);
of repeated rows that share this id, exactly one stays.  An empty table gives
an empty result.  Other columns, whatever their names, pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.tables import lookup, plain_text, read_table
from panelwright.sources.workspace import materialize

#: Filter positions per block: the size of Spark's bitmap aggregates.
BLOCK_BITS = 32_768

#: Largest filter, in blocks of 4 KB: 128 MB.  A fuller filter lets more unique
#: hashes take part in the comparison, which changes no result and moves no texts.
MAX_BLOCKS = 32_768

#: Filter positions kept for each document.
BITS_PER_ROW = 16


def filter_blocks(rows: int) -> int:
    """Blocks that keep the filter sparse for this many documents."""
    return min(MAX_BLOCKS, rows * BITS_PER_ROW // BLOCK_BITS + 1)


def _positions(digest: Column, blocks: int) -> tuple[Column, Column, Column]:
    """The block of a digest and its two positions inside the block."""
    code = F.xxhash64(digest)
    return (
        F.pmod(code, F.lit(blocks)).cast("int"),
        F.shiftrightunsigned(code, 34).bitwiseAND(BLOCK_BITS - 1),
        F.shiftrightunsigned(code, 49),
    )


def repeated_filter(digests: DataFrame, blocks: int, least: int = 2) -> DataFrame:
    """One bitmap per block with the positions that at least so many rows set.

    ``digests`` has the column ``digest``.  Counts are combined before the
    shuffle, so a text that fills a third of the table sends one row per task.
    """
    block, first, second = _positions(F.col("digest"), blocks)
    return (
        digests.select(block.alias("block"), F.explode(F.array(first, second)).alias("position"))
        .groupBy("block", "position")
        .count()
        .where(F.col("count") >= least)
        .groupBy("block")
        .agg(F.bitmap_construct_agg("position").alias("repeated"))
    )


def _is_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), position.bitwiseAND(7).cast("int")) == 1


def flag_repeated(rows: DataFrame, bitmaps: DataFrame, blocks: int) -> DataFrame:
    """Add ``maybe_repeated``: false only where the digest is certainly unique.

    The bitmaps are at most ``MAX_BLOCKS`` rows of 4 KB, so they are broadcast.
    """
    block, first, second = _positions(F.col("digest"), blocks)
    hit = _is_set(F.col("repeated"), first) & _is_set(F.col("repeated"), second)
    return (
        rows.withColumn("block", block)
        .join(F.broadcast(bitmaps), "block", "left")
        .withColumn("maybe_repeated", F.coalesce(hit, F.lit(False)))
        .drop("block", "repeated")
    )


def _digest(text: str) -> Column:
    return F.sha2(plain_text(F.col(text)), 256)


def duplicate_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: which copy of its text stays, and whether it is this one.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    digests = materialize(
        docs.select(F.col(key).alias("doc_id"), _digest(text).alias("digest")).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    blocks = filter_blocks(digests.count())
    bitmaps = materialize(repeated_filter(digests, blocks))
    flagged = flag_repeated(digests, bitmaps, blocks)
    groups = materialize(
        flagged.where("maybe_repeated")
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "row_no")).alias("keeper"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    alone = flagged.where("NOT maybe_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"),
    )
    compared = lookup(flagged.where("maybe_repeated"), groups, "digest").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (F.col("copies").isNull() | (F.col("keeper.row_no") == F.col("row_no"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
    return alone.unionByName(compared)


def flag_copies(rows: DataFrame) -> DataFrame:
    """Add ``maybe_repeated`` to rows with texts: false for nearly all whose ``digest`` is unique.

    The hashes alone are compared first.  A second filter, of those that do repeat,
    then looks at the texts, so it stays sparse however many unique texts there are.
    """
    digests = materialize(rows.select("digest"))
    blocks = filter_blocks(digests.count())
    possible = flag_repeated(digests, materialize(repeated_filter(digests, blocks)), blocks).where("maybe_repeated")
    repeated = materialize(possible.groupBy("digest").count().where("count > 1").select("digest"))
    blocks = filter_blocks(repeated.count())
    return flag_repeated(rows, materialize(repeated_filter(repeated, blocks, 1)), blocks)


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies, with all their columns."""
    flagged = flag_copies(docs.select(F.struct("*").alias("row"), F.col(key).alias("doc_id"), _digest(text).alias("digest")))
    compared = (
        flagged.where("maybe_repeated").groupBy("digest").agg(F.max_by("row", F.struct("doc_id")).alias("row"))
    )
    return flagged.where("NOT maybe_repeated").select("row.*").unionByName(compared.select("row.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents: the duplicate report of the table."""
    return duplicate_report(read_table(spark, data_dir, "documents"))
