"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint bit is set where more than half of a text's word shingles have it
set in their hash.  Documents are linked when their fingerprints differ in few
bits, and everything reachable over links is one group.  Equal fingerprints are
searched once: a vantage-point tree over a sample deals the distinct ones into
shards, boundary values into several, and each shard finds its close pairs
exactly.  The sample only decides where the shards lie, never a link.  A large family
of near copies lies too close together for any vantage point to split; its members
meet at the values one bit away from them, which spreads them over many tasks.

Defined results: NULL text counts as empty.  Texts without words have the
fingerprint 0 and are grouped like any other.  A group is named after its
smallest ``doc_id``; it is NULL where all its ids are.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from panelwright.llm.components import connected
from panelwright.llm.hamming_tree import build, close_links, route
from panelwright.llm.tables import lookup, plain_text, read_table, small_batches, without
from panelwright.sources.workspace import materialize

HASH_SEED = 42

#: Fingerprints a shard should hold, and the most shards.  With more
#: fingerprints the shards grow; a task searches millions in a tree of its own.
SHARD_SIZE, MAX_SHARDS = 16_384, 4_096

#: Sampled fingerprints for each shard of the tree.
SAMPLE_PER_SHARD = 64

#: Sampled fingerprints from which on a shard that can't be split is searched by many tasks.
CROWD = 2 * SAMPLE_PER_SHARD


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned number."""
    words = text.lower().split()  # of bytes: only A-Z and ASCII white space
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255):  # byte-wide sums don't overflow
        counts += np.unpackbits(hashes[start : start + 255], axis=1).sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes())


def add_fingerprints(docs: DataFrame, shingle_words: int, key: str, text: str) -> DataFrame:
    """``doc_id``, ``code`` (a hash of the text) and ``print`` for every document."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts, "text"):
            texts = part["text"].cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["code"], pa.array(prints)], ["doc_id", "code", "print"])

    whole = plain_text(F.col(text))
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(whole).alias("code"), whole.alias("text"))
    return rows.mapInArrow(batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, code bigint, print bigint")


def links_by_neighbour(prints: DataFrame) -> DataFrame:
    """Links ``(first, second)`` that connect all prints within 2 bits, however close together they lie.

    Two prints differ in at most 2 bits exactly if some value is at most 1 bit away from
    both.  So each print is sent to its 65 nearest values, and a value links the prints
    it gets, of which there are never more than 65 different ones.
    """
    nearest = F.expr("explode(concat(array(print), transform(sequence(0, 63), i -> print ^ shiftleft(1L, i))))")
    met = prints.select("print", nearest.alias("value")).groupBy("value").agg(F.collect_set("print").alias("prints"))
    links = met.where(F.size("prints") > 1).select(F.array_min("prints").alias("first"), F.explode("prints").alias("second"))
    return links.where("first <> second").distinct()


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(first, second)`` that connect all distinct prints within a distance."""
    size = prints.count()
    shards = min(MAX_SHARDS, size // SHARD_SIZE + 1)
    wanted = shards * SAMPLE_PER_SHARD
    sample = prints.orderBy(F.xxhash64("print")).limit(wanted).toArrow()["print"].to_numpy() if shards > 1 else np.empty(0, np.int64)
    # Only for 2 bits are prints spread by their nearest values; other shards are searched whole.
    tree, crowded = build(sample.view(np.uint64), shards, max_bits, *[CROWD] * (max_bits == 2))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, values = route(tree, batch["print"].to_numpy().view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(values.view(np.int64))], ["shard", "print"])

    def search(shard: pa.Table) -> pa.Table:
        first, second = close_links(shard["print"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"first": first.view(np.int64), "second": second.view(np.int64)})

    dealt = prints.select("print").mapInArrow(deal, "shard bigint, print bigint")
    if not crowded:
        return dealt.groupBy("shard").applyInArrow(search, "first bigint, second bigint")
    dealt = materialize(dealt.withColumn("crowded", F.col("shard").isin(crowded)))
    links = dealt.where("NOT crowded").drop("crowded").groupBy("shard").applyInArrow(search, "first bigint, second bigint")
    return links.unionByName(links_by_neighbour(dealt.where("crowded")))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document with its ``fingerprint`` and the ``component_id`` of its group.

    ``code`` is a hash of the text, which tells apart documents that share an id.
    """
    rows = materialize(add_fingerprints(docs, shingle_words, key, text))
    prints = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    members = connected(close_pairs(prints, max_bits))
    linked = prints.join(members.withColumnRenamed("node", "print"), "print", "left")
    linked = linked.withColumn("root", F.coalesce("root", "print"))
    names = linked.where("root <> print OR copies > 1 OR is_root").groupBy("root").agg(F.min("first_id").alias("component_id"))
    table = materialize(
        linked.where("root <> print OR copies > 1 OR is_root").join(names, "root").select("print", "component_id", F.lit(True).alias("grouped"))
    )
    return lookup(rows, table, "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "code",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents without near copies: of each group, that with the smallest id stays.

    Rows equal in id and text are one document.  Other columns pass through.
    """
    grouped = materialize(near_duplicates(docs, shingle_words, max_bits, key, text))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "code")
    group = F.struct(F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    several = grouped.groupBy(group.alias("group")).agg(F.min(rank).alias("first"), F.count("*").alias("size")).where("size > 1")
    dropped = (
        grouped.withColumn("group", group).join(several, "group").where(rank != F.col("first"))
        .select("doc_id", "code")
    )
    return without(docs, materialize(dropped), key, text)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their fingerprint and group of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("code")
