"""Merkle manifest of a dataset: one digest for the whole table, and a proof per document.

Every document is a leaf.  The leaves of a group (say, a language) stand in the order
of their ids and are hashed in pairs, level by level, up to the group's subroot; the
subroots are hashed in the same way up to the root.  Whoever holds the root can check
any single document with its proof, without the rest of the table.

A leaf's place is its rank among the ids of its group.  No sort finds it: ids become
bitmaps of 32,768 bits per group, merged from partial ones, with running totals of
their set bits as a directory.  A rank is then a total plus the set bits before the id.
Leaves are gathered by place into arrays of 1,024 nodes, each of which is reduced
in one go; the digests that remain are gathered again until one is left.

Defined results: NULL values have a mark of their own in a leaf, so they differ from
empty ones.  NULL groups form one group, the first; a NULL id comes before all others.
Rows that share group and id stand side by side, ordered by leaf digest.  An empty
table gives an empty result.  Columns that are neither key, group nor part of the
leaf are left out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.tables import lookup
from panelwright.operators.sequence import with_global_index
from panelwright.sources.workspace import materialize, scratch_path

#: Levels that one array of nodes is reduced by; it holds 2**LEVELS nodes.
LEVELS = 10

#: Ids in one bitmap: the size of Spark's bitmap aggregates.
BITMAP_BITS = 32_768

#: Most bitmaps (of 4 KB) that are sent to every executor.
BROADCAST_BITMAPS = 2_000

#: Stands for the bitmap of NULL ids: below the number of any other.
NO_ID = -(2**62)

NODES = "branch string, size bigint, position bigint, digest string"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values of a row, each with its length in bytes."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    other = lambda step: F.substr(step, F.lit(2))
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(
            F.when(step.startswith("<"), F.concat(other(step), node)).otherwise(F.concat(node, other(step))), 256
        ),
    )


def _with_offsets(buckets: DataFrame) -> DataFrame:
    """Add ``size``, the rows of each branch, and ``before``, those in its earlier buckets.

    Running totals are taken per range of buckets and then over the ranges, so that
    no task needs all buckets of a branch.
    """
    ordered = materialize(buckets.repartitionByRange("branch", "bucket")).withColumn("part", F.spark_partition_id())
    inside = F.sum("rows").over(Window.partitionBy("part").orderBy("branch", "bucket")) - F.col("rows")
    earlier = F.sum("part_rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ordered.groupBy("part").agg(F.sum("rows").alias("part_rows")).select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    totals = materialize(
        ordered.withColumn("inside", inside).join(F.broadcast(parts), "part")
        .select("branch", "bucket", "rows", (F.col("earlier") + F.col("inside")).alias("total"))
    )
    branches = materialize(totals.groupBy("branch").agg(F.sum("rows").alias("size"), F.min("total").alias("first")))
    return lookup(totals, branches, "branch").select("branch", "bucket", "size", (F.col("total") - F.col("first")).alias("before"))


def _rank_in_bitmap(bitmap: Column, bit: Column) -> Column:
    """Set bits before this one."""
    whole = F.shiftright(bit, 3).cast("int")
    byte = F.conv(F.hex(F.substring(bitmap, whole + 1, F.lit(1))), 16, 10).cast("int")
    below = F.pow(F.lit(2), bit.bitwiseAND(7)).cast("int") - 1
    return F.bitmap_count(F.substring(bitmap, F.lit(1), whole)) + F.bit_count(byte.bitwiseAND(below))


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``size`` (leaves of the branch) and ``position`` (rank in it) to ``branch``, ``key``, ``leaf`` and others."""
    rows = materialize(
        leaves.withColumn("bucket", F.coalesce(F.shiftright("key", 15), F.lit(NO_ID))).withColumn("bit", F.col("key").bitwiseAND(BITMAP_BITS - 1))
    )
    folder = scratch_path(leaves.sparkSession, "id-bitmaps")
    merged = rows.groupBy("branch", "bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap"), F.count("*").alias("rows"))
    merged.write.option("compression", "zstd").parquet(folder)
    bitmaps = leaves.sparkSession.read.parquet(folder).withColumn("crowded", F.col("rows") > F.bitmap_count("bitmap"))
    offsets = materialize(_with_offsets(bitmaps.select("branch", "bucket", "rows")))
    directory = bitmaps.join(offsets, ["branch", "bucket"])
    if bitmaps.count() <= BROADCAST_BITMAPS:
        directory = F.broadcast(directory)
    found = rows.join(directory, ["branch", "bucket"])
    ranked = found.where("NOT crowded").withColumn("position", F.col("before") + _rank_in_bitmap(F.col("bitmap"), F.col("bit")))
    columns = [*leaves.columns, "size", "position"]
    if bitmaps.where("crowded").isEmpty():
        return ranked.select(columns)
    # A bitmap can't tell apart rows that share an id: in its range, count them in order.
    shared = found.where("crowded").drop("bitmap").withColumn("row_no", F.monotonically_increasing_id())
    numbered = materialize(with_global_index(shared, ["branch", "key", "leaf"], "row_no", "number"))
    firsts = materialize(numbered.groupBy(F.struct("branch", "bucket").alias("place")).agg(F.min("number").alias("first")))
    counted = lookup(numbered.withColumn("place", F.struct("branch", "bucket")), firsts, "place")
    return ranked.select(columns).unionByName(
        counted.withColumn("position", F.col("before") + F.col("number") - F.col("first")).select(columns)
    )


def _reduce(block: pa.Table, most: int) -> tuple[np.ndarray, list[list[str]]]:
    """The slot of every row of an array of nodes, and the nodes on each level above, ``most`` levels up."""
    slots = block["position"].to_numpy() % (1 << most)
    nodes = np.empty(len(block), object)
    nodes[slots] = block["digest"].to_pylist()
    levels = [nodes.tolist()]
    size = pc.max(block["size"]).as_py() or 1  # the same in all rows, of which there may be none
    for _ in range(min(most, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return slots, levels


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes that remain after each reduction, down to one per branch."""
    most = LEVELS

    def top(block: pa.Table) -> pa.Table:
        branch, size, position = (block[name][0].as_py() for name in ("branch", "size", "position"))
        row = {"branch": branch, "size": -(-size >> most), "position": position >> most, "digest": _reduce(block, most)[1][-1][0]}
        return pa.Table.from_pylist([row])

    rounds = [nodes]
    while len(rounds) == 1 or (rounds[-1].agg(F.max("size")).first()[0] or 1) > 1:
        blocks = rounds[-1].select("branch", "size", "position", "digest").groupBy("branch", F.shiftright("position", most))
        rounds.append(materialize(blocks.applyInArrow(top, NODES)))
    return rounds


def _prove(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add ``proof`` and ``subroot`` to the lowest nodes.

    ``above`` holds both for the single node that remains of each ``branch``.
    """
    most = LEVELS

    def extend(key: tuple, block: pa.Table, upper: pa.Table) -> pa.Table:
        slots, levels = _reduce(block, most)
        steps = [
            [("<" if i % 2 else ">") + nodes[i ^ 1] if i ^ 1 < len(nodes) else ">" for i in range(len(nodes))] for nodes in levels[:-1]
        ]
        rest = upper["proof"][0].as_py()
        proofs = [[level[slot >> i] for i, level in enumerate(steps)] + rest for slot in slots.tolist()]
        return block.drop_columns("block").append_column("proof", pa.array(proofs, pa.list_(pa.string()))).append_column(
            "subroot", pa.array([upper["subroot"][0].as_py()] * len(block), pa.string())
        )

    above = above.withColumn("position", F.lit(0).cast("long"))
    for nodes in reversed(rounds[:-1]):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        blocks = nodes.withColumn("block", F.shiftright("position", most)).groupBy("branch", "block")
        upper = above.select("branch", F.col("position").alias("block"), "proof", "subroot").groupBy("branch", "block")
        above = blocks.cogroup(upper).applyInArrow(extend, f"{columns}, proof array<string>, subroot string")
    return above


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    key: str = "doc_id",
    group: str = "lang",
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``received_leaf``.

    ``columns`` make up the leaf.  ``received`` names, for some of them, the column
    with the value that has arrived elsewhere: ``received_leaf`` is the digest of the
    row with those values.  A step of a proof is ``<`` or ``>``, for the side on
    which it stands, and the neighbour's digest, if there is a neighbour.
    """
    arrived = dict(received or {})
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("branch"),
        F.col(key).cast("long").alias("key"),
        leaf_digest(*map(F.col, columns)).alias("leaf"),
        leaf_digest(*[F.col(arrived.get(c, c)) for c in columns]).alias("received_leaf"),
    )
    placed = materialize(place_leaves(leaves).withColumnRenamed("leaf", "digest"))
    rounds = _climb(placed)
    branches = with_global_index(rounds[-1].select(F.col("branch").alias("name"), "digest"), ["name"], "digest", "position")
    count = branches.count()
    tops = _climb(materialize(branches.select(F.lit("").alias("branch"), F.lit(count).cast("long").alias("size"), "position", "digest", "name")))
    root = tops[-1].first()
    start = docs.sparkSession.range(1).select(F.lit("").alias("branch"), F.array().cast("array<string>").alias("proof"), F.lit(None).cast("string").alias("subroot"))
    subroots = materialize(_prove(tops, start).select(F.col("name").alias("branch"), "proof", F.col("digest").alias("subroot")))
    return _prove(rounds, subroots).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).cast("string").alias("root"), "proof", "received_leaf"
    )


def audit_documents(docs: DataFrame, received: Mapping[str, str]) -> DataFrame:
    """Check every document as received against the manifest of the documents as recorded.

    ``folded_root`` is the root that the received row leads to; the row is
    ``verified`` if that is the dataset's root.
    """
    siblings = F.array_join(F.transform("proof", lambda step: F.substr(step, F.lit(2))), "")
    return (
        build_manifest(docs, received=received)
        .withColumn("folded_root", fold_proof(F.col("received_leaf"), F.col("proof")))
        .select(
            "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
