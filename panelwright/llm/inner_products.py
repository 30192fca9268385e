"""Exact top-k search by inner product, over vectors sorted by length.

Vectors are dealt into shards of descending length.  The longest ones are
searched first and give every query a score to beat; by the Cauchy-Schwarz
bound, a query skips every shard whose longest vector can't beat it.  Inside a
shard, vectors are rotated onto the main directions of the data, so that a
product over the first few coordinates plus the bound on the rest rules out most
candidates.  What is left is scored exactly in integers.

Defined results: components become ``floor(256 x)``.  Vectors that are NULL or
hold a NULL or non-finite component take no part.  A shorter vector counts as
padded with zeros.  Ties go to the smaller id.  Of rows that share an id, each is
a vector of its own, and a query skips only its own row.  An empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.llm.tables import read_table
from panelwright.sources.workspace import materialize

SCALE = 256

#: Vectors in a shard, queries searched with it in one task, vectors in a block.
SHARD_ROWS, QUERY_ROWS, BLOCK_ROWS = 16_384, 8_192, 1_024

#: Vectors from which the rotation is computed; any rotation gives the same result.
ROTATION_ROWS = 10_000

#: The score to beat of a query that has fewer than k results so far.
NO_FLOOR = -(2**62)

FOUND = "query_row bigint, query_id bigint, vec_id bigint, score bigint"
FOUND_ARROW = pa.schema([(name, pa.int64()) for name in ("query_row", "query_id", "vec_id", "score")])


def integer_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Usable vectors as integers with their length, numbered by row."""
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col(key).isNotNull() & F.coalesce(usable, F.lit(False)))
        .select(F.col(key).cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * SCALE)).alias("vector"))
        .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))
    )


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix, padded with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def rotation(vectors: np.ndarray) -> np.ndarray:
    """An orthogonal matrix whose first columns hold most of the vectors' length."""
    return np.linalg.svd(vectors.astype(float).T @ vectors, hermitian=True)[0]


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def search_shard(queries: dict, shard: dict, turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query position, shard position and score of each query's best vectors in a shard.

    Both are columns as arrays; ``floor`` is the score a query has reached elsewhere.
    """
    order = np.argsort(-shard["length"], kind="stable")
    head = max(1, turn.shape[0] // 4)
    turned = queries["vector"] @ turn
    rest = np.sqrt((turned[:, head:] ** 2).sum(axis=1))
    floor = queries["floor"].astype(float)
    best = (np.empty(0, int), np.empty(0, int), np.empty(0, np.int64))
    for start in range(0, len(order), BLOCK_ROWS):
        block = order[start : start + BLOCK_ROWS]
        longest = shard["length"][block[0]]
        alive = np.flatnonzero(queries["length"] * longest * (1 + 1e-9) + 1 >= floor)
        if not len(alive):
            break  # the following vectors are no longer
        vectors = shard["vector"][block]
        other = vectors @ turn
        bound = turned[alive, :head] @ other[:, :head].T
        bound += rest[alive, None] * np.sqrt((other[:, head:] ** 2).sum(axis=1))
        slack = 1 + 1e-9 * queries["length"][alive] * longest  # more than rounding can take away
        q, v = np.nonzero(bound + slack[:, None] >= floor[alive, None])
        q = alive[q]
        score = np.empty(len(q), np.int64)
        for i in range(0, len(q), 100_000):
            part = slice(i, i + 100_000)
            score[part] = np.einsum("ij,ij->i", queries["vector"][q[part]], vectors[v[part]])
        own = queries["row"][q] == shard["row"][block[v]]
        found = [np.concatenate([a, b[~own]]) for a, b in zip(best, (q, block[v], score))]
        keep = _best(found[0], found[2], shard["vec_id"][found[1]], k)
        best = tuple(column[keep] for column in found)
        full = np.flatnonzero(np.bincount(best[0], minlength=len(floor)) == k)
        lowest = np.full(len(floor), np.iinfo(np.int64).max)
        np.minimum.at(lowest, best[0], best[2])
        floor[full] = np.maximum(floor[full], lowest[full])
    return best


def _arrays(table: pa.Table, width: int) -> dict[str, np.ndarray]:
    return {
        name: _matrix(table[name], width) if name == "vector" else table[name].to_numpy()
        for name in table.column_names
    }


def _search(queries: DataFrame, shards: DataFrame, groups: int, turn: np.ndarray, k: int) -> DataFrame:
    """Search each query group in each shard that its queries name.

    Both the groups and the shards have a bounded number of rows.
    """

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(asked) or not len(shard):
            return pa.table({"query_row": [], "query_id": [], "vec_id": [], "score": []}, FOUND_ARROW)
        left, right = _arrays(asked, len(turn)), _arrays(shard, len(turn))
        query, found, score = search_shard(left, right, turn, k)
        columns = [left["row"][query], left["vec_id"][query], right["vec_id"][found], score]
        return pa.table(dict(zip(FOUND_ARROW.names, columns)), FOUND_ARROW)

    everywhere = shards.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    everywhere = everywhere.toDF(*everywhere.columns)  # both sides stem from one table
    place = [F.col("shard"), F.col("group")]
    return queries.groupBy(*place).cogroup(everywhere.groupBy(*place)).applyInArrow(search, FOUND)


def top_products(
    vectors: DataFrame, queries: str = "vec_id % 50 = 0", k: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row that ``queries`` selects.

    ``queries`` is a condition on ``vec_id``.  Columns: ``query_id``, ``rank``,
    ``vec_id``, ``score``.
    """
    usable = materialize(integer_vectors(vectors, key, vector))
    size = usable.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    placed = materialize(
        usable.repartitionByRange(size.rows // SHARD_ROWS + 1, F.desc("length"), "vec_id")
        .withColumn("shard", F.spark_partition_id())
        .withColumn("row", F.monotonically_increasing_id())
    )
    sample = placed.select("vector").limit(ROTATION_ROWS).toArrow()["vector"]
    turn = rotation(_matrix(sample, size.width)) if size.width else np.eye(1)
    asked = placed.where(queries)
    groups = asked.count() // QUERY_ROWS + 1
    asked = asked.drop("shard").withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
    first = materialize(
        _search(asked.withColumn("floor", F.lit(NO_FLOOR)).withColumn("shard", F.lit(0)), placed.where("shard = 0"), groups, turn, k)
    )
    reached = first.groupBy(F.col("query_row").alias("row")).agg(
        F.when(F.count("*") == k, F.min("score")).otherwise(F.lit(NO_FLOOR)).alias("floor")
    )
    longest = placed.where("shard > 0").groupBy("shard").agg(F.max("length").alias("longest"))
    later = (
        asked.join(reached, "row", "left").fillna(NO_FLOOR, ["floor"])
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(placed.agg(F.max("shard")).first()[0] or 1))))
        .join(longest, "shard")
        .where("length * longest * (1 + 1e-9) + 1 >= floor")
        .drop("longest")
    )
    found = first.unionByName(_search(later, placed.where("shard > 0"), groups, turn, k))
    by_score = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    return top_products(read_table(spark, data_dir, "embeddings"))
