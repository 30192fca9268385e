"""Connected components of a link table, by alternating star contractions.

Each round links every node's larger neighbours to its smallest one, then every
node and its smaller neighbours to the smallest.  Links never outnumber those at
the start, and a handful of rounds turns each component into one star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.sources.workspace import materialize


def _star(neighbours: DataFrame, keep) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself."""
    lowest = neighbours.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("low"))
    linked = neighbours.join(lowest, "node").where(keep)
    return linked.select(F.col("other").alias("node"), F.col("low").alias("other"))


def connected(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it reaches.

    ``links`` holds two columns of comparable nodes.  Returns ``node``, ``root``
    and ``is_root``; nodes without links to others are left out.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node <> other").distinct()
    edges, before = materialize(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(both, F.col("other") > F.col("node")).where("node <> other").distinct()
        small = large.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        lowest = small.groupBy("node").agg(F.min("other").alias("low"))
        edges = materialize(
            small.join(lowest, "node")
            .select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("other").alias("node"), "low"))).alias("link"))
            .select("link.node", F.col("link.low").alias("other"))
            .where("node <> other")
            .distinct()
        )
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.select("node", F.col("other").alias("root"), F.lit(False).alias("is_root")).unionByName(
        roots.select("node", F.col("node").alias("root"), F.lit(True).alias("is_root"))
    )
