"""Mix document sources to target weights by Poisson replication.

A source whose documents should appear ``rate`` times on average gives each
document a Poisson number of copies with that mean.  The number comes from
inverting the Poisson distribution at a uniform value hashed from the seed and
the document, so a rerun or a retried task repeats every document equally often.
The copies then go to a random partition and a random place in it.

Defined results: sources are weighed by the bytes of their text, counted over
the whole table.  Documents of a NULL source form a source of their own.  A
source without text or with weight 0 is left out.  Equal rows get equally many
copies.  An empty table gives an empty result.  Other columns, whatever their
names, pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.tables import lookup, plain_text, read_table
from panelwright.sources.workspace import materialize

#: Without given weights, a source weighs its bytes to this power: large
#: sources are thinned out, small ones repeated.
SIZE_POWER = 0.7

#: Largest mean of one Poisson draw; a higher rate is the sum of several draws.
DRAW_MEAN = 16.0

#: Terms of the distribution that are tabulated for one draw; what lies beyond
#: has a probability below 2**-53, the step of the uniform values.
DRAW_TERMS = 72


def source_rates(docs: DataFrame, source: str, text: str, weights: Mapping[str, float] | None, total: float) -> DataFrame:
    """Per source: ``draws`` of a Poisson distribution and its ``cumulative`` table.

    ``total`` is the size of the mix as a multiple of the input's bytes.
    """
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(
        F.sum(F.octet_length(plain_text(F.col(text)))).cast("double").alias("bytes")
    )
    if not weights:
        weight = F.pow("bytes", F.lit(SIZE_POWER))
    else:
        weight = F.coalesce(F.create_map(*[F.lit(x) for kv in weights.items() for x in kv])[F.col("source")], F.lit(0.0))
    sizes = materialize(sizes.where("bytes > 0").withColumn("weight", weight))
    sums = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight")).first()
    if not sums.all_weight:
        return sizes.select(F.struct("source").alias("group"), F.lit(0).alias("draws"), F.array(F.lit(1.0)).alias("cumulative")).limit(0)
    rate = F.col("weight") / sums.all_weight * sums.all_bytes * total / F.col("bytes")
    draws = F.ceil(rate / DRAW_MEAN).cast("int")
    mean = F.col("rate") / F.greatest("draws", F.lit(1))
    terms = F.aggregate(
        F.sequence(F.lit(1), F.lit(DRAW_TERMS)),
        F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums")),
        lambda acc, k: F.struct(
            (acc["p"] * mean / k).alias("p"),
            F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["p"] * mean / k)).alias("sums"),
        ),
    )["sums"]
    return sizes.withColumn("rate", rate).withColumn("draws", draws).select(
        F.struct("source").alias("group"), "rate", "draws", terms.alias("cumulative")
    )


def _uniform(*parts: Column) -> Column:
    """A hashed value in [0, 1) in steps of 2**-53."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(2.0**53)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    total: float = 1.0,
    seed: int = 7,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Repeat and shuffle documents so that sources hold their target share of bytes.

    The result has the columns of ``docs``, each row as often as it was drawn.
    """
    rates = materialize(source_rates(docs, source, text, weights, total).select("group", "draws", "cumulative"))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col(source).cast("string").alias("source")).alias("group"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("code"),
    )
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda total, draw: total + F.size(F.filter("cumulative", lambda p: p <= _uniform(F.col("code"), draw))),
    )
    drawn = lookup(rows, rates, "group").where("draws > 0").withColumn("copies", copies).where("copies > 0")
    repeated = drawn.select("row", "code", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return (
        repeated.withColumn("place", F.xxhash64(F.lit(seed + 1), "code", "copy"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("row.*")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that large sources no longer crowd out small ones."""
    return mix_sources(read_table(spark, data_dir, "documents"))
