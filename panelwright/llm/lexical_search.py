"""Ranked lexical search: the best documents for every item of a query set.

Documents are dealt into blocks, and each block gets lists of its documents per
term, sorted by how much the term adds to their scores.  The search reads these
lists from the top, in turns.  What it has read gives every document a lower
bound of its score; the next entries of the lists it has not been seen in give
the upper bound.  Reading stops once all documents that can still reach the best
scores, or tie with them, have exact scores.  A document's score lies in one
block, so the best of all blocks are the best of the table.

A term is a run of ASCII letters, digits and characters beyond ASCII; only A-Z are
lower-cased.  All arithmetic on scores is in integers, the terms' weights aside.

Defined results: NULL texts hold no term.  Rows that share an ``item_id`` are one
item with the terms of all of them.  Equal scores are ranked by ascending
``doc_id`` (rows with a NULL id are left out); repeated rows are documents of
their own.  Items without a matching document, and empty tables, give no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.llm.tables import plain_text, read_table, small_batches
from panelwright.sources.workspace import materialize, scratch_path

#: Items searched in one pass over the documents; more items take several passes.
ITEMS_PER_PASS = 5_000

#: Entries of a block's lists, at most: what a task holds in memory at once.
BLOCK_ENTRIES = 2_000_000

#: Entries read from each list in the first turn; every turn doubles them.
FIRST_READ = 16

#: Bytes of text that are cut into terms at once.
CUT_BYTES = 1 << 20

#: Lower-cases A-Z, and turns what stands between terms into spaces.
LETTERS = bytes(
    c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256)
)

GAP = re.compile(b"[\\x00-/:-@\\[-`{-\\x7f]")


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, in parts of limited size."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + CUT_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end].translate(LETTERS).split()
        start = end


def _query_terms(items: DataFrame, key: str, text: str) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each item, for so many items at a time."""
    rows = items.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("item_id"), plain_text(F.col(text)).alias("text"))
    ordered = groupby(rows.distinct().orderBy("item_id").toLocalIterator(), key=attrgetter("item_id"))
    terms = ((item, {term for row in same for part in text_terms(row.text.encode()) for term in part}) for item, same in ordered)
    yield from map(dict, batched(terms, ITEMS_PER_PASS))


def _count_terms(docs: DataFrame, key: str, text: str, terms: Broadcast) -> DataFrame:
    """Per document: ``size``, its number of terms, and the places in the query's vocabulary with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = terms.value
        for batch in small_batches(batches, "text"):
            sizes, found = [], []
            for value in batch["text"].cast(pa.binary()).to_pylist():
                counts: Counter[bytes] = Counter()
                for part in text_terms(value):
                    counts.update(part)
                sizes.append(counts.total())
                found.append({places[term]: n for term, n in counts.items() if term in places})
            ends = pa.array(np.cumsum([0, *map(len, found)], dtype=np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array([x for f in found for x in part(f)], kind)) for part, kind in ((dict.keys, pa.int32()), (dict.values, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "counts"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), plain_text(F.col(text)).alias("text"))
    return rows.mapInArrow(count, "doc_id bigint, size bigint, terms array<int>, counts array<bigint>")


class ImpactLists:
    """The documents of one block per term, those that the term adds most to first."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int, vocabulary: int):
        order = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts, self.size = docs[order], impacts[order], size
        self.starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))

    def search(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and exact scores of the k best that reach ``floor``, and of all that tie with the last.

        ``lower`` sums what was read of a document.  ``seen`` sums the next
        impacts of the lists it was read from, so that ``lower`` plus the next
        impacts of all other lists is the upper bound.
        """
        starts, ends = self.starts[terms], self.starts[terms + 1]
        depth = FIRST_READ
        while True:
            reached = np.minimum(starts + depth, ends)
            ahead = np.where(reached < ends, self.impacts[np.minimum(reached, len(self.impacts) - 1)], 0)
            lower, seen = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
            for start, end, ahead_here in zip(starts, reached, ahead):
                lower[self.docs[start:end]] += self.impacts[start:end]
                seen[self.docs[start:end]] += ahead_here
            best = np.partition(lower, -k)[-k] if self.size >= k else 0
            least = max(floor, int(best), 1)
            open_part = ahead.sum() - seen
            reaching = np.flatnonzero(lower + open_part >= least)
            # Once nothing can be added to any document that can still get there, all is settled.
            if not open_part[reaching].any():
                return reaching, lower[reaching]
            depth *= 2


def _search_blocks(postings: DataFrame, items: Broadcast, weights: Broadcast, documents: int, length: int, k: int) -> DataFrame:
    """The best documents of every block for each item."""

    def impacts(block: pa.Table) -> ImpactLists:
        counts = block["counts"].combine_chunks()
        terms, tf = block["terms"].combine_chunks().flatten().to_numpy(), counts.flatten().to_numpy()
        docs = np.repeat(np.arange(len(block)), np.diff(counts.offsets.to_numpy()))
        # Python's integers: the product may pass 64 bits in very large tables.
        m = np.array([10 + 90 * n * documents // length for n in block["size"].to_pylist()], np.int64)
        return ImpactLists(docs, terms, weights.value[terms] * (10**9 * tf // (1000 * tf + 8 * m[docs])), len(block), len(weights.value))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch["terms"].flatten())
            if entries > BLOCK_ENTRIES:
                yield pa.Table.from_batches(held)
                held, entries = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {item: [] for item in items.value}
        for block in blocks(batches):
            lists, ids = impacts(block), block["doc_id"].to_numpy()
            for item, terms in items.value.items():
                if len(terms) and len(lists.docs):
                    floor = -best[item][k - 1][0] if len(best[item]) >= k else 0
                    docs, scores = lists.search(terms, k, floor)
                    best[item] = sorted([*best[item], *zip((-scores).tolist(), ids[docs].tolist())])[:k]
        found = [(item, doc, -score) for item, ranked in best.items() for score, doc in ranked]
        columns = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return postings.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``."""
    spark = docs.sparkSession
    results = [spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")]
    for queries in _query_terms(items, item, item_text):
        places = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
        folder = scratch_path(spark, "terms")
        _count_terms(docs, key, text, spark.sparkContext.broadcast(places)).write.parquet(folder)
        counted = spark.read.parquet(folder)
        documents, length = counted.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not documents or not places:
            continue
        weights = np.zeros(len(places), np.int64)
        for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
        codes = {i: np.array(sorted(places[t] for t in terms), np.int64) for i, terms in queries.items()}
        found = _search_blocks(
            counted.where("size > 0 AND doc_id IS NOT NULL"), spark.sparkContext.broadcast(codes), spark.sparkContext.broadcast(weights), documents, length, k
        )
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        results.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
    return materialize(reduce(DataFrame.unionByName, results))


def rank_documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item, out of all documents."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
