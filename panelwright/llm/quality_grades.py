"""Document quality by ordinal regression on graded ratings.

A cumulative-link model gives every document one score, the sum of the weights of
its hashed features, and compares it with ordered thresholds: the probability of
at least grade ``k`` is ``sigmoid(score - threshold[k])``.  All grades share the
weights, so rare grades learn from common ones.  The model is fitted on about
``TRAINING_ROWS`` rated documents; every document is scored on its whole text.

Defined results: NULL text counts as empty and has the score 0.  Ratings with a
NULL grade, or of unknown documents, are not used; without any rating, every
grade is equally likely.  Repeated rows are scored one by one; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.tables import plain_text, read_table, small_batches, training_sample
from panelwright.sources.workspace import materialize

#: Rated documents the model is fitted on.
TRAINING_ROWS = 12_000

BUCKETS = 1 << 18

#: Documents whose probability of the highest grade reaches this are kept.
KEEP_FROM = 0.4

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

MARKS = re.compile(rb"[!-/:-@\[-`{-~]{2,}|\s[|]\s")


def features(text: bytes) -> np.ndarray:
    """Buckets of a text's distinct words, its runs of punctuation, and its style."""
    words = text.lower().translate(None, PUNCTUATION).split()
    distinct = set(words)
    upper = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = MARKS.findall(text)
    style = [
        b"\0distinct %d" % (10 * len(distinct) // max(1, len(words))),
        b"\0upper %d" % (10 * upper // max(1, len(text))),
        b"\0marks %d" % min(5, 10 * len(marks) // max(1, len(words))),
        b"\0length %d" % len(words).bit_length(),
    ]
    return np.fromiter(map(crc32, distinct.union(marks, style)), np.int64) % BUCKETS


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, levels: int, steps: int = 150, rate: float = 0.05, ridge: float = 2e-4):
    """Weights and ordered thresholds that maximise the penalised likelihood of the grades."""
    weights, lowest, gaps = np.zeros(BUCKETS), 0.0, np.zeros(levels - 2)
    if not rows:
        share = np.arange(1, levels) / levels
        return weights, np.log(share / (1 - share))
    used, starts = np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])])
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    moments = [[np.zeros(1), np.zeros(1)] for _ in range(3)]
    for step in range(1, steps + 1):
        thresholds = lowest + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        score = np.add.reduceat(weights[used], starts)
        tails = sigmoid(score[:, None] - np.concatenate([[-1e9], thresholds, [1e9]]))
        at_least, above = tails[np.arange(len(rows)), grades], tails[np.arange(len(rows)), grades + 1]
        # d log P / d score, and its parts that belong to the two thresholds around the grade
        chance = np.maximum(at_least - above, 1e-12)
        low, high = at_least * (1 - at_least) / chance, above * (1 - above) / chance
        by_threshold = np.bincount(grades, -low, levels + 1)[1:levels] + np.bincount(grades + 1, high, levels + 1)[1:levels]
        slopes = [
            np.bincount(used, (low - high)[owner], BUCKETS) / len(rows) - ridge * weights,
            np.array([by_threshold.sum() / len(rows)]),
            np.cumsum(by_threshold[::-1])[::-1][1:] * np.exp(gaps) / len(rows),
        ]
        moves = []
        for slope, moment in zip(slopes, moments):
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.99 * moment[1] + 0.01 * slope**2
            moves.append(rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-6))
        weights, lowest, gaps = weights + moves[0], lowest + float(moves[1][0]), gaps + moves[2]
    return weights, lowest + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


def _map_features(docs: DataFrame, other: str, kind: str, result: str, compute) -> DataFrame:
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts, "text"):
            texts = part["text"].cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([part[other], pa.array([compute(features(t)) for t in texts])], [other, "value"])

    return docs.select(other, "text").mapInArrow(run, f"`{other}` {kind}, value {result}")


def grade_documents(
    docs: DataFrame, ratings: DataFrame, levels: int, key: str = "doc_id", text: str = "text", grade: str = "grade"
) -> DataFrame:
    """``doc_id``, the ``expected_grade``, the chance of at least each grade, and ``kept``.

    ``ratings`` holds document ids and grades from 0 to ``levels - 1``.
    """
    rows = docs.select(F.col(key).alias("doc_id"), plain_text(F.col(text)).alias("text"))
    rated = ratings.select(F.col(key).alias("doc_id"), F.col(grade).cast("int").alias("grade")).where(f"grade BETWEEN 0 AND {levels - 1}")
    chosen = materialize(training_sample(rated, "doc_id", TRAINING_ROWS))
    examples = _map_features(rows.join(F.broadcast(chosen), "doc_id"), "grade", "int", "array<bigint>", lambda f: f.tolist()).toArrow()
    found = [np.array(x, np.int64) for x in examples["value"].to_pylist()]
    weights, thresholds = fit_grades(found, examples["grade"].to_numpy(), levels)
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = _map_features(rows, "doc_id", kind, "double", lambda f: float(shared.value[f].sum()))
    tails = [1 / (1 + F.exp(float(t) - F.col("value"))) for t in thresholds]
    return scored.select(
        "doc_id",
        sum(tails[1:], tails[0]).alias("expected_grade"),
        *[tail.alias(f"at_least_{k}") for k, tail in enumerate(tails, 1)],
        (tails[-1] >= KEEP_FROM).alias("kept"),
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades of all documents: 0 toxic, 1 poor, 2 good, learned from the rated ones."""
    labels = read_table(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return grade_documents(read_table(spark, data_dir, "documents"), labels.select("doc_id", grade.alias("grade")), levels=3)
