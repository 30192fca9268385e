"""Token counts per document by looking up the lengths of words.

The token count of a text is the sum over its words.  A first table, broadcast
to all executors, holds the lengths of the words that are frequent in a sample
of the documents.  Each Python worker encodes the words it misses and remembers
their lengths.  Every text is counted where it lies: no word is ever shuffled.
The sample decides only which lengths are known beforehand, never a count.

Defined results: NULL text counts as empty and has 0 tokens.  Texts are counted
whole, however long.  Repeated rows and ids are counted row by row; an empty
table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.tables import plain_text, read_table, small_batches, training_sample
from panelwright.llm.tokenizers import Memory, WordEncoder, broadcast_vocabulary, split_words

#: Documents from which the frequent words are taken.
SAMPLE_ROWS = 2_000

#: Words in the broadcast table, about 1 MB.
FREQUENT_WORDS = 50_000

#: The worker's memory of word lengths, for the run it last took part in.
_codes: dict[str, Memory] = {}


def _lengths(encoder: WordEncoder, words: list[str]) -> list[int]:
    return [len(code) // 4 for code in encoder(words)]


def frequent_lengths(docs: DataFrame, key: str, text: str, content: str) -> dict[str, int]:
    """Token counts of the most frequent words in about ``SAMPLE_ROWS`` documents of the whole table."""
    sample = training_sample(docs.select(key, text), key, SAMPLE_ROWS)
    words = sample.select(F.explode(F.split(plain_text(F.col(text)), "[ \n]")).alias("word"))
    top = words.where("length(word) <= 48").groupBy("word").count().orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS)
    frequent = [row.word for row in top.collect()]
    return dict(zip(frequent, _lengths(WordEncoder(content), frequent)))


def count_tokens(
    docs: DataFrame, limit: int = 2048, key: str = "doc_id", text: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every document."""
    spark = docs.sparkSession
    content = broadcast_vocabulary(spark, vocabulary)
    run = uuid.uuid4().hex
    frequent = spark.sparkContext.broadcast(frequent_lengths(docs, key, text, content.value))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _codes:
            _codes.clear()
            _codes[run] = Memory(partial(_lengths, WordEncoder(content.value)), frequent.value)
        codes = _codes[run]
        for batch in small_batches(batches, "text"):
            texts = [split_words(t) for t in batch["text"].to_pylist()]
            codes.learn(texts)
            totals = [sum(map(codes.__getitem__, words)) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    whole = plain_text(F.col(text))
    rows = docs.select(F.col(key).alias("doc_id"), F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"))
