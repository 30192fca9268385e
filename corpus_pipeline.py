"""The document pipeline: from raw documents to the texts a model trains on.

Every stage takes the documents that the one before it kept and returns them with
their own columns; the last one returns the token ids of each text instead, and the
text that they decode to.  ``run`` writes each stage to the session's shared
checkpoint folder and reads it back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelwright.llm import bpe_codec, exact_dedup, language_id, simhash, source_mixing
from panelwright.llm.tables import read_table
from panelwright.sources.workspace import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return language_id.keep_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in few bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until sources hold their target weights."""
    return source_mixing.mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, token ids (``ids``) and the text they decode to (``decoded``) of every document."""
    return bpe_codec.encode_and_decode(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", known_languages),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources to target weights", mixed_sources),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        folder = scratch_path(spark, f"pipeline-{number}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
