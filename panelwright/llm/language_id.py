"""Language identification by weighing several kinds of evidence.

For every document, the posterior of a language is the product of

* the likelihood of its text under a model of letter trigrams,
* the likelihood of the language its markup declares,
* the prior of its host: the share of each language among the host's texts,
  smoothed towards that of all hosts with the same address suffix, and this
  towards the share among all documents.

Every language that a document declares has a trigram model, however rare it is.
It is fitted on about ``TRAINING_ROWS`` of the documents that declare it, or on all
if they are fewer.  The priors are counts over all documents, grouped before the
shuffle.

Defined results: a text that is unlike every known language has the language
NULL, and so has a text without letters; both are rejected.  If no document
declares a language, there is nothing to compare with: every language is NULL, and
only texts without letters are rejected.  A NULL host, suffix or declaration adds no
evidence.  Repeated rows are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.tables import lookup, plain_text, read_table, small_batches, without
from panelwright.sources.workspace import materialize

#: Documents of each declared language from which its text model is fitted.
TRAINING_ROWS = 5_000

#: Trigrams are hashed to this many buckets.
BUCKETS = 1 << 16

#: What every trigram counts for before any is seen, and the most that all these may
#: hold of a language.  Without the second, a model of few texts would fit any text.
UNSEEN, UNSEEN_SHARE = 0.05, 0.05

#: Trigrams whose log-probabilities are summed at once.
SUMMED = 4_096

#: Neighbouring trigrams repeat each other, so each counts for less than 1.
TEXT_WEIGHT = 0.3

#: Probability that a declared language is right.
DECLARED_RIGHT = 0.9

#: Documents of evidence that the wider prior is worth to the narrower one.
PRIOR_STRENGTH = 20.0

#: A text is in no known language if chance trigrams explain it better than every
#: language does, by more than this log-likelihood; a few letters can't show that.
CHANCE, DOUBT = math.log(1 / BUCKETS), 15.0

#: Bytes as the model sees them: lower case, one blank for all that is no letter.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def trigrams(text: bytes) -> np.ndarray:
    """Hashed trigrams of a text's letters; runs of other characters count as one blank."""
    letters = LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    letter = letters != 32
    letters = letters[letter | np.concatenate([[True], letter[:-1]])]
    codes = letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def declared_language(column: Column) -> Column:
    """The language of a tag such as de-AT, in lower case; NULL if it names none."""
    name = F.regexp_extract(F.lower(F.trim(column.cast("string"))), "^(?:[ix][-_])?[^-_]+", 0)
    return F.when(name != "", name)


def fit_text_model(docs: DataFrame, key: str, text: str, declared: str) -> tuple[list[str], np.ndarray]:
    """The languages and the log-probability of each trigram (row) in each language (column).

    Trigrams are counted where the documents lie; only their sums reach the driver.
    """
    labelled = docs.select(
        F.xxhash64(key, text).alias("code"), plain_text(F.col(text)).alias("text"), declared_language(F.col(declared)).alias("language")
    ).where("language IS NOT NULL")
    share = labelled.groupBy("language").agg((F.lit(float(TRAINING_ROWS)) / F.count("*")).alias("share"))
    sample = labelled.join(F.broadcast(share), "language").where(F.pmod("code", F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts, "text"):
            spoken = part["language"].to_pylist()
            found = [trigrams(t) for t in part["text"].cast(pa.binary()).to_pylist()]
            for name in set(spoken):
                codes, times = np.unique(np.concatenate([f for f, own in zip(found, spoken) if own == name]), return_counts=True)
                columns = [pa.array([name] * len(codes), pa.string()), pa.array(codes.astype(np.int32)), pa.array(times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["language", "bucket", "times"])

    counted = sample.select("language", "text").mapInArrow(count, "language string, bucket int, times bigint")
    counts = counted.groupBy("language", "bucket").agg(F.sum("times").alias("times")).toArrow()
    languages = sorted(counts["language"].unique().to_pylist())
    table = np.zeros((BUCKETS, len(languages)), np.float32)
    table[counts["bucket"].to_numpy(), pc.index_in(counts["language"], pa.array(languages, pa.string())).to_numpy()] = counts["times"].to_numpy()
    table += np.minimum(UNSEEN, UNSEEN_SHARE / BUCKETS * table.sum(axis=0, dtype=float)).astype(np.float32)
    return languages, np.log(table / table.sum(axis=0, dtype=float).astype(np.float32))


def _softmax(scores: Column) -> Column:
    """Probabilities for an array of log-values."""
    powers = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _sums(column: str, size: int) -> Column:
    return F.array(*[F.sum(F.col(column)[i]) for i in range(size)])


def _smoothed(own: str, wider: str) -> Column:
    """Shares of counts after adding the wider shares as so many documents."""
    return F.zip_with(own, wider, lambda n, share: n + PRIOR_STRENGTH * share)


def _shares(counts: Column) -> Column:
    return F.transform(counts, lambda n: n / F.aggregate(counts, F.lit(0.0), lambda a, b: a + b))


def host_priors(evidence: DataFrame, size: int) -> DataFrame:
    """Per host, the smoothed share of each language among its texts."""
    hosts = materialize(evidence.groupBy("host", "suffix").agg(_sums("by_text", size).alias("counts")))
    suffixes = hosts.groupBy("suffix").agg(_sums("counts", size).alias("suffix_counts"))
    everywhere = hosts.agg(_sums("counts", size).alias("all_counts")).select(
        _shares(F.transform("all_counts", lambda n: F.coalesce(n, F.lit(0.0)) + 1)).alias("all_shares")
    ).first()
    overall = F.array(*[F.lit(float(x)) for x in everywhere.all_shares])
    suffixes = suffixes.withColumn("suffix_shares", _shares(_smoothed("suffix_counts", overall))).drop("suffix_counts")
    joined = hosts.join(suffixes, hosts["suffix"].eqNullSafe(suffixes["suffix"]), "left").drop(suffixes["suffix"])
    priors = joined.select(F.struct("host", "suffix").alias("place"), _shares(_smoothed("counts", F.col("suffix_shares"))).alias("prior"))
    return materialize(priors)


def identify_languages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", declared: str = "lang", host: str = "source"
) -> DataFrame:
    """``doc_id``, ``language``, its ``probability`` and whether the document is ``kept``.

    ``code`` is a hash of the text, which tells apart documents that share an id.
    ``host`` may hold addresses or host names; what follows the last dot of a name
    is its suffix.
    """
    languages, model = fit_text_model(docs, key, text, declared)
    whole = plain_text(F.col(text))
    if not languages:
        return docs.select(F.col(key).alias("doc_id"), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"),
                           whole.rlike(r"[a-zA-Z]|[^\x00-\x7F]").alias("kept"), F.xxhash64(whole).alias("code"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def likelihood(codes: np.ndarray) -> np.ndarray:
        pieces = (codes[i : i + SUMMED] for i in range(0, len(codes), SUMMED))
        return sum((shared.value[piece].sum(axis=0, dtype=float) for piece in pieces), np.zeros(len(languages)))

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts, "text"):
            found = [trigrams(t) for t in part["text"].cast(pa.binary()).to_pylist()]
            sums = [likelihood(codes).tolist() for codes in found]
            columns = [*part.drop_columns(["text"]).columns, pa.array(sums, pa.list_(pa.float64())), pa.array([len(c) for c in found])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "declared", "host", "code", "likelihood", "trigrams"])

    name = F.regexp_extract(F.col(host).cast("string"), r"^(?:[a-zA-Z]+://)?([^/?#:]*)", 1)
    rows = docs.select(
        F.col(key).alias("doc_id"), declared_language(F.col(declared)).alias("declared"), F.lower(name).alias("host"),
        F.xxhash64(whole).alias("code"), whole.alias("text"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"doc_id {kind}, declared string, host string, code bigint, likelihood array<double>, trigrams bigint")
    suffix = F.when(F.col("host").contains("."), F.substring_index("host", ".", -1))
    evidence = materialize(
        scored.withColumn("suffix", suffix)
        .withColumn("known", (F.col("trigrams") > 0) & (F.array_max("likelihood") > CHANCE * F.col("trigrams") - DOUBT))
        .withColumn("likelihood", F.transform("likelihood", lambda x: x * TEXT_WEIGHT))
    )
    by_text = evidence.where("known").withColumn("by_text", _softmax(F.col("likelihood")))
    priors = host_priors(by_text, len(languages))
    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
    names = F.array(*[F.lit(x) for x in languages])
    said = F.transform(names, lambda x: F.when(F.col("declared") == x, math.log(DECLARED_RIGHT)).otherwise(math.log(max(wrong, 1e-9))))
    nothing = F.array_repeat(F.lit(0.0), len(languages))
    said = F.when(F.array_contains(names, F.col("declared")), said).otherwise(nothing)
    prior = F.coalesce(F.transform("prior", lambda p: F.log(p)), nothing)
    placed = lookup(evidence.withColumn("place", F.struct("host", "suffix")), priors, "place")
    fused = placed.withColumn(
        "posterior", _softmax(F.zip_with(F.zip_with("likelihood", said, lambda a, b: a + b), prior, lambda a, b: a + b))
    )
    best = F.array_max("posterior")
    return fused.select(
        "doc_id",
        F.when(F.col("known"), F.element_at(names, F.array_position("posterior", best).cast("int"))).alias("language"),
        F.when(F.col("known"), best).otherwise(0.0).alias("probability"),
        F.col("known").alias("kept"),
        "code",
    )


def keep_known_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", declared: str = "lang", host: str = "source") -> DataFrame:
    """The documents in a known language, with all their columns."""
    rejected = materialize(identify_languages(docs, key, text, declared, host).where("NOT kept").select("doc_id", "code"))
    return without(docs, rejected, key, text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it is one of the known ones."""
    return identify_languages(read_table(spark, data_dir, "documents")).drop("code")
