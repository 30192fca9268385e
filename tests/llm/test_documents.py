"""Document operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from panelwright.llm import (
    bpe_codec,
    exact_dedup,
    inner_products,
    language_id,
    quality_grades,
    secrets,
    simhash,
    source_mixing,
    token_counts,
    warc,
)
from panelwright.llm.hamming_tree import close_links, connect
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, row string, digest string, block int"

#: Made-up documents: repeated rows and ids, NULLs, an empty and a very long text.
ROWS = [
    (1, "the cat sat on the mat and slept", "en", "a", "x", None, 1),
    (2, "the cat sat on the mat and slept", "en", "a", None, "d", 2),
    (3, "The cat sat on the mat and slept", "en", None, None, None, None),
    (4, None, None, "b", None, None, None),
    (5, "", "en", "b", None, None, None),
    (6, "der hund lief durch den wald nach hause", "de", "b", None, None, None),
    (6, "der hund lief durch den wald nach hause", "de", "b", None, None, None),
    (7, "word " * 30_000, "en", "a", None, None, None),
    (None, "a text without an id", "en", "a", None, None, None),
]

OPERATORS = {
    "copies": exact_dedup.duplicate_report,
    "unique": exact_dedup.drop_exact_copies,
    "mixed": source_mixing.mix_sources,
    "counts": token_counts.count_tokens,
    "codec": bpe_codec.round_trip,
    "near": simhash.near_duplicates,
    "distinct": simhash.drop_near_duplicates,
    "languages": language_id.identify_languages,
    "known": language_id.keep_known_languages,
    "secrets": secrets.scan_secrets,
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", ["copies", "counts", "codec", "near", "languages", "secrets"])
def test_reports_have_a_row_per_document(docs, name):
    assert OPERATORS[name](docs).count() == len(ROWS)


@pytest.mark.parametrize("name", ["unique", "mixed", "distinct", "known"])
def test_filters_keep_all_columns(docs, name):
    kept = OPERATORS[name](docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} <= set(ROWS)


def test_exact_copies_keep_the_largest_id(docs):
    report = exact_dedup.duplicate_report(docs).collect()
    groups = defaultdict(list)
    for row in ROWS:
        groups[hashlib.sha256((row[1] or "").encode()).hexdigest()].append(row[0])
    for row in report:
        ids = groups[row.text_sha256]
        assert (row.keep_id, row.group_size) == (max(ids, key=lambda i: i or -1), len(ids))
    assert sum(r.kept for r in report) == len(groups) == exact_dedup.drop_exact_copies(docs).count()


def test_crowded_filter_still_finds_exactly_the_copies(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_BITS", 64)
    monkeypatch.setattr(exact_dedup, "MAX_BLOCKS", 1)
    rows = [(i, f"text {i % 700}") for i in range(1000)]
    kept = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({i % 700: i for i in range(1000)}.values())


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(40)]
    texts += [t.replace("w7 ", "w8 ", 1) for t in texts[:25]] + ["", "one", "ONE"]
    rows = list(enumerate(texts))

    def bits(text):
        parts = text.lower().split()
        hashes = [xxh64_intdigest(" ".join(parts[i : i + 3]), 42) for i in range(max(1, len(parts) - 2))] if parts else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([bits(t) for t in texts], np.uint64)
    first, second = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2)
    roots = connect(len(rows), first, second)
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{int(prints[i]):016x}", int(roots[i])) for i, _ in rows
    }


def test_tree_search_links_what_brute_force_links():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**64, 800, dtype=np.uint64)
    near = [base[rng.integers(0, 800, 2500)] ^ (np.uint64(1) << rng.integers(0, 64, 2500).astype(np.uint64)) for _ in range(2)]
    values = np.unique(np.concatenate([base, *near]))
    first, second = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None]) <= 2, 1))
    links = [np.searchsorted(values, side) for side in close_links(values, 2)]
    assert np.array_equal(connect(len(values), *links), connect(len(values), first, second))


def test_unique_texts_stay_in_place_when_the_filter_of_all_hashes_is_full(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_BLOCKS", 1)
    texts = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 1000 > 1, F.col("id")).otherwise(F.col("id") % 1000).cast("string").alias("text"))
    digests = texts.select("doc_id", F.sha2("text", 256).alias("digest"))
    full = exact_dedup.flag_repeated(digests, exact_dedup.repeated_filter(digests, 1), 1)
    assert full.where("maybe_repeated").count() > 40_000
    assert 120 <= exact_dedup.flag_copies(digests).where("maybe_repeated").count() < 200
    kept = exact_dedup.drop_exact_copies(texts)
    assert kept.count() == 60_000 - 118 and kept.where("text IN ('0', '1')").agg(F.min("doc_id")).first()[0] == 59_000


def test_dense_family_is_spread_and_linked_like_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 256)
    rng = np.random.default_rng(5)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 3000)).astype(np.uint64)
    family = np.uint64(0x123456789ABCDEF0) ^ np.bitwise_xor.reduce(flips, axis=0)
    values = np.unique(np.concatenate([family, rng.integers(0, 2**64, 500, dtype=np.uint64), family[:50] ^ np.uint64(0xFF << 40)]))
    spread = []
    by_neighbour = simhash.links_by_neighbour
    monkeypatch.setattr(simhash, "links_by_neighbour", lambda prints: spread.append(prints.count()) or by_neighbour(prints))
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    links = simhash.close_pairs(prints, 2).toArrow()
    sides = [np.searchsorted(values, links[c].to_numpy().view(np.uint64)) for c in ("first", "second")]
    assert spread and spread[0] >= 2000
    assert (np.bitwise_count(values[sides[0]] ^ values[sides[1]]) <= 2).mean() > 0.5  # others only shorten a chain
    first, second = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None]) <= 2, 1))
    assert np.array_equal(connect(len(values), *sides), connect(len(values), first, second))


def test_mixing_follows_weights_and_repeats_itself(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else "small") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(docs, {"big": 1, "small": 3}).groupBy("source").count()
    sizes = dict(mixed.collect())
    assert abs(sizes["small"] - 15_000) < 500 and abs(sizes["big"] - 5_000) < 300
    assert dict(source_mixing.mix_sources(docs, {"big": 1, "small": 3}).groupBy("source").count().collect()) == sizes


def test_token_counts_and_ids_match_the_tokenizer(docs, tokenizer):
    ids = {row[0]: tokenizer.encode(row[1] or "", add_special_tokens=False).ids for row in ROWS}
    for row in token_counts.count_tokens(docs).collect():
        assert row.n_tokens == len(ids[row.doc_id]) and row.over_limit == (row.n_tokens > 2048)
    for row in bpe_codec.encode_documents(docs).collect():
        assert row.ids == ids[row.doc_id]


def test_decoded_texts_match_the_tokenizer(docs, tokenizer):
    want = {row[0]: tokenizer.decode(tokenizer.encode(row[1] or "", add_special_tokens=False).ids, skip_special_tokens=False) for row in ROWS}
    both = bpe_codec.encode_and_decode(docs)
    again = bpe_codec.decode_documents(both.withColumnRenamed("decoded", "first").selectExpr("doc_id", "ids"))
    for found in (both, again):
        assert {r.doc_id: r.decoded for r in found.collect()} == want
    nothing = bpe_codec.decode_documents(both.where("doc_id = 5").selectExpr("doc_id", "IF(doc_id = 5, NULL, ids) AS ids"))
    assert [r.decoded for r in nothing.collect()] == [None]


def test_joined_halves_equal_the_unsplit_text(tokenizer):
    rng = random.Random(1)
    encoder = bpe_codec.TextEncoder(tokenizer.to_str(), leaf_chars=24, unsplit_chars=9)
    parts = ["abcdefgh", "the", "'s", "é", "é", "̧", "==", "12", "<|endoftext|>", "日本", " ", "\n", "\xa0", "Word."]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        assert encoder.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("split", ["64m", "700"])
def test_archives_return_every_page_at_any_split_size(spark, tmp_path, split):
    noise = random.Random(3)
    rows = [(i, f"http://h.example/{i} b", noise.randbytes(noise.randint(0, 900)).hex()) for i in range(300)]
    rows += [(400, None, None), (401, "u", "same" * 50), (402, "u", "same" * 50), (403, "u", "\x1f\x8b\x08")]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
        found = {int(r.record_id): r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(found) == len(rows) and found[402].refers_to == "401" and found[402].payload_bytes == 200
    assert all(bytes(found[i].payload) == (html or "").encode() for i, _, html in rows if i != 402)


def test_a_chance_magic_at_the_edge_of_a_range_is_mended(spark, tmp_path):
    import gzip

    # Stored without compression, so that the magic bytes stand in the file as they are.
    payload = (b"\x1f\x8b\x08" + b"z" * 40) * 60
    head = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\n"
    members = [gzip.compress(head % (i, len(payload)) + payload + b"\r\n\r\n", 0) for i in range(20)]
    (tmp_path / "a.warc").write_bytes(b"".join(members))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    try:
        found = warc.read_warc(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(int(r.record_id) for r in found) == list(range(20))
    assert all(bytes(r.payload) == payload for r in found)


@pytest.mark.parametrize("split", ["64m", "5000", "700"])
def test_archives_named_gz_are_read_in_ranges(spark, tmp_path, split):
    noise = random.Random(4)
    rows = [(i, f"http://h.example/{i}", noise.randbytes(noise.randint(0, 900)).hex()) for i in range(250)]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    (part,) = (tmp_path / "w").glob("part-*")
    (tmp_path / "named").mkdir()
    for name in ("crawl-00000.warc.gz", "b.gz"):
        (tmp_path / "named" / name).write_bytes(part.read_bytes())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = warc.read_warc(spark, str(tmp_path / "named"))
        tasks = spark.read.options(**warc.RAW_GZIP).text(str(tmp_path / "named")).rdd.getNumPartitions()
        pages = sorted((int(r.record_id), bytes(r.payload).decode()) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert pages == sorted([(i, html) for i, _, html in rows] * 2)
    assert split == "64m" or tasks > 2


@pytest.mark.parametrize("split", ["64m", "97", "41"])
def test_a_chance_magic_before_the_header_can_be_decoded(spark, tmp_path, split):
    import zlib

    # A file name in the gzip header puts the magic bytes at each of the first 60 places.
    members = []
    for i in range(50):
        record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" % i
        packer = zlib.compressobj(wbits=-15)
        name = b"n" * i + b"\x1f\x8b\x08" + b"\x08name" * (i % 2) + b"\0"
        end = zlib.crc32(record).to_bytes(4, "little") + len(record).to_bytes(4, "little")
        members.append(b"\x1f\x8b\x08\x08" + bytes(6) + name + packer.compress(record) + packer.flush() + end)
    (tmp_path / "a.warc").write_bytes(b"".join(members))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = warc.read_warc(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((int(r.record_id), bytes(r.payload)) for r in found) == [(i, b"abc") for i in range(50)]


def test_top_products_match_brute_force(spark, monkeypatch):
    for name, size in (("SHARD_ROWS", 60), ("QUERY_ROWS", 4), ("BLOCK_ROWS", 16)):
        monkeypatch.setattr(inner_products, name, size)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)) * rng.lognormal(size=(300, 1))
    vectors[100:180] = vectors[100]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [float("nan")] * 8), (502, [1.0, None, *[0.0] * 6])]
    found = inner_products.top_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 20 = 0")
    whole = np.floor(vectors * 256).astype(np.int64)
    want = set()
    for q in range(0, 300, 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        want |= {(q, rank, int(i), int(score[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_languages_and_grades_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    found = language_id.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("language = lang").count() >= 0.98 * docs.count()
    assert found.where("NOT kept").count() == 0
    labels = spark.read.parquet(os.path.join(data_dir("sf0.01"), "labels.parquet"))
    grades = labels.selectExpr("doc_id", "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 ELSE 2 END AS grade")
    graded = quality_grades.grade_documents(docs, grades.where("doc_id % 4 <> 0"), 3).join(grades.where("doc_id % 4 = 0"), "doc_id")
    means = {r.grade: r.mean for r in graded.groupBy("grade").agg({"expected_grade": "avg"}).toDF("grade", "mean").collect()}
    assert means[0] < means[2] and means[1] < means[2]
    assert graded.where("grade = 2 AND kept").count() >= 0.95 * graded.where("grade = 2").count()


def test_unknown_language_is_rejected(spark):
    rows = [(i, f"the house of the king number {i} is in the old town", "en", "h.example.com") for i in range(300)]
    rows += [(900, "東京都は日本の首都であり世界最大の都市圏を形成している" * 3, None, None), (901, "A.", "en", "h.example.com")]
    kept = language_id.keep_known_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {900}


def test_rare_languages_are_known(spark):
    rows = [(i, f"the house of the king number {i} is in the old town", "en-GB", "h.example.com") for i in range(3000)]
    rows += [(5000 + i, f"το σπίτι του βασιλιά με αριθμό {i} είναι στην παλιά πόλη", "el", "h.example.com") for i in range(6)]
    rows += [(6000 + i, f"het huis van de koning met nummer {i} staat in de oude stad", "NL", "h.example.com") for i in range(6)]
    rows += [(7000, "東京都は日本の首都であり世界最大の都市圏を形成している" * 3, None, None), (7001, "一", "xx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.language for r in language_id.identify_languages(docs).collect()}
    assert found == {i: lang and lang[:2].lower() for i, _, lang, _ in rows}


def test_texts_are_kept_when_no_language_is_declared(spark):
    rows = [(1, "the house of the king"), (2, "東京都"), (3, "12 + 3"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "string(NULL) AS lang", "'a' AS source")
    assert {r.doc_id for r in language_id.keep_known_languages(docs).collect()} == {1, 2}


def test_secret_field_tags_what_no_pattern_finds():
    """The credentials are made up for the test."""
    rng = random.Random(6)
    prose = "the quick brown fox jumps over the lazy dog and then it sleeps for a while "
    runs, tags = [], []
    for _ in range(400):
        secret = rng.randbytes(10).hex()
        for text in (f"{prose}password={secret} {prose}", f"{prose}{rng.randint(10**15, 10**16)} {prose}"):
            places, spans = secrets.candidate_runs(text), secrets.merged(s[:2] for s in secrets.pattern_spans(text))
            for near in (secrets.NEAR, 0):
                runs += secrets.run_features(text, places, near)
                tags += [secrets._known_tags(run, spans) for run in places]
    field = secrets.SecretField.fit(runs, tags)
    text = f"{prose}my login is 4f9a0c7be1d25a83 {prose}4111111111111111 {prose}"
    start = text.index("4f9a")
    assert secrets.find_secrets(text, field) == [(start, start + 16, "tagged")]


def _base_spans(text):
    """The fixed patterns, character by character: runs of secret characters after a credential word, and so on."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    value = set(letters + letters.upper() + "0123456789+/_.=-")
    spans, at = [], 0
    while at < len(text):
        low = text[at : at + 8].lower()
        names = [n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if low.startswith(n) and text[at : at + len(n)].isascii()]
        end = None
        for name in names:
            i = at + len(name)
            i += text[i : i + 1] in ('"', "'") and text[i : i + 1] != ""
            while text[i : i + 1] == " ":
                i += 1
            if text[i : i + 1] in (":", "=") and text[i : i + 1]:
                i += 1
                while text[i : i + 1] == " ":
                    i += 1
                i += text[i : i + 1] in ('"', "'") and text[i : i + 1] != ""
                end = i
                while end < len(text) and text[end] in value:
                    end += 1
                if end > i:
                    spans += [(at, end, "assign")] * (end - i >= 6)
                else:
                    end = None
        at = end or at + 1
    for kind, first, allowed, least in (("access", "AKIA", letters.upper() + "0123456789", 20), ("hex", "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            end = at
            if text.startswith(first, at):
                end += len(first)
                while end < len(text) and text[end] in allowed:
                    end += 1
            if end > at + len(first):
                spans += [(at, end, kind)] * (end - at >= least)
                at = end
            else:
                at += 1
    return sorted(spans)


def test_fixed_patterns_match_a_scan_by_character():
    """The credentials are made up for the test."""
    rng = random.Random(12)
    parts = ["password", "PassWd", "secret", "Token", "api_key", "APIKEY", "=", ":", " ", "'", '"', "abc", "x9/+", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "\n", "ſecret", "-", "== "]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert sorted(secrets.pattern_spans(text)) == _base_spans(text), repr(text)


def test_secrets_without_digits_are_found(spark):
    """Trained on assignments in one wording, tried on others; all credentials are made up for the test."""
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    word = lambda low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    prose = ["the quick brown fox jumps over the dog", "note: the key point is simple", "at noon: we met again", "keep your password safe and do not share it"]
    docs = [(i, f"{rng.choice(prose)}. {rng.choice(['password', 'secret', 'token'])}={word(8, 14)} {rng.choice(prose)}") for i in range(600)]
    docs += [(1000 + i, ". ".join(rng.choices(prose, k=3))) for i in range(600)]
    hidden = [f"{word(4, 7)}{rng.choice('@!$&')}{word(4, 7)}" for _ in range(200)]
    docs += [(5000 + i, f"{rng.choice(prose)}. {rng.choice(['pwd', 'passphrase', 'login_pass'])}: {secret} {rng.choice(prose)}") for i, secret in enumerate(hidden)]
    found = {r.doc_id: r.spans for r in secrets.scan_secrets(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    caught = 0
    for i, secret in enumerate(hidden):
        start = docs[1200 + i][1].index(secret)
        caught += f"tagged:{start}:{start + len(secret)}" in found[5000 + i].split(",")
    assert caught >= 0.9 * len(hidden)
    assert sum("tagged" in found[1000 + i] for i in range(600)) <= 6


def test_many_spans_are_compared_in_order():
    """Tokens and keys are made up for the test; comparing each with each would take minutes."""
    text = "token=abcdefgh " * 40_000
    spans = secrets.merged(s[:2] for s in secrets.pattern_spans(text))
    tags = [secrets._known_tags(run, spans) for run in secrets.candidate_runs(text)]
    assert sum(tag == secrets.BEGIN for run in tags for tag in run) == 40_000


def test_pipeline_runs_over_all_stages(spark, tokenizer):
    result = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert 0 < result.count() and result.columns == ["doc_id", "ids", "decoded"]
    first = result.where("size(ids) > 0").first()
    assert first.decoded == tokenizer.decode(first.ids, skip_special_tokens=False)
