"""Byte-pair encoding of whole documents and decoding back to text.

Short texts are encoded word by word with remembered codes.  A long text is a
tree of halves: its leaves are encoded side by side in the tokenizer's threads, and a
join of two halves then re-encodes a window around the cut.  The window grows until it repeats a
unit of the left half before the cut and one of the right half after it exactly;
the tokens between those units come from the window.  Because every pair of
neighbouring tokens has then been produced by the encoder side by side, the
joined tokens are those of the unsplit text, also where a text has no white
space at all.

One worker encodes and decodes, so a task holds one vocabulary, and what it
remembers is limited.

Defined results: NULL text counts as empty and has no tokens.  NULL ids decode to NULL.  Special strings
inside a text become their special tokens, as the tokenizer does by default.
Repeated rows are encoded one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding

from panelwright.llm.tables import plain_text, read_table, small_batches
from panelwright.llm.tokenizers import Memory, WordEncoder, broadcast_vocabulary, load_tokenizer, split_words

#: Texts over this length are encoded as a tree of halves.
LEAF_CHARS = 32_768

#: Words over this length count as unsplit text and are joined token by token.
UNSPLIT_CHARS = 256

#: Leaves of a text that are encoded side by side.
LEAVES_AT_ONCE = 8

#: Words, and pieces of words, whose codes a worker remembers.
WORDS, PIECES = 120_000, 60_000

#: Tokens that are decoded at once.
DECODED_TOKENS = 500_000

#: Words next to a cut that a join can tell apart.
EDGE_WORDS = 24

#: Characters on either side of a cut in the first window.
FIRST_REACH = 48

#: Start, end and the ids (as 32-bit integers) of a word or token in its text.
Unit = tuple[int, int, bytes]

#: The worker's encoder, by tokenizer and leaf length.
_encoders: dict[tuple[int, int], "TextEncoder"] = {}


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


def _token_units(encoded: Encoding, start: int) -> list[Unit]:
    """The tokens of an encoded text with their places; tokens of one character stay together."""
    units: list[Unit] = []
    for token, (first, last) in zip(encoded.ids, encoded.offsets):
        if units and first + start < units[-1][1]:
            before = units.pop()
            units.append((before[0], max(before[1], last + start), before[2] + _pack([token])))
        else:
            units.append((first + start, last + start, _pack([token])))
    return units


def _stands_alone(text: str) -> bool:
    """Whether a unit, given with its neighbours, reads the same in any window.

    An apostrophe can start a contraction, depending on what stands before it,
    and accents are reordered and composed with what they follow.
    """
    return "'" not in text and (
        text.isascii() or (unicodedata.is_normalized("NFC", text) and not any(map(unicodedata.combining, text)))
    )


class TextEncoder:
    """Encodes texts with one tokenizer; lives as long as the Python worker."""

    def __init__(self, content: str, leaf_chars: int = LEAF_CHARS, unsplit_chars: int = UNSPLIT_CHARS):
        self.tokenizer, self.leaf_chars, self.unsplit_chars = load_tokenizer(content), leaf_chars, unsplit_chars
        self.codes = Memory(WordEncoder(content, PIECES), size=WORDS)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        cuts = [self._leaves(0, len(text)) for text in texts]
        leaves = [[split_words(text[a:b]) for a, b in parts] for text, parts in zip(texts, cuts)]
        self.codes.learn(
            words if len(parts) == 1 else [word for word in words if len(word) <= self.unsplit_chars]
            for parts in leaves
            for words in parts
        )
        encoded = []
        for text, places, parts in zip(texts, cuts, leaves):
            if len(parts) == 1:
                codes = map(self.codes.__getitem__, parts[0])
            else:
                units = [unit for group in batched(zip(parts, places), LEAVES_AT_ONCE) for unit in self._encode_leaves(group)]
                codes = (unit[2] for unit in self._tree(text, places, units))
            encoded.append(np.frombuffer(b"".join(codes), np.int32))
        return encoded

    def _leaves(self, start: int, end: int) -> list[tuple[int, int]]:
        if end - start <= self.leaf_chars:
            return [(start, end)]
        middle = (start + end) // 2
        return self._leaves(start, middle) + self._leaves(middle, end)

    def _encode_leaves(self, leaves: Iterable[tuple[list[str], tuple[int, int]]]) -> list[list[Unit]]:
        """The units of some leaves, given by words and place; their unsplit words are encoded in parallel."""
        unsplit = list({word for words, _ in leaves for word in words if len(word) > self.unsplit_chars})
        encoded = dict(zip(unsplit, self.tokenizer.encode_batch(unsplit, add_special_tokens=False)))
        return [self._leaf_units(words, start, encoded) for words, (start, _) in leaves]

    def _leaf_units(self, words: list[str], start: int, encoded: dict[str, Encoding]) -> list[Unit]:
        """The units of a leaf; the words far from its cuts are one unit."""
        if len(words) > 3 * EDGE_WORDS and len(max(words, key=len)) <= self.unsplit_chars:
            first, middle, last = words[:EDGE_WORDS], words[EDGE_WORDS:-EDGE_WORDS], words[-EDGE_WORDS:]
            begin = start + sum(map(len, first)) + len(first)
            end = begin + sum(map(len, middle)) + len(middle)
            core = (begin, end - 1, b"".join(map(self.codes.__getitem__, middle)))
            return [*self._leaf_units(first, start, encoded), core, *self._leaf_units(last, end, encoded)]
        units: list[Unit] = []
        for word in words:
            if len(word) > self.unsplit_chars:
                units += _token_units(encoded[word], start)
            elif word:
                units.append((start, start + len(word), self.codes[word]))
            start += len(word) + 1
        return units

    def _tree(self, text: str, places: list[tuple[int, int]], units: list[list[Unit]]) -> list[Unit]:
        """Join the leaves pairwise, level by level."""
        while len(units) > 1:
            joined, spans = [], []
            for i in range(0, len(units) - 1, 2):
                start, cut, end = places[i][0], places[i][1], places[i + 1][1]
                joined.append(self._join(text, start, cut, end, units[i], units[i + 1]))
                spans.append((start, end))
            if len(units) % 2:
                joined.append(units[-1])
                spans.append(places[-1])
            units, places = joined, spans
        return units[0]

    def _join(self, text: str, start: int, cut: int, end: int, left: list[Unit], right: list[Unit]) -> list[Unit]:
        reach = FIRST_REACH
        while True:
            first, last = max(start, cut - reach), min(end, cut + reach)
            window = _token_units(self.tokenizer.encode(text[first:last], add_special_tokens=False), first)
            at = {unit[0]: i for i, unit in enumerate(window)}
            before = after = None
            if first == start:
                before = (-1, 0, 0)
            elif found := self._agreed(text, reversed(range(len(left) - 1)), left, window, at, first, cut):
                before = found
            if last == end:
                after = (len(right), len(window), 0)
            elif found := self._agreed(text, range(1, len(right)), right, window[:-1], at, cut, last):
                after = found
            if before and after:
                return left[: before[0] + 1] + window[before[2] : after[1]] + right[after[0] :]
            reach *= 2

    @staticmethod
    def _agreed(text, order, units, window, at, first, last) -> tuple[int, int, int] | None:
        """A unit between two places that the window repeats exactly.

        Returns the unit's number and where its tokens begin and end in the window.
        """
        for i in order:
            start, end, code = units[i]
            if start < first or end > last:
                break
            if start not in at or not _stands_alone(text[max(0, start - 1) : end + 1]):
                continue
            found, k = b"", at[start]
            while k < len(window) and len(found) < len(code):
                found += window[k][2]
                k += 1
            if found == code and window[k - 1][1] == end:
                return i, at[start], k
        return None


def _encoder(content: str, leaf_chars: int) -> TextEncoder:
    """The worker's encoder; it replaces one for other settings."""
    run = (hash(content), leaf_chars)
    if run not in _encoders:
        _encoders.clear()
        _encoders[run] = TextEncoder(content, leaf_chars)
    return _encoders[run]


def _encode_column(texts: pa.Array, encoder: TextEncoder) -> pa.ListArray:
    ids = encoder.encode(texts.to_pylist())
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))


def encode_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """``doc_id`` and the token ids (``ids``) of every document."""
    return _coded(docs, key, text, vocabulary, leaf_chars, decode=False)


def encode_and_decode(
    docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """``doc_id``, the token ids (``ids``) of every document and the text they decode to (``decoded``)."""
    return _coded(docs, key, text, vocabulary, leaf_chars, decode=True)


def _coded(docs: DataFrame, key: str, text: str, vocabulary: str | None, leaf_chars: int, decode: bool) -> DataFrame:
    content = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _encoder(content.value, leaf_chars), Decoder(content.value) if decode else None
        for batch in small_batches(batches, "text"):
            ids = _encode_column(batch["text"], encoder)
            texts = {"decoded": decoder(ids)} if decoder else {}
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "ids": ids, **texts})

    rows = docs.select(F.col(key).alias("doc_id"), plain_text(F.col(text)).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(code, f"doc_id {kind}, ids array<int>{', decoded string' if decode else ''}")


class Decoder:
    """Turns columns of token ids into texts."""

    def __init__(self, content: str):
        self.tokenizer = load_tokenizer(content)
        self.tokens = pa.array(map(self.tokenizer.id_to_token, range(max(self.tokenizer.get_vocab().values()) + 1)), pa.string())

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        if self.tokenizer.decoder:
            texts = self.tokenizer.decode_batch([row or [] for row in ids.to_pylist()], skip_special_tokens=False)
            return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)
        # A tokenizer without a decoder puts a space between tokens.
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), self.tokens.take(ids.flatten()))
        return pc.if_else(ids.is_valid(), pc.binary_join(lists, " "), None)


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that the tokenizer makes of ``ids``."""
    content = broadcast_vocabulary(encoded.sparkSession, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(content.value)
        for part in small_batches(batches, "ids", DECODED_TOKENS):
            yield pa.RecordBatch.from_arrays([*part.columns, decoder(part["ids"])], [*part.schema.names, "decoded"])

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{kind}, decoded string")


def round_trip(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document, and report the number of tokens and digests of both results."""
    return encode_and_decode(docs, key, text, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and decode them again."""
    return round_trip(read_table(spark, data_dir, "documents"))
