"""Vocabulary files of public tokenizers, loaded once per Python worker.

The driver reads a file and broadcasts its content, so executors need no copy
of the folder.  Splitting a text at spaces and line feeds before encoding
changes no token: these tokenizers drop white space and no token crosses it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Words up to this length are remembered; longer ones rarely come back.
REMEMBERED_CHARS = 48

#: Printable Latin-1 without "<", which may begin a special token: lower-casing such
#: a word is all that the tokenizer's normal form does to it.
PLAIN_WORD = re.compile("[!-;=-~\xa1-\xac\xae-\xff]+").fullmatch

#: Stands between the packed ids of two words; no id has these bytes.
WORD_END = b"\xff" * 4

_loaded: dict[int, Tokenizer] = {}


def broadcast_vocabulary(spark: SparkSession, path: str | None, name: str = "word_bpe_49k.json") -> Broadcast:
    """The content of a tokenizer file; by default, ``name`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def load_tokenizer(content: str) -> Tokenizer:
    """The tokenizer without the truncation and padding its file may ask for."""
    code = hash(content)
    if code not in _loaded:
        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _loaded[code] = tokenizer
    return _loaded[code]


def split_words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def piece_pattern(content: str) -> regex.Pattern | None:
    """The pattern that cuts lines of words into pieces, if codes of pieces make up a word.

    That holds where the tokenizer lower-cases, splits by one pattern and marks
    the end of each piece with a token of its own kind.
    """
    spec = json.loads(content)
    steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
    splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or not splits or splits[0]["type"] != "Split":
        return None
    if not splits[0]["invert"] or spec["model"].get("end_of_word_suffix") != "</w>":
        return None
    return regex.compile(splits[0]["pattern"]["Regex"] + "|\n")


class WordEncoder:
    """Encodes lists of words; the ids of a word are packed as 32-bit integers.

    The codes of up to ``remembered`` pieces of words are kept, besides those in use.
    """

    def __init__(self, content: str, remembered: int = 200_000):
        self.tokenizer = load_tokenizer(content)
        self.pattern = piece_pattern(content)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.pieces = Memory(self._encode_pieces, {"\n": WORD_END}, remembered)

    def __call__(self, words: list[str]) -> Iterable[bytes]:
        codes: dict[str, bytes] = {}
        if self.pattern and (plain := list(filter(PLAIN_WORD, words))):
            pieces = self.pattern.findall("\n".join(plain).lower())
            self.pieces.learn([pieces])
            codes = dict(zip(plain, b"".join(map(self.pieces.__getitem__, pieces)).split(WORD_END)))
        other = [word for word in words if word not in codes]
        codes.update(zip(other, self._encode_whole(other)))
        return map(codes.__getitem__, words)

    def _encode_whole(self, words: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, np.int32).tobytes() for e in encoded]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Many pieces per call, told apart by the token that ends each."""
        texts = [" ".join(pieces[i : i + 1000]) for i in range(0, len(pieces), 1000)]
        codes: list[bytes] = []
        for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(encoded.ids, np.int32)
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            packed = ids.tobytes()
            codes += [packed[a:b] for a, b in zip([0, *ends], ends)]
        return codes


class Memory(dict):
    """What ``encode`` gives for each string, remembered up to a number of strings.

    ``known`` holds strings that stay.  When the memory is full, the strings that
    were not looked up since it was last full make room.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], known: dict | None = None, size: int = 200_000):
        super().__init__(known or {})
        self.encode, self.known, self.size = encode, known or {}, size
        self.older: dict = {}
        self.long: dict = {}

    def learn(self, lists: Iterable[list[str]]) -> None:
        """Make sure that every one of these strings can be looked up."""
        words = set(chain.from_iterable(lists))
        if len(self) > len(self.known) + self.size:
            self.older = dict(self)
            self.clear()
            self.update(self.known)
        missing = [word for word in words if word not in self]
        self.update((word, self.older[word]) for word in missing if word in self.older)
        new = [word for word in missing if word not in self]
        codes = self.encode(new)
        self.update(zip(new, codes))
        self.long = {word: self.pop(word) for word in new if len(word) > REMEMBERED_CHARS}

    def __missing__(self, word: str):
        return self.long[word]
