"""Secrets in texts: fixed patterns, and a conditional random field for the rest.

Three patterns find assignments, access keys and long hexadecimal strings.  A
linear-chain conditional random field then tags every token that could be a
secret as beginning one, continuing one, or neither; the tags with the highest
joint probability come from the Viterbi algorithm.  A secret tag can go to long
tokens with a digit among them anywhere, and to tokens of any kind, such as words of
a passphrase, that follow a credential word or an assignment sign closely.  The chain
falls apart exactly into runs of such tokens, and plain words elsewhere cost nothing.

The field learns from the patterns' own findings in about ``TRAINING_ROWS``
documents.  Its features are shapes, neighbouring words and properties of the
file, never the matched strings, so it also tags secrets in other wording.  Values
that are assigned to a credential word but match no pattern are left out of training.

Defined results: NULL text counts as empty and holds no secret.  Places are code
points, the end is exclusive.  Pattern spans always stay; a tagged span that
overlaps one is left out.  Repeated rows are scanned one by one; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.tables import plain_text, read_table, small_batches, training_sample

#: Documents the field is fitted on.
TRAINING_ROWS = 20_000

#: The kinds of spans in the order in which they are listed at one place.
KINDS = ("assign", "access", "hex", "tagged")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: A token that could be a secret: eight characters or more, with a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{8,}={0,2}")

#: Words that announce a secret, in lower case.
CREDENTIAL_WORDS = ("pass", "pwd", "secret", "token", "credential", "key", "login", "auth")

#: What a secret can follow: a word that holds a credential word, or an assignment sign.
CUE = re.compile(rf"\w*(?:{'|'.join(CREDENTIAL_WORDS)})\w*|[=:]", re.IGNORECASE)

#: A token of any kind, without the punctuation that ends a sentence.
ANY_TOKEN = re.compile(r"""[^\s"'`<>(){}\[\],;=:]{3,}(?<![.!?])""")

#: Characters after a cue in which tokens of any kind can be secrets.
CUE_REACH = 40

#: Characters between two tokens of one run.
RUN_GAP = 3

#: Characters on either side in which neighbouring words are looked for.
NEAR = 32

#: What may stand between an assignment sign and its value.
QUOTES = " \t\"'`"

#: What stands before a value that is assigned to a credential word.
ASSIGNED = re.compile(rf"(?:{'|'.join(CREDENTIAL_WORDS)})\w*[{QUOTES}]*[=:][{QUOTES}]*\Z", re.IGNORECASE)

OUTSIDE, BEGIN, INSIDE = range(3)

BUCKETS = 1 << 14

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find: start, end and kind."""
    spans = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return spans


def _shape(token: str) -> str:
    """Character classes without repetitions, at most 12 of them."""
    classes = ("9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c for c in token)
    return "".join(c for c, _ in groupby(classes))[:12]


def _word(text: str, side: int) -> str:
    words = re.findall(r"\w+", text)
    return words[side].lower() if words else ""


def token_features(text: str, start: int, end: int, file: list[str], near: int) -> list[int]:
    """Hashed features of one token and of so many characters on either side."""
    token = text[start:end]
    varied = len(set(token)) * 4 // len(token)
    before, after = text[max(0, start - near) : start], text[end : end + near]
    names = [
        "bias", f"shape {_shape(token)}", f"length {len(token).bit_length()}", f"varied {varied}",
        f"digits {8 * sum(map(str.isdigit, token)) // len(token)}", f"letters {bool(re.search('[A-Za-z]', token))}",
        f"start {token[:4] if token[:4].isalpha() else ''}", f"before {_word(before, -1)}", f"after {_word(after, 0)}",
        f"assigned {before.rstrip(QUOTES)[-1:] in ('=', ':')}", f"credential {any(word in before.lower() for word in CREDENTIAL_WORDS)}",
        f"signs {bool(re.search('[^A-Za-z0-9]', token))}", *file,
    ]
    return [crc32(name.encode()) % BUCKETS for name in names]


def _announced_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Places of the tokens that begin shortly after a cue, each once."""
    lower = text.lower()
    if "=" not in text and ":" not in text and not any(word in lower for word in CREDENTIAL_WORDS):
        return
    seen = 0
    for cue in CUE.finditer(text):
        for match in ANY_TOKEN.finditer(text, max(seen, cue.end()), min(len(text), cue.end() + CUE_REACH)):
            # The search window may cut a token; its own end counts.
            whole = ANY_TOKEN.match(text, match.start())
            if whole and not CUE.fullmatch(whole[0]):
                yield whole.span()
            seen = whole.end() if whole else match.end()


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Places in order, overlapping ones as one."""
    places: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if places and start < places[-1][1]:
            places[-1] = (places[-1][0], max(end, places[-1][1]))
        else:
            places.append((start, end))
    return places


def candidate_runs(text: str) -> list[list[tuple[int, int]]]:
    """Places of tokens that could be secrets, close ones in one run."""
    runs: list[list[tuple[int, int]]] = []
    for place in merged([*(m.span() for m in CANDIDATE.finditer(text)), *_announced_tokens(text)]):
        if runs and place[0] - runs[-1][-1][1] <= RUN_GAP:
            runs[-1].append(place)
        else:
            runs.append([place])
    return runs


def overlapped(places: list[tuple[int, int]], start: int, end: int) -> int | None:
    """The number of a place, of those that ``merged`` returns, that overlaps this one."""
    i = bisect_left(places, (end,)) - 1
    return i if i >= 0 and places[i][1] > start else None


def run_features(text: str, runs: list[list[tuple[int, int]]], near: int = NEAR) -> list[np.ndarray]:
    """One row of features per token, for each run of a text."""
    file = [f"file length {len(text).bit_length() // 5}", f"file tokens {min(8, sum(map(len, runs))).bit_length()}", f"file code {'{' in text}"]
    return [np.array([token_features(text, *place, file, near) for place in run]) for run in runs]


def _known_tags(run: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[int]:
    """Tags that the merged pattern spans imply for the tokens of a run."""
    tags, last = [], None
    for start, end in run:
        span = overlapped(spans, start, end)
        tags.append(OUTSIDE if span is None else INSIDE if span == last else BEGIN)
        last = span
    return tags


def _doubtful(text: str, run: list[tuple[int, int]], tags: list[int]) -> bool:
    """Whether a token of the run is assigned to a credential word but no pattern finds it.

    Such tokens may well be secrets, so they can't serve as examples of harmless ones.
    """
    return any(tag == OUTSIDE and ASSIGNED.search(text, max(0, start - NEAR), start) for (start, _), tag in zip(run, tags))


class SecretField:
    """A linear-chain conditional random field over hashed token features."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps  # bucket x tag; previous tag x tag

    def tag(self, run: np.ndarray) -> list[int]:
        """The most probable tags of a run, by the Viterbi algorithm."""
        scores = self.weights[run].sum(axis=1)
        best, back = scores[0] + self.steps[OUTSIDE], []
        for score in scores[1:]:
            paths = best[:, None] + self.steps
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + score
        tags = [int(best.argmax())]
        for previous in reversed(back):
            tags.append(int(previous[tags[-1]]))
        return tags[::-1]

    @classmethod
    def fit(cls, runs: list[np.ndarray], tags: list[list[int]], rounds: int = 150, rate: float = 0.3, ridge: float = 1e-3) -> SecretField:
        """Maximise the penalised conditional likelihood of the tags by gradient ascent."""
        field = cls(np.zeros((BUCKETS, 3)), np.zeros((3, 3)))
        field.steps[OUTSIDE, INSIDE] = -1e6  # nothing continues a secret that hasn't begun
        by_length: dict[int, list[int]] = {}
        for i, run in enumerate(runs):
            by_length.setdefault(len(run), []).append(i)
        batches = [(np.array([runs[i] for i in members]), np.array([tags[i] for i in members])) for members in by_length.values()]
        squares, step_squares = np.full((BUCKETS, 3), 1e-8), np.full((3, 3), 1e-8)
        for _ in range(rounds if runs else 0):
            slope, step_slope = -ridge * field.weights, np.zeros((3, 3))
            for found, known in batches:
                single, double = field._chances(found)
                error = (np.eye(3)[known] - single) / len(runs)
                np.add.at(slope, found.reshape(-1, found.shape[2]), error.reshape(-1, 1, 3))
                previous = np.concatenate([np.zeros((len(known), 1), int), known[:, :-1]], axis=1)
                np.add.at(step_slope, (previous, known), 1 / len(runs))
                step_slope -= double.sum(axis=(0, 1)) / len(runs)
            squares, step_squares = squares + slope**2, step_squares + step_slope**2
            field.weights += rate * slope / np.sqrt(squares)
            field.steps += rate * step_slope / np.sqrt(step_squares)
            field.steps[OUTSIDE, INSIDE] = -1e6
        return field

    def _chances(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of each tag, and of each pair of tags, at every place of equally long runs."""
        scores = self.weights[runs].sum(axis=2)
        count, length, _ = scores.shape
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0] + self.steps[OUTSIDE]
        for t in range(1, length):
            forward[:, t] = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.steps, axis=1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            backward[:, t] = np.logaddexp.reduce(self.steps + (scores + backward)[:, t + 1, None], axis=2)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        single = np.exp(forward + backward - total)
        double = np.zeros((count, length, 3, 3))
        double[:, 0, OUTSIDE] = single[:, 0]
        for t in range(1, length):
            double[:, t] = np.exp(forward[:, t - 1, :, None] + self.steps + (scores + backward)[:, t, None] - total)
        return single, double


def find_secrets(text: str, field: SecretField) -> list[Span]:
    """All secrets of a text, by start and kind."""
    spans = pattern_spans(text)
    runs = candidate_runs(text)
    tagged: list[Span] = []
    for run, found in zip(runs, run_features(text, runs) if runs else []):
        for place, tag in zip(run, field.tag(found)):
            if tag == BEGIN:
                tagged.append((*place, "tagged"))
            elif tag == INSIDE:
                tagged[-1] = (tagged[-1][0], place[1], "tagged")
    taken = merged(s[:2] for s in spans)
    free = [t for t in tagged if overlapped(taken, t[0], t[1]) is None]
    return sorted(spans + free, key=lambda s: (s[0], KINDS.index(s[2])))


def fit_field(docs: DataFrame, key: str, text: str) -> SecretField:
    """Fit the field on what the patterns find in a sample of the documents."""

    def examples(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts, "text"):
            runs, tags = [], []
            for value in part["text"].to_pylist():
                spans, places = merged(s[:2] for s in pattern_spans(value)), candidate_runs(value)
                known = [_known_tags(run, spans) for run in places]
                clear = [i for i, run in enumerate(places) if not _doubtful(value, run, known[i])]
                # Mixed tokens also without neighbours, so that their shape alone can tell.
                mixed = [i for i in clear if all(CANDIDATE.match(value, start) for start, _ in places[i])]
                for near, chosen in ((NEAR, clear), (0, mixed)):
                    runs += [run.tolist() for run in run_features(value, [places[i] for i in chosen], near)]
                    tags += [known[i] for i in chosen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs, pa.list_(pa.list_(pa.int64()))), pa.array(tags, pa.list_(pa.int64()))], ["run", "tags"]
            )

    rows = docs.select(key, plain_text(F.col(text)).alias("text"))
    sample = training_sample(rows, key, TRAINING_ROWS).select("text").mapInArrow(examples, "run array<array<bigint>>, tags array<bigint>")
    found = sample.where("size(tags) BETWEEN 1 AND 16").limit(4 * TRAINING_ROWS).toArrow()
    return SecretField.fit([np.array(run) for run in found["run"].to_pylist()], found["tags"].to_pylist())


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of their spans, and all spans."""
    field = docs.sparkSession.sparkContext.broadcast(fit_field(docs, key, text))
    rows = docs.select(F.col(key).alias("doc_id"), plain_text(F.col(text)).alias("text"))

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts, "text"):
            found = [find_secrets(value, field.value) for value in part["text"].to_pylist()]
            counts = [pa.array([sum(s[2] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS[:3]]
            digests = [sha256(_listed([s for s in spans if s[2] != "tagged"]).encode()).hexdigest() for spans in found]
            columns = [part["doc_id"], *counts, pa.array(digests, pa.string()), pa.array(map(_listed, found), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        scan, f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys in all documents."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
