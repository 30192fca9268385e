"""Ranked lexical search against a version that scores every document; the texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelwright.llm import lexical_search
from panelwright.llm.lexical_search import ImpactLists, rank_documents, text_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _ranked(docs, items, k=10):
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    number, length = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    found = set()
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in _terms(text)}
        weights = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) for t in wanted}
        scores = [
            (-sum(weights[t] * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * number // length))) for t in wanted), i)
            for i, c in counts if i is not None
        ]
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)}
    return found


@pytest.mark.parametrize(("entries", "cut", "per_pass"), [(2_000_000, 1 << 20, 5_000), (300, 7, 3)])
def test_ranks_match_scoring_every_document(spark, monkeypatch, entries, cut, per_pass):
    for name, value in (("BLOCK_ENTRIES", entries), ("CUT_BYTES", cut), ("ITEMS_PER_PASS", per_pass)):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(120)] + ["É", "é", "Straße", "日本", "A1", "a1", "x\x7fy"]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.06)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(500)]
    docs += [(i + 1000, docs[3][1]) for i in range(40)] + [(7, docs[7][1]), (None, "w1 w90"), (2000, None), (2001, ""), (2002, "-- !"), (2003, "w5, " * 30_000)]
    items = [(i, text(12)) for i in range(8)] + [(8, docs[3][1]), (9, "missing"), (10, None), (3, "É W1"), (3, "É W1")]
    found = rank_documents(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, size int, terms string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert {tuple(r) for r in found.collect()} == _ranked(docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]


def test_terms_are_runs_of_letters_and_digits():
    text = "Don't STOP: x_1 ÀÉ\x7fb\x00日本-9" * 3
    assert [t.decode() for part in text_terms(text.encode()) for t in part] == _terms(text)


def test_reading_stops_early_when_the_best_are_clear():
    """One document stands out in both lists, so the ends of long lists stay unread."""

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, place):
            if isinstance(place, slice):
                Counted.read = max(Counted.read, place.stop)
            return super().__getitem__(place)

    rows = np.tile(np.arange(10_000), 2)
    impacts = np.where(rows == 77, 1000, 1 + rows % 7)
    lists = ImpactLists(rows, np.repeat([0, 1], 10_000), impacts, 10_000, 2)
    lists.docs = lists.docs.view(Counted)
    docs, scores = lists.search(np.array([0]), 1, 0)
    assert (docs.tolist(), scores.tolist()) == ([77], [1000]) and Counted.read <= 64


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
