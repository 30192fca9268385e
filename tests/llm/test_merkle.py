"""Merkle manifests against trees built in plain Python; all rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pytest

from panelwright.llm import merkle
from panelwright.llm.merkle import audit_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received long, branch string, size int"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def _tree(nodes):
    """The root of some nodes and the steps from each of them to it."""
    steps, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    steps[leaf].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        nodes, members = [_hash(*(nodes[i] for i in run)) for run in runs], [[m for i in run for m in members[i]] for run in runs]
    return nodes[0], steps


def _audited(rows):
    """What the audit returns for every row."""
    order = lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, _leaf(*r[:5]))
    groups = [list(g) for _, g in groupby(sorted(rows, key=order), key=lambda r: r[2])]
    trees = [_tree([_leaf(*r[:5]) for r in group]) for group in groups]
    root, tops = _tree([subroot for subroot, _ in trees])
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            folded = _leaf(*row[:3], row[5], row[4])
            for left, right in path + top:
                folded = _hash(*left, folded, *right)
            proof = _hash(*(s for left, right in path + top for s in left + right))
            yield row[0], _leaf(*row[:5]), subroot, root, proof, folded, folded == root


@pytest.mark.parametrize(("levels", "bitmaps"), [(10, 2_000), (2, 0)])
@pytest.mark.parametrize("repeated", [False, True])
def test_audit_matches_trees_built_in_order(spark, monkeypatch, levels, bitmaps, repeated):
    for name, value in (("LEVELS", levels), ("BROADCAST_BITMAPS", bitmaps)):
        monkeypatch.setattr(merkle, name, value)
    rng = random.Random(levels)
    ids = rng.sample(range(-70_000, 200_000), 70) + [2**63 - 1, -(2**63)]
    rows = [(i, rng.choice(["a", "ü", None]), rng.choice(["en", "en", "en", "de", None, "", "-", "日本"]), rng.choice([3, None]), rng.choice(["x", "é" * 50, "", None])) for i in ids]
    if repeated:
        rows += rows[:9] + [(None, "a", "en", 1, str(i % 4)) for i in range(11)] + [(ids[0], "b", rows[0][2], i, "y") for i in range(5)]
    rows = [(*r, r[3] if r[3] is None or rng.random() < 0.7 else r[3] + 1, "other", 0) for r in rows]
    found = audit_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), {"n_chars": "received"})
    got = sorted(map(tuple, found.collect()), key=str)
    want = sorted(_audited(rows), key=str)
    if repeated:  # the places of equal leaves may be exchanged among them
        drop = lambda r: (*r[:4], r[6])
        assert sorted(map(drop, got), key=str) == sorted(map(drop, want), key=str)
        assert sorted(r[4] for r in got) == sorted(r[4] for r in want)
    else:
        assert got == want


def test_a_single_document_is_its_own_root(spark):
    row = (5, "a", "en", 1, "text", 1, None, None)
    found = audit_documents(spark.createDataFrame([row], SCHEMA), {"n_chars": "received"}).first()
    assert found.leaf == found.subroot == found.root == found.folded_root and found.verified
    assert audit_documents(spark.createDataFrame([], SCHEMA), {}).count() == 0
