"""Membership proofs against a replay in plain Python, on rows made up for the test."""

import random
import zlib
from hashlib import sha256

import pytest

from salesmart.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, tree int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in fields])


def climb(nodes):
    """The top of a tree, and per node the siblings of every level as (left, right)."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place - place % 3 : place - place % 3 + 3]
            paths[i].append((run[: place % 3], run[place % 3 + 1 :]))
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], paths


def replay(rows):
    by_source = {}
    for r in rows:
        by_source.setdefault(r[3], []).append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in names:
        by_source[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        trees[s] = climb([leaf(*r[:5]) for r in by_source[s]])
    root, upper = climb([trees[s][0] for s in names])
    out = []
    for s, above in zip(names, upper):
        for r, path in zip(by_source[s], trees[s][1]):
            path = path + above
            text = r[1]
            if text is not None and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf(r[0], text, *r[2:5])
            for left, right in path:
                folded = h(*left, folded, *right)
            proof = h(*[d for left, right in path for d in (*left, *right)])
            out.append((r[0], leaf(*r[:5]), trees[s][0], root, proof, folded, folded == root))
    return out


def documents():
    rng = random.Random(3)
    rows = [
        (i, rng.choice(["a\nb", "ü", "", None, "x" * 5000, "plain"]), rng.choice(["en", None]), s, i % 7, "p", 1)
        for i, s in enumerate(rng.choices(["a", "b", "é", "", None], [60, 20, 10, 3, 3], k=200))
    ]
    return [*rows, (900, "alone\n", "en", "single", None, None, None), rows[3], (None, None, None, None, None, None, None)]


@pytest.mark.parametrize("small", [0, manifest.SMALL_LEVEL])
def test_proofs_equal_a_replay(spark, monkeypatch, small):
    monkeypatch.setattr(manifest, "SMALL_LEVEL", small)
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(4)
    received = manifest.without_line_feeds(docs["doc_id"], docs["text"])
    found = [tuple(r) for r in manifest.membership_proofs(spark, docs, received).collect()]
    assert sorted(found, key=lambda r: str(r)) == sorted(replay(documents()), key=lambda r: str(r))
    assert 0 < sum(r[-1] for r in found) < len(found)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "a", "en", "s", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    row = manifest.membership_proofs(spark, one, one["text"]).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == h()
    assert manifest.membership_proofs(spark, one.limit(0), one["text"]).collect() == []
